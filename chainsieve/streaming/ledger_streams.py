"""Structured Streaming jobs over arriving block files and ledger rows.

Every job reads a file stream, and its ``foreachBatch`` sink merges the micro-batch into a
stored table keyed so that replaying a batch after a restart is harmless:

* block files go through :class:`~chainsieve.operators.incremental.BlockStore`, which skips
  processed files and recomputes heights and the main chain when late parents arrive;
* ledger rows are appended per table under a folder named by the batch id (a replayed
  batch overwrites its own folder). Derived tables — balances, daily volume — are kept as
  partial aggregates per bucket of heights (:class:`BucketedView`); after each batch only
  the buckets from the lowest height touched by new rows or by a main-chain change are
  recomputed, so reorganisations and rows that arrive before their block are reflected
  without recomputing history. Daily totals never drop late rows: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainsieve.functions.columns import utc_day
from chainsieve.operators import accounts
from chainsieve.operators.incremental import BlockStore, _Committed
from chainsieve.operators.ledger import Ledger
from chainsieve.operators.windows import DEFAULT_BUCKET_HEIGHTS
from chainsieve.session import ensure_package
from chainsieve.sources.edgefiles import filesystem_for

LEDGER_TABLES = ("block_headers", "ledger_txs", "tx_inputs", "tx_outputs")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Files that one micro-batch takes at most, by size. Each micro-batch costs a merge, so their number
# should follow the amount of data and not how many files it is spread over.
BATCH_BYTES = 1 << 30


def block_file_stream(spark: SparkSession, watch_dir: str, store_root: str, checkpoint: str,
                      max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Ingest block files as they land under ``watch_dir`` into a :class:`BlockStore`.

    A micro-batch takes all waiting files up to ``max_bytes_per_trigger``, and at least one.

    Paths are stored relative to ``watch_dir``. The checkpoint records which files each
    micro-batch took, and the store records processed files, so a restart neither skips
    nor repeats a file.
    """
    ensure_package(spark)
    root = watch_dir.rstrip("/")
    store = BlockStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(_local(root)) + "/", "")
        store.merge(batch.select(rel.alias("path"), "content"), batch_name=f"b{batch_id:06d}")

    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.dat").option("maxBytesPerTrigger", max_bytes_per_trigger)
              .load(root))
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _local(path: str) -> str:
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def _escape(text: str) -> str:
    import re
    return re.escape(text)


class LedgerRowStore:
    """Ledger rows appended per table and micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, table: str, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id:06d}")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def batches(self, name: str) -> list[str]:
        """Names of the stored batch folders of a table."""
        from pyarrow import fs
        filesystem, root = filesystem_for(f"{self.root}/{name}")
        if filesystem.get_file_info(root).type == fs.FileType.NotFound:
            return []
        infos = filesystem.get_file_info(fs.FileSelector(root))
        return sorted(i.base_name for i in infos if i.type == fs.FileType.Directory
                      and i.base_name.startswith("batch="))

    def ledger(self) -> Ledger:
        return Ledger(self.spark, *(self.table(t).drop("batch") for t in LEDGER_TABLES), materialized=False)


def ledger_row_streams(spark: SparkSession, source_dirs: dict[str, str], store: LedgerRowStore,
                       checkpoint_root: str, on_batch=None,
                       max_bytes_per_trigger: int = BATCH_BYTES) -> list[StreamingQuery]:
    """One file stream per ledger table, each appending micro-batches to ``store``.

    ``on_batch(table, batch_id)`` runs after each append, e.g. to refresh derived tables.
    A micro-batch takes all waiting files up to ``max_bytes_per_trigger``, and at least one.
    """
    ensure_package(spark)
    queries = []
    for table in LEDGER_TABLES:
        schema = spark.read.parquet(source_dirs[table]).schema

        def sink(batch: DataFrame, batch_id: int, table=table) -> None:
            store.append(table, batch, batch_id)
            if on_batch is not None:
                on_batch(table, batch_id)

        q = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dirs[table])
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
             .trigger(availableNow=True).start())
        queries.append(q)
    return queries


class BucketedView:
    """A derived table kept as partial aggregates per bucket of heights.

    ``partial(ledger, lo)`` returns partial rows (with a ``bucket`` column) computed from
    main-chain data at heights >= ``lo``. Because every movement, spend and block depends
    only on data at its own or earlier positions, a change at height d leaves every bucket
    below d's bucket unchanged: :meth:`refresh` recomputes only the buckets from the lowest
    changed height on, writes them as a new version and commits. Committed state is the
    latest version of each bucket; ``combine`` folds the partials into the final table.
    """

    def __init__(self, spark: SparkSession, root: str, partial, combine,
                 bucket_heights: int = DEFAULT_BUCKET_HEIGHTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partial = partial
        self.combine = combine
        self.bucket_heights = bucket_heights
        self.commits = _Committed(spark, root)

    def _state(self) -> dict:
        return self.commits.latest() or {"version": -1, "parts": [], "seen": {}, "blocks": None}

    def refresh(self, store: "LedgerRowStore") -> int | None:
        """Fold in every stored batch not seen yet; returns the lowest recomputed height."""
        state = self._state()
        seen = state["seen"]
        new = {t: [b for b in store.batches(t) if b not in seen.get(t, [])] for t in LEDGER_TABLES}
        led = store.ledger()
        version = state["version"] + 1
        blocks_path = f"{self.root}/blocks-v{version:06d}"
        led.blocks.select("block_hash", "height", "is_main").write.mode("overwrite").parquet(blocks_path)
        blocks = self.spark.read.parquet(blocks_path)
        dirty = self._dirty_height(store, new, blocks, state["blocks"])
        if dirty is not None:
            lo = (dirty // self.bucket_heights) * self.bucket_heights
            path = f"{self.root}/part-v{version:06d}"
            self.partial(led, lo, self.bucket_heights).write.mode("overwrite").parquet(path)
            parts = state["parts"] + [{"path": path, "from_bucket": lo // self.bucket_heights}]
        else:
            parts = state["parts"]
        seen = {t: seen.get(t, []) + new[t] for t in LEDGER_TABLES}
        self.commits.commit({"version": version, "parts": parts, "seen": seen, "blocks": blocks_path})
        return dirty

    def _dirty_height(self, store, new: dict, blocks: DataFrame, old_blocks_path: str | None) -> int | None:
        main = blocks.where("is_main").select("block_hash", "height")
        lows = []
        for t, names in new.items():
            if names:
                rows = self.spark.read.parquet(*[f"{store.root}/{t}/{b}" for b in names]).select("block_hash")
                lows.append(rows.join(main, "block_hash").agg(F.min("height")).collect()[0][0])
        if old_blocks_path is None:
            lows.append(0)
        else:
            old = self.spark.read.parquet(old_blocks_path).where("is_main").select(
                "block_hash", F.col("height").alias("old_height"))
            moved = (main.join(old, "block_hash", "full_outer")
                     .where(F.col("height").isNull() | F.col("old_height").isNull()
                            | (F.col("height") != F.col("old_height")))
                     .agg(F.min(F.least("height", "old_height"))).collect()[0][0])
            lows.append(moved)
        lows = [x for x in lows if x is not None]
        return min(lows) if lows else None

    def read(self) -> DataFrame:
        """The final table from the latest committed version of every bucket."""
        parts = self._state()["parts"]
        frames = []
        for i, p in enumerate(parts):
            df = self.spark.read.parquet(p["path"]).where(F.col("bucket") >= p["from_bucket"])
            later = [q["from_bucket"] for q in parts[i + 1:]]
            if later:
                df = df.where(F.col("bucket") < min(later))
            frames.append(df)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return self.combine(out)


def _bucket(bucket_heights: int) -> F.Column:
    return F.floor(F.col("height") / bucket_heights).cast("bigint").alias("bucket")


def balance_partials(led: Ledger, lo: int, bucket_heights: int) -> DataFrame:
    """Per (address, bucket) from height ``lo`` on: sums, counts and the latest in/out
    movement (height, time)."""
    m = accounts.address_movements(led.outputs, led.spends).where(F.col("height") >= lo)
    inflow = F.col("delta") > 0
    last = F.struct("height", "block_time")
    return m.groupBy("address", _bucket(bucket_heights)).agg(
        F.sum("delta").alias("balance"), F.count_if(inflow).alias("n_in"), F.count_if(~inflow).alias("n_out"),
        F.max_by(last, F.when(inflow, F.col("height"))).alias("last_in"),
        F.max_by(last, F.when(~inflow, F.col("height"))).alias("last_out"))


def combine_balances(parts: DataFrame) -> DataFrame:
    return parts.groupBy("address").agg(
        F.sum("balance").alias("balance"), F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"),
        F.max_by("last_in.block_time", "last_in.height").alias("last_in_time"),
        F.max_by("last_out.block_time", "last_out.height").alias("last_out_time"))


def volume_partials(led: Ledger, lo: int, bucket_heights: int) -> DataFrame:
    """Per (day, bucket) from height ``lo`` on: blocks, transactions, outputs and volume."""
    day = utc_day("block_time").alias("day")
    b = _bucket(bucket_heights)
    nb = (led.blocks.where(F.col("is_main") & (F.col("height") >= lo))
          .groupBy(day, b).agg(F.count(F.lit(1)).alias("n_blocks")))
    nt = led.txs.where(F.col("height") >= lo).groupBy(day, b).agg(F.count(F.lit(1)).alias("n_txs"))
    no = led.outputs.where(F.col("height") >= lo).groupBy(day, b).agg(
        F.count(F.lit(1)).alias("n_outputs"), F.sum(F.col("value").cast("decimal(38,0)")).alias("volume"))
    return nb.join(nt, ["day", "bucket"], "full_outer").join(no, ["day", "bucket"], "full_outer")


def combine_volume(parts: DataFrame) -> DataFrame:
    z = F.lit(0).cast("bigint")
    return parts.groupBy("day").agg(
        F.coalesce(F.sum("n_blocks"), z).alias("n_blocks"), F.coalesce(F.sum("n_txs"), z).alias("n_txs"),
        F.coalesce(F.sum("n_outputs"), z).alias("n_outputs"),
        F.coalesce(F.sum("volume"), F.lit(0).cast("decimal(38,0)")).alias("volume")).where("n_blocks > 0")


def balances_view(spark: SparkSession, root: str) -> BucketedView:
    return BucketedView(spark, root, balance_partials, combine_balances)


def daily_volume_view(spark: SparkSession, root: str) -> BucketedView:
    return BucketedView(spark, root, volume_partials, combine_volume)
