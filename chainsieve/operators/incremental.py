"""Stored tables kept current by merging new data instead of recomputing everything.

Both stores write each new state as a fresh versioned Parquet folder and then commit it by
adding a small immutable commit record (version plus progress marker). Readers take the
latest committed version, so a stop between writing data and committing leaves the old state
in force, and repeating the interrupted step is safe.

* :class:`BalanceStore` keeps address balances and the last merged height; merging the
  movements of a later height range is an upsert keyed by address.
* :class:`BlockStore` keeps decoded block frames, transactions and the list of processed
  files; a merge decodes only unseen files and recomputes heights and the main chain over
  the stored headers (one row per block, small next to the ledger).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.operators import chain
from chainsieve.operators.accounts import CHAIN_ORDER
from chainsieve.sources import blockfiles
from chainsieve.session import ensure_package
from chainsieve.sources.edgefiles import filesystem_for


class _Committed:
    """Committed versions of a store: one immutable ``_commits/NNNNNNNN.json`` per version.

    A commit writes its record under a temporary name and moves it to a name that does not
    exist yet, so no file is ever overwritten; the latest version is the highest number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> dict | None:
        from pyarrow import fs
        filesystem, d = filesystem_for(self._dir())
        if filesystem.get_file_info(d).type == fs.FileType.NotFound:
            return None
        names = sorted(i.base_name for i in filesystem.get_file_info(fs.FileSelector(d))
                       if i.type == fs.FileType.File and i.base_name.endswith(".json"))
        if not names:
            return None
        with filesystem.open_input_stream(f"{d}/{names[-1]}") as f:
            return json.loads(f.read().decode())

    def commit(self, record: dict) -> None:
        import uuid
        filesystem, d = filesystem_for(self._dir())
        filesystem.create_dir(d, recursive=True)
        tmp = f"{d}/_tmp-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp) as f:
            f.write(json.dumps(record).encode())
        filesystem.move(tmp, f"{d}/{record['version']:08d}.json")


def _aggregate(movements: DataFrame) -> DataFrame:
    pos = F.struct(*[F.col(c) for c in CHAIN_ORDER])
    inflow = F.col("delta") > 0
    return movements.groupBy("address").agg(
        F.sum("delta").alias("balance"),
        F.count_if(inflow).alias("n_in"),
        F.count_if(~inflow).alias("n_out"),
        F.max_by(F.struct(pos.alias("p"), F.col("block_time").alias("t")), F.when(inflow, pos)).alias("last_in"),
        F.max_by(F.struct(pos.alias("p"), F.col("block_time").alias("t")), F.when(~inflow, pos)).alias("last_out"))


class BalanceStore:
    """Address balances stored under ``root``, with the height below which all is merged."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = _Committed(spark, root)

    @property
    def merged_below(self) -> int | None:
        c = self.commits.latest()
        return None if c is None else c["below"]

    def _state(self) -> DataFrame | None:
        c = self.commits.latest()
        return None if c is None else self.spark.read.parquet(c["path"])

    def _write(self, df: DataFrame, below: int) -> None:
        c = self.commits.latest()
        version = 0 if c is None else c["version"] + 1
        path = f"{self.root}/v{version:06d}"
        df.write.mode("overwrite").parquet(path)
        self.commits.commit({"version": version, "path": path, "below": below})

    def initialize(self, movements: DataFrame, below: int) -> None:
        """Store balances of all movements below ``below`` (no-op when already stored)."""
        if self.merged_below is not None:
            return
        self._write(_aggregate(movements.where(F.col("height") < below)), below)

    def merge(self, movements: DataFrame, below: int) -> bool:
        """Upsert the movements with merged_below <= height < below; False if already merged."""
        start = self.merged_below
        if start is None:
            raise RuntimeError("initialize the store first")
        if below <= start:
            return False
        batch = _aggregate(movements.where((F.col("height") >= start) & (F.col("height") < below)))
        old = self._state()
        o, b = old.alias("o"), batch.alias("b")
        later = lambda name: F.when(F.col(f"b.{name}").isNotNull(), F.col(f"b.{name}")).otherwise(F.col(f"o.{name}"))
        z = F.lit(0).cast("bigint")
        merged = o.join(b, "address", "full_outer").select(
            "address",
            (F.coalesce(F.col("o.balance"), z) + F.coalesce(F.col("b.balance"), z)).alias("balance"),
            (F.coalesce(F.col("o.n_in"), z) + F.coalesce(F.col("b.n_in"), z)).alias("n_in"),
            (F.coalesce(F.col("o.n_out"), z) + F.coalesce(F.col("b.n_out"), z)).alias("n_out"),
            later("last_in").alias("last_in"), later("last_out").alias("last_out"))
        self._write(merged, below)
        return True

    def read(self) -> DataFrame:
        """``address, balance, n_in, n_out, last_in_time, last_out_time``."""
        return self._state().select("address", "balance", "n_in", "n_out",
                                    F.col("last_in.t").alias("last_in_time"),
                                    F.col("last_out.t").alias("last_out_time"))


class BlockStore:
    """Block frames, transactions and processed files stored under ``root``.

    ``merge(files)`` decodes only files not yet processed (rows ``path, content``), appends
    their frames and transactions, recomputes heights and the main chain over all stored
    headers and commits. Re-merging processed files changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_package(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = _Committed(spark, root)

    def _read(self, name: str) -> DataFrame | None:
        c = self.commits.latest()
        if c is None or name not in c:
            return None
        return self.spark.read.parquet(*c[name]) if c[name] else None

    def processed(self) -> DataFrame | None:
        return self._read("files")

    def merge(self, files: DataFrame, batch_name: str = "batch") -> bool:
        """Add the files whose paths are not stored yet; False when there are none.

        Only stored paths decide what is new. ``batch_name`` labels the batch's folder, which
        is a new one each time.
        """
        c = self.commits.latest() or {"version": -1, "files": [], "frames": [], "txs": []}
        done = self.processed()
        new = files.select("path", "content")
        if done is not None:
            new = new.join(done.select("path"), "path", "left_anti")
        base = f"{self.root}/{batch_name}-{uuid.uuid4().hex}"
        new.select("path").distinct().write.parquet(f"{base}/files")
        if self.spark.read.parquet(f"{base}/files").isEmpty():
            return False
        blockfiles.read_blocks(new).write.parquet(f"{base}/frames")
        blockfiles.decode_transactions(new).write.parquet(f"{base}/txs")
        frames = self.spark.read.parquet(*(c["frames"] + [f"{base}/frames"]))
        blocks = self._blocks(frames)
        version = c["version"] + 1
        blocks_path = f"{self.root}/blocks-v{version:06d}"
        blocks.write.mode("overwrite").parquet(blocks_path)
        self.commits.commit({
            "version": version, "files": c["files"] + [f"{base}/files"],
            "frames": c["frames"] + [f"{base}/frames"], "txs": c["txs"] + [f"{base}/txs"],
            "blocks": [blocks_path]})
        return True

    @staticmethod
    def _blocks(frames: DataFrame) -> DataFrame:
        headers = blockfiles.headers_table(frames)
        blocks = chain.main_chain(chain.distinct_blocks(headers))
        n_tx = frames.groupBy("block_hash").agg(F.max("n_tx").alias("n_tx"))
        return blocks.join(n_tx, "block_hash", "left").select(
            "block_hash", "prev_hash", "height", "is_main", "block_time", "n_tx",
            F.col("file").alias("path"), "offset")

    def blocks(self) -> DataFrame:
        return self._read("blocks")

    def transactions(self) -> DataFrame:
        """Decoded transactions of every stored frame with the block's current height and
        main-chain flag (a later merge that moves the tip changes them)."""
        txs = self._read("txs").where(F.col("error").isNull())
        b = self.blocks().select("block_hash", "height", "is_main")
        return txs.join(b, "block_hash", "left")
