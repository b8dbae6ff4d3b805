"""Session helpers: the shared work folder and small-side broadcast checks."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when its row count has been measured and is below this bound. Every
# broadcast passes through the driver, and loops broadcast anew in each round.
BROADCAST_MAX_ROWS = 100_000
# The bound for narrow sides that a job broadcasts only once or twice.
BROADCAST_ONCE_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Lineage cuts and intermediate tables go there so that they survive the loss of an
    executor. The setting must point at storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-process session has no executors to share with; a private folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainsieve-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/chainsieve/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, sort_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts lineage the way a stored table does, and later scans get column pruning and
    filter pushdown. ``sort_cols`` orders rows within each file so that row-group
    statistics can skip data for range predicates such as a height cut-off.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def maybe_broadcast(df: DataFrame, n_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its measured row count is within ``max_rows``.

    A longer side is marked for a shuffle, or else Spark may still broadcast it for its size
    in bytes, again in each round of a loop.
    """
    return F.broadcast(df) if n_rows <= max_rows else df.hint("merge")


def cut(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` (cutting lineage) and return it with observed scalar metrics.

    The metrics (named aggregate columns) are computed by the same job that materialises
    the data, through ``Observation``; the data is persisted first so that writing the
    checkpoint reads it back from the cache instead of recomputing it.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Observation
    obs = Observation() if metrics else None
    src = df.observe(obs, *metrics) if metrics else df
    src = src.persist(StorageLevel.MEMORY_AND_DISK)
    out = src.checkpoint(eager=True)
    values = obs.get if metrics else {}
    src.unpersist()
    return out, values


def keep_dealt(df: DataFrame, n_rows: int, n_partners: int | None, *keys: str) -> DataFrame:
    """Cache ``df`` dealt by ``keys`` for a loop that joins it on them every round.

    A join finds the cached rows in place when it deals its other side, of ``n_partners``
    rows, into as many partitions; where that side is broadcast, fewer partitions do. Without
    ``n_partners`` the other side is always dealt, as for grouped rows that meet. Lost
    parts are computed again from ``df``, which should be a checkpoint or stored table.
    """
    from pyspark import StorageLevel
    spark = df.sparkSession
    broadcast = n_partners is not None and n_partners <= BROADCAST_MAX_ROWS
    parts = partitions_for(spark, n_rows) if broadcast else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys).persist(StorageLevel.MEMORY_AND_DISK)


_SHIPPED: set[str] = set()


def ensure_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    User functions (pandas UDFs, ``mapInArrow`` decoders, the edge-file data source) live in
    this package, so workers must import it. Once per application, the package's Python files
    are zipped on the driver and handed to ``addPyFile``, which serves them to executors; no
    shared storage takes part, so any kind of checkpoint folder will do.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="chainsieve-")) / "chainsieve.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)


# Rows per partition for tables that loops repartition explicitly (edges, ranks, taint links).
ROWS_PER_PARTITION = 2_000_000


def partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partition count for an explicitly repartitioned table of ``rows`` rows: enough for
    about ``rows_per_partition`` rows each, never more than ``spark.sql.shuffle.partitions``."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(cap, -(-rows // rows_per_partition)))
