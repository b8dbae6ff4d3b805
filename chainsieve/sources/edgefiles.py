"""Binary edge-record files, adjacency text and ranking text.

An edge file is a run of 40-byte records: 20 bytes of source address, then 20 bytes of
destination, with no header. The ``edgerecords`` Python data source reads such files in
record-aligned splits (so no record is cut or doubled at a boundary, and a partial tail
record is ignored) and writes one part file per task. File access goes through
``pyarrow.fs``, so local, HDFS and object-store paths all work.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

RECORD = 40
HALF = 20
# Records per read split: 4 Mi records = 160 MiB of input per task.
SPLIT_RECORDS = 4 * 1024 * 1024
EDGE_SCHEMA = "src binary, dst binary"


def arrow_uri(path: str) -> str:
    """A path as ``pyarrow.fs`` names it: Spark's ``s3a://`` and ``s3n://`` are its ``s3://``."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


def filesystem_for(path: str):
    """(filesystem, path within it) for a local path, a ``file:`` URI or a remote URI."""
    from pyarrow import fs
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(arrow_uri(path))


@dataclass
class _Split(InputPartition):
    path: str
    first: int
    count: int


class _EdgeReader(DataSourceReader):
    def __init__(self, path: str, split_records: int):
        self.path = path
        self.split_records = split_records

    def partitions(self):
        from pyarrow import fs
        filesystem, root = filesystem_for(self.path)
        info = filesystem.get_file_info(root)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if info.type == fs.FileType.Directory:
            infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = sorted((i for i in infos if i.type == fs.FileType.File
                            and not i.base_name.startswith(("_", "."))), key=lambda i: i.path)
        else:
            files = [info]
        base = self.path.split("://", 1)[0] + "://" if "://" in self.path and not self.path.startswith("file:") else ""
        splits = []
        for f in files:
            n = f.size // RECORD
            for first in range(0, n, self.split_records):
                splits.append(_Split(base + f.path, first, min(self.split_records, n - first)))
        return splits or [_Split("", 0, 0)]

    def read(self, partition: _Split):
        if partition.count == 0:
            return
        filesystem, p = filesystem_for(partition.path)
        with filesystem.open_input_file(p) as fh:
            fh.seek(partition.first * RECORD)
            step = 262_144
            left = partition.count
            while left > 0:
                n = min(step, left)
                buf = fh.read(n * RECORD)
                n = len(buf) // RECORD
                if n == 0:
                    break
                arr = pa.py_buffer(buf[: n * RECORD])
                whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(RECORD), n, [None, arr])
                src = pc.binary_slice(whole, 0, HALF).cast(pa.binary())
                dst = pc.binary_slice(whole, HALF, RECORD).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([src, dst], names=["src", "dst"])
                left -= n


def _fixed20(col) -> np.ndarray:
    """(n, 20) uint8 matrix of a binary column whose values are all 20 bytes long."""
    col = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if col.null_count or pc.any(pc.not_equal(pc.binary_length(col), HALF)).as_py():
        raise ValueError("edge addresses must be non-null 20-byte values")
    fixed = col.cast(pa.binary(HALF))
    data = np.frombuffer(fixed.buffers()[1], dtype=np.uint8)
    start = fixed.offset * HALF
    return data[start:start + len(fixed) * HALF].reshape(len(fixed), HALF)


@dataclass
class _Written(WriterCommitMessage):
    path: str
    records: int


class _EdgeWriter(DataSourceArrowWriter):
    """Each task writes a hidden ``_attempt-*`` file; the job commit renames the files of
    successful tasks to ``part-*.bin``. Files of failed or retried attempts keep their hidden
    names, which readers skip, and abort removes them."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator):
        filesystem, root = filesystem_for(self.path)
        filesystem.create_dir(root, recursive=True)
        name = f"_attempt-{uuid.uuid4().hex}.bin"
        n = 0
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                pair = [_fixed20(batch.column(c)) for c in ("src", "dst")]
                out.write(np.hstack(pair).tobytes())
                n += batch.num_rows
        return _Written(name, n)

    def commit(self, messages):
        filesystem, root = filesystem_for(self.path)
        for m in messages:
            if m is not None:
                filesystem.move(f"{root}/{m.path}", f"{root}/part-{m.path[len('_attempt-'):]}")

    def abort(self, messages):
        filesystem, root = filesystem_for(self.path)
        for m in messages:
            if m is not None:
                filesystem.delete_file(f"{root}/{m.path}")


class EdgeRecords(DataSource):
    """``spark.read.format("edgerecords").load(path)`` / ``df.write.format("edgerecords")``."""

    @classmethod
    def name(cls):
        return "edgerecords"

    def schema(self):
        return EDGE_SCHEMA

    def reader(self, schema):
        return _EdgeReader(self.options["path"], int(self.options.get("splitRecords", SPLIT_RECORDS)))

    def writer(self, schema, overwrite):
        return _EdgeWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    from chainsieve.session import ensure_package
    ensure_package(spark)
    spark.dataSource.register(EdgeRecords)


def read_edge_records(spark: SparkSession, path: str, split_records: int = SPLIT_RECORDS) -> DataFrame:
    """(src, dst) binary rows of every whole 40-byte record under ``path``."""
    register(spark)
    return (spark.read.format("edgerecords").option("splitRecords", str(split_records)).load(path))


def write_edge_records(edges: DataFrame, path: str) -> None:
    """Write ``(src, dst)`` 20-byte address pairs as 40-byte records, one file per task."""
    register(edges.sparkSession)
    edges.select("src", "dst").write.format("edgerecords").mode("append").save(path)


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated adjacency lines ``src<TAB>dst<TAB>...``; a lone id is a vertex with no
    out-edges. Returns ``(src, dst)`` strings, one row per listed edge (repeats kept), and
    ``dst`` NULL for lone ids."""
    lines = spark.read.text(path).where(F.length(F.trim(F.col("value"))) > 0)
    parts = lines.select(F.split(F.regexp_replace("value", r"[\r\n]+$", ""), "\t").alias("p"))
    return parts.select(F.col("p")[0].alias("src"),
                        F.explode_outer(F.slice("p", 2, 1 << 30)).alias("dst"))


def adjacency_edges(adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split adjacency rows into an edge table and the table of every vertex id."""
    edges = adjacency.where(F.col("dst").isNotNull()).select("src", "dst")
    verts = (adjacency.select(F.col("src").alias("id"))
             .union(edges.select(F.col("dst").alias("id"))).distinct())
    return edges, verts


def write_ranking_lines(ranking: DataFrame, path: str, rank_col: str = "rank",
                        label_col: str = "base58", order: list | None = None) -> None:
    """Write ``rank<TAB><TAB>label`` lines in ``order`` (range-partitioned sort, so part
    files in name order hold consecutive ranks)."""
    from chainsieve.operators.graph import rank_order
    order = order or rank_order(rank_col, label_col)
    line = F.concat_ws("\t\t", F.format_string("%.16e", F.col(rank_col)), F.col(label_col))
    ranking.orderBy(*order).select(line.alias("value")).write.mode("error").text(path)


def read_ranking_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ranking lines back in file-name then line order: ``line_no, rank, address``."""
    from chainsieve.operators.windows import rank_all
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"))
    parts = raw.select("_f", "_b", "_m", F.split("value", "\t\t").alias("p"))
    parsed = parts.select("_f", "_b", "_m", F.col("p")[0].cast("double").alias("rank"),
                          F.col("p")[1].alias("address"))
    numbered = rank_all(parsed, ["_f", "_b", "_m"], "line_no")
    return numbered.select("line_no", "rank", "address")
