"""Writers for user-facing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_statement_csv(frame: DataFrame, path: str) -> None:
    """Write a statement as one CSV file with a header line, rows in chain order.

    The export is one file by definition, so one task sorts (spilling where needed) and writes
    it; everything before runs in parallel.
    """
    order = ["height", "tx_index", "side", "io_index"]
    cols = ["Time", "Address", "TXId", "TXAmount", "NewBalance"]
    (frame.repartition(1).sortWithinPartitions(*order).select(*cols)
     .write.mode("error").option("header", True).csv(path))


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write named tables under ``path`` as Parquet, or as tab-separated text with a header."""
    out = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        if fmt == "parquet":
            df.write.mode("error").parquet(target)
        elif fmt == "tsv":
            df.write.mode("error").option("header", True).option("sep", "\t").csv(target)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        out[name] = target
    return out
