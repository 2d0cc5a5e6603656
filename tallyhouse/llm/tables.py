"""Working tables on the storage that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import scratch_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and a
    loop's plan stays short.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` to be sent to all executors in a join if it has at most ``most_rows`` narrow rows; else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df
