"""Keep every received feed line for good, date by date.

Layout under one root folder: ``<name>/attempt=A/batch_date=D/`` holds the lines that an append added, and ``appends`` has a row
for each feed and date, written last.  Lines of an append without such rows don't count, so that one
which stops half way can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import expressions as X
from tallyhouse.plans.warehouse import Warehouse

APPENDS = "feed string, batch_date date, appended bigint, attempt string"


def _appends(spark: SparkSession, root: str) -> DataFrame:
    if not Warehouse(spark, root).exists("appends"):
        return spark.createDataFrame([], APPENDS)
    return spark.read.schema(APPENDS).parquet(f"{root}/appends")


def archive_feed(feed: DataFrame, root: str, name: str, first: dt.date, last: dt.date, chunk_days: int | None = None,
                 stop_after: int | None = None) -> None:
    """Append the lines of each batch date from ``first`` to ``last`` that the archive ``name`` has not taken yet, in order.

    Values stay as received, and repeated lines all count.  ``chunk_days`` dates are appended at once (all when None);
    ``stop_after`` appends end the run early, which is how a restart is exercised.
    """
    spark = feed.sparkSession
    done = _appends(spark, root).where(F.col("feed") == name).agg(F.max("batch_date")).first()[0]
    start = first if done is None else max(first, done + dt.timedelta(days=1))
    dated = feed.withColumn("batch_date", X.batch_date("source_file"))
    while start <= last and stop_after != 0:
        end = last if chunk_days is None else min(last, start + dt.timedelta(days=chunk_days - 1))
        attempt = uuid.uuid4().hex
        path = f"{root}/{name}/attempt={attempt}"
        lines = dated.where(F.col("batch_date").between(F.lit(start), F.lit(end)))
        lines.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(path)
        # Counted in what was stored, which tells the truth also if the feed has changed since.
        counts = spark.read.schema(dated.schema).parquet(path).groupBy("batch_date").agg(F.count("*").alias("appended"))
        days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("batch_date"))
        rows = days.join(counts, "batch_date", "left").select(
            F.lit(name).alias("feed"), "batch_date", F.coalesce("appended", F.lit(0)).alias("appended"), F.lit(attempt).alias("attempt"))
        rows.coalesce(1).write.mode("append").parquet(f"{root}/appends")
        start = end + dt.timedelta(days=1)
        stop_after = None if stop_after is None else stop_after - 1


def archived_lines(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All lines of an archive, with the columns of ``schema``."""
    kept = _appends(spark, root).where(F.col("feed") == name).select("attempt").distinct()
    stored = spark.read.schema(StructType(schema.fields).add("attempt", "string")).parquet(f"{root}/{name}")
    return stored.join(kept, "attempt", "left_semi").select(*schema.names)


def append_report(spark: SparkSession, root: str) -> DataFrame:
    """For each feed and batch date the rows ``appended`` and ``archive_rows``, those in the archive afterwards."""
    so_far = Window.partitionBy("feed").orderBy("batch_date")  # one row a date
    return _appends(spark, root).select("feed", "batch_date", "appended", F.sum("appended").over(so_far).alias("archive_rows"))
