"""Calendar rows: a spine of days between bounds and their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import calendar_columns


def date_spine(ranges: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day lying in some [lo, hi] range, once; reversed or NULL bounds give nothing.

    Overlapping ranges are merged first (gaps and islands), so a day that many
    batches cover is generated once instead of once per batch.
    """
    r = ranges.select(F.col(lo).alias("lo"), F.col(hi).alias("hi")).filter(
        F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
    # One row per batch range: the window's single task is bounded by the calendar span.
    order = Window.orderBy("lo", "hi")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (r.withColumn("_reach", reach)
               .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.date_add(F.col("_reach"), 1)), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    return islands.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))


def calendar_rows(days: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar dimension rows for a column of dates."""
    return days.select(*calendar_columns(F.col(column)))
