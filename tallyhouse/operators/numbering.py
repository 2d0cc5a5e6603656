"""Dense, gap-free numbering of rows in a global order, without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering columns and sorted inside each
partition; each row's position is its partition's offset plus its place in the
partition.  Only one row per partition goes to the small offsets table.  The
partitioned rows are checkpointed to reliable storage first, so a lost
executor cannot recompute them into different partitions and shift positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def number_rows(df: DataFrame, order_by: list, name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1-based position of the row in ``order_by`` order.

    The ordering columns (names or sort Columns) must identify a row; ties would
    be numbered arbitrarily.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select("*", F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mid"))
    pinned = tagged.checkpoint(eager=True)
    sizes = pinned.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__head"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__head", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    # One row per partition, so the broadcast is bounded by the partition count.
    numbered = pinned.join(F.broadcast(offsets), "__pid")
    position = F.lit(start).cast("bigint") + F.col("__before") + (F.col("__mid") - F.col("__head")) + F.lit(1)
    return numbered.select(*df.columns, position.cast("bigint").alias(name))


def count_smaller(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name`` = number of rows whose ``column`` is strictly smaller (NULLs never count).

    Rows are first collapsed to one per distinct value.  The values are
    range-partitioned, summed per partition and offset, like ``number_rows``.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__c"))
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(max(1, n), column).select("*", F.spark_partition_id().alias("__pid"))
    pinned = ranged.checkpoint(eager=True)
    local = Window.partitionBy("__pid").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    sizes = pinned.groupBy("__pid").agg(F.sum("__c").alias("__n"))
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    ranks = (pinned.join(F.broadcast(offsets), "__pid")
             .select(column, (F.col("__before") + F.coalesce(F.sum("__c").over(local), F.lit(0))).alias(name)))
    return df.join(ranks, column, "left")
