"""The raw inputs of the warehouse: order and customer feeds plus the prior dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("order_feed", "customer_feed", "prior_customer_dim", "prior_product_dim")


@dataclass(frozen=True)
class Feeds:
    """One delivery of the four input tables."""

    order_feed: DataFrame
    customer_feed: DataFrame
    prior_customer_dim: DataFrame
    prior_product_dim: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the four inputs from a folder holding one Parquet file or folder per table.

    The two feeds are spread over the cluster's cores when they scan as too few splits.
    """
    tables = [read_table(spark, folder, t) for t in FEED_TABLES]
    tables[0], tables[1] = widen(tables[0])[0], widen(tables[1])[0]
    return Feeds(*tables)


def widen(df: DataFrame) -> tuple[DataFrame, bool]:
    """Spread an input that scans as fewer splits than the cluster has cores.

    A small file with one or two row groups scans in one or two tasks, and every
    expression on it then runs on one or two cores.  Large inputs already scan
    as many splits and are returned unchanged.  The flag says whether the input
    was spread (a shuffle was added).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df, False
    return df.repartition(cores), True
