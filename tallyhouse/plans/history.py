"""Type 2 history of customers and products, and sales by the segment in force at load time.

The dimensions themselves are Type 1.  The history is rebuilt from the rows
each loaded batch applied: a new version opens whenever the applied
attributes differ from the open version, compared as exact text with NULL as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X


def _versions(prior: DataFrame, applied: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per version from the prior members and the rows applied per batch date."""
    start = prior.select(key, *attrs, F.col("valid_from"), F.lit(0).alias("_seq"))
    changes = applied.select(key, *attrs, X.load_timestamp("batch_date").alias("valid_from"), F.lit(1).alias("_seq"))
    rows = start.unionByName(changes)
    # A customer's rows are its prior version plus one per batch that touched it.
    w = Window.partitionBy(key).orderBy("_seq", "valid_from")
    state = F.struct(*[X.text(a) for a in attrs])
    marked = rows.withColumn("_prev", F.lag(state).over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != state))
    w2 = Window.partitionBy(key).orderBy("_seq", "valid_from")
    out = marked.withColumn("valid_to", F.lead("valid_from").over(w2))
    return out.select(key, *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def scd2_customer_history(prior_customer_dim: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Versions of every customer's name and segment over the loaded batches."""
    return _versions(prior_customer_dim, customer_changes, "customer_id", ["customer_name", "segment"])


def scd2_product_history(prior_product_dim: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Versions of every product's description over the loaded batches."""
    return _versions(prior_product_dim, product_changes, "product_id", ["product_name", "category", "sub_category"])


def point_in_time_sales(facts: DataFrame, dim_customer: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly facts and revenue by the customer segment in force when each fact was loaded.

    Facts are first summed per (customer, load time, month), so the range match
    against a customer's few versions runs on those sums, not on lines.
    """
    per = facts.groupBy("customer_key", "_loaded_at", (F.col("order_date_key") / 100).cast("int").alias("ym")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("sales").alias("revenue"))
    ids = dim_customer.select("customer_key", "customer_id")
    first = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = history.withColumn("_first", F.row_number().over(first) == 1).select(
        "customer_id", "segment", "valid_from", "valid_to", "_first")
    j = per.join(ids, "customer_key").join(versions, "customer_id")
    covers = ((F.col("_first") | (F.col("valid_from") <= F.col("_loaded_at")))
              & (F.col("valid_to").isNull() | (F.col("_loaded_at") < F.col("valid_to"))))
    m = j.filter(covers)
    agg = m.groupBy("ym", X.text("segment").alias("segment")).agg(
        F.sum("facts").cast("bigint").alias("facts"), F.sum("revenue").cast(X.TOTAL).alias("revenue"))
    return agg.select((F.col("ym") / 100).cast("int").alias("year"), (F.col("ym") % 100).cast("int").alias("month"),
                      "segment", "facts", "revenue")
