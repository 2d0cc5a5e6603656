"""Stand-in order lines at any multiple of the feed, for load tests.

Every draw is a hash of (seed, line id, field), so the same parameters give
the same rows whatever the partitioning.  Customers, products, places and ship
modes are drawn from what the feeds hold: each pool is numbered once and the
lines join to it by drawn position, never by a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.feeds import Feeds

FIRST_DAY = "2021-01-01"
LAST_DAY = "2023-12-31"


def _draw(seed: int, field: str) -> F.Column:
    """A non-negative 63-bit draw for one line and one field."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("line_id"), F.lit(field))) % F.lit(2 ** 62)


def _pool(df: DataFrame, cols: list[str], name: str) -> tuple[DataFrame, int]:
    pool = df.select(*cols).distinct()
    numbered = number_rows(pool, cols, name, start=-1)
    size = numbered.count()
    return numbered, size


def synthetic_order_lines(feeds: Feeds, factor: int = 1, seed: int = 42) -> DataFrame:
    """``factor`` times as many stand-in order lines as the order feed holds."""
    if factor < 1:
        raise ValueError("factor must be at least 1")
    spark = feeds.order_feed.sparkSession
    n = feeds.order_feed.count() * factor
    lines = feeds.order_feed
    customers, nc = _pool(feeds.customer_feed.select("customer_id").unionByName(
        feeds.prior_customer_dim.select("customer_id")).filter(F.col("customer_id").isNotNull()),
        ["customer_id"], "_c")
    products, np_ = _pool(lines.filter(F.col("product_id").isNotNull()),
                          ["product_id", "product_name", "category", "sub_category"], "_p")
    places, ng = _pool(lines, ["city", "state", "country", "region"], "_g")
    modes, nm = _pool(lines.filter(F.col("ship_mode").isNotNull()), ["ship_mode"], "_m")
    span = (F.to_date(F.lit(LAST_DAY)).cast("date"))
    days = spark.range(1).select(F.datediff(span, F.to_date(F.lit(FIRST_DAY))).alias("d")).first()[0] + 1
    base = spark.range(0, n).withColumnRenamed("id", "line_id").select(
        "line_id",
        (_draw(seed, "customer") % F.lit(nc)).alias("_c"),
        (_draw(seed, "product") % F.lit(np_)).alias("_p"),
        (_draw(seed, "place") % F.lit(ng)).alias("_g"),
        (_draw(seed, "mode") % F.lit(nm)).alias("_m"),
        F.date_add(F.to_date(F.lit(FIRST_DAY)), (_draw(seed, "day") % F.lit(days)).cast("int")).alias("order_date"),
        (_draw(seed, "lag") % F.lit(10)).cast("int").alias("_lag"),
        (F.lit(1) + _draw(seed, "qty") % F.lit(60)).cast("int").alias("quantity"),
        ((_draw(seed, "disc") % F.lit(11)) * F.lit(0.05)).cast(X.DISCOUNT).alias("_d"),
        (F.lit(1) + _draw(seed, "price") % F.lit(50000)).alias("_cents"),
        (_draw(seed, "margin") % F.lit(61)).alias("_margin"),
    )
    disc = F.least(F.col("_d"), F.lit(1).cast(X.DISCOUNT))
    gross = (F.col("_cents") * F.col("quantity")).cast("decimal(20,0)") / F.lit(100)
    sales = F.round(gross * (F.lit(1) - disc), 2).cast(X.MONEY)
    j = (base.join(customers, "_c").join(products, "_p")
         .join(places, "_g").join(modes, "_m"))
    return j.select(
        "line_id", F.format_string("SYN-%011d", F.col("line_id")).alias("order_id"), "customer_id", "order_date",
        F.date_add("order_date", F.col("_lag")).alias("ship_date"), "ship_mode", "product_id", "product_name",
        "category", "sub_category", sales.alias("sales"), "quantity", disc.cast(X.DISCOUNT).alias("discount"),
        F.round(sales * (F.col("_margin") - F.lit(20)) / F.lit(100), 2).cast(X.MONEY).alias("profit"),
        "city", "state", "country", "region")
