"""Data-quality checks over raw feeds and the built warehouse.

Every check is one aggregation per table, returning a small report; nothing
is raised here except by the staging jobs, which must fail a bad batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.schemas import CUSTOMER_LIMITS, DEFAULT_SEGMENTS, ORDER_LIMITS, ORDER_TEXT_COLUMNS

# Declared keys of the warehouse tables, as (table, key columns).
DECLARED_KEYS = [
    ("dim_date", ["date_key"]),
    ("dim_customer", ["customer_key"]),
    ("dim_customer", ["customer_id"]),
    ("dim_product", ["product_key"]),
    ("dim_product", ["product_id"]),
    ("dim_geography", ["geo_key"]),
    ("dim_geography", ["city", "state", "country"]),
    ("fact_sales", ["sale_key"]),
]
# Fact columns that reference a dimension: (column, dimension, dimension key).
FACT_REFERENCES = [
    ("order_date_key", "dim_date", "date_key"),
    ("ship_date_key", "dim_date", "date_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("geo_key", "dim_geography", "geo_key"),
]
MANDATORY = [
    ("dim_date", "date_key"), ("dim_date", "full_date"), ("dim_customer", "customer_key"),
    ("dim_customer", "customer_id"), ("dim_product", "product_key"), ("dim_product", "product_id"),
    ("dim_geography", "geo_key"), ("fact_sales", "sale_key"), ("fact_sales", "order_date_key"),
    ("fact_sales", "customer_key"), ("fact_sales", "product_key"),
]
REQUIRED_FIELDS = [
    ("order_feed", "order_id"), ("order_feed", "customer_id"), ("order_feed", "order_date"),
    ("order_feed", "product_id"), ("order_feed", "sales"), ("customer_feed", "customer_id"),
]
NUMERIC_RULES = {"sales": X.valid_money, "profit": X.valid_money, "quantity": X.valid_quantity,
                 "discount": X.valid_discount}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL key values that occur more than once, per declared key."""
    out = []
    for table, keys in DECLARED_KEYS:
        df = tables[table].select(*keys).dropna()
        rep = df.groupBy(*keys).count().filter("count > 1")
        out.append(rep.agg(F.count(F.lit(1)).alias("repeated_values")).select(
            F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "repeated_values"))
    return _union(out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts whose non-NULL reference has no dimension row, per reference.

    Facts are counted per key first, so that only one row of a large account meets the dimension.
    """
    facts = tables["fact_sales"]
    out = []
    for column, dim, key in FACT_REFERENCES:
        refs = facts.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count("*").alias("_n"))
        members = tables[dim].select(F.col(key).alias("_k"))
        orphans = refs.join(members, "_k", "left_anti")
        out.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans")).select(
            F.lit(column).alias("column_name"), F.lit(dim).alias("dimension"), "orphans"))
    return _union(out)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in each mandatory column."""
    out = []
    for table in dict.fromkeys(t for t, _ in MANDATORY):
        cols = [c for t, c in MANDATORY if t == table]
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols]))
        out.append(agg.select(rows.alias("r")).select(F.lit(table).alias("table_name"), "r.column_name", "r.nulls"))
    return _union(out)


def check_column_types(order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Raw values too long for their column, and numbers that do not fit their type.

    An empty sales value is reported by ``check_required_fields`` and counts in neither here.
    """
    def one(df, table, columns, limits):
        aggs = []
        for c in columns:
            v = F.col(c)
            long_ = F.count_if(X.too_long(v, limits[c])) if c in limits else F.lit(0)
            bad = F.count_if(v.isNotNull() & (F.lit(c != "sales") | (v != "")) & ~NUMERIC_RULES[c](v)) if c in NUMERIC_RULES else F.lit(0)
            aggs += [long_.cast("bigint").alias(f"{c}__l"), bad.cast("bigint").alias(f"{c}__n")]
        agg = df.agg(*aggs)
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__l").alias("too_long"),
                                            F.col(f"{c}__n").alias("not_numeric")) for c in columns]))
        return agg.select(rows.alias("r")).select(F.lit(table).alias("table_name"), "r.*")
    return one(order_feed, "order_feed", ORDER_TEXT_COLUMNS, ORDER_LIMITS).unionByName(
        one(customer_feed, "customer_feed", ["customer_id", "customer_name", "segment"], CUSTOMER_LIMITS))


def check_value_ranges(order_feed: DataFrame, customer_feed: DataFrame,
                       segments: list[str] | None = None) -> DataFrame:
    """Parsed values outside their range and segments outside the allowed set."""
    allowed = DEFAULT_SEGMENTS if segments is None else segments
    s, q, d = X.parsed_money("sales"), X.parsed_quantity("quantity"), X.parsed_discount("discount")
    parsed = order_feed.select(s.alias("s"), q.alias("q"), d.alias("d")).filter(
        F.col("s").isNotNull() & F.col("q").isNotNull() & F.col("d").isNotNull())
    o = parsed.agg(F.count_if(F.col("s") < 0).alias("sales_negative"),
                   F.count_if(F.col("q") <= 0).alias("quantity_not_positive"),
                   F.count_if((F.col("d") < 0) | (F.col("d") > 1)).alias("discount_out_of_range"))
    c = customer_feed.agg(F.count_if(F.col("segment").isNull() | ~F.col("segment").isin(*allowed))
                          .alias("segment_not_allowed"))
    names = ["sales_negative", "quantity_not_positive", "discount_out_of_range"]
    rows = o.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations"))
                                        for n in names])).alias("r")).select("r.*")
    return rows.unionByName(c.select(F.lit("segment_not_allowed").alias("rule"),
                                     F.col("segment_not_allowed").cast("bigint").alias("violations")))


def check_required_fields(spark: SparkSession, order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Whether each field a load needs exists, and how many rows leave it NULL or empty."""
    tables = {"order_feed": order_feed, "customer_feed": customer_feed}
    out = []
    for table, field in REQUIRED_FIELDS:
        df = tables[table]
        if field in df.columns:
            v = F.col(field)
            out.append(df.agg(F.count_if(v.isNull() | (v == "")).cast("bigint").alias("missing_values")).select(
                F.lit(table).alias("table_name"), F.lit(field).alias("field"), F.lit(True).alias("present"),
                "missing_values"))
        else:
            out.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("missing_values")).select(
                F.lit(table).alias("table_name"), F.lit(field).alias("field"), F.lit(False).alias("present"),
                "missing_values"))
    return _union(out)
