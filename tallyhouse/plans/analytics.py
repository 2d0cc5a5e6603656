"""Sales analyses over the fact table: customer behaviour, time, places, discounts and shipping.

Each function takes warehouse tables and returns a DataFrame.  Facts are
aggregated to one row per customer, month, place or product before they meet
a dimension wherever the measure allows it, so the large shuffles carry
partial sums, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.operators.numbering import count_smaller, number_rows

# Product categories that get a column of their own in the regional cross-tab.
PIVOT_CATEGORIES = ["Electronics", "Home", "Office", "Outdoor"]
# Rank limits of the revenue concentration report.
# What tells one sale from another; files and load dates do not.
SALE_COLUMNS = ["order_id", "order_date_key", "ship_date_key", "customer_key", "product_key", "geo_key", "ship_mode", "quantity",
                "sales", "discount", "profit"]
CONCENTRATION_BANDS = [1, 10, 100, 1000, 10000]


def _order_date(facts: DataFrame) -> F.Column:
    k = F.col("order_date_key")
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def _key_date(c: str) -> F.Column:
    k = F.col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def _month_index(key: str = "order_date_key") -> F.Column:
    """year * 12 + month of a yyyyMMdd key."""
    k = F.col(key)
    return ((k / 10000).cast("int") * 12 + ((k / 100) % 100).cast("int")).cast("int")


def _ym(idx: str) -> list:
    i = F.col(idx)
    return [((i - 1) / 12).cast("int").alias("year"), (((i - 1) % 12) + 1).cast("int").alias("month")]


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(X.TOTAL)


def new_vs_returning_customers(facts: DataFrame) -> DataFrame:
    """Ordering customers and revenue per month, split into first-time and returning customers."""
    per = facts.groupBy("customer_key", _month_index().alias("m")).agg(F.sum("sales").alias("rev"))
    first = per.groupBy("customer_key").agg(F.min("m").alias("first_m"))
    j = per.join(first, "customer_key")
    is_new = F.col("m") == F.col("first_m")
    agg = j.groupBy("m").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("rev")).otherwise(F.lit(0))).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("rev")).otherwise(F.lit(0))).alias("returning_revenue"))
    return agg.select(*_ym("m"), F.col("new_customers").cast("bigint"), F.col("returning_customers").cast("bigint"),
                      F.col("new_revenue").cast(X.TOTAL), F.col("returning_revenue").cast(X.TOTAL))


def customer_rfm_scores(ltv: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer of the lifetime mart.

    score = 1 + floor(5 * s / n), at most 5, where s counts customers with a
    strictly smaller value, so equal values share a score.
    """
    n = ltv.count()
    base = ltv.select("customer_id", "last_order_date", "total_orders", "lifetime_revenue")
    for col, name in (("last_order_date", "_sr"), ("total_orders", "_sf"), ("lifetime_revenue", "_sm")):
        base = count_smaller(base, col, name)

    def score(c):
        return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    out = base.select("customer_id", "last_order_date", "total_orders", "lifetime_revenue",
                      score("_sr").alias("r_score"), score("_sf").alias("f_score"), score("_sm").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def region_category_pivot(facts: DataFrame, dim_product: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Yearly revenue per region with one column per main product category and one for the rest."""
    f = facts.select((F.col("order_date_key") / 10000).cast("int").alias("year"), "product_key", "geo_key", "sales")
    # Collapse lines to (year, product, place) before the product join.
    f = f.groupBy("year", "product_key", "geo_key").agg(F.sum("sales").alias("sales"))
    j = f.join(dim_product.select("product_key", "category"), ["product_key"])
    j = j.join(dim_geography.select("geo_key", "region"), "geo_key")
    cat = F.col("category")
    parts = [_money_sum_when(cat == c).alias(c.lower()) for c in PIVOT_CATEGORIES]
    other = _money_sum_when(cat.isNull() | ~cat.isin(*PIVOT_CATEGORIES)).alias("other")
    agg = j.groupBy("year", "region").agg(*parts, other)
    names = [c.lower() for c in PIVOT_CATEGORIES] + ["other"]
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return agg.select("year", "region", *names, total.cast(X.TOTAL).alias("total"))


def _money_sum_when(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("sales")).otherwise(F.lit(0))).cast(X.TOTAL)


def discount_band_sales(facts: DataFrame) -> DataFrame:
    """Revenue, profit and margin for each discount level."""
    agg = facts.groupBy("discount").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales").cast(X.TOTAL).alias("revenue"), F.sum("profit").cast(X.TOTAL).alias("profit"))
    return agg.select("discount", "facts", "units", "revenue", "profit",
                      X.ratio_pct("profit", "revenue").alias("profit_margin_pct"))


def ship_lag_by_mode(facts: DataFrame) -> DataFrame:
    """Shipping delay per ship mode: shipped and unshipped facts, mean, least and greatest lag, early shipments."""
    lag = F.datediff(_key_date("ship_date_key"), _key_date("order_date_key"))
    f = facts.select("ship_mode", "ship_date_key", lag.alias("lag"))
    return f.groupBy("ship_mode").agg(
        F.count("ship_date_key").alias("shipped"),
        F.count_if(F.col("ship_date_key").isNull()).alias("unshipped"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("negative_lag"))


def segment_monthly_sales(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly active customers, orders and revenue by the customer's current segment."""
    per_order = facts.groupBy("customer_key", _month_index().alias("m"), "order_id").agg(F.sum("sales").alias("rev"))
    j = per_order.join(dim_customer.select("customer_key", "segment"), ["customer_key"])
    agg = j.groupBy("m", "segment").agg(
        F.count_distinct("customer_key").alias("customers"), F.count_distinct("order_id").alias("orders"),
        F.sum("rev").cast(X.TOTAL).alias("revenue"))
    return agg.select(*_ym("m"), "segment", "customers", "orders", "revenue")


def city_sales(facts: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Revenue and orders per place, ranked inside the place's region (ties share a rank)."""
    per = facts.groupBy("geo_key").agg(F.count_distinct("order_id").alias("orders"),
                                       F.sum("sales").cast(X.TOTAL).alias("revenue"))
    j = per.join(dim_geography, "geo_key")
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return j.select("geo_key", "city", "state", "country", "region", "orders", "revenue",
                    F.rank().over(w).cast("int").alias("region_rank"))


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Customers and revenue by month of first order and months since it."""
    per = facts.groupBy("customer_key", _month_index().alias("m")).agg(F.sum("sales").alias("rev"))
    first = per.groupBy("customer_key").agg(F.min("m").alias("c"))
    j = per.join(first, "customer_key")
    agg = j.groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev").cast(X.TOTAL).alias("revenue"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = agg.join(sizes, "c")
    cy, cm = ((F.col("c") - 1) / 12).cast("int"), ((F.col("c") - 1) % 12 + 1).cast("int")
    return out.select(F.make_date(cy, cm, F.lit(1)).alias("cohort_month"), F.col("months_since").cast("int"),
                      F.col("cohort_size").cast("bigint"), F.col("customers").cast("bigint"), "revenue")


def monthly_revenue_yoy(facts: DataFrame) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth in percent."""
    per = facts.groupBy(_month_index().alias("m")).agg(F.sum("sales").cast(X.TOTAL).alias("revenue"))
    prior = per.select((F.col("m") + 12).alias("m"), F.col("revenue").alias("prior_year_revenue"))
    j = per.join(prior, "m", "left")
    return j.select(*_ym("m"), "revenue", "prior_year_revenue",
                    X.ratio_pct(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue").alias("growth_pct"))


def weekly_sales(facts: DataFrame) -> DataFrame:
    """Orders, units, revenue and profit per ISO week of the order date."""
    d = _order_date(facts)
    f = facts.select(X.iso_year(d).alias("iso_year"), F.weekofyear(d).alias("iso_week"),
                     X.week_start(d).alias("week_start"), "order_id", "quantity", "sales", "profit")
    return f.groupBy("iso_year", "iso_week", "week_start").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales").cast(X.TOTAL).alias("revenue"), F.sum("profit").cast(X.TOTAL).alias("profit"))


def weekday_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and revenue by day of week of the order date, with each day's share of revenue."""
    days = dim_date.select(F.col("date_key").alias("order_date_key"), "day_of_week", "day_name",
                                              "is_weekend")
    agg = facts.select("order_date_key", "order_id", "sales").join(days, "order_date_key").groupBy(
        "day_of_week", "day_name", "is_weekend").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").cast(X.TOTAL).alias("revenue"))
    # At most seven rows: the window over them is trivially small.
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select("day_of_week", "day_name", "is_weekend", "orders", "revenue",
                      X.ratio_pct("revenue", total).alias("revenue_share_pct"))


def revenue_concentration(ltv: DataFrame) -> DataFrame:
    """Share of total lifetime revenue carried by the top 1, 10, 100, ... customers and by all of them."""
    n = ltv.count()
    ranked = number_rows(ltv.select("customer_id", "lifetime_revenue"),
                         [F.col("lifetime_revenue").desc(), F.col("customer_id").asc()], "rank")
    bands = sorted({k for k in CONCENTRATION_BANDS if k <= n} | ({n} if n > 0 else set()))
    spark = ltv.sparkSession
    if not bands:
        return spark.createDataFrame([], "k bigint, revenue decimal(32,2), revenue_share_pct decimal(28,2)")
    sums = ranked.agg(F.sum("lifetime_revenue").cast("decimal(32,2)").alias("_total"), *[
        F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("lifetime_revenue"))), F.lit(0)).cast("decimal(32,2)")
        .alias(f"k{k}") for k in bands])
    rows = F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("k"), F.col(f"k{k}").alias("revenue"))
                               for k in bands]))
    out = sums.select("_total", rows.alias("b")).select("b.k", "b.revenue", "_total")
    return out.select("k", "revenue", X.ratio_pct("revenue", "_total").alias("revenue_share_pct"))


def approx_monthly_active_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++), with the exact fact count."""
    agg = facts.groupBy(_month_index().alias("m")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("facts"))
    return agg.select(*_ym("m"), "approx_customers", "facts")


def approx_order_value_quantiles(facts: DataFrame, dim_product: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line sales per current product category."""
    j = facts.select("product_key", "sales").join(dim_product.select("product_key", "category"), ["product_key"])
    agg = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("facts"),
        F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("category", "facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_products(facts: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units.

    Units per product come from one partially aggregated pass, which is exact
    and as cheap as a sketch here; the top k is then taken per partition.
    """
    per = facts.groupBy("product_key").agg(F.sum("quantity").alias("units"))
    top = per.orderBy(F.col("units").desc(), F.col("product_key")).limit(k)
    return top.join(dim_product.select("product_key", "product_id"), "product_key").select(
        "product_id", F.col("units").cast("double").alias("approx_units"))


def mart_consistency_check(facts: DataFrame, monthly: DataFrame, ltv: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and units summed over the fact table and over each of the three marts."""
    def sums(df, name, rev, prof, units):
        return df.agg(F.lit(name).alias("source"), F.sum(rev).cast("decimal(32,2)").alias("revenue"),
                      F.sum(prof).cast("decimal(32,2)").alias("profit"), F.sum(units).cast("bigint").alias("units"))
    return (sums(facts, "fact_sales", "sales", "profit", "quantity")
            .unionByName(sums(monthly, "monthly_sales", "total_revenue", "total_profit", "units_sold"))
            .unionByName(sums(ltv, "customer_ltv", "lifetime_revenue", "lifetime_profit", "total_units"))
            .unionByName(sums(products, "product_performance", "total_revenue", "total_profit", "units_sold")))


def deduplicated_sales(facts: DataFrame) -> DataFrame:
    """One row per sale: facts that agree in all of ``SALE_COLUMNS`` are copies of one received line.

    NULL equals NULL.  ``first_load_date`` is that of the earliest copy, and ``copies`` counts them.
    """
    return facts.groupBy(*SALE_COLUMNS).agg(F.min("_load_date").alias("first_load_date"), F.count(F.lit(1)).alias("copies"))


def bought_together(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance would have it.

    Repeated lines of an order count once, and facts without an order id are left out.  ``lift`` is 1
    for products that meet as often as independent ones would.
    """
    lines = facts.where("order_id != ''").select("order_id", "product_key")
    baskets = lines.join(dim_product.select("product_key", "product_id"), "product_key").select("order_id", "product_id").distinct()
    # An order has a few lines, so its pairs are few, too.
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = baskets.select(F.count_distinct("order_id")).scalar()
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
