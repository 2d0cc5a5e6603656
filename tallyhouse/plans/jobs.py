"""Runnable jobs: each takes a session and the folder holding the input tables.

The warehouse built from a folder is kept for the life of the session, so
the marts and checks that read it do not rebuild it.  Jobs that change a
warehouse (a daily load, a rerun) work on a warehouse of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import session as S
from tallyhouse.operators import quality as Q
from tallyhouse.plans import analytics as A
from tallyhouse.plans import history as H
from tallyhouse.plans import mart_refresh
from tallyhouse.plans import marts as M
from tallyhouse.plans import profiles as P
from tallyhouse.plans import recovery, replay
from tallyhouse.plans import synthetic as SY
from tallyhouse.plans.warehouse import Warehouse, backfill, batch_rerun as rerun_job, daily_load
from tallyhouse.sources import archive, catalog, files, jdbc
from tallyhouse.sources.feeds import read_feeds

_BUILT: dict[tuple[str, str], str] = {}


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse replayed from every batch date of the folder's feeds (built once per session)."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _BUILT:
        root = S.scratch_folder(spark, "warehouse")
        backfill(spark, read_feeds(spark, folder), root)
        _BUILT[key] = root
    return Warehouse(spark, _BUILT[key])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own and make it the session's view ``name``.

    The view moves to the new table only once that is complete, so a job that fails leaves
    the former one in place.
    """
    path = S.scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.table(n) for n in ("dim_date", "dim_customer", "dim_product", "dim_geography", "fact_sales")}


def _monthly(wh: Warehouse) -> DataFrame:
    return M.monthly_sales(wh.facts(), wh.table("dim_date"), wh.table("dim_product"), wh.table("dim_geography"))


def _ltv(wh: Warehouse) -> DataFrame:
    return M.customer_ltv(wh.facts(), wh.table("dim_customer"))


def _products(wh: Warehouse) -> DataFrame:
    return M.product_performance(wh.facts(), wh.table("dim_product"))


def latest_batch_date(spark: SparkSession, folder: str) -> dt.date:
    f = read_feeds(spark, folder)
    return replay.batch_dates(f.order_feed, f.customer_feed).agg(F.max("batch_date")).first()[0]


# ---- the load itself ----------------------------------------------------------------------

def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch date replayed in order from the prior dimensions; returns the fact table."""
    return built_warehouse(spark, folder).facts()


def daily_warehouse_load(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    """Load one batch date (default: the latest) over a warehouse holding all earlier dates."""
    feeds = read_feeds(spark, folder)
    d = batch_date or latest_batch_date(spark, folder)
    root = S.scratch_folder(spark, "daily")
    earlier = replay.batch_dates(feeds.order_feed, feeds.customer_feed).filter(F.col("batch_date") < F.lit(d))
    wh = Warehouse(spark, root)
    state = replay.initial_state(feeds.prior_customer_dim, feeds.prior_product_dim)
    wh.commit(replay.run(feeds.order_feed, feeds.customer_feed, state, earlier))
    return daily_load(spark, feeds, root, d)


def batch_rerun(spark: SparkSession, folder: str, batch_date: dt.date | None = None,
                order_lines: DataFrame | None = None) -> DataFrame:
    """Rerun one loaded batch date (default: the latest) over a full warehouse; returns all facts."""
    feeds = read_feeds(spark, folder)
    root = S.scratch_folder(spark, "rerun")
    backfill(spark, feeds, root)
    d = batch_date or latest_batch_date(spark, folder)
    return rerun_job(spark, feeds, root, d, order_lines=order_lines)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_product")


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_geography")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_date")


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch date: lines received, whether it loaded and why not, facts written and lines dropped."""
    return built_warehouse(spark, folder).load_log()


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The three warehouse checks on each gated batch's candidate facts."""
    return built_warehouse(spark, folder).table("quality_gate")


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of loaded dates dropped because their customer was unknown at the time."""
    return built_warehouse(spark, folder).table("orphans")


# ---- marts and reports --------------------------------------------------------------------

def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(built_warehouse(spark, folder))


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return _ltv(built_warehouse(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _products(built_warehouse(spark, folder))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_revenue_report(monthly_sales(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_customers(customer_ltv(spark, folder))


def best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_selling_products(product_performance(spark, folder))


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    return M.mart_preview(monthly_sales(spark, folder), ["year", "month", "category", "region"])


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_vs_returning_customers(built_warehouse(spark, folder).facts())


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_rfm_scores(customer_ltv(spark, folder))


def region_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.region_category_pivot(wh.facts(), wh.table("dim_product"), wh.table("dim_geography"))


def discount_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.discount_band_sales(built_warehouse(spark, folder).facts())


def ship_lag_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return A.ship_lag_by_mode(built_warehouse(spark, folder).facts())


def segment_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.segment_monthly_sales(wh.facts(), wh.table("dim_customer"))


def city_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.city_sales(wh.facts(), wh.table("dim_geography"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_cohorts(built_warehouse(spark, folder).facts())


def monthly_revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_revenue_yoy(built_warehouse(spark, folder).facts())


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekly_sales(built_warehouse(spark, folder).facts())


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.weekday_sales(wh.facts(), wh.table("dim_date"))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return A.revenue_concentration(customer_ltv(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_monthly_active_customers(built_warehouse(spark, folder).facts())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.approx_order_value_quantiles(wh.facts(), wh.table("dim_product"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.approx_top_products(wh.facts(), wh.table("dim_product"))


def mart_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return A.mart_consistency_check(wh.facts(), _monthly(wh), _ltv(wh), _products(wh))


# ---- history ------------------------------------------------------------------------------

def scd2_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    history = H.scd2_customer_history(read_feeds(spark, folder).prior_customer_dim, wh.table("customer_changes"))
    return _stored(history, "customer_history")


def scd2_product_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return H.scd2_product_history(read_feeds(spark, folder).prior_product_dim, wh.table("product_changes"))


def point_in_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return H.point_in_time_sales(wh.facts(), wh.table("dim_customer"), scd2_customer_history(spark, folder))


# ---- checks -------------------------------------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_tables(built_warehouse(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_foreign_keys(_tables(built_warehouse(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(_tables(built_warehouse(spark, folder)))


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return Q.check_column_types(f.order_feed, f.customer_feed)


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return Q.check_value_ranges(f.order_feed, f.customer_feed)


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return Q.check_required_fields(spark, f.order_feed, f.customer_feed)


# ---- raw feeds ----------------------------------------------------------------------------

def source_validate(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return P.source_validate(f.order_feed, f.customer_feed)


def stage_orders(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    """Stage one batch date's order lines (default: the latest batch date)."""
    d = batch_date or latest_batch_date(spark, folder)
    return _stored(P.stage_orders(read_feeds(spark, folder).order_feed, d), "staged_orders")


def stage_customers(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    """Stage one batch date's customer rows (default: the latest batch date)."""
    d = batch_date or latest_batch_date(spark, folder)
    return _stored(P.stage_customers(read_feeds(spark, folder).customer_feed, d), "staged_customers")


def date_key_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return P.date_key_lenient(read_feeds(spark, folder).order_feed)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_arrival_profile(read_feeds(spark, folder).order_feed)


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_order_lines(read_feeds(spark, folder).order_feed)


def order_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(P.order_line_quarantine(read_feeds(spark, folder).order_feed), "quarantined_orders")


def customer_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(P.customer_row_quarantine(read_feeds(spark, folder).customer_feed), "quarantined_customers")


def batch_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_feeds(spark, folder)
    return P.batch_key_conflicts(f.order_feed, f.customer_feed)


def region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.region_conflicts(read_feeds(spark, folder).order_feed,
                              built_warehouse(spark, folder).table("dim_geography"))


# ---- publishing and export ----------------------------------------------------------------

def publish_mart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts as catalog views over the stored warehouse; returns each view's row count."""
    wh = built_warehouse(spark, folder)
    catalog.publish_warehouse(spark, wh.root)
    names = catalog.publish_views(spark)
    counts = [spark.table(n).agg(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the monthly mart to a CSV folder and return what reads back, as text."""
    mart = monthly_sales(spark, folder)
    path = target or S.scratch_folder(spark, "csv") + "/monthly_sales"
    files.write_csv(mart, path)
    return files.read_csv_text(spark, path, mart.columns)


def jdbc_export(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Copy the fact table into a relational table over JDBC and read it back in sale_key ranges.

    Without a URL an in-process embedded database is used, so no server is needed.
    """
    facts = built_warehouse(spark, folder).facts()
    driver = None
    if url is None:
        name = S.scratch_folder(spark, "jdbc").rsplit("/", 1)[-1].replace("-", "_")
        url, driver = f"jdbc:derby:memory:{name};create=true", jdbc.DERBY_DRIVER
    return jdbc.roundtrip(facts, url, "FACT_SALES", "sale_key", driver=driver)


def synthetic_order_lines(spark: SparkSession, folder: str, factor: int = 1, seed: int = 42) -> DataFrame:
    """Stand-in order lines at ``factor`` times the feed, drawn from the feed's own members."""
    return SY.synthetic_order_lines(read_feeds(spark, folder), factor, seed)


WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_geography", "fact_sales")


def rerun_idempotence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun every loaded batch date, in order, over the finished warehouse and compare every table.

    The rerun is planned like the backfill, as one replay from the finished
    state, and nothing is written; facts are compared without sale_key, as multisets.
    """
    feeds = read_feeds(spark, folder)
    wh = built_warehouse(spark, folder)
    before = {t: wh.table(t) for t in WAREHOUSE_TABLES}
    loaded = wh.load_log().filter("loaded").select("batch_date")
    state = wh.state()
    out = replay.run(feeds.order_feed, feeds.customer_feed, state, loaded)
    rerun_ok = out.load_log.filter("loaded").select(F.col("batch_date").alias("_load_date"))
    kept = before["fact_sales"].join(F.broadcast(rerun_ok), "_load_date", "left_anti")
    after = {"dim_date": out.dim_date, "dim_customer": out.dim_customer, "dim_product": out.dim_product,
             "dim_geography": out.dim_geography, "fact_sales": kept.unionByName(out.facts)}
    rows = []
    for t in WAREHOUSE_TABLES:
        b, a = before[t], after[t]
        if t == "fact_sales":
            b, a = b.drop("sale_key"), a.drop("sale_key")
        # Equal rows are counted on both sides in one pass, so that the replay's plan runs once for each table.
        both = b.withColumns({"_b": F.lit(1), "_a": F.lit(0)}).unionByName(a.withColumns({"_b": F.lit(0), "_a": F.lit(1)}))
        sides = both.groupBy(*b.columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
        counts = sides.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in (F.col("_b"), F.col("_a"), F.abs(F.col("_b") - F.col("_a")))])
        rows.append((t, *counts.first()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")


# ---- sales counted once, and products bought together ---------------------------------------

def deduplicated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The facts with each sale once, however often its line was received."""
    return _stored(A.deduplicated_sales(built_warehouse(spark, folder).facts()), "deduplicated_sales")


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    wh = built_warehouse(spark, folder)
    return A.bought_together(wh.facts(), wh.table("dim_product"))


# ---- after the load: late lines, a mart kept current, and an archive --------------------------

def lost_line_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that the history's loads left out and that can be added to it now."""
    feeds = read_feeds(spark, folder)
    return recovery.recover_lost_lines(backfill(spark, feeds, S.scratch_folder(spark, "recovery")), feeds)


def incremental_mart_refresh(spark: SparkSession, folder: str, chunk_days: int = 550) -> DataFrame:
    """The monthly mart, stored once and then changed by what each commit of the history changes.

    Every commit loads ``chunk_days`` calendar days of batch dates, each as if by itself.
    """
    root = S.scratch_folder(spark, "refresh")
    backfill(spark, read_feeds(spark, folder), f"{root}/warehouse", chunk_days,
             after_commit=lambda wh: mart_refresh.refresh_monthly_mart(wh, f"{root}/monthly_mart"))
    return mart_refresh.stored_monthly_mart(spark, f"{root}/monthly_mart")


def feed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every line of both feeds by batch date; returns how many rows each date added."""
    feeds = read_feeds(spark, folder)
    root = S.scratch_folder(spark, "archive")
    first, last = replay.batch_dates(feeds.order_feed, feeds.customer_feed).agg(F.min("batch_date"), F.max("batch_date")).first()
    for name, feed in (("orders", feeds.order_feed), ("customers", feeds.customer_feed)):
        if first:
            archive.archive_feed(feed, root, name, first, last)
    return archive.append_report(spark, root)
