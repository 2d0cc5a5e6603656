"""Load any number of batch dates in one distributed plan, exactly as if loaded one by one.

A daily load of batch date D stages D's files, merges four dimensions, resolves
the facts and runs a quality gate.  Loading dates one after another would run
thousands of small jobs.  Almost every rule of a date depends on that date's
own rows alone; the only link between dates is customer membership (a line
becomes a fact only if its customer is a member after D's customer merge, and
a failed date merges nobody).  Membership feeds two rules, negative sales and
an empty fact table, and both are resolved here without a loop over dates:

* Before the first date that loads, no earlier date has merged anyone, so
  membership is exactly "prior member or in D's own customer rows" and that
  first date is found in closed form.
* After it the fact table is never empty, and a negative-sales line can only
  depend on earlier dates through the customer rows of its own customer.
  Those few dependencies are resolved by a short iteration over a small table.

With the set of loaded dates known, the dimensions, keys and facts follow from
joins and aggregations over all dates at once.  New surrogate keys equal those
that one-by-one loading hands out: the largest key so far plus the rank of the
new member among that date's new members, which is the largest starting key
plus the member's position in (first loaded date, natural key) order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.operators import rules
from tallyhouse.operators.calendar import calendar_rows, date_spine
from tallyhouse.operators.numbering import number_rows
from tallyhouse.schemas import FACT_COLUMNS
from tallyhouse.session import checkpoint_root

EARLIEST = "0001-01-01"
# Bits of a sale_key below the batch day: room for 2^40 lines per batch date.
SALE_KEY_DAY_SHIFT = 40
# Narrow rows that every executor can hold: about 100 MB.
LOOKUP_ROWS = 1_000_000


@dataclass
class State:
    """The warehouse before a run: four dimensions and whether any fact is kept."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    has_facts: bool


@dataclass
class Outcome:
    """What a run of batch dates produces."""

    load_log: DataFrame
    quality_gate: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    dim_date: DataFrame
    facts: DataFrame
    orphans: DataFrame
    customer_changes: DataFrame
    product_changes: DataFrame


def initial_state(prior_customer_dim: DataFrame, prior_product_dim: DataFrame) -> State:
    """The state before the first batch: the prior customer and product dimensions only."""
    spark = prior_customer_dim.sparkSession
    return State(
        dim_customer=prior_customer_dim.select(
            "customer_key", "customer_id", "customer_name", "segment", "valid_from", "valid_to", "is_current"),
        dim_product=prior_product_dim.select(
            "product_key", "product_id", "product_name", "category", "sub_category", "valid_from", "valid_to",
            "is_current"),
        dim_geography=spark.createDataFrame([], "geo_key bigint, city string, state string, country string, region string"),
        dim_date=spark.createDataFrame([], "date_key int, full_date date, year int, quarter int, month int, "
                                           "month_name string, week int, day_of_week int, day_name string, "
                                           "is_weekend boolean"),
        has_facts=False,
    )


def batch_dates(order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Every batch date found in either feed."""
    files = _files(order_feed).union(_files(customer_feed))
    return files.select("batch_date").filter(F.col("batch_date").isNotNull()).distinct()


def _files(feed: DataFrame) -> DataFrame:
    """``source_file`` and ``batch_date`` of each file in a feed.

    The names are cut off first, and the date is an aggregate: else Spark would infer filters that read the date
    from the name in every line.
    """
    checkpoint_root(feed.sparkSession)
    names = _cut(feed.select("source_file").distinct())
    return names.groupBy("source_file").agg(F.max(X.batch_date("source_file")).alias("batch_date"))


def _max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def _pin(df: DataFrame) -> DataFrame:
    """Keep a small intermediate table that several later steps read.

    These tables hold one row per batch date or per (date, customer); they are
    pure aggregations, so recomputing a lost block gives the same rows.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _is_spread(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "RepartitionByExpression" in plan or "Repartition " in plan


def _cut(df: DataFrame) -> DataFrame:
    """Write a table to reliable checkpoint storage, cutting its lineage."""
    return df.checkpoint(eager=True)


def _lookup(df: DataFrame) -> DataFrame:
    """A kept table, with one row for each key, that many rows are joined with.

    A small one is sent to all executors, so that the rows stay in place.  Of a larger one each task holds its
    part, so that the rows are moved but not sorted, unless even these parts would be large.
    """
    rows = df.count()
    if rows <= LOOKUP_ROWS:
        return F.broadcast(df)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if rows <= LOOKUP_ROWS * parts else df


def _of_dates(feed: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of the given batch dates, with their ``batch_date``, which is read once for each file."""
    if "batch_date" in feed.columns:
        return feed.join(dates, "batch_date", "left_semi")
    return feed.join(F.broadcast(_cut(_files(feed).join(dates, "batch_date", "left_semi"))), "source_file")


def run(order_feed: DataFrame, customer_feed: DataFrame, state: State, dates: DataFrame,
        load_times: DataFrame | None = None) -> Outcome:
    """Apply the batch dates in ``dates`` (a one-column 'batch_date' frame) in ascending order.

    ``order_feed`` and ``customer_feed`` may hold rows of other dates; only rows
    of the given dates take part.  ``load_times`` (``batch_date``, ``loaded_at``) replaces the usual load times.
    """
    spark: SparkSession = order_feed.sparkSession
    checkpoint_root(spark)
    # Every step below asks for the dates, which are cut off here: else each would read the feeds for
    # them, and the plans of all later steps would repeat how they were found.
    dates = F.broadcast(_cut(dates.select("batch_date").distinct()))

    lines = rules.order_lines(_of_dates(order_feed, dates))
    custs = rules.customer_rows(_of_dates(customer_feed, dates))
    # An input spread by a shuffle is small; keep it instead of reshuffling it on every pass.
    if _is_spread(order_feed):
        lines = _pin(lines)
    if _is_spread(customer_feed):
        custs = _pin(custs)

    # ---- rules that look at one date's rows only -------------------------------------------
    od = X.lenient_date("order_date")
    sd = F.when(F.col("ship_date") != "", X.lenient_date("ship_date"))
    # One row per (date, customer): partial aggregation keeps a large account's lines local.
    checked = lines.select(
        "batch_date", "customer_id", od.alias("ordered"), sd.alias("shipped"),
        (F.col("sales").startswith("-") & (X.parsed_money("sales") < 0)).alias("negative"),
        rules.order_bad_value().cast("int").alias("bad_value"), rules.order_bad_date().cast("int").alias("bad_date"))
    line_pairs = _pin(checked.groupBy("batch_date", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("negative").alias("n_neg"),
        F.count_if(F.col("ordered").isNull()).alias("n_no_date"),
        F.max("bad_value").alias("bad_value"),
        F.max("bad_date").alias("bad_date"),
        F.min(F.least("ordered", "shipped")).alias("lo"),
        F.max(F.greatest("ordered", "shipped")).alias("hi"),
    ))
    order_stats = line_pairs.groupBy("batch_date").agg(
        F.sum("n").alias("lines"), F.max("bad_value").alias("bad_value"), F.max("bad_date").alias("bad_date"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    cust_stats = custs.groupBy("batch_date").agg(
        F.max(rules.customer_too_long().cast("int")).alias("bad_customer"))
    products = _pin(lines.select("batch_date", "product_id", "product_name", "category", "sub_category").distinct())
    product_conflicts = (products.groupBy("batch_date", "product_id").count().filter("count > 1")
                         .select("batch_date").distinct().withColumn("product_conflict", F.lit(1)))
    customers = _pin(custs.select("batch_date", "customer_id", "customer_name", "segment").distinct())
    customer_conflicts = (customers.groupBy("batch_date", "customer_id").count().filter("count > 1")
                          .select("batch_date").distinct().withColumn("customer_conflict", F.lit(1)))

    static = (dates.join(order_stats, "batch_date", "left").join(cust_stats, "batch_date", "left")
              .join(product_conflicts, "batch_date", "left").join(customer_conflicts, "batch_date", "left"))
    static_codes = X.present_codes(
        F.when(F.col("customer_conflict") == 1, F.lit("customer_conflict")),
        F.when(F.col("bad_date") == 1, F.lit("invalid_date")),
        F.when((F.col("bad_value") == 1) | (F.col("bad_customer") == 1), F.lit("invalid_value")),
        F.when(F.col("product_conflict") == 1, F.lit("product_conflict")),
    )
    static = _pin(static.select(
        "batch_date", F.coalesce("lines", F.lit(0)).alias("lines"), "lo", "hi",
        static_codes.alias("static_codes")))

    # ---- customer membership ---------------------------------------------------------------
    prior_ids = _pin(state.dim_customer.select("customer_id").distinct().withColumn("in_prior", F.lit(True)))
    cf_pairs = _pin(customers.select("batch_date", "customer_id").distinct().withColumn("in_own_rows", F.lit(True)))
    pairs = _pin(
        line_pairs.join(_lookup(prior_ids), "customer_id", "left").join(_lookup(cf_pairs), ["batch_date", "customer_id"], "left")
        .select("batch_date", "customer_id", "n", "n_neg", "n_no_date",
                (F.coalesce("in_prior", F.lit(False)) | F.coalesce("in_own_rows", F.lit(False))).alias("static_member")))

    per_date = pairs.groupBy("batch_date").agg(
        F.sum(F.when(F.col("static_member"), F.col("n")).otherwise(0)).alias("static_facts"),
        F.sum(F.when(F.col("static_member"), F.col("n_neg")).otherwise(0)).alias("static_neg"))
    dstat = _cut(static.join(per_date, "batch_date", "left").select(
        "*", F.coalesce("static_facts", F.lit(0)).alias("sf"), F.coalesce("static_neg", F.lit(0)).alias("sn"))
        .drop("static_facts", "static_neg"))

    ok = F.size("static_codes") == 0
    if state.has_facts:
        first_loaded = None
    else:
        first_loaded = dstat.filter(ok & (F.col("sn") == 0) & (F.col("sf") > 0)).agg(F.min("batch_date")).first()[0]

    # Negative lines whose customer may only become a member through an earlier date.
    neg_open = pairs.filter((F.col("n_neg") > 0) & ~F.col("static_member")).select("batch_date", "customer_id")
    edges = _pin(
        neg_open.join(cf_pairs.select(F.col("batch_date").alias("source_date"), "customer_id"), "customer_id")
        .filter(F.col("source_date") < F.col("batch_date"))
        .select("batch_date", "customer_id", "source_date").distinct())

    after_first = F.lit(True) if first_loaded is None else (F.col("batch_date") > F.lit(first_loaded))
    if first_loaded is None and not state.has_facts:
        status = dstat.select("batch_date", F.lit("failed").alias("status"))
    else:
        with_edges = edges.select("batch_date").distinct().withColumn("has_edges", F.lit(True))
        first_col = F.lit(first_loaded) if first_loaded is not None else F.lit(None).cast("date")
        status = dstat.join(with_edges, "batch_date", "left").select(
            "batch_date",
            F.when(~ok, "failed")
            .when(F.col("batch_date") < first_col, "failed")
            .when(F.col("batch_date") == first_col, "loaded")
            .when(F.col("sn") > 0, "failed")
            .when(F.col("has_edges").isNull(), "loaded")
            .otherwise("open").alias("status"))
    status = _pin(status)
    # Each pass settles at least the earliest open date, whose sources are all settled.
    while status.filter(F.col("status") == "open").limit(1).count() > 0:
        src = status.select(F.col("batch_date").alias("source_date"), F.col("status").alias("source_status"))
        decided = (edges.join(src, "source_date", "left")
                   .groupBy("batch_date").agg(
                       F.max((F.col("source_status") == "loaded").cast("int")).alias("any_loaded"),
                       F.max((F.col("source_status") == "open").cast("int")).alias("any_open")))
        status = _cut(status.join(decided, "batch_date", "left").select(
            "batch_date",
            F.when(F.col("status") != "open", F.col("status"))
            .when(F.col("any_loaded") == 1, "failed")
            .when(F.coalesce("any_open", F.lit(0)) == 0, "loaded")
            .otherwise("open").alias("status")))

    loaded = _cut(status.filter(F.col("status") == "loaded").select("batch_date"))
    loaded_b = F.broadcast(loaded)

    # ---- membership after the run ----------------------------------------------------------
    first_rows = (cf_pairs.join(loaded_b, "batch_date", "left_semi")
                  .groupBy("customer_id").agg(F.min("batch_date").alias("first_loaded")))
    member_since = (first_rows.join(prior_ids, "customer_id", "full")
                    .select("customer_id", "first_loaded",
                            F.when(F.col("in_prior"), F.lit(EARLIEST).cast("date"))
                            .otherwise(F.col("first_loaded")).alias("member_since")))
    member_since = _pin(member_since)

    # Final decision on negative sales for every date, loaded dates counting as sources.
    src_loaded = F.broadcast(loaded.select(F.col("batch_date").alias("source_date")))
    via_loaded = (edges.join(src_loaded, "source_date", "left_semi")
                  .select("batch_date", "customer_id").distinct().withColumn("via", F.lit(True)))
    neg_pairs = (pairs.filter(F.col("n_neg") > 0)
                 .join(via_loaded, ["batch_date", "customer_id"], "left")
                 .filter(F.col("static_member") | F.coalesce("via", F.lit(False)))
                 .groupBy("batch_date").agg(F.sum("n_neg").alias("neg_facts")))

    # Customers that order on a loaded date without being members.  Those known before the run or registered on the
    # date itself are members, so only the others are looked up.
    loaded_pairs = pairs.join(loaded_b, "batch_date", "left_semi")
    unknown = _pin(loaded_pairs.filter(~F.col("static_member")).join(_lookup(member_since), "customer_id", "left")
                   .filter(~F.coalesce(F.col("member_since") <= F.col("batch_date"), F.lit(False)))
                   .select("batch_date", "customer_id", "n", "n_no_date",
                           F.coalesce(F.col("first_loaded") > F.col("batch_date"), F.lit(False)).alias("registered_later")))
    dropped = unknown.groupBy("batch_date").agg(F.sum("n").alias("dropped"), F.sum("n_no_date").alias("no_date"))
    no_drops = F.coalesce("dropped", F.lit(0)), F.coalesce("no_date", F.lit(0))
    loaded_counts = (loaded_pairs.groupBy("batch_date").agg(F.sum("n").alias("all"), F.sum("n_no_date").alias("all_no_date"))
                     .join(dropped, "batch_date", "left")
                     .select("batch_date", (F.col("all") - no_drops[0]).alias("facts"), no_drops[0].alias("dropped"),
                             (F.col("all_no_date") - no_drops[1]).alias("null_key_facts")))

    first_col = F.lit(first_loaded).cast("date") if first_loaded is not None else F.lit(None).cast("date")
    if state.has_facts:
        empty_rule = F.lit(False)
    else:
        empty_rule = (first_col.isNull() | (F.col("batch_date") < first_col)) & (F.col("sf") == 0)
    report = (dstat.join(status, "batch_date").join(neg_pairs, "batch_date", "left")
              .join(loaded_counts, "batch_date", "left"))
    neg_rule = F.coalesce(F.col("neg_facts"), F.lit(0)) > 0
    reasons = F.array_sort(F.concat(
        F.col("static_codes"),
        X.present_codes(F.when(neg_rule, F.lit("negative_sales")), F.when(empty_rule, F.lit("empty_fact")))))
    is_loaded = F.col("status") == "loaded"
    report = _pin(report.select(
        "batch_date", F.col("lines").cast("bigint").alias("lines"), is_loaded.alias("loaded"),
        F.when(is_loaded, F.array().cast("array<string>")).otherwise(reasons).alias("reasons"),
        F.when(is_loaded, F.coalesce("facts", F.lit(0))).otherwise(0).cast("bigint").alias("facts"),
        F.when(is_loaded, F.coalesce("dropped", F.lit(0))).otherwise(0).cast("bigint").alias("dropped_unknown_customer"),
        ok.alias("_gated"),
        F.coalesce(F.col("null_key_facts"), F.lit(0)).alias("_null_keys"),
        F.coalesce(F.col("neg_facts"), F.lit(0)).alias("_neg"),
        empty_rule.alias("_empty"),
    ))
    load_log = report.select("batch_date", "lines", "loaded", "reasons", "facts", "dropped_unknown_customer")
    gate = report.filter("_gated").select("batch_date", F.explode(F.array(
        F.struct(F.lit("null_keys").alias("check_name"), F.col("_null_keys").cast("bigint").alias("failing_rows")),
        F.struct(F.lit("negative_sales").alias("check_name"), F.col("_neg").cast("bigint").alias("failing_rows")),
        F.struct(F.lit("empty_fact").alias("check_name"), F.col("_empty").cast("bigint").alias("failing_rows")),
    )).alias("c")).select("batch_date", "c.check_name", "c.failing_rows",
                          (F.col("c.failing_rows") == 0).alias("passed"))

    # ---- dimensions ------------------------------------------------------------------------
    applied_customers = customers.join(loaded_b, "batch_date", "left_semi")
    dim_customer = _pin(merge_members(
        state.dim_customer, applied_customers, "customer_id", ["customer_name", "segment"], "customer_key", load_times))
    applied_products = products.join(loaded_b, "batch_date", "left_semi")
    dim_product = _pin(merge_members(
        state.dim_product, applied_products, "product_id", ["product_name", "category", "sub_category"],
        "product_key", load_times))
    dim_geography = _pin(insert_places(state.dim_geography, lines.join(loaded_b, "batch_date", "left_semi")))
    ranges = static.join(loaded_b, "batch_date", "left_semi")
    new_days = calendar_rows(date_spine(ranges))
    dim_date = state.dim_date.unionByName(new_days.join(state.dim_date.select("date_key"), "date_key", "left_anti"))

    # ---- facts -----------------------------------------------------------------------------
    fact_lines = lines.join(loaded_b, "batch_date", "left_semi")
    # One row per file.  Lines are typed before the joins, which then move numbers instead of text.
    placed = fact_lines.join(F.broadcast(file_offsets(fact_lines)), ["batch_date", "source_file"], "left")
    typed = typed_lines(placed, "customer_id", "product_id", "city", "state", "country")
    member_keys = _pin(dim_customer.select("customer_id", "customer_key").join(
        member_since.select("customer_id", "member_since"), "customer_id"))
    # The smallest tables first: lines that have to move for a larger one then hold keys instead of text.
    keyed = (typed.join(_lookup(dim_geography.select("city", "state", "country", "geo_key")), ["city", "state", "country"], "left")
             .join(_lookup(dim_product.select("product_id", "product_key")), "product_id")
             .join(_lookup(member_keys), "customer_id").filter(F.col("member_since") <= F.col("_load_date")))
    facts = _with_load_time(keyed, "_load_date", load_times).select(*FACT_COLUMNS)

    # ---- lines dropped for an unknown customer ---------------------------------------------
    # Few customers are unknown on a date, so the lines are joined with these, not with all members.
    orphans = (fact_lines.select("source_file", "line_no", "batch_date", "order_id", "customer_id")
               .join(_lookup(unknown.drop("n", "n_no_date")), ["batch_date", "customer_id"])
               .select("source_file", "line_no", "batch_date", "order_id", "customer_id", "registered_later"))

    return Outcome(load_log=load_log, quality_gate=gate, dim_customer=dim_customer, dim_product=dim_product,
                   dim_geography=dim_geography, dim_date=dim_date, facts=facts, orphans=orphans,
                   customer_changes=applied_customers, product_changes=applied_products)


def _with_load_time(rows: DataFrame, day: str, load_times: DataFrame | None) -> DataFrame:
    """``rows`` with ``_loaded_at``, when the batch date in column ``day`` was loaded."""
    if load_times is None:
        return rows.withColumn("_loaded_at", X.load_timestamp(day))
    return rows.join(load_times.select(F.col("batch_date").alias(day), F.col("loaded_at").alias("_loaded_at")), day)


def merge_members(current: DataFrame, applied: DataFrame, natural_key: str, attributes: list[str],
                  surrogate: str, load_times: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert of every applied row, the latest batch date winning, with stable keys.

    ``applied`` holds at most one row per (batch_date, natural key).  Existing members
    keep key and validity; new ones are numbered after the current largest key in
    (first batch date, natural key) order and become valid at that batch's load time.
    """
    # Most dates repeat what is known, so the many rows are first counted down to one for each description.
    described = applied.groupBy(natural_key, *attributes).agg(
        F.min("batch_date").alias("_first"), F.max("batch_date").alias("_last"))
    latest = described.groupBy(natural_key).agg(
        F.max_by(F.struct(*attributes), "_last").alias("_new"), F.min("_first").alias("_first"))
    cols = [surrogate, natural_key, *attributes, "valid_from", "valid_to", "is_current"]
    existing = current.select(*cols).alias("c").join(latest.alias("n"), natural_key, "left")
    kept = existing.select(
        surrogate, natural_key,
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{a}")).otherwise(F.col(f"c.{a}")).alias(a) for a in attributes],
        "valid_from", "valid_to", "is_current")
    fresh = latest.join(current.select(natural_key), natural_key, "left_anti")
    start = _max_key(current, surrogate)
    numbered = number_rows(fresh, ["_first", natural_key], surrogate, start=start)
    added = _with_load_time(numbered, "_first", load_times).select(
        surrogate, natural_key, *[F.col(f"_new.{a}").alias(a) for a in attributes],
        F.col("_loaded_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return kept.unionByName(added)


def insert_places(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Insert-only merge of places: the first loaded date's smallest region is kept for good."""
    place = ["city", "state", "country"]
    regions = lines.groupBy(*place, "region").agg(F.min("batch_date").alias("_first"))
    first = regions.groupBy(*place).agg(
        F.min("_first").alias("_first"), F.min_by("region", F.struct("_first", "region")).alias("region"))
    fresh = first.join(current.select(*place), place, "left_anti")
    start = _max_key(current, "geo_key")
    numbered = number_rows(fresh, ["_first", *place], "geo_key", start=start)
    return current.select("geo_key", *place, "region").unionByName(
        numbered.select("geo_key", *place, "region"))


def file_offsets(lines: DataFrame) -> DataFrame:
    """Per (batch date, file): the line numbers used by the date's earlier files (by name)."""
    per_file = lines.groupBy("batch_date", "source_file").agg(F.max("line_no").alias("_last"))
    # One row per file; a date's files are few, so this window is small per task.
    w = Window.partitionBy("batch_date").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("batch_date", "source_file",
                           F.coalesce(F.sum("_last").over(w), F.lit(0)).cast("bigint").alias("file_offset"))


def typed_lines(lines: DataFrame, *others: str) -> DataFrame:
    """The fact columns that an order line with its ``file_offset`` gives by itself, and the columns ``others``.

    The line must keep the row rules, so its dates are cast without a look at their form.
    """
    ordered, shipped = (F.col(c).try_cast("date") for c in ("order_date", "ship_date"))
    return lines.select(
        *others, sale_key_column(F.col("batch_date"), F.col("file_offset"), F.col("line_no")).alias("sale_key"), "order_id",
        X.date_key(ordered).alias("order_date_key"), X.date_key(shipped).alias("ship_date_key"),
        "ship_mode", *rules.typed_order_columns(), F.col("batch_date").alias("_load_date"))


def fact_rows(lines: DataFrame) -> DataFrame:
    """Facts from order lines that have their member keys, ``file_offset`` and ``_loaded_at``."""
    return typed_lines(lines, "customer_key", "product_key", "geo_key", "_loaded_at").select(*FACT_COLUMNS)


def sale_key_column(batch_date: Column, file_offset: Column, line_no: Column) -> Column:
    """The unique, rerun-stable key of the fact made from one line of a batch date."""
    return F.unix_date(batch_date).cast("bigint") * F.lit(1 << SALE_KEY_DAY_SHIFT) + file_offset + line_no
