"""The stored warehouse and its jobs: full history backfill, daily load and batch rerun.

Layout under one root folder (shared storage on a cluster):

    fact_sales/attempt=A/_load_date=YYYY-MM-DD/   facts of the dates that an attempt loaded
    dim_*/attempt=A/                               the four dimensions as of each attempt
    quality_gate/, orphans/, customer_changes/, product_changes/   per-date records, by attempt=A, too
    load_log/                                      one row per processed batch date and commit
    late_lines/attempt=A/                          lines that an attempt added to dates loaded before

Every attempt to commit writes to folders of its own and changes no file of
another one.  Its load-log rows come last, in one file; they name the attempt and are the
commit record.  Readers take the dimensions of the newest attempt in the log, and for each date
the facts and records of the attempt that last replaced it, with facts added to it since.  So a run that stops
half way leaves nothing visible, a rerun that stops leaves the date as it was,
and running it again gives the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans import replay
from tallyhouse.sources.feeds import Feeds

DIMENSIONS = ("dim_customer", "dim_product", "dim_geography", "dim_date")
RECORDS = ("quality_gate", "orphans", "customer_changes", "product_changes")


class BatchFailed(RuntimeError):
    """A batch date broke a load rule or the quality gate; no table was changed."""

    def __init__(self, batch_date, reasons):
        self.batch_date = batch_date
        self.reasons = list(reasons)
        super().__init__(f"batch {batch_date} failed: {', '.join(self.reasons)}")


LOG_SCHEMA = schemas.LOAD_LOG_SCHEMA + ", commit_id bigint, attempt string, adds boolean"


@dataclass
class Warehouse:
    """A warehouse stored under ``root``, as of the commit ``upto`` (default: the newest)."""

    spark: SparkSession
    root: str
    upto: int | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # ---- reading -----------------------------------------------------------------------
    def exists(self, *parts: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def load_log_history(self) -> DataFrame:
        """All log rows; those marked ``adds`` leave the date's earlier facts in place."""
        if not self.exists("load_log"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.path("load_log")).fillna(False, ["adds"])
        return log if self.upto is None else log.where(F.col("commit_id") <= self.upto)

    def _latest(self) -> DataFrame:
        """The latest record of every processed batch date, with the attempt that wrote it."""
        w = Window.partitionBy("batch_date").orderBy(F.col("commit_id").desc())
        return self.load_log_history().where("NOT adds").withColumn("_r", F.row_number().over(w)).filter("_r = 1")

    def visible(self) -> DataFrame:
        """``attempt`` and ``_load_date`` of the facts that count: the date's last replacement and what was added since."""
        replaced = F.max(F.when(~F.col("adds"), F.col("commit_id"))).over(Window.partitionBy("batch_date"))
        rows = self.load_log_history().withColumn("_replaced", replaced)
        return rows.where("loaded AND commit_id >= _replaced").select("attempt", F.col("batch_date").alias("_load_date"))

    def load_log(self) -> DataFrame:
        """The latest record of every processed batch date."""
        return self._latest().select("batch_date", "lines", "loaded", "reasons", "facts", "dropped_unknown_customer")

    def last_commit(self) -> int | None:
        value = self.load_log_history().agg(F.max("commit_id")).first()[0]
        return None if value is None else int(value)

    def table(self, name: str) -> DataFrame:
        """A dimension, the fact table or a per-date record, as of the newest commit."""
        if name in DIMENSIONS:
            newest = self.load_log_history().agg(F.max_by("attempt", "commit_id")).first()[0]
            if newest is None:
                raise FileNotFoundError(f"no commit yet under {self.root}")
            return self.spark.read.parquet(self.path(name, f"attempt={newest}"))
        if name == "fact_sales":
            return self.facts()
        if name in RECORDS:
            latest = self._latest().select("batch_date", "attempt")
            return self.spark.read.parquet(self.path(name)).join(latest, ["batch_date", "attempt"], "left_semi").drop("attempt")
        return self.spark.read.parquet(self.path(name))

    def facts(self, parts: DataFrame | None = None) -> DataFrame:
        """Facts of committed, loaded dates (or of ``parts`` of them); what unfinished or replaced attempts wrote stays hidden."""
        if not self.exists("fact_sales"):
            return self.spark.createDataFrame([], schemas.FACT_SCHEMA)
        facts = self.spark.read.schema(schemas.FACT_SCHEMA + ", attempt string").parquet(self.path("fact_sales"))
        # One row per batch date, which also tells the scan which partitions to read.
        return facts.join(F.broadcast(self.visible() if parts is None else parts), ["attempt", "_load_date"], "left_semi").select(
            *schemas.FACT_COLUMNS)

    def state(self) -> replay.State:
        return replay.State(
            dim_customer=self.table("dim_customer"), dim_product=self.table("dim_product"),
            dim_geography=self.table("dim_geography"), dim_date=self.table("dim_date"),
            has_facts=self.facts().limit(1).count() > 0)

    # ---- writing -----------------------------------------------------------------------
    def _next_attempt(self) -> tuple[int, str]:
        commit_id = (self.last_commit() or 0) + 1
        return commit_id, f"c{commit_id:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, outcome: replay.Outcome) -> int:
        """Write an outcome as one commit, which replaces the facts of its loaded dates, and return its id."""
        commit_id, attempt = self._next_attempt()
        # Dimensions first: their size is then known when the facts look up their keys.
        for name in DIMENSIONS:
            getattr(outcome, name).write.parquet(self.path(name, f"attempt={attempt}"))
        self._write_facts(outcome.facts, attempt)
        for name in RECORDS:
            getattr(outcome, name).write.parquet(self.path(name, f"attempt={attempt}"))
        self._record(outcome.load_log, commit_id, attempt)
        return commit_id

    def add(self, facts: DataFrame, dimensions: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
        """Add facts to dates in one commit, without touching those already there; returns ``lines``, which they are from."""
        commit_id, attempt = self._next_attempt()
        self._write_facts(facts, attempt)
        for name, table in dimensions.items():
            table.write.parquet(self.path(name, f"attempt={attempt}"))
        lines.write.parquet(self.path("late_lines", f"attempt={attempt}"))
        written = self.spark.read.schema(lines.schema).parquet(self.path("late_lines", f"attempt={attempt}"))
        counts = written.groupBy("batch_date").agg(F.count("*").alias("facts"))
        self._record(counts.select(
            "batch_date", F.col("facts").alias("lines"), F.lit(True).alias("loaded"), F.array().cast("array<string>").alias("reasons"), "facts",
            F.lit(0).cast("bigint").alias("dropped_unknown_customer")), commit_id, attempt, adds=True)
        return written

    def _write_facts(self, facts: DataFrame, attempt: str) -> None:
        # The hint lets Spark split a date that is larger than a partition should be.
        ordered = facts.hint("rebalance", "_load_date").sortWithinPartitions("_load_date", "order_date_key")
        ordered.write.partitionBy("_load_date").parquet(self.path("fact_sales", f"attempt={attempt}"))

    def _record(self, load_log: DataFrame, commit_id: int, attempt: str, adds: bool = False) -> None:
        """Make an attempt count: its log rows appear at once, as one file."""
        rows = load_log.withColumns({"commit_id": F.lit(commit_id).cast("bigint"), "attempt": F.lit(attempt), "adds": F.lit(adds)})
        rows.coalesce(1).write.mode("append").parquet(self.path("load_log"))


def backfill(spark: SparkSession, feeds: Feeds, root: str, chunk_days: int | None = None,
             stop_after: int | None = None, after_commit: Callable[[Warehouse], object] = lambda _: None) -> Warehouse:
    """Replay every batch date of the feeds in order into the warehouse at ``root``.

    Dates already committed are skipped, so a stopped backfill goes on with
    the others, and a date whose files arrive after later dates is loaded then.  ``chunk_days`` commits after every so many calendar
    days of batch dates (all at once when None); ``stop_after`` stops after that
    many commits, which is how a restart is exercised.  ``after_commit`` is called with the warehouse after each one.
    """
    wh = Warehouse(spark, root)
    todo = replay.batch_dates(feeds.order_feed, feeds.customer_feed).join(
        wh.load_log_history().select("batch_date").distinct(), "batch_date", "left_anti")
    bounds = todo.agg(F.min("batch_date"), F.max("batch_date")).first()
    if bounds[0] is None:
        return wh
    start, end = bounds
    commits = 0
    while start <= end:
        stop = end if chunk_days is None else min(end, start + dt.timedelta(days=chunk_days - 1))
        chunk = todo.filter(F.col("batch_date").between(F.lit(start), F.lit(stop)))
        state = (replay.initial_state(feeds.prior_customer_dim, feeds.prior_product_dim)
                 if wh.last_commit() is None else wh.state())
        outcome = replay.run(feeds.order_feed, feeds.customer_feed, state, chunk)
        wh.commit(outcome)
        after_commit(wh)
        commits += 1
        if stop_after is not None and commits >= stop_after:
            break
        start = stop + dt.timedelta(days=1)
    return wh


def daily_load(spark: SparkSession, feeds: Feeds, root: str, batch_date: dt.date,
               order_lines: DataFrame | None = None, customer_rows: DataFrame | None = None) -> DataFrame:
    """Load one batch date over the stored warehouse and return that date's facts.

    The whole batch fails, changing no table, when a load rule breaks or the
    quality gate over the kept and the new facts finds a problem; the error
    names every failed check.  Rerunning a date replaces only its partition.
    """
    wh = Warehouse(spark, root)
    has_state = wh.last_commit() is not None
    state = wh.state() if has_state else replay.initial_state(feeds.prior_customer_dim, feeds.prior_product_dim)
    if has_state:
        # The date's own earlier facts are not "kept" when the date is replaced.
        others = wh.facts().filter(F.col("_load_date") != F.lit(batch_date))
        state.has_facts = others.limit(1).count() > 0
    lines = feeds.order_feed if order_lines is None else order_lines
    custs = feeds.customer_feed if customer_rows is None else customer_rows
    dates = spark.createDataFrame([(batch_date,)], "batch_date date")
    outcome = replay.run(lines, custs, state, dates)
    result = outcome.load_log.first()
    if not result["loaded"]:
        raise BatchFailed(batch_date, result["reasons"])
    wh.commit(outcome)
    return wh.facts().filter(F.col("_load_date") == F.lit(batch_date))


def batch_rerun(spark: SparkSession, feeds: Feeds, root: str, batch_date: dt.date,
                order_lines: DataFrame | None = None) -> DataFrame:
    """Rerun one batch date with replacement lines (default: the feed's own); return all facts.

    An empty replacement leaves the date without facts.  A failed rerun changes nothing.
    """
    try:
        daily_load(spark, feeds, root, batch_date, order_lines=order_lines)
    except BatchFailed:
        pass
    return Warehouse(spark, root).facts()
