"""Streaming jobs over feed files as they land.

Each job reads a landing folder with the file stream source, which takes
files in modification-time order (the order they landed), and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off
without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import expressions as X
from tallyhouse.operators import rules

TYPED_COLUMNS = ["source_file", "line_no", "order_id", "customer_id", "order_date", "ship_date", "ship_mode",
                 "product_id", "product_name", "category", "sub_category", "sales", "quantity", "discount",
                 "profit", "city", "state", "country", "region", "landed_at"]


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stage_order_stream(spark: SparkSession, landing: str, schema: StructType, out: str, checkpoints: str,
                       files_per_batch: int | None = None, wait: bool = True) -> list:
    """Append every valid landed line once to a typed table and every rejected one to a quarantine.

    Both sinks are file sinks, which commit each micro-batch exactly once.
    """
    lines = rules.order_lines(_source(spark, landing, schema, files_per_batch))
    lines = lines.withColumn("reasons", rules.order_reason_codes())
    ship = F.when(F.col("ship_date") != "", X.lenient_date("ship_date"))
    typed = lines.filter(F.size("reasons") == 0).select(
        "source_file", "line_no", "order_id", "customer_id", X.lenient_date("order_date").alias("order_date"),
        ship.alias("ship_date"), "ship_mode", "product_id", "product_name", "category", "sub_category",
        *rules.typed_order_columns(), "city", "state", "country", "region", "landed_at"
    ).select(*TYPED_COLUMNS)
    quarantine = lines.filter(F.size("reasons") > 0).select("source_file", "line_no", "order_id", "reasons",
                                                            "landed_at")
    queries = [
        typed.writeStream.format("parquet").option("path", f"{out}/typed_orders")
        .option("checkpointLocation", f"{checkpoints}/typed_orders").trigger(availableNow=True).start(),
        quarantine.writeStream.format("parquet").option("path", f"{out}/order_quarantine")
        .option("checkpointLocation", f"{checkpoints}/order_quarantine").trigger(availableNow=True).start(),
    ]
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def daily_revenue_stream(spark: SparkSession, typed_folder: str, out: str, checkpoints: str,
                         files_per_batch: int | None = None) -> None:
    """Running lines, revenue and late lines per order date over the typed line stream.

    No watermark is set: late lines are never dropped, and the state holds one
    row per order date, which the calendar bounds.
    """
    schema = spark.read.parquet(typed_folder).schema
    lines = _source(spark, typed_folder, schema, files_per_batch)
    late = F.col("landed_at") >= F.col("order_date").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS")
    agg = lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast(X.TOTAL).alias("revenue"),
        F.count_if(late).alias("late_lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result each time; a replayed batch rewrites the same rows.
        batch.write.mode("overwrite").parquet(f"{out}/daily_revenue")

    (agg.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", f"{checkpoints}/daily_revenue").trigger(availableNow=True).start()
     .awaitTermination())


def customer_upsert_stream(spark: SparkSession, landing: str, schema: StructType, prior_customer_dim: DataFrame,
                           out: str, checkpoints: str, files_per_batch: int | None = None) -> None:
    """Upsert landed customer files into a customer table, in landing order, skipping bad files whole.

    A file is skipped when a value is too long or one id has two different rows
    in it.  Within a batch the last row of an id wins by (landed_at,
    source_file, line_no).  Each batch writes a new version of the table named
    by its batch id, derived only from the previous version, so a replayed
    batch writes the same version again.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = rules.customer_rows(batch)
        per_file = rows.groupBy("source_file", "customer_id").agg(
            F.count_distinct(F.struct("customer_name", "segment")).alias("_v"),
            F.max(rules.customer_too_long().cast("int")).alias("_long"))
        bad = per_file.filter((F.col("_v") > 1) | (F.col("_long") == 1)).groupBy("source_file").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array_compact(F.array(
                F.when(F.col("_v") > 1, F.lit("conflict")), F.when(F.col("_long") == 1, F.lit("too_long")))))))
            ).alias("reasons"))
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/skipped_customer_files/batch_id={batch_id}")
        good = rows.join(F.broadcast(bad.select("source_file")), "source_file", "left_anti")
        w = Window.partitionBy("customer_id").orderBy(F.col("landed_at").desc(), F.col("source_file").desc(),
                                                       F.col("line_no").desc())
        winners = (good.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                   .select("customer_id", "customer_name", "segment", F.col("source_file").alias("last_source_file")))
        previous = _customer_version(spark, out, batch_id - 1, prior_customer_dim)
        merged = previous.join(winners.select("customer_id"), "customer_id", "left_anti").unionByName(winners)
        merged.write.mode("overwrite").parquet(f"{out}/customers/batch_id={batch_id}")

    (_source(spark, landing, schema, files_per_batch).writeStream.foreachBatch(apply)
     .option("checkpointLocation", f"{checkpoints}/customer_upsert").trigger(availableNow=True).start()
     .awaitTermination())


def _versions(spark: SparkSession, out: str) -> list[int]:
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/customers")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def _customer_version(spark: SparkSession, out: str, batch_id: int, prior_customer_dim: DataFrame) -> DataFrame:
    """The customer table after ``batch_id`` (the prior dimension before the first batch)."""
    done = [v for v in _versions(spark, out) if v <= batch_id]
    if done:
        return spark.read.parquet(f"{out}/customers/batch_id={done[-1]}")
    return prior_customer_dim.select("customer_id", "customer_name", "segment",
                                     F.lit(None).cast("string").alias("last_source_file"))


def latest_customers(spark: SparkSession, out: str, prior_customer_dim: DataFrame) -> DataFrame:
    """The customer table after the newest applied batch."""
    versions = _versions(spark, out)
    return _customer_version(spark, out, versions[-1] if versions else -1, prior_customer_dim)
