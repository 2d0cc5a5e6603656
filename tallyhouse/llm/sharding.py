"""Cut documents into shards of near-equal size with a k-d tree over what their texts are like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep

# A split point is searched in this many steps at a time.
BINS = 4096
# Resolution of a dimension, and of the text's hash, which orders equal values.
STEPS = 1 << 20
TIES = 1 << 32
# Rows that are numbered in one task.
NUMBERED = 1_000_000


def _table(spark, rows: list[tuple[int, ...]], names: str) -> DataFrame:
    """A few numbers, one row for each part of the tree, as a table."""
    values = ", ".join("(" + ", ".join(f"{v}L" for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS parts({names})")


def _split(rows: DataFrame, parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """For each (part, dimension, bytes wanted on the left): the last key that goes left.

    A histogram of BINS steps narrows the range in which the wanted sum is reached, then
    another one of that range, until a step is one key or too light to matter.
    """
    spark, found = rows.sparkSession, []
    open_ = [(part, dimension, want, 0, STEPS * TIES - 1, 0) for part, dimension, want in parts]
    while open_:
        names = "part, dimension, want, low, high, before"
        here = rows.join(_table(spark, open_, names), "part").withColumn(
            "key", F.element_at("keys", F.col("dimension").cast("int"))).where("key BETWEEN low AND high")
        width = F.ceil((F.col("high") - F.col("low") + 1) / BINS)
        bins = here.withColumn("width", width).withColumn("bin", F.expr("(key - low) DIV width")).groupBy(
            "part", "dimension", "want", "low", "high", "before", "width", "bin").agg(F.sum("size").alias("size"))
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("bin"))
        reached = bins.withColumn("upto", upto).where("upto >= want").groupBy("part").agg(
            F.min_by(F.struct("dimension", "want", "low", "high", "width", "bin", "size", "upto"), "bin").alias("b"))
        open_ = []
        for row in reached.select("part", "b.*").collect():  # one row for each part of the tree
            low = row.low + row.bin * row.width
            high = min(row.high, low + row.width - 1)
            if row.width > 1 and row.size * 1000 > row.want:
                open_.append((row.part, row.dimension, row.want, low, high, row.upto - row.size))
            else:
                left = row.upto - row.want <= row.want - (row.upto - row.size)
                found.append((row.part, row.dimension, high if left else low - 1))
    return found


def shard_by_likeness(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
                      dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Give every document a shard, so that shards are near equal in bytes and alike within.

    The tree splits a part along the dimension in which it is widest, at the point that halves
    its bytes, until parts reach ``target_bytes``, or until there are ``shards`` of them.
    ``dimensions`` are numbers computed from ``text`` (by default its length, and its bytes for
    each character, which tells scripts and languages apart).  Equal texts have equal keys and
    stay in one shard, so a text that fills more than a shard makes that shard larger.

    ``docs`` needs ``doc_id`` and ``text``; a NULL text counts as an empty one.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard``, and ``slot``, the row's
    number in its shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    if dimensions is None:
        dimensions = {"length": F.log2(F.length(text) + F.lit(1)),
                      "bytes_per_character": F.octet_length(text) / (F.length(text) + F.lit(1))}
    rows = keep(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(TIES)).alias("tie"),
                            *(c.cast("double").alias(f"d{i}") for i, c in enumerate(dimensions.values()))), "sizes")
    names = [f"d{i}" for i in range(len(dimensions))]
    whole = rows.agg(F.sum("size").alias("size"), F.count("*").alias("rows"),
                     *(F.min(n).alias(f"{n}_low") for n in names), *(F.max(n).alias(f"{n}_high") for n in names)).first()
    if not whole["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    shards = shards or max(1, round(whole["size"] / target_bytes))
    steps = []
    for n in names:
        low, high = whole[f"{n}_low"], whole[f"{n}_high"]
        scaled = (F.coalesce(F.col(n), F.lit(low or 0.0)) - (low or 0.0)) / (((high or 0.0) - (low or 0.0)) or 1.0)
        steps.append(F.floor(scaled * (STEPS - 1)))
    rows = rows.select("doc_id", "size", "text_crc32", F.array(*(s * TIES + F.col("tie") for s in steps)).alias("keys"))

    rows = rows.withColumn("part", F.lit(0).cast("long"))
    leaves = {0: shards}  # the first shard of each part, and how many it holds
    while max(leaves.values()) > 1:
        extent = rows.groupBy("part").agg(F.sum("size").alias("size"), *(
            (F.max(F.expr(f"keys[{i}]")) - F.min(F.expr(f"keys[{i}]"))).alias(n) for i, n in enumerate(names)))
        parts = [(r.part, max(range(len(names)), key=lambda i, r=r: r[names[i]]) + 1,
                  r["size"] * (leaves[r.part] // 2) // leaves[r.part])
                 for r in extent.collect() if leaves[r.part] > 1]  # one row for each part of the tree
        cuts = [(*cut, leaves[cut[0]] // 2) for cut in _split(rows, parts)]
        if not cuts:
            break
        goes_right = F.element_at("keys", F.col("dimension").cast("int")) > F.col("last")
        rows = rows.join(_table(rows.sparkSession, cuts, "part, dimension, last, half"), "part", "left").select(
            "doc_id", "size", "text_crc32", "keys",
            (F.col("part") + F.when(goes_right, F.col("half")).otherwise(0)).alias("part"))
        leaves = {**leaves, **{part + half: leaves[part] - half for part, _, _, half in cuts},
                  **{part: half for part, _, _, half in cuts}}

    # Rows are numbered in chunks, and each chunk starts after those before it.
    chunks = whole["rows"] // (NUMBERED * shards) + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    starts = rows.groupBy("part", "chunk").agg(F.count("*").alias("rows")).select(
        "part", "chunk", (F.sum("rows").over(Window.partitionBy("part").orderBy("chunk")) - F.col("rows")).alias("start"))
    place = F.row_number().over(Window.partitionBy("part", "chunk").orderBy("doc_id")) - 1
    return rows.join(starts, ["part", "chunk"]).select(
        "doc_id", "size", "text_crc32", F.col("part").cast("int").alias("shard"), (F.col("start") + place).alias("slot"))
