"""Mix documents of several sources to target shares by repeating or thinning each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import word_array


def source_targets(docs: DataFrame, size: Column, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """What each source should give to the mix: ``source``, ``source_size`` and ``target``.

    The sources, by code point with NULL last, weigh ``weights`` in turn and together give
    ``share`` times the size of all documents.  No target is above ``most`` times the source's
    size: what a source can't give goes to the others by weight.
    """
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("weight", weight).withColumn("room", F.lit(most) * F.col("source_size"))
    # From the source that fills first: a source is full if an even share of what remains exceeds its room.
    fills = Window.orderBy(F.col("room") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(fills), F.lit(0.0))
    left_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fills), F.lit(0))
    return sizes.withColumn("level", left / left_weight).select(
        "source", "source_size",
        F.least("room", F.max("level").over(every) * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, size: Column, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 1) -> DataFrame:
    """``docs`` with a column ``mix``: ``source_size``, ``target`` and how many ``copies`` the mix takes.

    A document of a source with repetition rate r is taken floor(r) times, and once more with
    probability r - floor(r), drawn from a hash of its doc_id and ``seed``; reruns agree, and
    rows with equal ids are treated alike.
    """
    targets = source_targets(docs, size, weights, share, most).select(
        F.col("source").alias("mixed_source"), F.struct("source_size", "target").alias("aim"))
    rate = F.when(F.col("aim.source_size") > 0, F.col("aim.target") / F.col("aim.source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = docs.select(F.struct("*").alias("doc"), "source", "doc_id").join(
        targets, F.col("source").eqNullSafe(F.col("mixed_source")))
    return joined.select("doc.*", F.struct("aim.source_size", "aim.target", copies.alias("copies")).alias("mix"))


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``with_copies`` says, measured in words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Documents without words weigh nothing and
    are repeated at their source's rate; a source without any words gives nothing.
    """
    taken = with_copies(docs, F.size(word_array(F.col("text"))), **settings)
    repeated = taken.select(F.struct(*docs.columns).alias("doc"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("mix.copies"))).alias("copy"))
    return repeated.where("copy > 0").select("doc.*")
