"""Mine phrases whose words stand together more often than chance would have it.

Frequent phrases are found as Toivonen proposed.  A sample of the texts proposes phrases.  One pass over all
texts then counts these exactly, along with their negative border: the phrases that are not proposed
although both parts that lack one end word are.  A frequent phrase of the border could have frequent
extensions that nobody counted, so further passes count these, until no border phrase is frequent.

Which phrases are proposed is kept in a bit field, one bit for a hash.  A wrongly set bit only makes a pass
count more than it must.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import BLANKS, WordBatch, byte_table, mix, slices

BREAKS = ".,;:!?\n\x0b\f\r"
# One text in so many is in the sample.  Its threshold is this part of the one for all texts, so that few phrases are missed.
SAMPLED = 16
CAUTION = 0.4
# Bits of the field for each proposed phrase, and the most there are: 2**30 bits are 128 MB.
BITS_EACH = 16
MOST_BITS = 30
LEAST_BITS = 15
# Parts in which the best phrases of a language are first chosen apart.
PARTS = 64


def _windows(batch: pa.RecordBatch, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the number of each one's piece, and the hash of its language."""
    owner = words.owner()
    breaks = np.cumsum(byte_table(BREAKS)[words.data])
    return words.hashes(), breaks[words.starts] + owner, batch.column("tongue").to_numpy().view(np.uint64)[owner]


def _keys(hashes: np.ndarray, tongue: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that start at ``at``."""
    key = tongue[at] + np.uint64(length)
    for i in range(length):
        key = mix(key + hashes[at + i])
    return key


def _within(piece: np.ndarray, length: int) -> np.ndarray:
    """Where phrases of ``length`` words start that lie in one piece."""
    return np.flatnonzero(piece[:len(piece) - length + 1] == piece[length - 1:]) if len(piece) >= length else np.zeros(0, np.int64)


def _sample_keys(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=True, blanks=BLANKS + BREAKS):
            hashes, piece, tongue = _windows(batch, words)
            keys = [_keys(hashes, tongue, _within(piece, n), n) for n in range(1, longest)]
            key, count = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(count)], ["key", "count"])
    return run


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the field ``bits``, as long as a power of two, has the bits of ``keys``."""
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count(longest: int, proposed, before):
    """Count phrases whose parts ``proposed`` has, without those whose parts the field ``before`` had, too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=True, blanks=BLANKS + BREAKS):
            hashes, piece, tongue = _windows(batch, words)
            owner = words.owner()
            fields = [proposed.value, *([before.value] if before else [])]
            # For each field: whether a pass with it counts the phrase of one word less and has it proposed.
            parts = [np.ones(len(hashes) + 1, bool) for _ in fields]
            for length in range(1, longest + 1):
                at = _within(piece, length)
                if length > 1:
                    at = at[parts[0][at] & parts[0][at + 1]]
                keys = _keys(hashes, tongue, at, length)
                counted = [part[at] & part[at + 1] for part in parts]
                new = ~counted[1] if before else counted[0]
                for i, field in enumerate(fields):
                    parts[i] = np.zeros(len(hashes) + 1, bool)
                    parts[i][at] = counted[i] & _is_set(field, keys)
                key, first, count = np.unique(keys[new], return_index=True, return_counts=True)
                if not len(key):
                    continue
                first = at[new][first]
                spelled = pa.nulls(len(key), pa.string())
                if length == 1:
                    spelled = pa.array([words.data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])],
                                       pa.binary()).cast(pa.string())
                phrase = np.stack([hashes[first + i] for i in range(length)], axis=1).reshape(-1)
                yield pa.record_batch([
                    batch.column("lang").take(pa.array(owner[first])), pa.array(key.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(phrase) + 1, length, dtype=np.int32)), pa.array(phrase.view(np.int64))),
                    spelled, pa.array(count)], ["lang", "key", "phrase", "word", "count"])
    return run


def _bit_field(keys: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, a power of two, with those of the column ``key`` set; built in pieces of 4 KB."""
    place = F.col("key").bitwiseAND(F.lit(size - 1))
    pieces = keys.select(F.bitmap_bucket_number(place + 1).alias("piece"), F.bitmap_bit_position(place + 1).alias("bit"))
    field = np.zeros(size // 8, np.uint8)
    for row in pieces.groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        field[(row.piece - 1) * 4096:row.piece * 4096] = np.frombuffer(row.bits, np.uint8)
    return field


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language or more, and all words.

    Returns ``lang``, ``phrase`` (hashes of its words), ``word`` (a single word itself, else NULL) and ``count``.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("tongue", F.xxhash64("lang"))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    proposed = keep(sample.mapInArrow(_sample_keys(longest), "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
                    .where(F.col("count") >= max(2, CAUTION * least / SAMPLED)).select("key"), "proposed")
    size = 1 << min(max((BITS_EACH * proposed.count()).bit_length(), LEAST_BITS), MOST_BITS)
    context = docs.sparkSession.sparkContext
    field, before, passes = _bit_field(proposed, size), None, []
    while True:
        counted = texts.select("lang", "tongue", "text").mapInArrow(_count(longest, context.broadcast(field), before and context.broadcast(before[0])),
                                   "lang string, key long, phrase array<long>, word string, count long")
        counted = counted.groupBy("lang", "key", "phrase", "word").agg(F.sum("count").alias("count"))
        counted = keep(counted.where((F.col("count") >= least) | F.col("word").isNotNull()), "counted")
        passes.append(counted.drop("key"))
        # Frequent phrases of the border: their bits are not set yet.
        missed = _bit_field(counted.where((F.col("count") >= least) & (F.size("phrase") < longest)).select("key"), size) & ~field
        if not missed.any():
            break
        before, field = (field,), field | missed
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    return every


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are cut into pieces at punctuation and line breaks, and these into words; A-Z count as a-z.  A phrase of
    2 to ``longest`` words counts if it occurs ``least`` times (2 or more) in texts of its language.  Cut in two, its parts occur l
    and r times; with n words in all, it scores 1000 * a * n / (l * r), rounded down, for the cut that scores least.  A phrase
    that only ever occurs inside a longer one is left out.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; a NULL lang is ``und``, a NULL text has no words, and repeated rows count
    each time.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = frequent_phrases(docs, least, longest)
    totals = counts.where("word IS NOT NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    known = keep(counts.where(F.col("count") >= least), "frequent")
    phrases = known.where(F.size("phrase") > 1).select("lang", "phrase", F.col("count").alias("a"))
    size = F.size("phrase")

    # Inside a longer phrase means inside one that is longer by a word, which occurs as often at least.
    longer = phrases.where(size > 2).select("lang", "a", F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("head"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    # Products of two counts can be too large for 64 bits.
    exact = F.expr("(1000 * (CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))) DIV (CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0)))")
    scored = cuts.join(totals, "lang").withColumn("score", exact).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r")

    # Ties at the end of the list stay in until the words are known.
    order = F.col("score").desc(), F.col("a").desc()
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for group in (("lang", part), ("lang",)):
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= best)
    spelled = scored.select("*", F.posexplode("phrase").alias("at", "one")).withColumn("one", F.array("one"))
    spelled = spelled.join(known.where("word IS NOT NULL").select("lang", F.col("phrase").alias("one"), "word"), ["lang", "one"])
    named = spelled.groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = named.withColumn("phrase", F.array_join("words.word", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", place.cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
