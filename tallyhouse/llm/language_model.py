"""A hashed maximum-entropy language model over words.

The next word depends on the word before (an n-gram feature), on the one before that (a skip
feature) and on both together.  Words are hashed into few buckets for this.  The model picks a
class and then a word of the class, each by a softmax.  It knows the commonest words; all others
are one outcome of the model, shared out by how often each occurs.

What training needs of the texts is how often each word follows each pair of buckets.  Spark
counts that over all of them, and then computes gradient updates on parts of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import WordBatch, slices

CLASSES = 32
PER_CLASS = 32
OUTCOMES = CLASSES * PER_CLASS  # the last one stands for all other words
# Buckets of context words: the commonest words have their own, others share them by their first two bytes.
OWN_BUCKETS = 48
BUCKETS = 128
PAIR_BUCKETS = 1024
# Counts of this many of the commonest words go to all machines; those of others are joined.
LISTED = 1 << 16
# Parts of the counts, each of which computes updates by itself, and how often the parts are averaged.
PARTS = 8
ROUNDS = 6
STEPS = 6
RATE = 0.3
END = np.uint64(0x5EED0FE2D)
START = BUCKETS - 1


@dataclass
class Model:
    """Counts and weights: ``listed`` are hashes of common words in ascending order, with ``counts`` and ``outcome``."""

    listed: np.ndarray
    counts: np.ndarray
    outcome: np.ndarray
    tokens: int
    words: int
    other_tokens: int
    other_words: int
    weights: np.ndarray | None = None


def tokens(batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end after each, the numbers of their texts, and spelling buckets."""
    texts = len(batch.first) - 1
    owner = np.concatenate([batch.owner(), np.arange(texts)])
    order = np.argsort(owner, kind="stable")
    data = np.append(batch.data, np.uint8(0)).astype(np.int64)
    second = np.where(batch.ends - batch.starts > 1, data[batch.starts + 1] if len(batch.starts) else 0, 0)
    spelling = OWN_BUCKETS + (data[batch.starts] * 31 + second * 7) % (START - OWN_BUCKETS)
    hashes = np.concatenate([batch.hashes(), np.full(texts, END)])[order]
    return hashes, owner[order], np.concatenate([spelling, np.full(texts, START)])[order]


def look_up(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in the list, and whether they are there."""
    at = np.minimum(np.searchsorted(model.listed, hashes), len(model.listed) - 1)
    return at, model.listed[at] == hashes


def contexts(model: Model, hashes: np.ndarray, owner: np.ndarray, spelling: np.ndarray):
    """For each token the pair of buckets before it and its outcome."""
    at, known = look_up(model, hashes)
    outcome = np.where(known, model.outcome[at], OUTCOMES - 1)
    bucket = np.where(outcome < OWN_BUCKETS, outcome, spelling)
    before = np.full((2, len(hashes)), START)
    for i in (1, 2):
        before[i - 1, i:] = np.where(owner[i:] == owner[:-i], bucket[:-i], START)
    return before[0] * BUCKETS + before[1], outcome, at, known


def features(context: np.ndarray) -> list[np.ndarray]:
    """Rows of the weights that a context uses."""
    return [context // BUCKETS, BUCKETS + context % BUCKETS, 2 * BUCKETS + context * 40503 % 65537 % PAIR_BUCKETS]


def log_probabilities(weights: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logarithms for each context: of the classes, and of the words in each class."""
    scores = sum(weights[f] for f in features(context))
    by_class, by_word = scores[:, :CLASSES], scores[:, CLASSES:].reshape(-1, CLASSES, PER_CLASS)
    parts = []
    for x in (by_class, by_word):
        x = x - x.max(axis=-1, keepdims=True)
        parts.append(x - np.log(np.exp(x).sum(axis=-1, keepdims=True)))
    return parts[0], parts[1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in slices(batches, "text", lower=True):
        word, count = np.unique(tokens(words)[0], return_counts=True)
        yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])


def _count_contexts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in slices(batches, "text", lower=True):
            context, outcome, _, _ = contexts(shared.value, *tokens(words))
            key, count = np.unique(context * OUTCOMES + outcome, return_counts=True)
            yield pa.record_batch([pa.array(key // OUTCOMES), pa.array(key % OUTCOMES), pa.array(count)],
                                  ["context", "outcome", "count"])
    return run


def _update(shared, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([b.column(i).to_numpy() for i in range(3)]) for b in batches]
        if not rows:
            return
        context, outcome, count = np.concatenate(rows, axis=1)
        weights = shared.value.copy()
        names, row = np.unique(context, return_inverse=True)
        seen = np.zeros((len(names), OUTCOMES), np.float32)
        np.add.at(seen, (row, outcome), count)
        total = max(float(seen.sum()), 1.0)
        squares = np.full_like(weights, 1e-8)
        for _ in range(STEPS):
            gradient = np.zeros_like(weights)
            for low in range(0, len(names), 512):
                here, part = names[low:low + 512], seen[low:low + 512].reshape(-1, CLASSES, PER_CLASS)
                by_class, by_word = log_probabilities(weights, here)
                in_class = part.sum(axis=2)
                error = np.concatenate([in_class - np.exp(by_class) * in_class.sum(axis=1, keepdims=True), (
                    part - np.exp(by_word) * in_class[:, :, None]).reshape(-1, OUTCOMES)], axis=1) / total
                for f in features(here):
                    order = np.argsort(f, kind="stable")
                    used, first = np.unique(f[order], return_index=True)
                    gradient[used] += np.add.reduceat(error[order], first)
            squares += gradient ** 2
            weights += RATE * gradient / np.sqrt(squares)
        change = (weights - shared.value) * np.float32(total / tokens)
        rows = np.flatnonzero(change.any(axis=1))
        yield _changes({int(r): change[r] for r in rows})
    return run


def _changes(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(rows), pa.int32()), pa.array([x.astype("<f4").tobytes() for x in rows.values()],
                                                                       pa.binary())], ["row", "change"])


def _add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum for each row of the weights, of which there is a fixed number."""
    sums = {}
    for batch in batches:
        for row, change in zip(batch.column("row").to_pylist(), batch.column("change").to_pylist()):
            sums[row] = sums.get(row, np.float32(0)) + np.frombuffer(change, "<f4")
    yield _changes(sums)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value, []
        for low in range(0, BUCKETS ** 2, 512):
            by_class, by_word = log_probabilities(model.weights, np.arange(low, low + 512))
            table.append(((by_class[:, :, None] + by_word) / np.log(10)).reshape(-1, OUTCOMES).astype(np.float32))
        chances = np.concatenate(table)
        for batch, words in slices(batches, "text", lower=True):
            hashes, owner, spelling = tokens(words)
            context, outcome, at, known = contexts(model, hashes, owner, spelling)
            n = len(batch)
            plain = np.where(known, np.log10(model.counts[at] + 1.0), 0.0)
            other = outcome == OUTCOMES - 1
            score = chances[context, outcome] + np.where(other, plain - np.log10(model.other_tokens + model.other_words + 1), 0)
            rare = np.flatnonzero(~known)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(owner, known, n).astype(np.int64)),
                pa.array(np.bincount(owner, plain, n)), pa.array(np.bincount(owner, score, n)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[rare], np.arange(n + 1)).astype(np.int32)),
                                         pa.array(hashes[rare].view(np.int64)))],
                ["doc_id", "n_tokens", "n_listed", "base", "score", "rare"])
    return run


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """A model of all texts in ``docs``, and the counts of all words."""
    spark = docs.sparkSession
    texts = docs.select("text")
    counts = keep(texts.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")),
                  "words")
    whole = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(LISTED).toArrow()  # LISTED rows at most
    hashes, count = top["word"].to_numpy().astype(np.int64).view(np.uint64), top["count"].to_numpy().astype(np.int64)
    if not len(hashes):
        hashes, count = np.array([END]), np.array([0])
    outcome = np.minimum(np.arange(len(hashes)), OUTCOMES - 1)
    order = np.argsort(hashes)
    model = Model(hashes[order], count[order], outcome[order], whole[0], whole[1],
                  whole[0] - int(count[:OUTCOMES - 1].sum()), max(whole[1] - OUTCOMES + 1, 0))

    seen = texts.mapInArrow(_count_contexts(spark.sparkContext.broadcast(model)), "context long, outcome long, count long")
    # There are no more rows than contexts times outcomes, however many texts.
    seen = keep(seen.groupBy("context", "outcome").agg(F.sum("count").alias("count")).repartition(PARTS, "context"), "contexts")
    weights = np.zeros((2 * BUCKETS + PAIR_BUCKETS, CLASSES + OUTCOMES), np.float32)
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(weights)
        changes = seen.repartition(PARTS, "context").mapInArrow(_update(shared, max(model.tokens, 1)), "row int, change binary")
        # Sorted, so that the sums don't depend on which part ends first.  The driver gets one row for each of the weights' rows.
        moved = changes.repartition(PARTS, "row").sortWithinPartitions("row", "change").mapInArrow(
            _add_changes, "row int, change binary").toArrow()
        weights = weights.copy()
        for row, change in zip(moved["row"].to_pylist(), moved["change"].to_pylist()):
            weights[row] += np.frombuffer(change, "<f4")
        shared.unpersist()
    model.weights = weights
    return model, counts


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``docs`` with a model that learns from the rows where ``training`` holds.

    ``docs`` needs ``doc_id`` (unique) and ``text``; A-Z count as a-z, and each text has an end as its last
    token, so that a NULL or empty text has one token.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (decimal logarithm under word counts, each with one added) and ``score``
    (that of the model).
    """
    model, counts = train(docs.where(training))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = keep(docs.select("doc_id", "text").mapInArrow(
        _score(shared), "doc_id long, n_tokens long, n_listed long, base double, score double, rare array<long>"), "scored")
    rare = scored.select("doc_id", F.explode("rare").alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("n"))
    rare = rare.join(counts, "word").groupBy("doc_id").agg(
        F.sum("n").alias("n_rare"), F.sum(F.col("n") * F.log10(F.col("count") + 1.0)).alias("rare"))
    joined = scored.drop("rare").join(rare, "doc_id", "left")
    more = F.coalesce("rare", F.lit(0.0))
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"))
