"""Remove passages that documents repeat.

Of the short word runs in a window the one with the least hash is its anchor, so equal
windows have equal anchors, and neighbouring windows mostly share theirs.  An anchor is extended both
ways over all windows that have it.  Stretches that an earlier document has as a whole are removed at once.
What is left are the first copies of each stretch.  Where several of these share an anchor, as at the
ends of a passage, their windows are matched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import runs, slices, stretch_hashes

# Words of an anchor.  Common turns of phrase are shorter, so nearly all shared anchors lie in shared passages.
SEED = 12


def window_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of ``length`` words."""
    least, width, wanted = runs(hashes, min(SEED, length)), 1, length - min(SEED, length) + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = wanted - width
    return np.minimum(least[:len(least) - rest], least[rest:])


def _stretches(length: int):
    """Consecutive windows with the same anchor: ``n`` of them from word ``start`` on, with a hash of all their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=False):
            hashes, first = words.hashes(), words.first
            owner, found = [], [np.zeros((4, 0), np.int64)]
            for i in np.flatnonzero(words.counts() >= length):
                own = hashes[first[i]:first[i + 1]]
                anchors = window_anchors(own, length)
                starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                n = np.diff(np.append(starts, len(anchors)))
                whole = stretch_hashes(own, starts, starts + n + length - 1)
                owner.append(np.full(len(starts), i))
                found.append(np.stack([starts, n, anchors[starts].view(np.int64), whole.view(np.int64)]))
            start, n, anchor, whole = np.concatenate(found, axis=1)
            rows = pa.array(np.concatenate([np.zeros(0, np.int64), *owner]))
            yield pa.record_batch([batch.column("doc_id").take(rows), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                                   pa.array(anchor), pa.array(whole)], ["doc_id", "start", "n", "anchor", "stretch"])
    return run


def _windows(length: int):
    """The windows of the column ``open``, each with its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=False):
            hashes, first = words.hashes(), words.first
            for i, stretches in enumerate(batch.column("open")):
                begins, counts = (stretches.values.field(name).to_numpy() for name in ("start", "n"))
                starts = np.concatenate([np.arange(b, b + n) for b, n in zip(begins, counts)])
                yield pa.record_batch([
                    pa.array(np.full(len(starts), batch.column("doc_id")[i].as_py())), pa.array(starts.astype(np.int32)),
                    pa.array(runs(hashes[first[i]:first[i + 1]], length)[starts].view(np.int64))], ["doc_id", "start", "window"])
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, passages in zip(batch.column("text"), batch.column("passages")):
                words = (text.as_py() or "").encode().split()  # bytes split at exactly the blanks that part words
                totals.append(len(words))
                if passages.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts, counts = (passages.values.field(name).to_numpy() for name in ("start", "n"))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + counts + length - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def _not_first(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``low``, the smallest doc_id with the same ``key``; NULL where no other document has it."""
    shared = rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Joined on another form of the same key: both sides are then shuffled for the join, which lets Spark split the rows
    # of a passage that very many documents share.
    other = F.bitwise_not(F.col(key)).alias("other")
    return rows.withColumn("other", other).join(shared.select(other, "low"), "other", "left").drop("other")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Windows of ``length`` words that a document with a smaller doc_id has, too.

    Returns ``doc_id`` and ``passages``, each of ``n`` consecutive windows from word ``start`` on.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    stretches = keep(texts.mapInArrow(
        _stretches(length), "doc_id long, start int, n int, anchor long, stretch long"), "stretches")
    judged = keep(_not_first(stretches, "stretch").drop("stretch"), "judged")
    whole = judged.where("doc_id > low").select("doc_id", "start", "n")

    firsts = judged.where("low IS NULL OR doc_id = low")
    shared = firsts.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    seeds = firsts.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("open"))
    windows = keep(texts.join(seeds, "doc_id").mapInArrow(_windows(length), "doc_id long, start int, window long"), "windows")
    single = _not_first(windows, "window").where("doc_id > low").select("doc_id", "start", F.lit(1).alias("n"))
    return whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("passages"))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The texts without words of passages that a document with a smaller doc_id has, too.

    A passage is any run of ``length`` words or more; all comparisons are with the texts as they
    came.  ``docs`` needs ``doc_id`` (unique) and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single blanks; a NULL text has no words.  A row
    without a doc_id keeps all its words and removes none elsewhere.
    """
    return docs.select("doc_id", "text").join(repeated_passages(docs, length), "doc_id", "left").mapInArrow(
        _remove(length), "doc_id long, n_words long, n_removed long, text string")
