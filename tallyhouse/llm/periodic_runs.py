"""Find stretches of words that repeat with a short period, and cut them down to one period.

Squares are caught as the text grows.  For every power of two L, each block of L words that is
complete gets a catcher.  While the next L to 2L words are appended, the catcher compares its block
with the last L words of the text.  If they agree, the text has a repeat with that distance as its
period; comparing further words on both sides merges all squares of the repeat into one run.  Every
run that holds its period three times is caught: it covers a whole block of at most one period in time.

Numpy takes the steps of all catchers of one L together, for many texts at once.  Hashes of L words
are made of two hashes of L / 2 words, so that no text can be built to have equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import WordBatch, mix, slices

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _marked(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with a mark of its own after each text, and where each text starts."""
    texts = len(words.first) - 1
    marks = mix(np.arange(1, texts + 1, dtype=np.uint64) * _RIGHT)
    return np.insert(words.hashes(), words.first[1:], marks), words.first + np.arange(texts + 1)


def _extend(levels: list[np.ndarray], at: np.ndarray, back: np.ndarray, step: int) -> np.ndarray:
    """How many words agree between ``at`` and ``back`` onwards; with step -1, in front of them."""
    moved = np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width, hashes, more = 1 << level, levels[level], True
        while more:
            a, b = (at + moved, back + moved) if step > 0 else (at - moved - width, back - moved - width)
            fits = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(hashes))
            fits[fits] = hashes[a[fits]] == hashes[b[fits]]
            moved += width * fits
            more = level == len(levels) - 1 and fits.any()  # only the widest comparison can succeed again
    return moved


def find_runs(hashes: np.ndarray, longest: int, least_length: int, least_periods: int) -> np.ndarray:
    """All runs as rows of start, end and period, sorted; ``longest`` is the length of the longest text."""
    levels = [hashes]  # hashes of 1, 2, 4... words from each word on
    while 1 << len(levels) <= longest:
        half, width = levels[-1], 1 << (len(levels) - 1)
        levels.append(mix(half[:-width] * _LEFT + half[width:] * _RIGHT))
    found, reach = np.zeros((0, 3), np.int64), np.zeros(len(hashes), np.int64)
    for level, window in enumerate(levels):
        width = 1 << level
        if width * least_periods > longest:
            break
        # Row i: the text's last words while the catcher of block i is at work.
        blocks = -(-(len(window) - width) // width)
        later = np.zeros(blocks * width, np.uint64)
        later[:len(window) - width] = window[width:]
        caught = later.reshape(blocks, width) == window[:blocks * width:width, None]
        block, more = np.nonzero(caught)
        # What lies inside a run of a shorter period, a block long at most, has a multiple of that period.
        known = reach[block * width] >= (block + 2) * width + more
        caught[block[known], more[known]] = False
        caught[1:] &= ~caught[:-1]  # the block before has caught the same repeat
        block, more = np.nonzero(caught)
        start, period = block * width, width + more
        after = _extend(levels, start + period, start, 1)
        before = _extend(levels, start + period, start, -1)
        runs = np.stack([start - before, start + period + after, period], axis=1)
        length = runs[:, 1] - runs[:, 0]
        both = np.concatenate([found, runs[(length >= least_length) & (length >= least_periods * period)]])
        # Of the same stretch only the least period counts.
        both = both[np.lexsort((both[:, 2], both[:, 1], both[:, 0]))]
        found = both[np.append(True, (both[1:, :2] != both[:-1, :2]).any(axis=1))[:len(both)]]
        reach[:] = 0
        np.maximum.at(reach, found[:, 0], found[:, 1])
        reach = np.maximum.accumulate(reach)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(least_length: int, least_periods: int):
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=False):
            hashes, first = _marked(words)
            runs = find_runs(hashes, int(words.counts().max(initial=0)), least_length, least_periods)
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 1], -1)
            kept = np.cumsum(edges) == 0
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            texts = []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:] - 1)):
                parts = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()  # at exactly the blanks
                if not kept[a:b].all():
                    parts = [parts[j] for j in np.flatnonzero(kept[a:b])]
                texts.append(b" ".join(parts))
            ends = np.searchsorted(owner, np.arange(len(first))).astype(np.int32)
            columns = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(words.counts(), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(map(pa.array, columns), fields=list(run_type))),
                pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])
    return run


def collapse_runs(docs: DataFrame, least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """The runs of each text, and the text with only the first period of each.

    A run is a stretch of words in which words ``period`` apart are equal, for the least such period, that no
    neighbouring word extends.  It has ``least_length`` words and ``least_periods`` (3 or more) periods at least.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are treated alike.  Returns
    ``doc_id``, ``n_words``, ``runs`` (start in words, length and period, by start and period) and ``text``, the words
    left, joined by single blanks.  A NULL text has no words and no runs.

    One text is handled as a whole, with eight bytes a word for each power of two up to a third of its length.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods can be missed")
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(least_length, least_periods),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame, **limits) -> DataFrame:
    """What ``collapse_runs`` finds in short: ``n_runs``, the run that holds its period most often, and digests.

    That run has the greatest length / period, then the least start and period; its ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length / period) are NULL if there is none.  ``runs_sha256`` is taken of all runs, a line
    each, and ``collapsed_sha256`` of the text that is left.
    """
    ahead = F.array_sort("runs", lambda a, b: F.signum(b.length * a.period - a.length * b.period).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs, **limits).withColumn("best", F.get(ahead, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
