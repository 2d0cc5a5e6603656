"""Near-duplicate join on the Jaccard similarity of word n-gram sets.

All n-grams have one global order: those that a sample finds in several sets come last, the others follow
their hashes.  Two similar sets share one of the first n-grams of both, so only sets that do are candidates.  Most
of these differ too much by a short sketch of both, which is never wrong.  The sets of the others are cut into fragments;
overlaps are counted in each fragment apart and summed for each pair, so that no task needs whole sets.

Each set is first compared with the most similar of the sets that lead its n-grams.  This joins most groups, however
large; after that only candidates that are not yet in one group are compared.  Documents with equal sets are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import mix, runs, slices

# Sets that one task compares with as many others at a time.
BLOCK = 256
# N-grams of the largest set of a place that one fragment holds on average.
FRAGMENT = 4096
# N-grams whose overlaps are counted in one step.
COLUMNS = 4096
# One of so many sets tells which n-grams are common.  These only order the n-grams: any order gives the same links.
SAMPLED = 32
COMMON = 500_000


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, an empty one has none."""
    if len(hashes) < length:
        return runs(hashes, len(hashes)) ^ np.uint64(len(hashes)) if len(hashes) else hashes
    return np.unique(runs(hashes, length))


def sketch(shingles: np.ndarray) -> bytes:
    """How many n-grams fall to each counter, 255 at most; two sets differ in at least as many n-grams as their counters do.

    The number of counters is a power of two and follows the set's size.
    """
    counters = max(16, 1 << (len(shingles) // 4).bit_length())
    counts = np.bincount((shingles & np.uint64(counters - 1)).astype(np.int64), minlength=counters)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def sketch_differences(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """For each pair of sketches, how much their counters differ, by the counters of the shorter one."""
    out = np.zeros(len(left), np.int64)
    lengths = np.array([[len(s) for s in left], [len(s) for s in right]]).reshape(2, -1)
    for pair in np.unique(lengths, axis=1).T:
        rows = np.flatnonzero((lengths == pair[:, None]).all(0))
        a, b = (np.minimum(np.frombuffer(b"".join(side[i] for i in rows), np.uint8).reshape(len(rows), -1, pair.min()).sum(1, dtype=np.int64), 255)
                for side in (left, right))
        out[rows] = np.abs(a - b).sum(1)
    return out


def first_shingles(shingles: np.ndarray, percent: int, common: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The set's first n-grams in the global order, as many as it may lack in a similar set, and one more."""
    n = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if not len(common):
        return shingles[:n]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    is_common = common[at] == shingles
    last = shingles[is_common][np.argsort(seen[at[is_common]], kind="stable")]
    return np.concatenate([shingles[~is_common], last])[:n]


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=True):
            hashes, first = words.hashes(), words.first
            sets = [shingle_set(hashes[a:b], length) for a, b in zip(first[:-1], first[1:])]
            names = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).reshape(-1, 2)
            sample = [s.view(np.int64) if chosen else None for s, chosen in zip(sets, mix(names[:, 0]) % np.uint64(SAMPLED) == 0)]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(names[:, 0].view(np.int64)), pa.array(names[:, 1].view(np.int64)),
                                   pa.array([sketch(s) for s in sets], pa.binary()), pa.array(sample, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "sample"])
    return run


def _common_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams that several sampled sets hold, and how many do."""
    sampled = described.where("sample IS NOT NULL").groupBy("set_a").agg(F.first("sample").alias("sample"))
    counts = sampled.select(F.explode("sample").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2")
    found = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    common, seen = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(common)
    return common[order], seen[order]


def _leading(length: int, percent: int, order):
    """Rows of ``shingle``, ``set_a`` and ``place`` in the global order; equal sets of a slice give theirs once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = order.value
        for _, words in slices(batches, "text", lower=True):
            hashes, first = words.hashes(), words.first
            found = {}
            for a, b in zip(first[:-1], first[1:]):
                shingles = shingle_set(hashes[a:b], length)
                if len(shingles):
                    found.setdefault(int(shingles.sum().view(np.int64)), shingles)
            parts = [first_shingles(s, percent, common, seen) for s in found.values()]
            held = [len(p) for p in parts]
            yield pa.record_batch([
                pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)),
                pa.array(np.repeat(np.array(list(found), np.int64), held)),
                pa.array(np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in held)]))],
                ["shingle", "set_a", "place"])
    return run


def _close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` that may be similar by size and sketch, as documents.

    Returns ``a``, ``b``, ``hub`` (as given), ``n`` (n-grams of the larger set) and ``differ`` (how much the sketches differ).
    """
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_a").alias(side), F.col("doc_id").alias(f"doc_{side}"), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("sketch").alias(f"sketch_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            differ = sketch_differences(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            close = pa.array((100 + percent) * differ <= (100 - percent) * (n_a + n_b))
            yield pa.record_batch([batch.column("doc_a"), batch.column("doc_b"), batch.column("hub"), pa.array(np.maximum(n_a, n_b)),
                                   pa.array(differ)], ["a", "b", "hub", "n", "differ"]).filter(close)
    return pairs.mapInArrow(run, "a long, b long, hub long, n long, differ long")


def _cut_sets(length: int):
    """Each set cut into the ``parts`` fragments of its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text", lower=True):
            hashes, first = words.hashes(), words.first
            for i, parts in enumerate(batch.column("parts").to_pylist()):
                shingles = shingle_set(hashes[first[i]:first[i + 1]], length)
                part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1))
                filled = np.flatnonzero(np.diff(cuts))
                rows = pa.array(np.full(len(filled), i))
                yield pa.record_batch([
                    *(batch.column(name).take(rows) for name in ("place", "is_left", "doc_id")), pa.array(filled),
                    pa.array(np.full(len(filled), len(shingles))),
                    pa.ListArray.from_arrays(pa.array(np.append(cuts[filled], len(shingles)).astype(np.int32)),
                                             pa.array(shingles.view(np.int64)))],
                    ["place", "is_left", "doc_id", "part", "size", "shingles"])
    return run


def _count_overlaps(percent: int):
    """Overlaps of left with right sets in one fragment, without pairs that differ too much in this fragment alone."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes = table["doc_id"].to_numpy(), table["size"].to_numpy()
        is_left = table["is_left"].to_numpy()
        lists = table["shingles"].combine_chunks()
        held = np.diff(lists.offsets.to_numpy())
        _, columns, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # N-grams of a single set here overlap with nothing.
        shared = counts > 1
        wanted = shared[columns]
        rows, columns = np.repeat(np.arange(len(ids)), held)[wanted], (np.cumsum(shared) - 1)[columns[wanted]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        overlap = np.zeros((len(left), len(right)), np.int64)
        for low in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(columns, [low, low + COLUMNS])
            block = np.zeros((len(ids), min(COLUMNS, int(shared.sum()) - low)), np.float32)
            block[rows[a:b], columns[a:b] - low] = 1
            overlap += (block[left] @ block[right].T).astype(np.int64)
        differ = held[left][:, None] + held[right][None, :] - 2 * overlap
        close = (100 + percent) * differ <= (100 - percent) * (sizes[left][:, None] + sizes[right][None, :])
        i, j = np.nonzero(close & (overlap > 0))
        return pa.table({"place": np.full(len(i), table["place"][0].as_py()), "a": ids[left[i]], "b": ids[right[j]], "sizes": sizes[left[i]] + sizes[right[j]], "overlap": overlap[i, j]})
    return run


def _links(texts: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """Similar pairs ``a`` and ``b`` among the candidates ``pairs`` of ``_close_pairs``.

    Candidates with one hub meet in blocks, so that a set is copied once for each block that it meets, not for each set.
    """
    def block(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(f"blocks_{key}"))

    hubs = pairs.groupBy("hub").agg(*(F.ceil(F.count_distinct(side) / BLOCK).alias(f"blocks_{side}") for side in "ab"))
    sides = F.explode(F.array(*(F.struct(F.col(side).alias("doc_id"), F.lit(side == "a").alias("is_left")) for side in "ab")))
    places = pairs.join(hubs, "hub").select(F.xxhash64("hub", block("a"), block("b")).alias("place"), "n", sides.alias("side"))
    places = places.select("place", "side.*", F.ceil(F.max("n").over(Window.partitionBy("place")) / FRAGMENT).alias("parts")).distinct()
    sets = texts.join(keep(places, "places"), "doc_id").mapInArrow(
        _cut_sets(length), "place long, is_left boolean, doc_id long, part long, size long, shingles array<long>")
    counted = sets.groupBy("place", "part").applyInArrow(_count_overlaps(percent), "place long, a long, b long, sizes long, overlap long")
    # A pair may meet in several places, and counts in each of them alike.
    summed = counted.groupBy("place", "a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
    return summed.where(100 * F.col("overlap") >= percent * (F.col("sizes") - F.col("overlap"))).select("a", "b")


def _unjoined_pairs(shared: DataFrame, sets: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Sets ``a`` and ``b`` that share a leading n-gram and are not in one group yet; ``hub`` is the group of ``b``.

    In each n-gram's sets, those outside the leader's group meet all others.  If this is the first n-gram that two similar
    sets share, then so many n-grams follow it in both as they must share, so it has to stand early in both.
    """
    groups = sets.select("set_a", "doc_id", "n_shingles").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", F.col("n_shingles").alias("n"), F.coalesce("component", "doc_id").alias("component"))
    same = Window.partitionBy("shingle")
    rows = shared.join(groups, "set_a").select(
        "shingle", "set_a", "place", "n", "component", F.max(F.when(F.col("set_a") == F.col("leader"), F.col("component"))).over(same).alias("main"),
        (F.min("component").over(same) != F.max("component").over(same)).alias("is_open"))
    rows = keep(rows.where("is_open").drop("is_open"), "open")
    left = rows.where("component != main").select("shingle", *(F.col(c).alias(f"left_{c}") for c in ("set_a", "place", "n", "component")))
    must_share = percent * (F.col("n") + F.col("left_n"))
    return left.join(rows, "shingle").where(
        (F.col("component") != F.col("left_component")) & ((F.col("component") == F.col("main")) | (F.col("left_set_a") < F.col("set_a")))
        & (100 * F.least("n", "left_n") >= percent * F.greatest("n", "left_n"))
        & ((100 + percent) * F.least(F.col("n") - F.col("place"), F.col("left_n") - F.col("left_place")) >= must_share)).select(
        F.col("left_set_a").alias("a"), F.col("set_a").alias("b"), F.col("component").alias("hub")).distinct()


def jaccard_components(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by n-gram sets whose Jaccard similarity is ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  A-Z count as a-z.
    A text of fewer than ``length`` words is one n-gram.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links.  A text that is NULL, empty or
    without words has no n-grams and is linked with nothing; a row without a doc_id is its own
    group, with a NULL component_id.
    """
    texts = docs.select("doc_id", "text")
    described = keep(texts.mapInArrow(
        _describe(length), "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, sample array<long>"), "sets")
    equal = keep(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "equal")

    texts = texts.where("doc_id IS NOT NULL")
    order = docs.sparkSession.sparkContext.broadcast(_common_shingles(described))
    leading = texts.select("text").mapInArrow(_leading(length, percent, order), "shingle long, set_a long, place int")
    same = Window.partitionBy("shingle")
    # The set with the fewest rarer n-grams leads: of near copies, the one with the fewest changes.
    shared = leading.select("shingle", "set_a", "place", F.min(F.struct("place", "set_a")).over(same).alias("leader"),
                            F.min("set_a").over(same).alias("low"), F.max("set_a").over(same).alias("high"))
    shared = keep(shared.where("low != high").select("shingle", "set_a", "place", F.col("leader.set_a").alias("leader")).distinct(), "shared")

    led = shared.where("set_a != leader").select(F.col("leader").alias("a"), F.col("set_a").alias("b"), F.col("leader").alias("hub")).distinct()
    nearest = _close_pairs(led, equal, percent).groupBy("b").agg(F.min(F.struct("differ", "a", "hub", "n")).alias("near"))
    joined = components(_links(texts, keep(nearest.select("b", "near.*"), "nearest"), length, percent))
    others = keep(_close_pairs(_unjoined_pairs(shared, equal, joined, percent), equal, percent), "others")
    linked = components(_links(texts, others, length, percent).unionByName(
        joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    groups = equal.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return described.join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def first_of_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of ``jaccard_components``; rows without a doc_id stay."""
    later = jaccard_components(docs, length, percent).where("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
