"""Near duplicates, repeated passages and shared groups against plain loops over small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import components, ngram_join, substring_dedup, tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random texts, edited copies, exact copies and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(n)] for n in (3, 12, 60, 130, 260, 700)]
    rows = {}
    for original in base:
        for edits in (0, 0, 1, 2, 4, 9, 25):
            copy = list(original)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows[len(rows) * 3 + 1] = " ".join(copy)
    passage = " ".join(base[3][20:90])
    for i in range(4):
        rows[200 + i] = " ".join(draw.choices(words, k=40)) + "\n" + passage + "\t" + " ".join(draw.choices(words, k=10 * i))
    odd = [None, "", " \n ", "one", "ONE", "one two", "é è ü", "a " * 300]
    return rows | {300 + i: t for i, t in enumerate(odd)}


def frame(spark, rows):
    return spark.createDataFrame([(k, v, "x") for k, v in rows.items()], "doc_id long, text string, component string")


def brute_groups(rows, length, percent):
    sets = {}
    for key, text in rows.items():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
    group = {k: k for k in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in rows}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, texts, length, percent):
    found = ngram_join.jaccard_components(frame(spark, texts), length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, length, percent)


def test_groups_do_not_depend_on_which_shingles_are_common(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "SAMPLED", 1)
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    found = ngram_join.jaccard_components(frame(spark, texts), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, 3, 90)


def test_sets_with_a_common_passage_only_are_not_cut_and_compared(spark, monkeypatch):
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    # Made-up texts: half of each is the same passage.
    rows = {i: " ".join(passage + [f"w{draw.randrange(10**6)}" for _ in range(60)]) for i in range(60)}
    compared = []

    def keep(df, name):
        kept = tables.keep(df, name)
        if "parts" in kept.columns or "part" in kept.columns:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(ngram_join, "keep", keep)
    found = ngram_join.jaccard_components(frame(spark, rows), 5, 80).collect()
    assert all(r.component_id == r.doc_id for r in found)
    # Sketches let a few pass.
    assert compared and sum(compared) < 10


def test_sketches_differ_by_no_more_than_the_sets():
    draw = np.random.default_rng(3)
    for n in (0, 1, 30, 700, 9000):
        base = draw.integers(0, 2**63, n, dtype=np.uint64)
        for changes in (0, 1, n // 10, n):
            other = np.concatenate([base[changes:], draw.integers(0, 2**63, 2 * changes, dtype=np.uint64)])
            differ = ngram_join.sketch_differences([ngram_join.sketch(base)], [ngram_join.sketch(other)])[0]
            assert differ <= len(np.setxor1d(base, other))


def test_first_of_group_keeps_columns_and_one_copy(spark):
    docs = frame(spark, {4: "a b c d e f", 2: "a b c d e f", 9: "g h", 7: None, None: "a b c d e f"})
    kept = ngram_join.first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 7, 9, None]


def test_no_rows(spark):
    nothing = frame(spark, {1: "x"}).where("doc_id = 0")
    assert ngram_join.jaccard_components(nothing).count() == 0
    assert substring_dedup.without_repeats(nothing).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 40), (40, 50)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 10 for i in range(10, 31)}, **{i: 100 for i in range(100, 140)}, 40: 40, 50: 40}


def test_passages_of_earlier_documents_are_removed(spark, texts):
    first, expected = {}, {}
    for key in sorted(texts):
        words = WORD.findall(texts[key] or "")
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), key) < key:
                gone.update(range(i, i + 50))
        expected[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.without_repeats(frame(spark, texts)).collect()}
    assert sum(n for _, n, _ in expected.values()) > 500
    assert found == expected


def test_sets_that_share_only_late_ngrams_are_no_candidates(spark):
    # Sets of 100 n-grams that are similar by four fifths share 89, so their first common one has at most 11 before it.
    shared = spark.createDataFrame([(7, 1, 3, 1), (7, 2, 11, 1), (7, 3, 12, 1), (7, 4, 19, 1)], "shingle long, set_a long, place int, leader long")
    sets = spark.createDataFrame([(i, i, 100) for i in range(1, 5)], "set_a long, doc_id long, n_shingles long")
    joined = spark.createDataFrame([], "node long, component long")
    pairs = ngram_join._unjoined_pairs(shared, sets, joined, 80).collect()
    assert {frozenset((p.a, p.b)) for p in pairs} == {frozenset((1, 2))}
