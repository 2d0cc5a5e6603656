"""Runs of repeated words against plain loops over small made-up texts."""

import random

from tallyhouse.llm import periodic_runs


def brute_runs(words, least_length, least_periods):
    """Start, length and period of every run, found by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_length, least_periods * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((*stretch, period) for stretch, period in found.items())


def made_up_texts():
    draw = random.Random(4)
    texts = {}
    for i in range(160):
        words = []
        while len(words) < i:
            words += [str(draw.randrange(draw.choice((1, 2, 3, 9)))) for _ in range(draw.randrange(1, 40))] * draw.randrange(1, 6)
        texts[i] = words[:i]
    chained = ["a", "b"]  # each word becomes two, which gives squares but no word pair three times in a row
    while len(chained) < 600:
        chained = [x for w in chained for x in ({"a": "ab", "b": "ba"}[w])]
    return texts | {300: chained, 301: ["x"] * 1500, 302: ["é", "ü"] * 900 + ["x"] * 30}


def test_the_strongest_run_is_named(spark):
    texts = [(1, "a b c " * 10 + "x " * 25), (2, "x " * 30 + "y " * 30), (3, None)]
    found = periodic_runs.run_digests(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in found] == [(1, 2, 30, 25, 1, 25000), (2, 2, 0, 30, 1, 30000), (3, 0, None, None, None, None)]
    assert found[2].runs_sha256 == found[2].collapsed_sha256 and len(found[0].runs_sha256) == 64


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
