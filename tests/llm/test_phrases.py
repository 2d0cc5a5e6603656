"""Phrase mining against plain counting over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import phrases


def plain_collocations(rows, least, longest, best):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, counter in counts.items():
        known = {p: c for p, c in counter.items() if c >= least}
        parts = {p[i:i + size] for p in known for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if known[p] >= known[p[i:i + size]]}
        scored = []
        for p in known.keys() - parts:
            if len(p) > 1:
                cuts = [(1000 * known[p] * n[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -known[p], " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(found)


# Few proposals make the border fail; a bit field that is too small proposes nearly everything.
@pytest.mark.parametrize(("caution", "bits", "best"), [(0.4, 15, 1000), (4.0, 15, 7), (0.4, 3, 1000)])
def test_phrases_equal_those_of_plain_counting(spark, monkeypatch, caution, bits, best):
    monkeypatch.setattr(phrases, "CAUTION", caution)
    monkeypatch.setattr(phrases, "BITS_EACH", bits)
    draw = random.Random(3)
    words = ["a", "B", "of", "é", "thé", "x", *(f"w{i}" for i in range(30))]
    fixed = ["New of York", "a a a a a a a", "w1 w2 w3 w4 w5 w6", "é thé"]
    rows = []
    for i in range(500):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randrange(30))]
        rows.append((i % 480, draw.choice(["en", "en", "fr", None]), "".join(p + draw.choice(["  ", " ", "\t", ", ", ".\n"]) for p in parts)))
    rows += [(900, "en", None), (901, "zz", ""), (902, "fr", " \t.,!"), (903, "en", "y " * 40000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, phrase string")
    found = phrases.collocations(docs, least=12, longest=5, best=best).collect()
    assert sorted(map(tuple, found)) == plain_collocations([r[1:] for r in rows], 12, 5, best)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
