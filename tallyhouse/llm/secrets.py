"""Find secrets in texts: known forms of keys, and values beside credential words that are hard to guess.

Words that the documents use elsewhere are easier to guess than random letters, the commonest first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep

# What counts as a secret by its form: the pattern, the group that is measured, and its least length.
FORMS = {
    "assign": (re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# A value that a credential word introduces.
CONTEXT = re.compile(r"""(?ai)(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|api[_-]?key|credentials?|login)["']?"""
                     r"""[ \t]*(?::|=>?|\bis\b)[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""")
# Passwords and words that guessers try first, the commonest first.
WORDS = ("password", "qwerty", "admin", "welcome", "login", "letmein", "monkey", "dragon", "secret", "master", "hello",
         "sunshine", "princess", "football", "baseball", "shadow", "superman", "michael", "trustno1", "iloveyou", "access",
         "test", "guest", "root", "user", "pass", "default", "changeme", "example", "token", "love", "summer", "winter",
         "spring", "autumn", "computer", "internet", "server", "house", "company")
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LONGEST = 24
# Longer repeats, by the length of what is repeated; each is one span.
_REPEAT = re.compile("(?s)" + "|".join(rf"(.{{{n}}})\{n}{{{LONGEST // n},}}" for n in range(1, LONGEST // 2 + 1)))
_LETTERS = re.compile(r"[^\W\d_]{3,}")
LONGEST_WORD = 40
_RANK = {w: i + 1 for i, w in enumerate(WORDS)}
_PLAIN = str.maketrans("4@831!0$57", "aabeiiosst")
_PLACE = {c: (x, y) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])(?:[-/.]?(?:0?[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d)")


def _span_cost(text: str, known: Mapping[str, int]) -> float:
    """Decimal logarithm of the guesses for one span, by the cheapest pattern that makes all of it."""
    cost, small = float(len(text)), text.lower()  # brute force: ten guesses a character
    for word, extra in ((small, 0.0), (small.translate(_PLAIN), 0.5)):
        rank = min(_RANK.get(word, math.inf), known.get(word, math.inf))
        if rank < math.inf:
            cost = min(cost, math.log10(rank + 1) + extra + 0.3 * (text != small))
    if _DATE.fullmatch(text):
        cost = min(cost, math.log10(365 * 120))
    for unit in range(1, len(text) // 2 + 1):
        if len(text) % unit == 0 and text[:unit] * (len(text) // unit) == text:
            cost = min(cost, unit + math.log10(len(text) // unit))
            break
    if len(text) >= 3 and all(c in _PLACE for c in small):
        steps = [(_PLACE[b][0] - _PLACE[a][0], _PLACE[b][1] - _PLACE[a][1]) for a, b in zip(small, small[1:])]
        if all(max(abs(x), abs(y)) == 1 for x, y in steps):
            turns = sum(a != b for a, b in zip(steps, steps[1:]))
            cost = min(cost, math.log10(36 * len(text)) + 0.6 * turns)
    return cost


def guess_cost(value: str, enough: float = math.inf, known: Mapping[str, int] = {}) -> float:
    """Decimal logarithm of the guesses for ``value``: the cheapest way to cut it into spans.

    The spans are common words, words of ``known`` by their rank, dates, repeats, keyboard walks and brute force.
    Counting stops when the end can't be reached for less than ``enough``.
    """
    cost, at = 0.0, 0
    for m in _REPEAT.finditer(value):
        unit = len(m[m.lastindex])
        cost += _short_cost(value[at:m.start()], enough - cost, known) + unit + math.log10(len(m[0]) // unit)
        at = m.end()
        if cost >= enough:
            return enough
    return min(enough, cost + _short_cost(value[at:], enough - cost, known))


def _short_cost(value: str, enough: float, known: Mapping[str, int]) -> float:
    """``guess_cost`` of a value without long repeats."""
    best, reach = [0.0], max([LONGEST, *map(len, known)])
    for end in range(1, len(value) + 1):
        best.append(min([best[-1] + 1, *(best[start] + _span_cost(value[start:end], known)
                                         for start in range(max(0, end - reach), end - 1))]))
        if min(best[-reach:]) >= enough:
            return enough
    return best[-1]


def find_secrets(text: str, least_cost: float = 8.0) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of secrets in code points: those of FORMS, then ``guess`` for hard-to-guess values."""
    found = [(*m.span(), kind) for kind, (pattern, group, least) in FORMS.items() for m in pattern.finditer(text)
             if len(m[group]) >= least]
    for m in CONTEXT.finditer(text):
        if guess_cost(m[m.lastindex], least_cost) >= least_cost:
            found.append((*m.span(m.lastindex), "guess"))
    order = [*FORMS, "guess"]
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def _scan(least_cost: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            spans = [[{"start": a, "end": b, "kind": k, "value": text[a:b] if k == "guess" else None}
                      for a, b, k in find_secrets(text, least_cost)] for text in texts]
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(spans, kind)], ["row", "doc_id", "spans"])
    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is, other than as a value that a credential word introduces."""
    for batch in batches:
        counts = Counter()
        for text in batch.column("text"):
            plain = CONTEXT.sub(" ", text.as_py() or "").lower()
            counts.update({w for w in set(_LETTERS.findall(plain)) if len(w) <= LONGEST_WORD})
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value with all runs of letters in it that can be words."""
    for batch in batches:
        for value in batch.column("value").to_pylist():
            short, small = _REPEAT.sub(" ", value), set()
            for text in {short.lower(), short.lower().translate(_PLAIN)}:
                for run in _LETTERS.findall(text):
                    small.update(run[a:b] for a in range(len(run) - 2) for b in range(a + 3, min(len(run), a + LONGEST_WORD) + 1))
            yield pa.record_batch([pa.array([value] * len(small), pa.string()), pa.array(list(small), pa.string())], ["value", "word"])


def _easy(least_cost: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            easy = [row["value"] for row in batch.to_pylist()
                    if guess_cost(row["value"], least_cost, {w["word"]: w["rank"] for w in row["known"]}) < least_cost]
            yield pa.record_batch([pa.array(easy, pa.string())], ["value"])
    return run


def word_ranks(docs: DataFrame) -> DataFrame:
    """``word`` and ``rank`` of the words that two or more texts have; words in equally many texts share the last rank."""
    counts = keep(docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1"), "words")
    # A row for each different count, of which there are few.
    ranks = counts.groupBy("n").agg(F.count("*").alias("words")).select(
        "n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("rank"))
    return counts.join(F.broadcast(ranks), "n").select("word", "rank")


def scan(docs: DataFrame, least_cost: float = 8.0) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of every row of ``docs``; a NULL text has none.

    A value in a credential context counts if it takes 10 ** ``least_cost`` guesses or more, by someone who
    knows the words of all documents.
    """
    found = keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _scan(least_cost),
        "row long, doc_id long, spans array<struct<start: long, end: long, kind: string, value: string>>"), "spans")
    guesses = found.select("row", F.explode("spans").alias("span")).where("span.kind = 'guess'").select("row", "span.value")
    known = guesses.select("value").distinct().mapInArrow(_pieces, "value string, word string").join(word_ranks(docs), "word")
    easy = known.groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("known")).mapInArrow(
        _easy(least_cost), "value string")
    easy = guesses.join(easy, "value").groupBy("row").agg(F.collect_set("value").alias("easy"))
    hard = F.filter("spans", lambda s: s.value.isNull() | ~F.array_contains(F.coalesce("easy", F.array().cast("array<string>")), s.value))
    return found.join(easy, "row", "left").select("doc_id", F.transform(hard, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))).alias("spans"))
