"""Find benchmark items in documents, also where numbers and names were exchanged.

Numbers, names and units are replaced with typed placeholders, which turns a text into a
template.  Windows of templates are joined by hash.  In a stretch where they agree, each value of the
item must stand for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep, spread_small
from tallyhouse.llm.words import word_array

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "miles", "mg", "g", "kg", "lb", "pounds", "tons", "ml",
         "l", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "years", "percent", "dollars", "euros",
         "cents", "degrees")
# Mark the first letter of a name, and of a capitalised word that starts a sentence or line, which may be a name.
# No text has them after cleaning.
NAME, FIRST = "\x01", "\x02"


def values(text: Column) -> Column:
    """The text's words without punctuation, one blank between them; names and first words carry a mark.

    A number keeps the separators between its digits, so that it stays one word.
    """
    # Each pattern starts with what few characters match, and looks behind only there.
    text = F.translate(text, NAME + FIRST, "  ")
    named = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )", NAME)
    named = F.regexp_replace(named, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", FIRST)
    inner = ".,:/'’"
    blank = rf"[^\p{{L}}\p{{N}}\s{NAME}{FIRST}](?:(?<![{inner}])|(?!\p{{N}})|(?<!\p{{N}}[{inner}]))"
    return F.regexp_replace(F.regexp_replace(named, blank, " "), r"\s+", " ")


def template(cleaned: Column) -> Column:
    """``cleaned`` in small letters with placeholders for numbers, the units after them, and names; first words keep their mark."""
    numbers = F.regexp_replace(cleaned, r"(?=\p{N})(?<![^ ])[^ ]+", "<number>")
    units = F.regexp_replace(numbers, rf"<number> (?:{'|'.join(UNITS)})(?![^ ])", "<number> <unit>")
    return F.lower(F.regexp_replace(units, f"{NAME}[^ ]+", "<name>"))


def readings(marked: Column) -> tuple[Column, Column]:
    """The words of a template with its first words as they are, and with them as names."""
    return word_array(F.translate(marked, FIRST, "")), word_array(F.regexp_replace(marked, f"{FIRST}[^ ]+", "<name>"))


def _plain(cleaned: Column) -> Column:
    """The words of ``cleaned`` without marks, in small letters."""
    return word_array(F.lower(F.translate(cleaned, NAME + FIRST, "")))


def _hashed(texts: DataFrame, words: dict[str, Column], length: int) -> DataFrame:
    """``texts`` with a column for each of ``words``: the hashes of its windows of ``length`` words, none if it has fewer.

    Each word is hashed once.  Hashes of neighbouring stretches are then joined to those of longer ones, in steps of
    their own, so that Spark computes none twice.
    """
    def joined(name: str, step: int) -> Column:
        return F.transform(name, lambda stretch, i: F.xxhash64(stretch, F.get(F.col(name), i + step)))

    texts = texts.withColumns({name: F.transform(column, lambda w: F.xxhash64(w)) for name, column in words.items()})
    width = 1
    while width < length:
        step = min(width, length - width)
        texts = texts.withColumns({name: joined(name, step) for name in words})
        width += step
    # The last ones reach over the end.
    return texts.withColumns({name: F.slice(name, 1, F.greatest(F.size(name) - length + 1, F.lit(0))) for name in words})


def _windows(texts: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``place`` and ``window`` (a hash) of all template windows, in both readings where they differ."""
    marked = texts.select(key, template(values(F.coalesce("text", F.lit("")))).alias("template"))
    plain, named = readings(F.col("template"))
    hashes = _hashed(marked, {"plain": plain, "named": named}, length)
    both = F.arrays_zip("plain", "named")
    # The outer form: for the other one Spark adds a filter that computes the hashes once more.  NULLs match nothing.
    placed = hashes.select(key, F.posexplode_outer(both).alias("place", "window"))
    return placed.select(key, "place", F.explode(F.when(
        F.col("window.plain") == F.col("window.named"), F.array("window.plain")).otherwise(
        F.array("window.plain", "window.named"))).alias("window"))


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    """``items`` with a row for each window of their ``words``, its ``item_place`` and its hash ``window``."""
    # The outer form here, too: the filter for the other one would compute all hashes again for each word.
    return _hashed(items, {"windows": F.col("words")}, length).select("*", F.posexplode_outer("windows").alias("item_place", "window"))


def leaks(docs: DataFrame, benchmark: DataFrame, length: int = 8, least_windows: int = 5) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id``, ``item_id``, ``n_windows`` and ``n_changed``.

    A leak is a stretch of a document that follows an item's template over ``least_windows`` windows of
    ``length`` words (over all windows of an item that has fewer) and in which each number, name or
    unit of the item has one counterpart.  A value that changes its counterpart ends the stretch, not the match, and
    windows that agree word for word count together.  ``n_changed`` counts the values that differ.  Windows made mostly of
    placeholders count for nothing.  Items shorter than a window, NULL texts and rows without an id match nothing.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    items = items.select("item_id", values(F.col("text")).alias("value")).withColumn("template", template(F.col("value")))
    plain, named = readings(F.col("template"))
    items = items.select(F.xxhash64("item_id", "value").alias("item"), "item_id", _plain(F.col("value")).alias("values"),
                         word_array(F.col("template")).alias("marked"), F.explode(F.array_distinct(F.array(plain, named))).alias("words"))
    listed = _item_windows(items, length)
    part = F.slice("words", F.col("item_place") + 1, length)
    literal = F.size(F.filter(part, lambda w: ~w.startswith("<")))
    listed = keep(listed.where(2 * literal >= length).select(
        "item", "item_id", "item_place", F.slice("values", F.col("item_place") + 1, length).alias("item_values"),
        F.slice("marked", F.col("item_place") + 1, length).alias("words"), "window").distinct(), "items")
    wanted = listed.groupBy("item").agg(F.least(F.count_distinct("item_place"), F.lit(least_windows)).alias("needed"))

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hits = _windows(texts, "doc_id", length).join(spread_small(listed.select("window").distinct()), "window", "left_semi")
    hits = keep(hits, "hits")
    found = hits.join(listed, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    runs = found.groupBy("doc_id", "item", "shift").agg(F.count_distinct("item_place").alias("n_windows")).join(wanted, "item").where(
        "n_windows >= needed")

    # Only documents with a long enough match are read again, for their values.
    suspects = texts.join(runs.select("doc_id").distinct(), "doc_id").select(
        "doc_id", _plain(values(F.col("text"))).alias("doc_values"))
    pairs = found.join(runs.select("doc_id", "item", "shift", "needed"), ["doc_id", "item", "shift"]).join(suspects, "doc_id")
    slots = F.filter(F.transform(F.arrays_zip(
        F.col("words").alias("word"), F.col("item_values").alias("was"),
        F.slice("doc_values", F.col("place") + 1, length).alias("now")), lambda s, i: F.when(s.word.startswith("<") | s.word.startswith(FIRST), F.struct(
            s.was.alias("was"), (F.col("item_place") + i).alias("at"), s.now.alias("now"),
            s.word.startswith(FIRST).alias("is_first")))), lambda s: s.isNotNull())
    # A group has no more rows than its item has windows.
    matches = pairs.select("doc_id", "item", "item_id", "shift", "needed", "item_place", slots.alias("slots")).groupBy(
        "doc_id", "item", "item_id", "shift", "needed").agg(
        F.collect_set("item_place").alias("places"),
        F.count_distinct(F.when(~F.exists("slots", lambda s: s.was != s.now), F.col("item_place"))).alias("n_same"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    return _best_stretch(matches, length).where("best.n_windows >= needed").groupBy("doc_id", "item_id").agg(
        F.max("best").alias("best")).select("doc_id", "item_id", "best.n_windows", (-F.col("best.unchanged")).alias("n_changed"))


def _best_stretch(matches: DataFrame, length: int) -> DataFrame:
    """``matches`` with ``best``: the windows and changes of the longest stretch without contradictions.

    ``places`` are the item's windows that the document follows, ``n_same`` of them word for word, and
    ``slots`` their values.  Windows that agree word for word never contradict each other.  A sentence's first word
    need not be a name, so it contradicts nothing.
    """
    matches = matches.withColumn("judged", F.sort_array(F.filter("slots", lambda s: ~s.is_first)))

    def clash(s: Column, i: Column) -> Column:
        before = F.get("judged", i - 1)
        return F.when((before.was == s.was) & (before.now != s.now), F.struct(before["at"].alias("first"), s["at"].alias("second")))

    matches = matches.withColumn("clashes", F.filter(F.transform("judged", clash), lambda c: c.isNotNull()))
    # A stretch ends before the second place of a clash, and starts after the first one of each clash before that.
    ends = F.concat(F.transform("clashes", lambda c: c.second), F.array(F.lit(2**31 - 1)))
    matches = matches.withColumn("stretches", F.transform(ends, lambda end: F.struct(F.coalesce(F.array_max(F.transform(
        F.filter("clashes", lambda c: c.second < end), lambda c: c.first)), F.lit(-1)).alias("after"), end.alias("end"))))
    matches = matches.withColumn("stretches", F.transform("stretches", lambda r: F.filter(
        "places", lambda p: (p > r.after) & (p + length <= r.end))))

    def changed(places: Column) -> Column:
        inside = F.filter("slots", lambda s: (s.was != s.now) & F.exists(
            places, lambda p: (p <= s["at"]) & (s["at"] < p + length)))
        return F.size(F.array_distinct(F.transform(inside, lambda s: s.was)))

    def result(n: Column, n_changed: Column) -> Column:
        return F.struct(n.cast("long").alias("n_windows"), (-n_changed).cast("long").alias("unchanged"))

    return matches.withColumn("best", F.array_max(F.concat(
        F.transform("stretches", lambda places: result(F.size(places), changed(places))),
        F.array(result(F.col("n_same"), F.lit(0))))))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
