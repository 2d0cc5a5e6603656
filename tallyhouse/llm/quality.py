"""Quality rules for documents, among them how far a text's make-up is from that of its language.

The reference of a language is the mean make-up of all its documents: how often each class of
characters and each of the language's commonest words occurs.  How far common words may be from it
follows from how far those of the language's documents are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import BLANKS, word_array

# Classes of characters that a text has few of; blanks, letters outside ASCII and all others are counted besides.
CLASSES = {"capital": "A-Z", "symbol": "#*$%&|<>", "digit": "0-9", "mark": r"!\"'()+,\-./:;=?@\[\\\]\^_`{}~"}
# The commonest words of each language in running text.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "was", "for", "on", "are", "with", "as", "be", "at",
           "by", "this", "from"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht",
           "ein", "eine", "auch", "für"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "au",
           "plus", "pas", "sur"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no", "una", "su",
           "al", "lo"],
}
# Shares are summed in whole parts of this, so that the order of summing doesn't matter.
PARTS = 1_000_000


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that the text has twice or more; ``words`` must be a column.

    The runs' hashes are sorted with their places, which puts equal ones side by side.  A place
    takes 30 bits, so the other bits can agree by chance; full hashes then settle it.
    """
    places = (1 << 30) - 1

    def run(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(places)).cast("int")

    # A value that is bound by a transform of one element is computed once for each row.
    ordered = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                                       lambda i: run(i).bitwiseAND(F.lit(~places)).bitwiseOR(i)))
    close = F.transform(F.array(ordered), lambda s: F.filter(
        s, lambda x, i: (x.bitwiseXOR(F.get(s, i - 1)) <= places) | (x.bitwiseXOR(F.get(s, i + 1)) <= places)))[0]
    equal = F.transform(F.array(close), lambda s: F.filter(s, lambda x, i: reduce(
        Column.__or__, (run(place(x)) == run(place(F.get(s, i + d))) for d in (-2, -1, 1, 2)))))[0]
    covered = F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(place(x), place(x) + 1, place(x) + 2))))
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0).cast("long")


def common_words(words: Column, lang: Column) -> Column:
    """How often each of the language's common words occurs; no counts for an unknown language."""
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    own = F.create_map(*(x for k, ws in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, ws)))))[lang]
    common = F.filter(words, lambda w: w.isin(every))
    counts = F.transform(F.array(common), lambda c: F.transform(own, lambda w: F.size(F.filter(c, lambda x: x == w))))[0]
    return F.coalesce(counts, F.array().cast("array<int>"))


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with a share for what they don't cover."""
    rest = F.greatest(total - F.aggregate(counts, F.lit(0), lambda a, b: a + b), F.lit(0))
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two distributions, from 0 for equal ones to 1."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(a, b, lambda p, q: (term(p, q) + term(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda x, y: x + y), F.lit(0.0)))


def measured(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``lang``, the counts of the base rules, and the shares of
    character classes and of common words."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lang = F.when(F.col("doc.lang").isin(*COMMON_WORDS), F.col("doc.lang")).otherwise(F.lit("?"))
    rows = docs.select(F.struct("*").alias("doc")).select("doc", text.alias("text"), lang.alias("lang"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = rows.withColumn("words", word_array(F.col("text")))
    rows = rows.select(
        "doc", "lang", "text", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        *((F.length("text") - F.length(F.regexp_replace("text", f"[{c}]+", ""))).alias(f"n_{n}s") for n, c in CLASSES.items()),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), common_words(F.col("words"), F.col("lang")).alias("common"))
    # A letter outside ASCII takes more bytes than one.
    classes = F.array(*(F.col(f"n_{n}s") for n in CLASSES), F.length("text") - F.col("word_chars"),
                      F.octet_length("text") - F.length("text"))
    return rows.select(
        "doc", "lang", *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        shares(classes, F.length("text")).alias("classes"), shares(F.col("common"), F.col("n_words")).alias("common"))


def word_distance() -> Column:
    """How far a row's shares of common words are from its language's reference."""
    return jensen_shannon(F.col("common"), F.slice("usual_common", F.lit(1), F.size("common")))


def references(rows: DataFrame, least_words: int) -> DataFrame:
    """What is usual in each language's documents of ``least_words`` or more words; one row a language.

    Besides the mean shares this has ``wordless``, the distance of a text without common words, and
    ``most_scaled``, the largest usual distance times the root of the number of words.  The fewer words a text
    has, the further chance takes its shares from the mean, and that product takes this out.
    """
    usual = keep(mean_shares(rows, least_words), "usual")  # a row a language, five at most
    near = rows.where(F.col("n_words") >= least_words).join(F.broadcast(usual), F.col("lang") == F.col("usual_lang"))
    # Rounded and capped, so that there are few different values to count.
    scaled = F.round(F.least(word_distance() * F.sqrt("n_words"), F.lit(20.0)), 3)
    middle, upper = (F.percentile("scaled", F.lit(p)) for p in (0.5, 0.75))
    limits = near.select("lang", scaled.alias("scaled")).groupBy("lang").agg(
        (middle + 4 * (upper - middle)).alias("most_scaled"))
    width = F.when(F.col("usual_lang") == "?", 1).otherwise(F.size("usual_common"))
    none = F.transform(F.sequence(F.lit(1), width), lambda i: F.when(i == width, 1.0).otherwise(0.0))
    return usual.join(F.broadcast(limits), F.col("lang") == F.col("usual_lang")).drop("lang").withColumn(
        "wordless", jensen_shannon(none, F.slice("usual_common", F.lit(1), width)))


def mean_shares(rows: DataFrame, least_words: int) -> DataFrame:
    """The mean shares of each language's documents of ``least_words`` or more words; one row a language."""
    widths = {"classes": len(CLASSES) + 3, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    sums = rows.where(F.col("n_words") >= least_words).groupBy("lang").agg(F.count("*").alias("n"), *(
        F.sum(F.round(F.get(F.col(c), F.lit(i)) * PARTS).cast("long")).alias(f"{c}{i}")
        for c, width in widths.items() for i in range(width)))
    return sums.select(F.col("lang").alias("usual_lang"), *(
        F.array(*(F.coalesce(F.col(f"{c}{i}") / (F.col("n") * PARTS), F.lit(0.0)) for i in range(width))).alias(f"usual_{c}")
        for c, width in widths.items()))


def verdicts(rows: DataFrame, usual: DataFrame, least_words: int = 50, most_repeated: int = 50,
             least_to_compare: int = 50, most_class_distance: float = 0.3) -> DataFrame:
    """``rows`` of ``measured`` with ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated runs of three.  It is rejected as well if its
    characters are further from its language's reference than ``most_class_distance``, if it has none of
    the language's common words, or if their distance is over half of such a text's and unusual for its length.
    A text shorter than ``least_to_compare`` words isn't compared.
    """
    rows = rows.join(F.broadcast(usual), F.col("lang") == F.col("usual_lang"), "left")  # a row a language, five at most
    # A hair less, as a text without common words has just that distance.
    most = F.least(F.greatest(F.col("wordless") / 2, F.col("most_scaled") / F.sqrt("n_words")), F.col("wordless") - 1e-9)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = (F.col("n_words") >= least_to_compare) & (
        (F.coalesce("class_distance", F.lit(0.0)) > most_class_distance)
        | F.coalesce((F.col("word_distance") > 0) & (F.col("word_distance") > most), F.lit(False)))
    return rows.withColumns({
        "class_distance": jensen_shannon(F.col("classes"), F.col("usual_classes")),
        "word_distance": word_distance(),
        "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & ~far)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep.

    ``docs`` needs ``text`` and ``lang``.  A NULL text counts as an empty one and is rejected for
    its length.  Texts of unknown languages share a reference and are compared by characters only.
    """
    rows = measured(docs)
    usual = references(keep(rows.select("lang", "n_words", "classes", "common"), "shares"), 50)
    # Not a filter: Spark would move it down and compute the counts anew for each place that names them.
    kept = F.explode(F.when(F.col("kept"), F.array("doc"))).alias("doc")
    return verdicts(rows, usual).select(kept).select("doc.*")
