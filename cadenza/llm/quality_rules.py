"""Rules that mark low-quality texts, in built-in functions only.

Counts of words, symbols and repeats catch plain junk. The rest compares two histograms of
each text with those of its language: classes of characters, and the commonest words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import saved

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8  # words whose repetition counts

# The ten commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
# Characters that are taken out to count each class; white space, symbols and the rest complete the text.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "digit": r"\p{Nd}+"}


def _removed(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _next(array: str, ahead: int):
    """For use in a lambda over ``array``: the hash of an element with that ``ahead`` places later."""
    return lambda x, i: F.xxhash64(x, F.get(F.col(array), i + ahead))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per document: id, language, the counts that rules need, and both histograms as arrays of counts.

    A null text counts as empty, a null language as ''. Words end at ASCII white space.
    ``n_repeat_words`` counts words in windows of eight words that the text has more than once.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bare = F.btrim(text, F.lit(BLANKS))
    rows = rows.withColumn("words", F.when(bare == "", F.array().cast("array<string>"))
                           .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    all_common = sorted({w for words in COMMON_WORDS.values() for w in words})
    rows = rows.withColumn("common", F.filter("words", lambda w: w.isin(all_common)))
    own = reduce(lambda rest, lang: F.when(F.col("lang") == lang, F.array(*map(F.lit, COMMON_WORDS[lang]))).otherwise(rest),
                 COMMON_WORDS, F.array().cast("array<string>"))
    n_words = F.size("words").cast("long")
    rows = rows.select(
        "id", "lang", "words", n_words.alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(text).cast("long").alias("n_chars"), _removed(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *(_removed(text, pattern).cast("long").alias(name) for name, pattern in CLASSES.items()),
        F.transform(own, lambda k: F.size(F.filter("common", lambda w: w == k)).cast("double")).alias("common"))
    # Windows of 2, 4 and then 8 words by hashes of hashes.
    rows = rows.withColumn("two", F.transform("words", _next("words", 1)))
    rows = rows.withColumn("four", F.transform("two", _next("two", 2)))
    rows = rows.withColumn("eight", F.slice(F.transform("four", _next("four", 4)), F.lit(1),
                                            F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    # Only texts with a repeated window are sorted, to find its places.
    rows = rows.withColumn("places", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), F.array_sort(
        F.transform("eight", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = lambda x, i: (F.coalesce(F.get(F.col("places"), i - 1)["h"] == x["h"], F.lit(False))
                          | F.coalesce(F.get(F.col("places"), i + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.array_sort(F.transform(F.filter("places", again), lambda x: x["i"])))
    covered = F.transform("starts", lambda at, i: F.least(F.coalesce(F.get(F.col("starts"), i + 1) - at, F.lit(WINDOW)),
                                                          F.lit(WINDOW)))
    repeats = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0).cast("long"))
    rest = F.col("word_chars") - F.col("lower") - F.col("upper") - F.col("digit") - F.col("n_symbols")
    classes = F.array(*(F.col(c).cast("double") for c in ("lower", "upper", "digit", "n_symbols")), rest.cast("double"))
    listed = F.aggregate("common", F.lit(0.0), lambda n, x: n + x)
    return rows.select("id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words"),
                       classes.alias("classes"),
                       F.concat("common", F.array(F.col("n_words") - listed)).alias("common"))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda n, x: n + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda n, x: n + x) / 2, F.lit(0.0)))


def language_references(counts: DataFrame) -> DataFrame:
    """The shares of both histograms over all texts of each language, one row per language."""
    total = lambda name, n: shares(F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(n))))
    longest = max(map(len, COMMON_WORDS.values())) + 1
    return counts.groupBy("lang").agg(total("classes", len(CLASSES) + 2).alias("all_classes"),
                                      total("common", longest).alias("all_common"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", min_words: int = 20,
          max_repeat_percent: int = 30, guard_words: int = 50, max_classes: float = 0.25, max_common: float = 0.26) -> DataFrame:
    """``text_counts`` of every document with ``base_failed``, both distances and ``kept``.

    A text fails by its counts if it has under ``min_words`` words or if over
    ``max_repeat_percent`` percent of them lie in repeated windows. It also goes if one of
    its histograms is further from that of its language than allowed. Texts under
    ``guard_words`` words are too short for a fair histogram and aren't judged by it.
    The references are taken from all documents.
    """
    counts = saved(text_counts(docs, id_col, text_col, lang_col))
    known = F.col("lang").isin(list(COMMON_WORDS))
    far = ((jensen_shannon(shares(F.col("classes")), F.col("all_classes")) > max_classes)
           | known & (jensen_shannon(shares(F.col("common")), F.col("all_common")) > max_common))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (counts.join(language_references(counts), "lang")
            .withColumn("class_distance", jensen_shannon(shares(F.col("classes")), F.col("all_classes")))
            .withColumn("common_distance", F.when(known, jensen_shannon(shares(F.col("common")), F.col("all_common"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~((F.col("n_words") >= guard_words) & far)))
