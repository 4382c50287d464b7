"""Quality rules by how far a document's make-up lies from its language's.

Each document gets two histograms: the kinds of its characters, and how often it
uses the commonest words of its language. The mean histograms of a language's
documents are its reference. A document far from them by Jensen-Shannon distance is
not prose: tables, shouting, symbol soup or one word over and over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ("der", "die", "und", "den", "das", "in", "zu", "ist"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "las"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un"),
}
#: Kinds of characters as patterns; all others are lower-case letters and the like.
CHARACTER_KINDS = (r"[\x20\x09-\x0D]", r"\p{Lu}", "[0-9]", "[#*$%&|<>]", r"[!-/:-@\[-`{-~&&[^#*$%&|<>]]")
BLANK = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for all its uses."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window that the list holds twice or more."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = let(ranked, lambda s: F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
                                               | F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda x: x["k"])), zero, lambda a, k: F.struct(
            (k + n).alias("end"), (a["n"] + k + n - F.greatest(a["end"], k)).alias("n")), lambda a: a["n"])

    hashes = let(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda k: F.xxhash64(*(F.get(w, k + j - 1) for j in range(n)))))
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > n, repeated).otherwise(0).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms that each sum to 1."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def profile(docs: DataFrame) -> DataFrame:
    """Word, line and character counts of each whole text, and its two histograms."""
    known = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("other")
    common = F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))), F.lit("other"), F.array().cast("array<string>"))
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", known.alias("language"), text.alias("text"), F.filter(F.split(text, BLANK), lambda w: w != "").alias("words"))
    lines = let(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = split.select("doc_id", "language", F.size("words").cast("long").alias("n_words"), F.length("text").cast("long").alias("n_chars"),
                           F.array(*(F.regexp_count("text", F.lit(k)) for k in CHARACTER_KINDS)).alias("kinds"), lines.cast("long").alias("n_dup_lines"),
                           repeated_window_words(F.col("words")).alias("n_repeat_words"),
                           let(F.filter("words", lambda w: w.isin(*{w for v in COMMON_WORDS.values() for w in v})), lambda found: F.transform(
                               F.element_at(common, F.col("language")), lambda c: F.size(F.filter(found, lambda w: w == c)))).alias("common"))
    total = lambda counts: F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    shares = lambda counts, whole: F.transform(F.concat(counts, F.array((whole - total(counts)).cast("int"))), lambda n: n / F.greatest(whole, F.lit(1)))
    return counted.select("doc_id", "language", "n_words", (F.col("n_chars") - F.col("kinds")[0]).alias("word_chars"), F.col("kinds")[3].cast("long").alias("n_symbols"),
                          "n_dup_lines", "n_repeat_words", shares(F.col("kinds"), F.col("n_chars")).alias("characters"), shares(F.col("common"), F.col("n_words")).alias("usage"))


def judge(docs: DataFrame, min_words: int = 50, max_distance: float = 0.15, allowance: float = 0.25) -> DataFrame:
    """Keep or reject each document by length, repetition and distance from its language.

    docs: doc_id, lang, text. Documents under ``min_words`` words, or with over half
    of their words in repeated three-word windows, fail the base rules; null and empty
    texts are among them. The others are kept if the mean of their two distances is at
    most ``max_distance`` plus ``allowance / sqrt(words)``, as short texts scatter more. References are means over all documents that pass these, by
    language; a language without a word list, or null, is judged with all others of
    the kind, by characters alone. Repeated rows are judged alike. Returns a row per row.
    """
    profiles = written(profile(docs), "profiles").withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    means = lambda c, n: F.array(*(F.avg(F.get(c, F.lit(k))) for k in range(n)))
    reference = profiles.filter(~F.col("base_failed")).groupBy("language").agg(
        means("characters", len(CHARACTER_KINDS) + 1).alias("usual_characters"), F.filter(means("usage", 9), lambda x: x.isNotNull()).alias("usual_usage"))
    # one row per listed language, and one for the others
    compared = profiles.join(F.broadcast(reference), "language", "left")
    return (compared.withColumn("character_distance", divergence(F.col("characters"), F.col("usual_characters")))
            .withColumn("usage_distance", divergence(F.col("usage"), F.col("usual_usage")))
            .withColumn("usage_distance", F.when(F.col("language") != "other", F.col("usage_distance")))
            .withColumn("kept", ~F.col("base_failed") & (
                (F.col("character_distance") + F.coalesce("usage_distance", "character_distance")) / 2 <= max_distance + allowance / F.sqrt("n_words")))
            .drop("characters", "usage", "usual_characters", "usual_usage", "language"))


def prose_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like prose of their language, with the counts behind the verdict."""
    judged = judge(read_table(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"),
                         "character_distance", "usage_distance")
