"""Rule-based quality filter: a threshold table evaluated as one Spark projection.

Each text is reduced to a few counts (length, symbols, stop words, repeated
lines and phrases).  A table of rules then bounds ratios of those counts; the
table is compiled into a single projection, so a new rule is a new row and no
user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.tables import read_text_table, words_of

SYMBOLS = r"[#*$%&|<>]"

STOP_WORDS = [
    # English
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "by", "at", "this",
    # French
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "dans", "est", "pour",
    # German
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf",
    # Spanish
    "el", "los", "las", "en", "y", "por", "con", "una", "para", "se", "del",
]
"""Frequent function words of the four languages the corpus holds."""


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``numerator / denominator`` lies within [low, high]."""

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = [
    Rule("mean_word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.5),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.01),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", high=0.5),
]

POSITION_BITS = 24
"""Low bits of a packed phrase that hold its position (texts of up to 16.7 million words)."""


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word phrases that occur at least twice in the text.

    Phrases are packed as (hash, position) longs and sorted, which puts equal
    phrases side by side; neighbours with equal hashes are compared word by word.
    """
    position_mask = (1 << POSITION_BITS) - 1
    hash_mask = F.lit(~position_mask).cast("long")

    def at(i: Column, k: int) -> Column:
        return F.get(F.col("words"), (i + k).cast("int"))

    packed = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(at(i, 0), at(i, 1), at(i, 2)).bitwiseAND(hash_mask).bitwiseOR(i.cast("long"))))
    df = df.withColumn("_phrases", F.sort_array(F.coalesce(packed, F.array().cast("array<bigint>"))))

    def same(x: Column, i: Column) -> Column:
        other = F.get(F.col("_phrases"), i)
        p, q = (v.bitwiseAND(F.lit(position_mask).cast("long")) for v in (x, other))
        return F.coalesce((x.bitwiseAND(hash_mask) == other.bitwiseAND(hash_mask))
                          & (at(p, 0) == at(q, 0)) & (at(p, 1) == at(q, 1)) & (at(p, 2) == at(q, 2)), F.lit(False))

    repeated = F.filter("_phrases", lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        repeated, lambda x: x.bitwiseAND(F.lit(position_mask).cast("long")))))
    widths = F.transform("_starts", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get(F.col("_starts"), i + 1) - p, F.lit(3).cast("long"))))
    return df.withColumn("n_repeat_words", F.aggregate(widths, F.lit(0).cast("long"), lambda a, b: a + b))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts that rules refer to, one row per input row.

    A NULL or blank text has no words, so every count except ``n_lines`` is 0.
    Repeated lines are lines with a word that equal an earlier line of the text.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    df = docs.select("doc_id", source.alias("_text"), words_of(F.col(text)).alias("words"))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = _repeated_words(df)
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def compile_rules(rules: list[Rule]) -> Column:
    """The names of the rules a row breaks, as one array expression.

    A ratio over zero has no value and breaks no rule.
    """
    broken = []
    for rule in rules:
        ratio = F.try_divide(F.col(rule.numerator).cast("double"), F.col(rule.denominator).cast("double"))
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (ratio < rule.low)
        if rule.high is not None:
            outside = outside | (ratio > rule.high)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_quality_rules(docs: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and the broken rules of every row of ``docs``.

    ``base_failed`` marks texts of under 50 words and texts more than half of
    whose words lie in repeated phrases.  Rows with equal ``doc_id`` are judged
    separately; an empty table gives an empty result.
    """
    stats = text_statistics(docs)
    judged = stats.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "broken_rules": compile_rules(rules)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules applied to every document."""
    return apply_quality_rules(read_text_table(spark, root, "documents"))
