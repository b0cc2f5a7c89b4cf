"""Licence recognition by canonical digests.

Texts that differ only in case, punctuation, spacing, line breaks, copyright
notices or accepted spelling variants have the same canonical form.  The digest of that
form joins texts to a table of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.license_texts import LICENSE_TEXTS, entire_licenses
from terrapix.llm.tables import read_text_table

EQUIVALENT_WORDS = {
    # Spelling variants that licence matching treats as the same word.
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "centre": "center", "copyright holder": "copyright owner", "emphasise": "emphasize", "favour": "favor",
    "fulfil": "fulfill", "https": "http", "initialise": "initialize", "labelling": "labeling", "licence": "license",
    "licences": "licenses", "licenced": "licensed", "maximise": "maximize", "modelled": "modeled",
    "non commercial": "noncommercial", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "sub license": "sublicense", "utilisation": "utilization", "whilst": "while",
}

NOTICE = r"(?i)licen[cs]|copyright|permission|public domain|warrant"
"""Lines worth a digest of their own; every known text mentions one of these."""

HOLDER_NAMES = (
    # places where a licence names its holder: texts differ there in the name only
    r"( neither the names? of| is provided by| in no event shall) (?:[^ ]+ ){1,20}?(?=nor the names of |as is |be liable )"
    # addresses of the Free Software Foundation, which changed while its licences did not
    r"| (?:59 temple place(?: suite 330)?|51 franklin st(?:reet)?(?: fifth floor)?|675 mass ave cambridge) "
    r"(?:boston )?ma [0-9]{5}(?: [0-9]{4})?(?: usa)? ")
"""Parts of the words of a licence that say nothing about its terms."""

AFTER_NOTICE = (r"all rights reserved|permission (?:is|to)\b|redistribution and use|everyone is permitted|"
                r"(?:licen[cs]ed|released|distributed) under|th(?:is|e) (?:program|library|software|work|file)\b|"
                r"\w+ comes with absolutely no warranty")
"""How the text after a copyright notice begins, should both stand on one line."""

COPYRIGHT_NOTICE = (
    # the word with a sign or a year, or a sign with a year, then the holder; "copyright holders" in a sentence is no notice
    r"(?<![\p{L}\p{N}])(?:copyright[ \t:]*(?:\(c\)|©|[\[<{(]?(?:[12][0-9]{3}|yyyy|year)\b)|(?:\(c\)|©)[ \t]*[12][0-9]{3}\b)"
    rf"[^\n]{{0,200}}?(?:\n[ \t]*<[^\n>]*>)?(?=\n|\z|(?<![\p{{L}}\p{{N}}])(?:{AFTER_NOTICE}))"
    # or a short line that begins with the word and is a paragraph of its own
    rf"|(?:\A|(?<=\n)[ \t]*\n)[^\p{{L}}\p{{N}}\n]*copyright [^\n]{{1,80}}(?=\s*\z|\n[ \t]*\n|\n[ \t]*(?:{AFTER_NOTICE}))")


def canonical_text(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright notices and with one spelling."""
    lower = F.replace(F.lower(text), F.lit("\r"), F.lit(""))
    lines = F.regexp_replace(lower, COPYRIGHT_NOTICE, " ")
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    words = F.replace(words, F.lit(" all rights reserved "), F.lit(" "))
    words = F.regexp_replace(words, HOLDER_NAMES, "$1 ")
    for variant, word in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {word} "))
    return F.btrim(words)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that the library knows: ``license_id`` and ``text``."""
    return spark.createDataFrame([*LICENSE_TEXTS, *entire_licenses()], "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Match whole texts, and whole lines inside texts, with known licences.

    One row per ``doc_id``: ``text_digest`` of the canonical text (NULL for a
    NULL text), ``license_id`` when the entire text is a known licence, and
    ``line_licenses``, the sorted licences that stand alone on a line.  Repeated
    rows of a ``doc_id`` are read together.  Of known entries with one digest,
    the first ``license_id`` counts; known texts without words match nothing.
    """
    digests = (known.select("license_id", canonical_text(F.col("text")).alias("form"))
               .where("form <> ''").groupBy(F.sha2("form", 256).alias("digest"))
               .agg(F.min("license_id").alias("known_id")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(NOTICE))
    parts = docs.select(
        "doc_id", F.posexplode_outer(F.concat(F.array("text"), F.coalesce(lines, F.array().cast("array<string>")))))
    hashed = parts.select("doc_id", (F.col("pos") == 0).alias("whole"),
                          F.sha2(canonical_text(F.col("col")), 256).alias("digest"))
    return (hashed.join(digests, "digest", "left").groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.min(F.when(F.col("whole"), F.col("known_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("known_id")))).alias("line_licenses")))


def document_licenses(spark: SparkSession, root: str, further: str | None = None) -> DataFrame:
    """Known licences found in every document.

    ``further`` names a table below ``root`` with more licences to look for (license_id, text).
    """
    known = known_licenses(spark)
    if further is not None:
        known = known.unionByName(read_text_table(spark, root, further).select("license_id", "text"))
    return scan_licenses(read_text_table(spark, root, "documents"), known)
