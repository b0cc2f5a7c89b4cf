"""Licence notices: single lines of a text that name a licence."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.tables import read_text_table

LICENSE_PHRASES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
"""How notices name each licence."""

LINE_END = r"\r\n|\r|\n"


def notice_pattern(phrases: list[str]) -> str:
    """A pattern for any of ``phrases`` as whole words, in any case of A to Z and with any white space between words."""
    forms = "|".join(r"\p{IsWhite_Space}+".join(re.escape(word) for word in phrase.split()) for phrase in phrases)
    return rf"(?i)(?<![\p{{L}}\p{{Nd}}])(?:{forms})(?![\p{{L}}\p{{Nd}}])"


def find_license_notices(docs: DataFrame, licenses: dict[str, list[str]] = LICENSE_PHRASES) -> DataFrame:
    """``doc_id``, ``license``, the number of ``lines`` that name it and the ``first_line`` (from 1) that does.

    A line may name several licences; a phrase broken over two lines is not
    found.  NULL and empty texts give no row, repeated rows are read one by one,
    and other columns of ``docs`` are ignored.  Only texts that hold a phrase
    are split into lines, and no row leaves its task.
    """
    patterns = {name: notice_pattern(phrases) for name, phrases in licenses.items() if phrases}
    if not patterns:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).cast("bigint").alias("lines"),
                           F.lit(0).cast("bigint").alias("first_line")).limit(0)
    named = F.lit(False)
    for pattern in patterns.values():
        named = named | F.col("text").rlike(pattern)
    lines = docs.where(named).select("doc_id", F.split("text", LINE_END).alias("_lines"))

    def numbers(pattern: str):
        return F.array_compact(F.transform("_lines", lambda line, i: F.when(line.rlike(pattern), i + 1)))

    found = lines.select("doc_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("license"), numbers(pattern).alias("at")) for name, pattern in patterns.items()])).alias("f"))
    return found.where(F.size("f.at") > 0).select(
        "doc_id", "f.license", F.size("f.at").cast("bigint").alias("lines"), F.col("f.at")[0].cast("bigint").alias("first_line"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_license_notices(read_text_table(spark, root, "documents"))
