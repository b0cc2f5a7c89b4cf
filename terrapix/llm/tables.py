"""Readers of the text tables and the word definition that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
"""White space between words: the space and the ASCII controls from tab to carriage return."""

_GAP_CHARACTERS = " \t\n\x0b\x0c\r"


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the Parquet tables ``documents``, ``benchmark`` or ``pages`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_GAP_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
