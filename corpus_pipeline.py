"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, data folder) and returns what the next stage
reads; ``run`` writes every stage's result as Parquet in between, so a lost
executor repeats only work of the current stage.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm import decontamination, language, packing, sanitise, simhash
from terrapix.llm.tables import read_text_table
from terrapix.llm.tokens import default_vocabulary
from terrapix.session import scratch_folder


def judged_by_row(stage):
    """Let a stage that drops documents by ``doc_id`` judge every row by itself, also where ids repeat or are NULL.

    Only then are rows numbered, in a written copy, so that a repeated task sees the same numbers.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
            return stage(spark, docs, sf_dir)
        own_id = "_doc_id"
        while own_id in docs.columns:
            own_id = "_" + own_id
        numbered = docs.withColumn(own_id, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())
        path = scratch_folder(spark, "numbered-documents")
        numbered.write.parquet(path)
        kept = stage(spark, spark.read.schema(numbered.schema).parquet(path), sf_dir)
        return kept.select(*[F.col(own_id).alias(c) if c == "doc_id" else F.col(c) for c in docs.columns])
    return run


@judged_by_row
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (no text or no letter); an empty table stays empty."""
    network = language.train_network(docs)
    if network is None:  # no labels to learn languages from, which says nothing about the texts
        rejected = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select("doc_id")
    else:
        found = language.identify_languages(docs, network)
        rejected = found.where(F.col("lang_pred") == language.UNKNOWN).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


@judged_by_row
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Where ids repeat, the first row of the table stays, so identical rows are reduced to one.
    """
    groups = simhash.near_duplicate_groups(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


@judged_by_row
def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontamination.find_contamination(docs, read_text_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, in every text."""
    return sanitise.sanitise_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("personal data removal", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the last stage's rows."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
