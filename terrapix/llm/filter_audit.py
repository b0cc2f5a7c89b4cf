"""How document filters interact: what each would remove in every order of application.

Each filter is a relation of the ids that fail it.  A filter that runs after
others removes its own failing ids without theirs, a left-anti join; what a
removal costs in labelled documents is its left-semi join with the labelled ids.
What a filter removes depends only on which filters ran before, not on their
order, so every set of earlier filters is joined once and serves all orders.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table
from terrapix.session import scratch_folder

FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = "ABCDE"
"""Under 200 words; under half of them different; over 3 % capitals; any of the symbols; text of a smaller doc_id."""

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOL_CHARACTERS = b"#$%&*|"
CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))


def failed_checks(text: str | None) -> str:
    """The letters of the filters that a text fails on its own; NULL counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    failed = FEW_WORDS if len(words) < MIN_WORDS else ""
    if 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words):
        failed += REPETITIVE
    if 100 * (len(data) - len(data.translate(None, CAPITAL_LETTERS))) > MAX_CAPITAL_PERCENT * len(text or ""):
        failed += CAPITALS
    if len(data.translate(None, SYMBOL_CHARACTERS)) < len(data):
        failed += SYMBOLS
    return failed


def _check(batches):
    import hashlib

    import pyarrow as pa

    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array([failed_checks(t) for t in texts], pa.string()),
             pa.array([hashlib.sha256((t or "").encode("utf-8", "replace")).digest() for t in texts], pa.binary())],
            names=["doc_id", "part", "failed", "content"])


def failing_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents as (doc_id, part) and the stored relations of failing ids as (filter, doc_id, part).

    The part is the language, NULL as an empty string.  Rows that repeat a
    ``doc_id`` are one document, in the part that sorts first, which fails what
    any of its rows fails; rows without an id are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_folder(spark, "filter-audit")
    checked = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        _check, "doc_id bigint, part string, failed string, content binary")
    checked.write.parquet(f"{path}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{path}/checked")
    members = checked.groupBy("doc_id").agg(F.min("part").alias("part"))
    firsts = checked.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    # the first holder of a text is no copy; joining on ids keeps the copies of one text apart
    copies = members.join(firsts, "doc_id", "left_anti").select(F.lit(COPY).alias("filter"), "doc_id")
    own = checked.select(F.explode(F.split("failed", "")).alias("filter"), "doc_id").where("filter <> ''").distinct()
    own.unionByName(copies).join(members, "doc_id").write.partitionBy("filter").parquet(f"{path}/failing")
    return members, spark.read.schema("doc_id bigint, part string, filter string").parquet(f"{path}/failing")


def _earlier_sets(filters: str) -> Column:
    """Every set of other filters that may have run before ``filter``, as sorted letters."""
    sets = ["".join(c) for n in range(len(filters)) for c in combinations(sorted(filters), n)]
    return F.filter(F.array(*map(F.lit, sets)), lambda s: ~F.contains(s, F.col("filter")))


def removals(failing: DataFrame, labels: DataFrame, filters: str) -> DataFrame:
    """Per part, filter and set of earlier filters: documents removed, and the good and toxic ones among them."""
    def labelled(kind: str, condition: str) -> DataFrame:
        return failing.join(labels.where(condition).select("doc_id"), "doc_id", "left_semi").withColumn("kind", F.lit(kind))

    counted = failing.withColumn("kind", F.lit("removed")).unionByName(labelled("good_lost", "quality = 1")).unionByName(
        labelled("toxic_lost", "toxic = 1"))
    left = counted.withColumn("earlier", F.explode(_earlier_sets(filters)))
    for name in filters:
        gone = failing.where(F.col("filter") == name).select(F.col("doc_id").alias("_gone"))
        left = left.join(gone, (F.col("doc_id") == F.col("_gone")) & F.contains("earlier", F.lit(name)), "left_anti")
    kinds = [F.count_if(F.col("kind") == k).alias(k) for k in ("removed", "good_lost", "toxic_lost")]
    return left.groupBy("part", "filter", "earlier").agg(*kinds)


def filter_interactions(members: DataFrame, failing: DataFrame, labels: DataFrame,
                        filters: str = FEW_WORDS + REPETITIVE + CAPITALS + SYMBOLS + COPY) -> DataFrame:
    """One row per part, order of the filters and step, with zeros where nothing happens.

    ``members`` holds every document (doc_id, part), ``failing`` the ids that
    fail each filter.  ``redundant`` counts failing documents that an earlier
    filter removed, ``unique_fails`` those that fail no other filter, and
    ``shapley`` the filter's removals over all orders.  Labels of unknown
    documents and NULL labels count for nothing; no document gives no row.
    """
    spark, n = members.sparkSession, len(filters)
    found = removals(failing, labels, filters)
    path = scratch_folder(spark, "filter-removals")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)  # at most 16 rows per part and filter
    steps = spark.createDataFrame(
        [("".join(order), i + 1, order[i], "".join(sorted(order[:i]))) for order in permutations(filters) for i in range(n)],
        "filter_order string, step int, filter string, earlier string")
    orders_with = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.length("earlier") + 1)
    others = F.length("earlier") == n - 1
    totals = found.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("earlier") == "", F.col("removed"))).alias("failing"),
        F.sum(F.when(others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders_with).alias("shapley"))
    rows = members.groupBy("part").agg(F.count(F.lit(1)).alias("documents")).select(
        "part", "documents", F.explode(F.array(*map(F.lit, filters))).alias("filter")).join(steps, "filter")
    rows = rows.join(found, ["part", "filter", "earlier"], "left").join(totals, ["part", "filter"], "left").na.fill(0)
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - so_far).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of five quality filters over all documents, per language."""
    members, failing = failing_ids(read_text_table(spark, root, "documents"))
    return filter_interactions(members, failing, read_text_table(spark, root, "labels"))
