"""How the sources of each language differ in their words.

Identical texts of a language are collapsed first: each different text is
split into terms once, and its counts are added to every source that holds it,
as often as the source does.  Sources are then compared through the terms they
use; a term that neither uses is only counted.

Shares are whole numbers of a billionth and all sums are exact, so the result
does not depend on how the work is divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table
from terrapix.session import scratch_folder

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
"""Documents of a language that must hold a term."""
TOP_TERMS = 200
"""Terms reported for each source."""

BLOCK_COUNTS = 1 << 18
"""Counts compared together in one task."""
CELLS_AT_ONCE = 1 << 21

_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
"""Letters stay, A to Z in lower case; other ASCII characters separate terms."""


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Each different text of a language once: ``lang``, ``text`` and ``holders``, its sources with their copies.

    ``holders`` has one entry per source at most.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn(
        "content", F.unhex(F.sha2("text", 256)))
    texts = named.groupBy("lang", "content").agg(F.any_value("text").alias("text"))
    copies = named.groupBy("lang", "content", "source").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "content").agg(
        F.collect_list(F.struct("source", "n")).alias("holders"))
    return texts.join(copies, ["lang", "content"]).select("lang", "text", "holders")


def _count_terms(batches):
    """Occurrences and documents of every term per language and source."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        texts = pa.array([t.encode("utf-8", "replace").translate(_FOLD) for t in batch.column("text").to_pylist()],
                         pa.binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(texts)
        terms, owner = pc.list_flatten(split), pc.list_parent_indices(split)
        filled = pc.not_equal(terms, "")
        terms, owner = terms.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy().astype(np.int64)
        names, width = terms.dictionary, max(len(terms.dictionary), 1)
        found, times = np.unique(owner * width + terms.indices.to_numpy(), return_counts=True)
        groups, held, copies, holders = {}, [], [], []
        for lang, sources in zip(batch.column("lang").to_pylist(), batch.column("holders").to_pylist()):
            held += [groups.setdefault((lang, s["source"]), len(groups)) for s in sources]
            copies += [s["n"] for s in sources]
            holders.append(len(sources))
        holders = np.array(holders, np.int64)
        begins = np.cumsum(holders) - holders
        text, term = found // width, found % width
        row = np.repeat(np.arange(len(found)), holders[text])
        entry = np.arange(len(row)) - np.repeat(np.cumsum(holders[text]) - holders[text], holders[text]) + begins[text[row]]
        key, n = np.array(held, np.int64)[entry] * width + term[row], np.array(copies, np.int64)[entry]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        if not len(heads):
            continue
        key, group = key[order][heads], list(groups)
        places = pa.array(key // width)
        yield pa.RecordBatch.from_arrays(
            [pa.array([g[0] for g in group]).take(places), pa.array([g[1] for g in group]).take(places),
             names.take(pa.array(key % width)).cast(pa.string()),
             pa.array(np.add.reduceat((times[row] * n)[order], heads)), pa.array(np.add.reduceat(n[order], heads))],
            names=["lang", "source", "term", "n", "documents"])


def kept_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every frequent term per language and source, and ``total``, those of the whole language."""
    ship_package(docs.sparkSession)
    counts = collapsed_texts(docs).mapInArrow(
        _count_terms, "lang string, source string, term string, n bigint, documents bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")  # one row per source at most
    return counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("total"),
                         F.sum("documents").over(term).alias("_documents"),
                         (F.col("source") == F.min("source").over(term)).alias("leads")).where(
        F.col("_documents") >= MIN_DOCUMENTS).drop("_documents")


def _share(count: str, total: str) -> Column:
    """The share of ``count`` in ``total`` plus the number of terms, one added to every count."""
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(19, 0)) * {SCALE}) div CAST({total} + terms AS DECIMAL(20, 0))")


def _compare_sources(key, counts, sources):
    """Divergence of every source from every other over one block of terms."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = sources["source"].combine_chunks()
    base = sources["base"].to_numpy().astype(np.int64)
    n = len(names)
    total = np.zeros((n, n), np.int64)

    def gain(p, q):
        return (p - q) * (p - q) // q

    if counts.num_rows:
        source = pc.index_in(counts["source"].combine_chunks(), names).to_numpy()
        term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        share = counts["share"].to_numpy()
        order = np.argsort(term, kind="stable")
        source, term, share = source[order], term[order], share[order]
        step = max(1, CELLS_AT_ONCE // n)
        for begin in range(0, int(term[-1]) + 1, step):
            part = slice(*np.searchsorted(term, [begin, begin + step]))
            rows, columns = source[part], term[part] - begin
            width = min(step, int(term[-1]) + 1 - begin)
            shares = np.repeat(base[:, None], width, 1)
            shares[rows, columns] = share[part]
            used = np.zeros(shares.shape, bool)
            used[rows, columns] = True
            for i in range(n):
                # as if the source used no term: equal shares of the other source are compared once
                values, times = np.unique(shares[i], return_counts=True)
                total[:, i] += (gain(base[:, None], values[None]) * times).sum(1)
                # the terms it uses
                other, own = shares[:, used[i]], shares[i, used[i]]
                total[i] += (gain(own[None], other) - gain(base[i], other)).sum(1)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": total[a, b]})


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds the divergence of a source from every other source of
    its language, part ``term`` the terms that set it apart from the language.
    NULL texts, languages and sources count as empty.  Sources without terms are
    compared too; a language without frequent terms has values of 0.  Every row
    counts as a document, so repeated rows count again.  Ties go by name.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "source-terms")
    found = kept_terms(docs)
    found.write.parquet(path)
    kept = spark.read.schema(found.schema).parquet(path)
    languages = kept.groupBy("lang").agg(
        F.count_if("leads").alias("terms"), F.sum("n").alias("language_n"),
        F.ceil(F.count(F.lit(1)) / BLOCK_COUNTS).alias("blocks"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left").join(
        languages, "lang", "left").na.fill({"source_n": 0, "language_n": 0, "terms": 0, "blocks": 1})
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "source_n").alias("share"), _share("total", "language_n").alias("overall"), "blocks")

    term_values = shares.where("share > overall").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - overall) * (share - overall) div overall").alias("value"))
    bases = groups.select("lang", "source", F.when(F.col("terms") > 0, _share("0L", "source_n")).otherwise(1).alias("base"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    by_block = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share")
    pair_values = by_block.groupBy("lang", "block").cogroup(bases.groupBy("lang", "block")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pair_values.select("*", rank).unionByName(term_values.select("*", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of all sources of the documents, per language."""
    return source_divergence(read_text_table(spark, root, "documents"))
