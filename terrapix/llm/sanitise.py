"""Removal of personal data and of the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each value found is a protected entity.  A term written next to an entity
discloses it as far as the term occurs nowhere else: the pointwise mutual
information of term and entity, over the information content of the entity,
is 1 for a term that only ever appears with it and near 0 for common words.
Counts come from the whole corpus.  Terms above one threshold are generalised,
above a second one removed, wherever they stand in a text that holds the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.llm.tables import read_text_table
from terrapix.session import scratch_folder

LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # A match starts where a run of its characters starts or where the last match ended; possessive repeats
    # match the same text without recursion, however long it is.
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKERS = {"email": "@", "phone": "+"}
"""A character without which a text holds nothing of the kind."""

TERM = r"(?<![\p{L}\p{N}])\p{L}{4,}+(?![\p{L}\p{N}])"
CONTEXT_CHARACTERS = 48
"""Terms are taken from so many characters on either side of an entity, up to the next one of its kind."""

BLOCK = 256
"""Values summed one by one before sums of whole blocks are used."""

MIN_CONTEXTS = 3
"""Passages that must show a term beside an entity before their tie counts; one repeated in another text counts again."""

GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95

SPAN = "struct<start:bigint,end:bigint,kind:string,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, its digits added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    parts = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _with_running(df: DataFrame, values: str, combine) -> tuple[DataFrame, Column]:
    """``combine`` over the first ``n`` of an array column, as a function of ``n``, in bounded work for each use.

    Columns that functions over arrays use several times are computed once per
    row, so everything a use needs is laid out as a column before.
    """
    zero, first, blocks, before = F.lit(0).cast("long"), F.lit(1), f"{values}_blocks", f"{values}_before"

    def over(array: str, start: Column, n: Column) -> Column:
        return F.aggregate(F.slice(array, start, n), zero, combine)

    last = F.floor(F.size(values) / BLOCK).cast("int")
    df = df.withColumn(blocks, F.transform(F.sequence(F.lit(0), last), lambda b: over(values, b * BLOCK + 1, F.lit(BLOCK))))
    df = df.withColumn(before, F.transform(F.sequence(F.lit(0), F.size(blocks) - 1), lambda b: over(blocks, first, b)))

    def running(n: Column) -> Column:
        block = F.floor(n / BLOCK).cast("int")
        whole = F.when(F.size(before) > 0, F.get(before, block))
        return combine(whole, F.when(F.size(values) > 0, over(values, block * BLOCK + 1, (n % BLOCK).cast("int"))).otherwise(zero))

    return df, running


def _with_spans(df: DataFrame, matches: str, pattern: str | Column, kind: str) -> DataFrame:
    """Replace the matches of a pattern in ``text`` by spans: their places follow from the pieces between them."""
    gaps, sizes = f"{matches}_gaps", f"{matches}_sizes"
    size = F.char_length
    df = df.withColumn(gaps, F.when(F.size(matches) > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>")))
    df = df.withColumn(sizes, F.flatten(F.zip_with(gaps, matches, lambda gap, match: F.array(
        size(gap).cast("long"), F.coalesce(size(match), F.lit(0)).cast("long")))))
    df, total = _with_running(df, sizes, lambda a, b: a + b)

    def span(value: Column, i: Column) -> Column:
        start = total(2 * i + 1)
        return F.struct(start.alias("start"), (start + size(value)).alias("end"), F.lit(kind).alias("kind"), value.alias("value"),
                        F.right(F.get(gaps, i), F.lit(CONTEXT_CHARACTERS)).alias("left"),
                        F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARACTERS)).alias("right"))

    return df.withColumn(matches, F.transform(matches, span)).drop(
        gaps, sizes, f"{sizes}_blocks", f"{sizes}_before")


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, and ``entities`` with the terms around them, for every row.

    Matches of one kind do not overlap; those that fail their check are left
    out.  NULL and empty texts have none.
    """
    df = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        found = F.regexp_extract_all("text", F.lit(pattern), 0)
        if kind in MARKERS:
            found = F.when(F.contains("text", F.lit(MARKERS[kind])), found).otherwise(F.array().cast("array<string>"))
        df = df.withColumn(f"_{kind}", found)
    for kind, pattern in PATTERNS.items():
        df = _with_spans(df, f"_{kind}", F.lit(pattern), kind)
    return df.select("doc_id", "text_key", F.concat(*[_checked(F.col(f"_{k}"), k) for k in PATTERNS]).alias("entities"))


def _context_terms(entities: DataFrame) -> DataFrame:
    """One row per term beside an entity: the entity, the term and hashes of the text and the passage."""
    one = entities.select("doc_id", "text_key", F.explode("entities").alias("e"))
    sides = one.select("doc_id", "text_key", F.concat_ws(":", "e.kind", "e.value").alias("entity"),
                       F.xxhash64("e.left", "e.right").alias("passage"), F.explode(F.array("e.left", "e.right")).alias("part"))
    # a word cut off by the edge of the passage stands at its very start or end and is left out
    whole = F.regexp_replace("part", r"^[\p{L}\p{N}]+|[\p{L}\p{N}]+$", "")
    return sides.select("doc_id", "text_key", "entity", "passage",
                        F.explode(F.regexp_extract_all(whole, F.lit(TERM), 0)).alias("term")).withColumn("term", F.lower("term"))


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``entity``, ``term`` and ``disclosure`` of terms tied to an entity in enough different passages."""
    together = _context_terms(entities).groupBy("entity", "term").agg(
        F.countDistinct("text_key", "passage").alias("passages"), F.countDistinct("doc_id").alias("both")).where(
        F.col("passages") >= MIN_CONTEXTS)
    per_entity = entities.select("doc_id", F.explode("entities").alias("e")).groupBy(
        F.concat_ws(":", "e.kind", "e.value").alias("entity")).agg(F.countDistinct("doc_id").alias("with_entity"))
    per_term = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0))).alias("term")
                           ).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    texts = F.lit(float(docs.count()))
    counted = together.join(per_entity, "entity").join(per_term, "term")
    information = F.log(texts * F.col("both") / (F.col("with_term") * F.col("with_entity")))
    content = F.log(texts / F.col("with_entity"))
    return counted.select("entity", "term", F.try_divide(information, content).alias("disclosure"))


def _term_spans(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``terms``: every place of a term in a text that holds an entity it discloses."""
    spark = docs.sparkSession
    risky = disclosing_terms(docs, entities).where(F.col("disclosure") >= GENERALISE_FROM)
    held = entities.select("doc_id", "text_key", F.explode("entities").alias("e")).select(
        "doc_id", "text_key", F.concat_ws(":", "e.kind", "e.value").alias("entity")).distinct()
    kind = F.when(F.max("disclosure") >= REMOVE_FROM, "remove").otherwise("general")
    wanted = held.join(risky, "entity").groupBy("doc_id", "text_key", "term").agg(kind.alias("kind")).groupBy(
        "doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds"))
    # once written its size is known, so a small table goes to the texts and not the texts to it
    path = scratch_folder(spark, "terms")
    wanted.write.parquet(path)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(
        spark.read.schema(wanted.schema).parquet(path), ["doc_id", "text_key"])
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), 0))
    forms = texts.select("doc_id", "text_key", "text", "kinds", F.explode(F.filter(
        words, lambda w: F.map_contains_key("kinds", F.lower(w)))).alias("form"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), "form", F.lit(r"(?![\p{L}\p{N}])"))
    forms = forms.withColumn("pattern", pattern).withColumn("found", F.regexp_extract_all("text", F.col("pattern"), 0))
    places = _with_spans(forms, "found", F.col("pattern"), "term").select(
        "doc_id", "text_key", F.lower("form").alias("term"), F.element_at("kinds", F.lower("form")).alias("kind"),
        F.explode("found").alias("s"))
    return places.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("s.start", "s.end", "kind", F.col("term").alias("value"))).alias("terms"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and sorted ``spans`` (start, end, kind, value) of every row.

    Kinds are those of the patterns, and ``general`` or ``remove`` for terms
    that disclose an entity.  Positions count characters, ends are exclusive.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "entities")
    found = find_entities(docs)
    found.write.parquet(path)
    entities = spark.read.schema(found.schema).parquet(path)
    terms = _term_spans(docs, entities.where(F.size("entities") > 0))
    base = F.transform("entities", lambda e: F.struct(
        e["start"].alias("start"), e["end"].alias("end"), e["kind"].alias("kind"), e["value"].alias("value")))
    nothing = F.array().cast(f"array<{SPAN}>")
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (e["start"] <= t["start"]) & (t["end"] <= e["end"])))
    return entities.join(terms, ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", F.concat(base, F.coalesce(outside, nothing)).alias("spans"))


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind in brackets, or by nothing for ``remove``.

    Overlapping spans are replaced once, by the kind of the first.  Rows, other
    columns and NULL texts stay as they are.
    """
    spans = private_spans(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.array_sort("spans").alias("_spans")).distinct()
    joined = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumn("text", F.col("row.text")).join(
        spans, (F.col("row.doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    none = F.array().cast("array<bigint>")
    joined = joined.withColumn("_ends", F.coalesce(F.transform("_spans", lambda s: s["end"]), none)).withColumn(
        "_letters", F.when(F.size("_ends") > 0, F.split("text", "")))
    joined, reached = _with_running(joined, "_ends", lambda a, b: F.greatest(a, b))

    def letters(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("_letters", (start + 1).cast("int"), (end - start).cast("int")), "")

    def replaced(span: Column, i: Column) -> Column:
        label = F.when(span["kind"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        done = reached(i)
        return F.when(span["start"] >= done, F.concat(letters(done, span["start"]), label)).otherwise("")

    clean = F.concat(F.array_join(F.transform("_spans", replaced), ""),
                     letters(F.array_max("_ends"), F.size("_letters").cast("long")))
    changed = F.when(F.size("_ends") > 0, clean).otherwise(F.col("text"))
    return joined.select(F.col("row").withField("text", changed).alias("row")).select("row.*")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` in order of start, then of kind as the patterns are listed; comma-joined."""
    order = F.array(*[F.lit(k) for k in (*PATTERNS, "general", "remove")])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.concat_ws(",", F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms in every document: counts per kind and the list of spans."""
    found = private_spans(read_text_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(list(PATTERNS)))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
