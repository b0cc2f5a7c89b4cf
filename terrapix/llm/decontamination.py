"""Benchmark decontamination as a prefix-filtered set join.

Each benchmark item is cut into windows of 13 words (a shorter item is one
window).  A window is a set of three-word shingles; a text can contain it only
if it contains the window's rarest shingle, so that one is looked up in the
texts.  The shingle's position then fixes where the window would have to start
and end; what lies within the text is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
SLICE_CHARACTERS = 4_000_000
"""Benchmark text that one pass looks for; a larger benchmark takes several passes over the texts."""

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 32 for b in range(256))
"""Lower-cases A to Z and turns every byte that is no letter, digit or part of a longer character into a space."""


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()


class WindowIndex:
    """Windows of benchmark items under their rarest shingle."""

    def __init__(self, items: list[tuple[int, str]]):
        owners = defaultdict(set)
        for item_id, text in items:
            words = plain_words(text)
            for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
                owners[tuple(words[i:i + WINDOW_WORDS])].add(item_id)
        shingles = {w: [b" ".join(w[i:i + SHINGLE_WORDS]) for i in range(max(1, len(w) - SHINGLE_WORDS + 1))]
                    for w in owners}
        common = Counter(s for parts in shingles.values() for s in set(parts))
        self.owners = {w: sorted(ids) for w, ids in owners.items()}
        self.prefixes = defaultdict(list)  # shingle -> (position in the window, window)
        self.short = defaultdict(list)  # the same for windows of fewer words than a shingle
        for window, parts in shingles.items():
            at = min(range(len(parts)), key=lambda i: (common[parts[i]], parts[i]))
            (self.prefixes if len(window) >= SHINGLE_WORDS else self.short)[parts[at]].append((at, window))

    def find(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """Number of words, positions of the words inside a window, and items with a window in the text."""
        words = plain_words(text)
        hits, items = set(), set()

        def verify(position: int, candidates) -> None:
            for at, window in candidates:
                start = position - at
                if start >= 0 and start + len(window) <= len(words) and tuple(words[start:start + len(window)]) == window:
                    hits.update(range(start, start + len(window)))
                    items.update(self.owners[window])

        joined = b" ".join(words)
        if self.prefixes:
            get = self.prefixes.get
            for i, found in enumerate(map(get, map(b" ".join, zip(words, words[1:], words[2:])))):
                if found:
                    verify(i, found)
        for shingle, candidates in self.short.items():
            if shingle in joined:
                parts = shingle.split()
                for i in range(len(words) - len(parts) + 1):
                    if words[i:i + len(parts)] == parts:
                        verify(i, candidates)
        return len(words), sorted(hits), sorted(items)


def _find_windows(items):
    def run(batches):
        import pyarrow as pa

        index = WindowIndex(items.value)
        for batch in batches:
            found = [index.find(t.as_py()) for t in batch.column(1)]
            words, hits, ids = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array(ids, pa.list_(pa.int64()))], names=["doc_id", "n_words", "hits", "items"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids) and ``contaminated``, one row per ``doc_id``.

    A text is contaminated when at least a twentieth of its words lie in
    benchmark windows.  NULL and empty texts have no words and are clean;
    items without words are never found; repeated rows of a ``doc_id`` count as
    one; with an empty benchmark every text is clean.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = size // SLICE_CHARACTERS + 1
    found = None
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in part])
        hits = docs.select("doc_id", "text").mapInArrow(
            _find_windows(shared), "doc_id bigint, n_words bigint, hits array<bigint>, items array<bigint>")
        found = hits if found is None else found.union(hits)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.size("hits") > 0, F.col("hits"))))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.size("items") > 0, F.col("items"))))).alias("items"))
    n_hit = F.size("hits").cast("long")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "items",
                         ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, the items as a digest of their sorted ids."""
    found = find_contamination(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), "contaminated")
