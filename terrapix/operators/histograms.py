"""Histogram matching: bring each group's values to the distribution of all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package

ROWS_PER_PART = 500_000
"""Rows of one reference that are matched in one call; a larger reference is divided by group."""


def _match(group: list[str], columns: list[str]):
    def match(rows, counts):
        import numpy as np
        import pyarrow as pa

        member = np.zeros(rows.num_rows, dtype=np.int64)
        for g in group:
            codes = rows.column(g).combine_chunks().dictionary_encode("encode")
            member = np.unique(member * (len(codes.dictionary) + 1) + codes.indices.to_numpy(), return_inverse=True)[1]
        kind, value, n = (counts.column(c).to_numpy() for c in ("_column", "_value", "_n"))
        for i, c in enumerate(columns):
            at = np.flatnonzero(kind == i)
            at = at[np.argsort(value[at])]
            tops, place = np.cumsum(n[at]), rows.schema.get_field_index(c)
            known = np.flatnonzero(rows.column(c).is_valid().to_numpy()) if len(at) else at
            own = rows.column(c).fill_null(0).to_numpy()
            known = known[np.lexsort((own[known], member[known]))]
            result, missing = np.zeros(rows.num_rows, dtype=own.dtype), np.ones(rows.num_rows, dtype=bool)
            if len(known):
                m, v, last = member[known], own[known], len(known)
                first_of = np.flatnonzero(np.r_[True, m[1:] != m[:-1]])
                sizes = np.diff(np.r_[first_of, last])
                runs = np.flatnonzero(np.r_[True, (m[1:] != m[:-1]) | (v[1:] != v[:-1])])
                up_to = np.repeat(np.r_[runs[1:], last], np.diff(np.r_[runs, last])) - np.repeat(first_of, sizes)
                size, whole = np.repeat(sizes, sizes), int(tops[-1])
                # whole * up_to / size, rounded up, in parts that stay within 64 bits
                rank = whole // size * up_to + (whole % size * up_to + size - 1) // size
                result[known], missing[known] = value[at][np.searchsorted(tops, rank)], False
            rows = rows.set_column(place, rows.schema.field(c), pa.array(result, mask=missing))
        return rows.drop_columns(["_part"])
    return match


def match_histograms(rows: DataFrame, reference: list[str], group: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with the integers in ``columns`` brought from their group's distribution to that of their reference.

    A value becomes the smallest one of the reference whose share of values up to it
    is at least the value's share in its group; NULL stays NULL.  Shares are compared as whole ranks.

    Only the counts of a reference's values are gathered for all its groups.  The rows stay whole and are exchanged
    once, to be ranked beside those counts: a call sees one group, or several up to ``ROWS_PER_PART`` rows.
    """
    ship_package(rows.sparkSession)
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).alias("_value")) for i, c in enumerate(columns)]))
    counts = rows.dropna(subset=reference).select(*reference, values).where("_value IS NOT NULL").groupBy(
        *reference, "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*reference, "_column").agg(F.sum("_n").alias("_n")).groupBy(*reference).agg(
        F.ceil(F.max("_n") / ROWS_PER_PART).cast("int").alias("_parts"))  # one number per reference
    part = F.pmod(F.xxhash64(*group), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part")
    placed = rows.join(F.broadcast(sizes), reference, "left").select(*rows.columns, part)
    spread = counts.join(F.broadcast(sizes), reference).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    spread = spread.toDF(*spread.columns)  # columns of its own, since both sides come from the same rows
    return placed.groupBy(*reference, "_part").cogroup(spread.groupBy(*reference, "_part")).applyInArrow(
        _match(group, columns), rows.schema)
