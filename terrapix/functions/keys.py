"""Keys that tie record files to runs and restore record order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shard_key(file: Column | str) -> Column:
    """Text after the path's last '_' and before the next '.', directory part dropped; a string."""
    k = F.substring_index(F.substring_index(_c(file), "_", -1), ".", 1)
    return F.substring_index(k, "/", -1)


def shard_number(key: Column | str) -> Column:
    """The key's digits read as a non-negative integer ('-00003' is 3)."""
    digits = F.regexp_replace(_c(key), "[^0-9]", "")
    return F.when(digits != "", digits.cast("decimal(38,0)"))


def run_folder(file: Column | str) -> Column:
    """The path before '/download/' (or '/predict/')."""
    f = _c(file)
    return (F.when(F.instr(f, "/download/") > 0, F.substring_index(f, "/download/", 1))
            .when(F.instr(f, "/predict/") > 0, F.substring_index(f, "/predict/", 1)))


def record_key(shard: Column | str, end_offset: Column | str) -> Column:
    """'shard,offset' with the offset in plain decimal."""
    return F.concat_ws(",", _c(shard), _c(end_offset).cast("string"))


def parse_record_key(key: Column | str) -> tuple[Column, Column]:
    """(shard text, offset as a 64-bit integer); a third part is ignored."""
    k = _c(key)
    return F.split_part(k, F.lit(","), F.lit(1)), F.split_part(k, F.lit(","), F.lit(2)).cast("bigint")
