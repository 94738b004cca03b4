"""Sets of whole-number keys as bitmaps, for distinct counts that can be added up.

Distinct counts of parts don't add up to that of the whole, since parts share
keys. Their sets do: merged, they give the exact count of any coarser group.
A set is stored as rows of 32,768 keys each, one bit a key, so it stays far
smaller than the lines that it was built from, and applying lines twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_sets(rows: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """The set of ``key`` values of each group: the columns ``by``, bucket and bits. NULL keys are in no set."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(*by, F.bitmap_bucket_number(key).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits"))
    )


def merge_key_sets(sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sets of coarser groups, or of stored and new sets stacked: one set for each group of ``by``."""
    return sets.groupBy(*by, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def set_sizes(sets: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """How many different keys each group of ``by`` has, exactly, as column ``name``."""
    merged = merge_key_sets(sets, by)
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("bits")).cast("bigint").alias(name))
