"""Small relational building blocks used across the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort on (column, descending) pairs; NULLs go last in both directions."""
    return df.orderBy(*[F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in keys])


def top_k(df: DataFrame, by: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken on ``tie_keys`` ascending, NULLs last.

    Planned as a bounded top-k (each task keeps k rows), not a full sort.
    """
    return sort_rows(df, [(by, True), *[(t, False) for t in tie_keys]]).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], by: str, k: int, tie_keys: Sequence[str] = (),
                    rank_col: str = "Rank") -> DataFrame:
    """The ``k`` rows with the largest ``by`` in each group, numbered 1..k in ``rank_col``."""
    order = [F.desc_nulls_last(by), *[F.asc_nulls_last(t) for t in tie_keys]]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def append_unknown_member(dim: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append one literal row (typed like ``dim``) without checking whether its key exists."""
    spark = dim.sparkSession
    types = {f.name: f.dataType for f in dim.schema.fields}
    row = spark.range(1).select(*[F.lit(values.get(c)).cast(types[c]).alias(c) for c in dim.columns])
    return dim.unionByName(row)


def labelled_counts(frames: Mapping[str, DataFrame], label: str = "Mart", count: str = "Rows") -> DataFrame:
    """One row per named DataFrame with its row count, stacked."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(count)).select(F.lit(name).alias(label), count)
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
