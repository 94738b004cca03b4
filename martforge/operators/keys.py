"""Surrogate keys for rows that arrive without one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.sequence import global_sequence


def assign_surrogate_keys(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Give rows whose ``key`` is NULL new keys max(existing) + 1, + 2, ... in ``order_by`` order.

    Keyed rows keep their key. With no existing key the first new key is 1.
    Numbering runs on range partitions of the unkeyed rows (no single-task
    window); only the current maximum key, one number, reaches the Spark driver.
    """
    key_type = df.schema[key].dataType
    current = df.agg(F.max(key).alias("m")).first()["m"]
    start = int(current) if current is not None else 0
    keyed = df.where(F.col(key).isNotNull())
    unkeyed = df.where(F.col(key).isNull())
    numbered = global_sequence(unkeyed, [F.asc_nulls_last(c) for c in order_by], index_col="__new_key")
    assigned = numbered.withColumn(key, (F.col("__new_key") + F.lit(start)).cast(key_type)).drop("__new_key")
    return keyed.unionByName(assigned.select(*df.columns))
