"""Cleaning repeated and corrected deliveries.

Source extracts repeat rows (re-sent batches) and deliver corrected versions
of a key in later batches. These jobs measure that and keep the latest
version of each key. Picking the latest version is an aggregate
(the greatest row), not a window: it combines map-side, so a key
delivered a million times is reduced on every task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.warehouse import Warehouse

# Version order of a sales line: later batch, then later update (NULL earliest), then later load.
SALES_VERSION_ORDER = ("ETLLoadID", "UpdateDate", "LoadDate")
# Version order of a dimension row: later update (NULL earliest), then later load, then later batch.
DIMENSION_VERSION_ORDER = ("UpdateDate", "LoadDate", "ETLLoadID")


def latest_version(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest in ``order`` (NULLs lowest); exact repeats collapse.

    Rows tying on every ordering column are ordered by their other columns, so
    the same rows give the same result however often and in whatever groups
    they arrive.
    """
    others = [*order, *(c for c in df.columns if c != key and c not in order)]
    # The greatest row by all of its columns, the ordering ones first.
    best = F.max(F.struct(*others)).alias("__row")
    return df.groupBy(key).agg(best).select(*[F.col(c if c == key else f"__row.{c}").alias(c) for c in df.columns])


def upsert_latest(warehouse: Warehouse, table: str, batch: DataFrame, key: str,
                  order: Sequence[str] = SALES_VERSION_ORDER) -> DataFrame:
    """Merge a load batch into the curated ``table``: per key, the latest version of stored and incoming rows.

    Reapplying a batch changes nothing, and the outcome does not depend on how
    batches are grouped into runs, because the latest version of a union is the
    latest of the latest versions. Only the buckets of keys that the batch
    touches are written anew. Returns the new current table.
    """
    warehouse.merge_by_key(table, batch, key, lambda rows: latest_version(rows, key, order))
    return warehouse.read(table)


def curate_latest(warehouse: Warehouse, table: str, df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Store the latest version per key of ``df`` as ``table``, replacing the earlier one; returns it."""
    warehouse.write(table, latest_version(df, key, order))
    return warehouse.read(table)


def duplicate_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: rows, distinct full rows (NULL equal to NULL), repeats, distinct keys, keys with 2+ versions."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("__versions"), F.sum("__n").alias("__rows"))
    out = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.col(key)).cast("bigint").alias("keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("__versions") >= 2)).cast("bigint").alias("multi_version_keys"),
    )
    return out.select(
        F.lit(table).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "keys", "multi_version_keys",
    )


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Lines and amount per source and whole days from sale date to load date (NULL lag is its own group).

    ``lines`` carries source, DateKey, LoadDate and SalesAmount.
    """
    lag = F.datediff(F.to_date("LoadDate"), F.col("DateKey")).cast("int")
    return lines.groupBy("source", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("SalesAmount").cast("decimal(38,4)").alias("amount"),
    )


def sale_key_collisions(store_keys: DataFrame, online_keys: DataFrame) -> DataFrame:
    """Keys present in both facts, and the rows of each fact that hold them.

    Each side is first reduced to (key, rows); the two reduced sides are then
    joined on the key, so no fact row is shuffled twice.
    """
    s = store_keys.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("__s"))
    o = online_keys.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("__o"))
    both = s.join(o, "key", "inner")
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("shared_keys"),
        F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("store_rows"),
        F.coalesce(F.sum("__o"), F.lit(0)).cast("bigint").alias("online_rows"),
    )
