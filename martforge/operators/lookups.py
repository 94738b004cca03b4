"""Dimension lookups: left equi-joins whose small side is broadcast only after its size is checked.

A lookup keeps every probe row; a miss leaves the looked-up attributes NULL, a
NULL key never matches and a key present twice on the lookup side multiplies
the probe row. The lookup side is broadcast when a measured row count times the
schema's estimated row width stays under a byte budget; otherwise the join is
left to the planner (a sort-merge join, with adaptive execution splitting
skewed keys), so a dimension that grows with the data never overwhelms
executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast budget for one lookup side, in estimated in-memory bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Estimated in-memory bytes of one value, by type; variable-width values use a typical size.
_TYPE_BYTES: dict[type, int] = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.LongType: 8, T.FloatType: 4, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DecimalType: 16, T.StringType: 32, T.BinaryType: 64,
}


def _value_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, T.StructType):
        return sum(_value_bytes(f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return 256
    return _TYPE_BYTES.get(type(dtype), 32)


def estimated_row_bytes(df: DataFrame) -> int:
    """Estimated width of one row from its column types, plus per-row overhead."""
    return 16 + sum(_value_bytes(f.dataType) for f in df.schema.fields)


def row_counts(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in at most one Spark job (see :func:`side_stats`)."""
    return {name: rows for name, (rows, _) in side_stats({n: (df, None) for n, df in frames.items()}).items()}


# Measured (rows, multiplicity) of lookup sides, per session, keyed by the side's plan and input files.
_MEASURED: dict[tuple, tuple[int, int]] = {}


def _measure_key(df: DataFrame, key: str | None) -> tuple | None:
    """Identity of a measurement: the side's plan and the exact files it reads.

    Rewriting a table produces new file names, so a rewritten input never
    matches an earlier measurement. Sides that read no files are not remembered.
    """
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return None
    return (id(df.sparkSession), df.semanticHash(), key, files)


def side_stats(frames: Mapping[str, tuple[DataFrame, str | None]]) -> dict[str, tuple[int, int]]:
    """(rows, largest number of rows sharing one key) per named DataFrame, in at most one Spark job.

    A frame given without a key reports a multiplicity of 1. The multiplicity
    bounds how much a left lookup on that key can multiply the probe rows.
    Results are remembered for the session while the inputs stay the same files.
    """
    if not frames:
        return {}
    known: dict[str, tuple[int, int]] = {}
    keys: dict[str, tuple | None] = {}
    for name, (df, key) in frames.items():
        keys[name] = _measure_key(df, key)
        if keys[name] is not None and keys[name] in _MEASURED:
            known[name] = _MEASURED[keys[name]]
    missing = {n: v for n, v in frames.items() if n not in known}
    if not missing:
        return known
    parts = []
    for name, (df, key) in missing.items():
        if key is None:
            part = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(1).cast("long").alias("dup"))
        else:
            per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            part = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
                               F.coalesce(F.max("__n"), F.lit(1)).alias("dup"))
        parts.append(part.select(F.lit(name).alias("name"), F.col("rows").cast("long"), F.col("dup").cast("long")))
    counted = reduce(DataFrame.unionByName, parts).collect()
    for r in counted:
        known[r["name"]] = (int(r["rows"]), int(r["dup"]))
        if keys[r["name"]] is not None:
            _MEASURED[keys[r["name"]]] = known[r["name"]]
    return known


def fits_broadcast(df: DataFrame, rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``rows`` rows of ``df``'s schema fit the broadcast budget."""
    return rows * estimated_row_bytes(df) <= max_bytes


def plan_lookups(lookups: Mapping[str, DataFrame], max_bytes: int = DEFAULT_BROADCAST_BYTES) -> dict[str, bool]:
    """Decide, for each named lookup side, whether to broadcast it; one counting job for all."""
    counts = row_counts(lookups)
    return {name: fits_broadcast(df, counts[name], max_bytes) for name, df in lookups.items()}


def lookup(
    probe: DataFrame,
    side: DataFrame,
    on: str | Sequence[tuple[str, str]],
    broadcast: bool | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join ``side`` onto ``probe``: the probe's columns (join keys first) plus the side's non-key columns.

    ``on`` is a shared column name or a list of (probe column, side column)
    pairs; the probe's key values survive a miss. ``broadcast`` None measures
    the side now; True or False uses a decision already taken (see
    :func:`plan_lookups`); False leaves the strategy to the planner.
    Rows without a key match nothing; in a shuffled join they are dealt over
    all tasks by the probe's column ``spread_by``, rather than sent to one.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    side_keys = {s.lower() for _, s in pairs}
    renamed = side.select(
        *[F.col(s).alias(p) for p, s in pairs],
        *[F.col(f"`{c}`") for c in side.columns if c.lower() not in side_keys],
    )
    if broadcast is None:
        broadcast = fits_broadcast(side, row_counts({"side": side})["side"], max_bytes)
    keys = [p for p, _ in pairs]
    if broadcast:
        return probe.join(F.broadcast(renamed), keys, "left")
    if spread_by is None:
        return probe.join(renamed, keys, "left")
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    spread = F.when(no_key, F.xxhash64(spread_by)).otherwise(0)
    # Not a plain 0 on this side: the planner would take a constant out of the join's keys.
    fixed = F.when(no_key, 1).otherwise(0).cast("bigint")
    return (
        probe.withColumn("__spread", spread)
        .join(renamed.withColumn("__spread", fixed), [*keys, "__spread"], "left")
        .drop("__spread")
    )


def hot_keys(probe: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keys holding at least ``share`` of the probe rows, estimated from a ``fraction`` sample.

    The sample only picks which keys get special handling; no row is dropped.
    At most 1/share keys qualify, so the result is small enough to broadcast.
    """
    sampled = probe.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    total = sampled.count()
    per_key = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.where(F.col("__n") >= F.lit(max(1.0, total * share))).select(key)


def skew_split_lookup(
    probe: DataFrame, side: DataFrame, key: str, share: float = 0.01, spread_by: str | None = None
) -> DataFrame:
    """Left lookup on ``key`` for a side too large to broadcast, safe when a few keys hold most rows.

    Probe rows of hot keys (see :func:`hot_keys`) meet only those keys' side
    rows, broadcast; all other rows take a shuffled join. A key with a third
    of all rows thus never lands in a single shuffle task. Should the hot keys'
    side rows exceed the broadcast budget, adaptive execution splits them.
    """
    hot = F.broadcast(hot_keys(probe, key, share))
    hot_probe = probe.join(hot, key, "left_semi")
    cold_probe = probe.join(hot, key, "left_anti")
    hot_side = side.join(hot, key, "left_semi")
    if not fits_broadcast(hot_side, row_counts({"hot": hot_side})["hot"]):
        return lookup(probe, side, key, broadcast=False, spread_by=spread_by)
    joined_hot = hot_probe.join(F.broadcast(hot_side), key, "left")
    joined_cold = lookup(cold_probe, side, key, broadcast=False, spread_by=spread_by)
    return joined_hot.unionByName(joined_cold)
