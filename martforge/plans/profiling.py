"""Profiling of any table: NULLs, distinct counts, kinds, ranges and frequent values.

A profile costs two passes over the table however many columns it has:

1. one typed aggregate computing, for every column at once, its NULL count,
   and for numeric and date-like columns their min, max, sum and count;
2. one value-count aggregate over all columns unpivoted to (column, value)
   text pairs, combined map-side, which yields exact distinct counts and the
   most frequent values.

Which columns hold few values, and how often each of them occurs, takes less:
``few_value_counts`` shuffles a bounded number of values for each task.

Spark reuses the value-count exchange for both of its consumers, and all the
per-column results are one row per column, so joining them is cheap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.expressions import divide_round, name_contains_any

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
# A string column whose name contains one of these (any case) holds dates.
DATE_NAME_HINTS = ("date", "time")
# A column with more than 1 and at most this many distinct values is categorical.
CATEGORICAL_LIMIT = 50
TOP_VALUES = 5

TOP_VALUE_TYPE = "array<struct<value:string,value_count:bigint,pct:double>>"


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def is_date_like(field: T.StructField) -> bool:
    if isinstance(field.dataType, DATE_TYPES):
        return True
    return isinstance(field.dataType, T.StringType) and name_contains_any(field.name, DATE_NAME_HINTS)


def _pct(count: Column, rows: Column) -> Column:
    """count / rows * 100 to 1 place, exact halves to even, as double; NULL when rows is 0."""
    return divide_round(count * 100, rows, 1, half_even=True).cast("double")


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def _columns_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


_STATS_SCHEMA = (
    "position int, column_name string, rows bigint, nulls bigint, num_min double, num_avg double, "
    "num_max double, date_min string, date_max string"
)


def _typed_stats(df: DataFrame) -> DataFrame:
    """One pass: rows, NULLs of every column, min/max/mean of numeric and min/max of date-like columns.

    Returns one row per column: position, column_name, rows, nulls, num_min,
    num_avg, num_max (doubles) and date_min, date_max (text). The pass is a
    single global aggregate; its one result row (a fixed number of values per
    column) is reshaped on the Spark driver, which keeps the generated code small
    however wide the table is. Means are exact: decimal and integer sums are
    exact, divided once by the count.
    """
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if is_numeric(f):
            aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}"), F.count(c).alias(f"__cnt{i}")]
            if isinstance(f.dataType, (T.DecimalType, T.FloatType, T.DoubleType)):
                aggs.append(F.sum(c).alias(f"__sum{i}"))
            else:
                # Integer sums are exact unless they overflow a long; then the mean falls back to a double sum.
                aggs += [F.try_sum(c.cast("long")).alias(f"__sum{i}"), F.avg(c).alias(f"__avg{i}")]
        elif is_date_like(f):
            aggs += [F.min(c).cast("string").alias(f"__dlo{i}"), F.max(c).cast("string").alias(f"__dhi{i}")]
    row = df.agg(*aggs).first().asDict()
    rows_total = int(row["__rows"])
    out = []
    for i, f in enumerate(fields):
        num_min = num_avg = num_max = None
        date_min = date_max = None
        if is_numeric(f):
            count = row[f"__cnt{i}"]
            total = row[f"__sum{i}"]
            if count:
                if total is not None:
                    num_avg = float(Decimal(total) / Decimal(count)) if not isinstance(total, float) else total / count
                else:
                    num_avg = row.get(f"__avg{i}")
            num_min = None if row[f"__lo{i}"] is None else float(row[f"__lo{i}"])
            num_max = None if row[f"__hi{i}"] is None else float(row[f"__hi{i}"])
        elif is_date_like(f):
            date_min, date_max = row[f"__dlo{i}"], row[f"__dhi{i}"]
        out.append((i, f.name, rows_total, int(row[f"__n{i}"]), num_min, num_avg, num_max, date_min, date_max))
    return df.sparkSession.createDataFrame(out, _STATS_SCHEMA)


def _value_counts_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, value_count) over all rows, values as text; NULL is a value of its own here."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, value string, value_count bigint")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields]))
        .alias("__p")
    ).select("__p.column_name", "__p.value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, value_count) for every non-NULL value of the columns, values as text.

    The pairs are combined map-side before the shuffle, so a value held by a
    third of all rows costs one partial row per task.
    """
    return _value_counts_with_nulls(df, columns).where(F.col("value").isNotNull())


VALUE_COUNTS_SCHEMA = "column_name string, value string, value_count bigint"


def few_value_counts(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """(column_name, value, value_count) of the columns, exact for those with at most ``limit`` distinct values.

    NULL is a value of its own here, beyond the limit. A task stops counting a
    column once it has met more values than that, and passes on just enough of
    them to show it. So however many values a column has, a task shuffles no
    more than ``limit`` + 2 of them. Such a column comes out with more than
    ``limit`` values, whose counts mean nothing.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], VALUE_COUNTS_SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str | None, int]] = [{} for _ in columns]
        full = [False] * len(columns)
        for batch in batches:
            for i, column in enumerate(batch.columns):
                if full[i]:
                    continue
                values, counts = pc.value_counts(column).flatten()
                # One more than the limit shows that it is passed; one more again, as a NULL may be among them.
                for value, n in zip(values.slice(0, limit + 2).to_pylist(), counts.to_pylist()):
                    held[i][value] = held[i].get(value, 0) + n
                full[i] = len(held[i]) - (None in held[i]) > limit
        for name, own in zip(columns, held):
            some = list(own.items())
            if len(some) > limit + 2:
                some = [pair for pair in some if pair[0] is not None][: limit + 1]
            names = pa.array([name] * len(some), pa.string())
            values = pa.array([value for value, _ in some], pa.string())
            yield pa.record_batch([names, values, pa.array([n for _, n in some], pa.int64())], ["column_name", "value", "value_count"])

    fields = {f.name: f for f in df.schema.fields}
    texts = df.select(*[_as_text(fields[name]).alias(f"c{i}") for i, name in enumerate(columns)])
    return texts.mapInArrow(count, VALUE_COUNTS_SCHEMA).groupBy("column_name", "value").agg(F.sum("value_count").alias("value_count"))


def _kind(field_numeric: Column, field_date: Column, distinct: Column, limit: int) -> Column:
    return (
        F.when(field_numeric, "numeric")
        .when(field_date, "date")
        .when((distinct > 1) & (distinct <= limit), "categorical")
        .otherwise("none")
    )


def _kinds_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = [(f.name, is_numeric(f), is_date_like(f)) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, numeric boolean, date_like boolean")


def _distinct_per_column(counts: DataFrame) -> DataFrame:
    return (
        counts.where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Per column in table order: type, NULL count, NULL percent (1 place, halves to even), exact distinct count."""
    spark = df.sparkSession
    stats = _typed_stats(df).select("position", "column_name", "rows", "nulls")
    distinct = _distinct_per_column(_value_counts_with_nulls(df))
    cols = _columns_frame(spark, df).select("column_name", "data_type")
    out = stats.join(F.broadcast(cols), "column_name", "left").join(distinct, "column_name", "left")
    return out.orderBy("position").select(
        "column_name", "data_type", "nulls", _pct(F.col("nulls"), F.col("rows")).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def column_classify(df: DataFrame, limit: int = CATEGORICAL_LIMIT) -> DataFrame:
    """Per column: 'numeric', 'date', 'categorical' (1 < distinct <= limit) or 'none'; the first rule that holds wins.

    Distinct values are counted only for columns the type rules leave open.
    """
    spark = df.sparkSession
    open_cols = [f.name for f in df.schema.fields if not is_numeric(f) and not is_date_like(f)]
    distinct = _distinct_per_column(few_value_counts(df, open_cols, limit))
    kinds = _kinds_frame(spark, df).join(distinct, "column_name", "left")
    d = F.coalesce(F.col("distinct_values"), F.lit(0))
    return kinds.select("column_name", _kind(F.col("numeric"), F.col("date_like"), d, limit).alias("kind"))


def numeric_stats(df: DataFrame) -> DataFrame:
    """Min, exact mean and max (as doubles) of every integer, decimal or floating column, keys included."""
    numeric = {f.name for f in df.schema.fields if is_numeric(f)}
    stats = _typed_stats(df).where(F.col("column_name").isin(list(numeric)) if numeric else F.lit(False))
    return stats.select(
        "column_name", F.col("num_min").alias("min_value"), F.col("num_avg").alias("avg_value"),
        F.col("num_max").alias("max_value"),
    )


def date_ranges(df: DataFrame) -> DataFrame:
    """Earliest and latest value (as text) of every date, timestamp or date-named string column."""
    dated = [f.name for f in df.schema.fields if is_date_like(f) and not is_numeric(f)]
    stats = _typed_stats(df).where(F.col("column_name").isin(dated) if dated else F.lit(False))
    return stats.select("column_name", F.col("date_min").alias("min_value"), F.col("date_max").alias("max_value"))


def _top_values_long(df: DataFrame, counts: DataFrame, n: int, limit: int) -> DataFrame:
    """(column_name, value, value_count, pct, rank) of the top n values of categorical columns.

    ``counts`` are value counts with the NULL group kept, so each column's
    total row count is the sum of its counts.
    """
    open_cols = [f.name for f in df.schema.fields if not is_numeric(f) and not is_date_like(f)]
    counts = counts.where(F.col("column_name").isin(open_cols) if open_cols else F.lit(False))
    distinct = _distinct_per_column(counts)
    categorical = distinct.where((F.col("distinct_values") > 1) & (F.col("distinct_values") <= limit)).select(
        "column_name"
    )
    kept = counts.join(F.broadcast(categorical), "column_name", "left_semi")
    with_rows = kept.withColumn("__rows", F.sum("value_count").over(Window.partitionBy("column_name")))
    w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc("value"))
    ranked = (
        with_rows.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )
    return ranked.select(
        "column_name", "value", "value_count", _pct(F.col("value_count"), F.col("__rows")).alias("pct"), "rank"
    )


def top_values(df: DataFrame, n: int = TOP_VALUES, limit: int = CATEGORICAL_LIMIT) -> DataFrame:
    """The n most frequent non-NULL values of each categorical, non-numeric, non-date column.

    pct is the value's rows over all rows (NULL rows included), 1 place, halves to even.
    """
    open_cols = [f.name for f in df.schema.fields if not is_numeric(f) and not is_date_like(f)]
    return _top_values_long(df, few_value_counts(df, open_cols, limit), n, limit).drop("rank")


# Schema of one warehouse profile row: the table, then the columns of a table profile.
WAREHOUSE_PROFILE_SCHEMA = (
    "table_name string, column_name string, nulls bigint, null_pct double, distinct_values bigint, "
    "kind string, min_value double, avg_value double, max_value double, date_min string, date_max string, "
    f"top_values {TOP_VALUE_TYPE}"
)

PROFILE_COLUMNS = (
    "column_name", "nulls", "null_pct", "distinct_values", "kind", "min_value", "avg_value", "max_value",
    "date_min", "date_max", "top_values",
)


def profile_table(df: DataFrame, n: int = TOP_VALUES, limit: int = CATEGORICAL_LIMIT) -> DataFrame:
    """One row per column with every statistic above; an empty table gets NULL statistics and 0 NULLs."""
    spark = df.sparkSession
    stats = _typed_stats(df)
    counts = _value_counts_with_nulls(df)
    distinct = _distinct_per_column(counts)
    kinds = _kinds_frame(spark, df)
    top = (
        _top_values_long(df, counts, n, limit)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "value", "value_count", "pct"))).alias("__top"))
        .select("column_name", F.transform("__top", lambda s: F.struct(s["value"].alias("value"),
                s["value_count"].alias("value_count"), s["pct"].alias("pct"))).alias("top_values"))
    )
    joined = (
        stats.join(F.broadcast(kinds), "column_name", "left")
        .join(distinct, "column_name", "left")
        .join(top, "column_name", "left")
    )
    empty = F.col("rows") == 0
    d = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    kind = _kind(F.col("numeric"), F.col("date_like"), d, limit)
    return joined.orderBy("position").select(
        "column_name",
        F.col("nulls"),
        _pct(F.col("nulls"), F.col("rows")).alias("null_pct"),
        F.when(~empty, d).alias("distinct_values"),
        F.when(~empty, kind).alias("kind"),
        F.when(kind == "numeric", F.col("num_min")).alias("min_value"),
        F.when(kind == "numeric", F.col("num_avg")).alias("avg_value"),
        F.when(kind == "numeric", F.col("num_max")).alias("max_value"),
        F.when(kind == "date", F.col("date_min")).alias("date_min"),
        F.when(kind == "date", F.col("date_max")).alias("date_max"),
        F.when(kind == "categorical", F.col("top_values")).cast(TOP_VALUE_TYPE).alias("top_values"),
    )


def table_summary(tables: Mapping[str, DataFrame], observation: Observation | None = None) -> DataFrame:
    """Per table, by name: rows (0 when empty) and number of top-level columns.

    Pass an ``Observation`` to receive the grand total of rows (``total_rows``)
    once the result has been computed.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = reduce(DataFrame.unionByName, parts).orderBy("table_name")
    if observation is not None:
        out = out.observe(observation, F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"))
    return out


def table_row_share(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each non-empty table's share of all rows (1 place, halves to even), flagging fact tables; largest first."""
    summary = table_summary(tables)
    total = F.sum("rows").over(Window.partitionBy())
    shared = summary.select(
        "table_name", "rows", _pct(F.col("rows"), total).alias("pct_of_rows"),
        F.lower(F.col("table_name")).contains("fact").alias("is_fact"),
    )
    return shared.where(F.col("rows") > 0).orderBy(F.desc("rows"), "table_name")


def _sketch_input(f: T.StructField) -> Column:
    """HLL sketches take integers, longs, strings or binaries; other types go in as text."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(f.dataType, (T.ShortType, T.ByteType)):
        return c.cast("int")
    return _as_text(f)


def approx_column_overview(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: exact NULL count and percent, and an estimated distinct count.

    Distinct counts come from mergeable HLL sketches with 2^lg_config_k
    buckets (about 0.8% standard error at 14). One pass over the table and no
    shuffle of values: every task keeps one compact sketch per column, and the
    single result row is reshaped on the Spark driver.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_config_k)).alias(f"__d{i}"))
    row = df.agg(*aggs).first().asDict()
    out = [(i, f.name, int(row[f"__n{i}"]), int(row["__rows"]), int(row[f"__d{i}"] or 0)) for i, f in enumerate(fields)]
    counted = spark.createDataFrame(out, "position int, column_name string, nulls bigint, rows bigint, approx_distinct bigint")
    return counted.orderBy("position").select(
        "column_name", "nulls", _pct(F.col("nulls"), F.col("rows")).alias("null_pct"), "approx_distinct"
    )


def profile_warehouse(
    tables: Mapping[str, DataFrame],
    only: str | None = None,
    summary_only: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Profile every table, or only the one named; returns (table summary, profile rows or None).

    The summary always covers every table. An unknown table name is an error.
    """
    if only is not None and only not in tables:
        raise KeyError(f"unknown table {only!r}; tables: {sorted(tables)}")
    summary = table_summary(tables)
    if summary_only:
        return summary, None
    names = [only] if only is not None else sorted(tables)

    def one(name: str) -> list:
        return profile_table(tables[name]).select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS).collect()

    # Each table is profiled by its own jobs, side by side. A profile has one
    # row per column, so the collected result is bounded by the schemas, not the data.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = [r for part in pool.map(one, names) for r in part]
    spark = next(iter(tables.values())).sparkSession
    return summary, spark.createDataFrame(rows, WAREHOUSE_PROFILE_SCHEMA)


def save_profile_run(profile: DataFrame, summary: DataFrame, path: str) -> DataFrame:
    """Append a profile and its table summary to the Parquet tables ``profile`` and ``summary`` under ``path``.

    Both carry this run's time and an id of its own. Returns the appended
    profile read back without them, so that it is computed once.
    """
    run = {"run_ts": F.lit(datetime.now()).cast("timestamp_ntz"), "run_id": F.lit(uuid.uuid4().hex)}
    run_id = run["run_id"]
    summary.withColumns(run).write.mode("append").parquet(f"{path}/summary")
    profile.withColumns(run).write.mode("append").parquet(f"{path}/profile")
    return profile.sparkSession.read.parquet(f"{path}/profile").where(F.col("run_id") == run_id).drop(*run)
