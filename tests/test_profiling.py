"""Profiling results against brute-force pandas computations and hand-worked edge cases."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import profiling
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path


def _pct(count: int, rows: int) -> float | None:
    if rows == 0:
        return None
    return float((Decimal(count) * 100 / Decimal(rows)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def _text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.fixture(scope="module")
def customer(sf001):
    return pq.read_table(os.path.join(sf001, "dim_customer.parquet")).to_pandas()


def test_column_overview_matches_pandas(spark, sf001, customer):
    got = {r["column_name"]: r for r in profiling.column_overview(load_tables(spark, sf001)["dim_customer"]).collect()}
    assert list(got) == list(customer.columns)
    rows = len(customer)
    for col in customer.columns:
        values = customer[col]
        nulls = int(values.isna().sum())
        distinct = values.dropna().map(_text).nunique()
        assert got[col]["nulls"] == nulls, col
        assert got[col]["null_pct"] == _pct(nulls, rows), col
        assert got[col]["distinct_values"] == distinct, col


def test_top_values_match_pandas(spark, sf001, customer):
    got = profiling.top_values(load_tables(spark, sf001)["dim_customer"]).collect()
    df = spark.read.parquet(os.path.join(sf001, "dim_customer.parquet"))
    fields = {f.name: f for f in df.schema.fields}
    expected_cols = []
    for col in customer.columns:
        f = fields[col]
        if profiling.is_numeric(f) or profiling.is_date_like(f):
            continue
        n = customer[col].dropna().map(_text).nunique()
        if 1 < n <= 50:
            expected_cols.append(col)
    assert sorted({r["column_name"] for r in got}) == sorted(expected_cols)
    rows = len(customer)
    for col in expected_cols:
        counts = customer[col].dropna().map(_text).value_counts()
        mine = [r for r in got if r["column_name"] == col]
        assert len(mine) == min(5, len(counts))
        for r in mine:
            assert r["value_count"] == counts[r["value"]]
            assert r["pct"] == _pct(int(counts[r["value"]]), rows)
        fifth = sorted(counts.values, reverse=True)[: len(mine)]
        assert sorted((r["value_count"] for r in mine), reverse=True) == list(fifth)


def test_numeric_stats_and_date_ranges_match_pandas(spark, sf001):
    fact = pq.read_table(os.path.join(sf001, "fact_online_sales.parquet")).to_pandas()
    tables = load_tables(spark, sf001)
    stats = {r["column_name"]: r for r in profiling.numeric_stats(tables["fact_online_sales"]).collect()}
    numeric = [c for c in fact.columns if c not in ("DateKey", "SalesOrderNumber", "LoadDate", "UpdateDate")]
    assert sorted(stats) == sorted(numeric)
    for c in numeric:
        vals = fact[c].dropna()
        exact_mean = sum(Decimal(str(v)) for v in vals) / Decimal(len(vals))
        assert stats[c]["min_value"] == float(min(vals)) and stats[c]["max_value"] == float(max(vals))
        assert stats[c]["avg_value"] == pytest.approx(float(exact_mean), rel=1e-12)
    ranges = {r["column_name"]: r for r in profiling.date_ranges(tables["fact_online_sales"]).collect()}
    assert sorted(ranges) == ["DateKey", "LoadDate", "UpdateDate"]
    assert ranges["DateKey"]["min_value"] == str(fact["DateKey"].min())
    assert ranges["LoadDate"]["max_value"] == str(pd.Timestamp(fact["LoadDate"].max()))


def test_edge_cases(spark):
    # Made-up columns: 1, 2, 50 and 51 distinct strings, an integer DateKey, a date-named string.
    rows = []
    for i in range(60):
        rows.append(("same", "ab"[i % 2], f"v{i % 50}", f"w{i % 51}", i, "2020-01-01", "a" if i < 30 else None))
    df = spark.createDataFrame(rows, "one string, two string, fifty string, fiftyone string, DateKey int, "
                                     "UpdatedBy string, half string")
    kinds = {r[0]: r[1] for r in profiling.column_classify(df).collect()}
    assert kinds == {"one": "none", "two": "categorical", "fifty": "categorical", "fiftyone": "none",
                     "DateKey": "numeric", "UpdatedBy": "date", "half": "none"}


def test_overview_and_top_values_on_small_column(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    ov = profiling.column_overview(df).first()
    assert (ov["nulls"], ov["null_pct"], ov["distinct_values"]) == (1, 25.0, 2)
    top = sorted((r["value"], r["value_count"], r["pct"]) for r in profiling.top_values(df).collect())
    assert top == [("a", 2, 50.0), ("b", 1, 25.0)]


def test_empty_table_profile(spark):
    df = spark.createDataFrame([], "k bigint, name string, d date")
    rows = profiling.profile_table(df).collect()
    assert [r["column_name"] for r in rows] == ["k", "name", "d"]
    for r in rows:
        assert r["nulls"] == 0
        assert all(r[c] is None for c in profiling.PROFILE_COLUMNS if c not in ("column_name", "nulls"))


def test_profile_table_combines_parts(spark, sf001):
    fact = load_tables(spark, sf001)["fact_online_sales"]
    prof = {r["column_name"]: r for r in profiling.profile_table(fact).collect()}
    ov = {r["column_name"]: r for r in profiling.column_overview(fact).collect()}
    for c, r in prof.items():
        assert (r["nulls"], r["null_pct"], r["distinct_values"]) == (
            ov[c]["nulls"], ov[c]["null_pct"], ov[c]["distinct_values"])
    assert prof["SalesQuantity"]["kind"] == "numeric" and prof["SalesQuantity"]["min_value"] is not None
    assert prof["DateKey"]["kind"] == "date" and prof["DateKey"]["date_min"] is not None


def test_approx_overview_within_five_percent(spark, sf001):
    fact = load_tables(spark, sf001)["fact_online_sales"]
    approx = {r["column_name"]: r for r in profiling.approx_column_overview(fact).collect()}
    exact = {r["column_name"]: r for r in profiling.column_overview(fact).collect()}
    for c, r in approx.items():
        assert r["nulls"] == exact[c]["nulls"] and r["null_pct"] == exact[c]["null_pct"]
        assert abs(r["approx_distinct"] - exact[c]["distinct_values"]) <= 0.05 * exact[c]["distinct_values"]


def test_summary_share_and_warehouse_profile(spark, sf0001):
    from pyspark.sql import Observation

    tables = load_tables(spark, sf0001)
    obs = Observation("totals")
    summary = profiling.table_summary(tables, obs).collect()
    assert [r["table_name"] for r in summary] == sorted(tables)
    assert obs.get["total_rows"] == sum(r["rows"] for r in summary)
    share = profiling.table_row_share(tables).collect()
    assert [r["rows"] for r in share] == sorted((r["rows"] for r in share), reverse=True)
    assert {r["table_name"] for r in share if r["is_fact"]} == {"fact_sales", "fact_online_sales"}
    with pytest.raises(KeyError):
        profiling.profile_warehouse(tables, only="no_such_table")
    summary_df, profile = profiling.profile_warehouse(tables, only="dim_channel")
    assert summary_df.count() == 12
    assert {r["table_name"] for r in profile.collect()} == {"dim_channel"}


def test_runs_are_kept_apart_with_their_summaries(spark, scratch, capsys):
    # Made-up tables, one row each but for the channels.
    folder = os.path.join(scratch, "tables")
    for name in SOURCE_TABLES:
        spark.range(3 if name == "dim_channel" else 1).write.parquet(table_path(folder, name))
    history = os.path.join(scratch, "runs")
    first = jobs.profile_warehouse(spark, folder, history=history).collect()
    second = jobs.profile_warehouse(spark, folder, history=history).collect()
    assert sorted(r["table_name"] for r in first) == sorted(r["table_name"] for r in second) == sorted(SOURCE_TABLES)
    assert spark.read.parquet(f"{history}/profile").select("run_id").distinct().count() == 2
    assert spark.read.parquet(f"{history}/summary").groupBy("run_id").sum("rows").collect()[0][1] == 14
    capsys.readouterr()
    only = jobs.profile_warehouse(spark, folder, summary_only=True, history=history).collect()
    assert {r["table_name"]: r["rows"] for r in only}["dim_channel"] == 3 and len(only) == 12
    assert "12 tables, 14 rows" in capsys.readouterr().out


def test_hll_sketch_exact_when_small_and_close_when_large(spark):
    from pyspark.sql import functions as F

    from martforge.plans import reports

    # Made-up online lines: month i has i distinct customers, each buying twice.
    rows = []
    for month in range(1, 61):
        for c in range(month * (1 if month < 40 else 50)):
            rows += [(2020 + month // 12, month % 12 + 1, c * 7919 + month), (2020 + month // 12, month % 12 + 1, c * 7919 + month)]
    df = spark.createDataFrame(rows, "CalendarYear int, CalendarMonth int, CustomerKey long")
    got = {r["YearMonth"]: r for r in reports.approx_distinct_customers_by_month(df).collect()}
    exact = {r[0]: r[1] for r in df.groupBy(F.format_string("%04d-%02d", "CalendarYear", "CalendarMonth"))
             .agg(F.count_distinct("CustomerKey")).collect()}
    for ym, n in exact.items():
        est = got[ym]["ApproxCustomers"]
        if n < 20:
            assert est == n, (ym, n, est)
        else:
            assert abs(est - n) <= 0.05 * n, (ym, n, est)


def test_few_values_are_counted_exactly_over_many_tasks(spark):
    # Made-up columns: as many values as the limit, one more, all different, each task its own, only NULL, constant.
    rows = spark.range(0, 6000, 1, 12).selectExpr(
        "CASE WHEN id % 7 = 0 THEN NULL ELSE concat('v', id % 5) END AS at_limit",
        "concat('v', id % 6) AS above",
        "CAST(id AS string) AS different",
        "concat('task', id DIV 500) AS by_task",
        "CAST(NULL AS string) AS missing",
        "id >= 0 AS constant",
        "'' AS empty",
    )
    counts = profiling.few_value_counts(rows, rows.columns, 5).collect()
    got = {(r["column_name"], r["value"]): r["value_count"] for r in counts}
    for name in ("at_limit", "missing", "constant", "empty"):
        wanted = {(name, r["v"]): r["count"] for r in rows.groupBy(F.col(name).cast("string").alias("v")).count().collect()}
        assert {k: n for k, n in got.items() if k[0] == name} == wanted
    values = {name: sum(k[0] == name and k[1] is not None for k in got) for name in rows.columns}
    assert values["above"] > 5 and values["by_task"] == 12
    # No task passes on more than a bounded number of values.
    assert 5 < values["different"] <= 12 * 7
    kinds = {r["column_name"]: r["kind"] for r in profiling.column_classify(rows, limit=5).collect()}
    assert {name for name, kind in kinds.items() if kind == "categorical"} == {"at_limit"}
    top = {r["value"]: (r["value_count"], r["pct"]) for r in profiling.top_values(rows, n=2, limit=5).collect()}
    assert top == {v: (n, _pct(n, 6000)) for v, n in sorted(
        ((v, n) for (c, v), n in got.items() if c == "at_limit" and v is not None), key=lambda x: (-x[1], x[0]))[:2]}
