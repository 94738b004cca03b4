"""Latest-version curation, upsert laws, surrogate keys and global sequencing."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.sequence import global_sequence
from martforge.plans import curation, reports
from martforge.sources.tables import load_tables
from martforge.sources.warehouse import Warehouse


def _brute_latest(pdf, key, order):
    """Per key, the row greatest in ``order`` with NULLs lowest (pandas, row by row)."""
    best = {}
    for row in pdf.to_dict("records"):
        rank = tuple((0, None) if row[c] is None or row[c] != row[c] else (1, row[c]) for c in order)
        k = row[key]
        if k not in best or rank > best[k][0]:
            best[k] = (rank, row)
    return best


def _rows_equal(a, b):
    def same(x, y):
        if x is None or x != x:
            return y is None or y != y
        return x == y
    return all(same(a[c], b[c]) for c in a)


def test_online_upsert_matches_brute_force(spark, sf001, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    fact = load_tables(spark, sf001)["fact_online_sales"]
    got = {r["OnlineSalesKey"]: r.asDict() for r in curation.upsert_latest(wh, "online", fact, "OnlineSalesKey").collect()}
    pdf = pq.read_table(os.path.join(sf001, "fact_online_sales.parquet")).to_pandas().astype(object)
    pdf = pdf.where(pdf.notna(), None)
    best = _brute_latest(pdf, "OnlineSalesKey", curation.SALES_VERSION_ORDER)
    assert len(got) == len(best)
    for k, (_, row) in best.items():
        assert got[k]["ETLLoadID"] == row["ETLLoadID"] and got[k]["SalesQuantity"] == row["SalesQuantity"]


def test_upsert_laws(spark, sf001, scratch):
    fact = load_tables(spark, sf001)["fact_sales"]
    one_run = Warehouse(spark, os.path.join(scratch, "one"))
    all_at_once = curation.upsert_latest(one_run, "t", fact, "SalesKey")
    two_runs = Warehouse(spark, os.path.join(scratch, "two"))
    curation.upsert_latest(two_runs, "t", fact.where(F.col("ETLLoadID") <= 1000), "SalesKey")
    curation.upsert_latest(two_runs, "t", fact.where(F.col("ETLLoadID") > 1000), "SalesKey")
    # Reapplying an early batch changes nothing.
    replayed = curation.upsert_latest(two_runs, "t", fact.where(F.col("ETLLoadID") <= 500), "SalesKey")
    assert replayed.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(replayed).count() == 0
    assert replayed.count() == fact.select("SalesKey").distinct().count()
    assert len(two_runs.versions("t")) == 3


def _files(warehouse, name):
    return set(warehouse.read(name).inputFiles())


def test_upsert_leaves_other_buckets_in_place(spark, scratch):
    # Made-up lines of 500 keys and corrections of one of them.
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    columns = "k int, v string, ETLLoadID int, UpdateDate timestamp_ntz, LoadDate timestamp_ntz"
    lines = spark.createDataFrame([(k, "old", 1, None, None) for k in [*range(500), None]], columns)
    curation.upsert_latest(wh, "t", lines, "k")
    before = _files(wh, "t")
    changed = curation.upsert_latest(wh, "t", spark.createDataFrame([(7, "new", 2, None, None), (7, "older", 0, None, None)], columns), "k")
    assert {r["k"]: r["v"] for r in changed.collect()} == {k: "old" for k in [*range(500), None]} | {7: "new"}
    assert len(before - _files(wh, "t")) == len(_files(wh, "t") - before) == 1 < len(before)


def test_stopped_upsert_stays_invisible(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    columns = "k int, v string, ETLLoadID int, UpdateDate timestamp_ntz, LoadDate timestamp_ntz"
    curation.upsert_latest(wh, "t", spark.createDataFrame([(1, "a", 1, None, None)], columns), "k")

    def stopped(rows):
        return rows.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.lit("half")))

    with pytest.raises(Exception, match="stopped"):
        wh.merge_by_key("t", spark.createDataFrame([(k, "b", 2, None, None) for k in (1, 2, 3)], columns), "k", stopped)
    assert [(r["k"], r["v"]) for r in wh.read("t").collect()] == [(1, "a")]


def test_upsert_into_a_whole_table_and_of_nothing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    columns = "k int, v string, ETLLoadID int, UpdateDate timestamp_ntz, LoadDate timestamp_ntz"
    empty = spark.createDataFrame([], columns)
    assert curation.upsert_latest(wh, "e", empty, "k").collect() == []
    wh.write("t", spark.createDataFrame([(1, "a", 1, None, None), (2, "b", 1, None, None)], columns))
    curation.upsert_latest(wh, "t", empty, "k")
    got = curation.upsert_latest(wh, "t", spark.createDataFrame([(2, "c", 2, None, None)], columns), "k")
    assert sorted((r["k"], r["v"]) for r in got.collect()) == [(1, "a"), (2, "c")]


def test_latest_version_nulls_earliest(spark):
    # Made-up versions of two keys; a NULL UpdateDate ranks below any date.
    rows = [
        (1, "old", None, datetime(2020, 1, 1), 1),
        (1, "new", datetime(2020, 2, 1), datetime(2020, 1, 1), 1),
        (2, "a", None, datetime(2020, 1, 1), 1),
        (2, "b", None, datetime(2020, 3, 1), 1),
        (2, "b", None, datetime(2020, 3, 1), 1),
    ]
    df = spark.createDataFrame(rows, "k int, v string, UpdateDate timestamp_ntz, LoadDate timestamp_ntz, ETLLoadID int")
    got = {r["k"]: r["v"] for r in curation.latest_version(df, "k", curation.DIMENSION_VERSION_ORDER).collect()}
    assert got == {1: "new", 2: "b"}


def test_latest_version_keeps_unique_rows(spark, sf001):
    dim = load_tables(spark, sf001)["dim_store"]
    latest = curation.latest_version(dim, "StoreKey", curation.DIMENSION_VERSION_ORDER)
    once = dim.groupBy("StoreKey").count().where("count = 1").select("StoreKey")
    assert dim.join(once, "StoreKey").exceptAll(latest.join(once, "StoreKey")).count() == 0
    assert latest.count() == dim.select("StoreKey").distinct().count()


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(7, "x"), (None, "b"), (None, "a")], "k bigint, label string")
    got = sorted((r["label"], r["k"]) for r in assign_surrogate_keys(df, "k", ["label"]).collect())
    assert got == [("a", 8), ("b", 9), ("x", 7)]
    empty_keys = spark.createDataFrame([(None, "b"), (None, "a")], "k bigint, label string")
    assert sorted(r["k"] for r in assign_surrogate_keys(empty_keys, "k", ["label"]).collect()) == [1, 2]


def test_surrogate_keys_on_customers(spark, sf001):
    customers = load_tables(spark, sf001)["dim_customer"].select("CustomerKey", "CustomerLabel")
    keyless = customers.withColumn(
        "CustomerKey", F.when(F.col("CustomerLabel").endswith("7"), None).otherwise(F.col("CustomerKey"))
    )
    current = keyless.agg(F.max("CustomerKey")).first()[0]
    out = assign_surrogate_keys(keyless, "CustomerKey", ["CustomerLabel"])
    assert out.count() == keyless.count()
    new = out.join(keyless.where(F.col("CustomerKey").isNull()).select("CustomerLabel").distinct(), "CustomerLabel")
    keys = sorted(r[0] for r in new.select("CustomerKey").collect())
    assert keys == list(range(current + 1, current + 1 + len(keys)))
    ordered = [r["CustomerLabel"] for r in new.orderBy("CustomerKey").collect()]
    assert ordered == sorted(ordered)


def test_global_sequence_matches_sorting(spark):
    rows = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    out = global_sequence(df, [F.desc("v"), F.asc("id")], index_col="pos", sum_of="v", running_col="run",
                          total_col="tot", num_partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_id = {r["id"]: r for r in out}
    running = 0
    for pos, (i, v) in enumerate(expected, start=1):
        running += v
        assert by_id[i]["pos"] == pos and by_id[i]["run"] == running and by_id[i]["tot"] == sum(r[1] for r in rows)


def test_pareto_ranks_are_contiguous(spark, sf001):
    from martforge.plans import marts

    out = reports.product_revenue_pareto(marts.sales_lines(load_tables(spark, sf001))).orderBy("Rank").collect()
    assert [r["Rank"] for r in out] == list(range(1, len(out) + 1))
    assert float(out[-1]["CumSharePct"]) == 100.0


def test_global_sequence_splits_a_hot_value(spark):
    # A third of the rows share one ordering value; they must not all land in one range partition.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, label string")
    out = global_sequence(df, [F.asc("label")], index_col="pos", num_partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < 1000
    got = sorted(r["pos"] for r in out.collect())
    assert got == list(range(1, 3001))
    hot = sorted(r["pos"] for r in out.where(F.col("label") == "hot").collect())
    assert hot == list(range(1, 1001))
