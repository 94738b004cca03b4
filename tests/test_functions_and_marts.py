"""Scalar rules, measures and the mart on small hand-built rows with hand-worked answers."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martforge.functions.expressions import (
    customer_name,
    divide_round,
    gross_margin_pct,
    quarter_from_label,
    round_half_away,
    year_month_label,
)
from martforge.functions.measures import grouped_measures
from martforge.plans import marts, reports

STORE_SCHEMA = (
    "SalesKey bigint, DateKey date, channelKey bigint, StoreKey bigint, ProductKey bigint, PromotionKey bigint, "
    "CurrencyKey bigint, UnitCost decimal(19,4), UnitPrice decimal(19,4), SalesQuantity int, ReturnQuantity int, "
    "ReturnAmount decimal(19,4), DiscountQuantity int, DiscountAmount decimal(19,4), TotalCost decimal(19,4), "
    "SalesAmount decimal(19,4), ETLLoadID int, LoadDate timestamp_ntz, UpdateDate timestamp_ntz"
)
ONLINE_SCHEMA = (
    "OnlineSalesKey bigint, DateKey date, StoreKey bigint, ProductKey bigint, PromotionKey bigint, CurrencyKey bigint, "
    "CustomerKey bigint, SalesOrderNumber string, SalesOrderLineNumber int, SalesQuantity int, "
    "SalesAmount decimal(19,4), ReturnQuantity int, ReturnAmount decimal(19,4), DiscountQuantity int, "
    "DiscountAmount decimal(19,4), TotalCost decimal(19,4), UnitCost decimal(19,4), UnitPrice decimal(19,4), "
    "ETLLoadID int, LoadDate timestamp_ntz, UpdateDate timestamp_ntz"
)


def _store(spark, rows):
    full = [(k, date(2020, 1, 1), ch, 1, 1, 1, 1, D(1), D(2), 1, 0, ret, None, None, cost, amt, 1, None, None)
            for k, ch, amt, cost, ret in rows]
    return spark.createDataFrame(full, STORE_SCHEMA)


def _online(spark, rows):
    full = [(k, date(2020, 1, 1), 1, 1, 1, 1, 5, "SO1", 1, 1, amt, 0, ret, None, None, cost, D(1), D(2), 1, None, None)
            for k, amt, cost, ret in rows]
    return spark.createDataFrame(full, ONLINE_SCHEMA)


@pytest.fixture()
def edge_tables(spark):
    # Made-up sales lines covering unknown and NULL channels, zero and negative amounts, and returns.
    store = _store(spark, [(1, 1, D(100), D(60), None), (2, None, D(0), D(5), D(0)), (3, 99, D(-10), D(5), None)])
    online = _online(spark, [(1, D(300), D(100), D(50)), (2, D(10), D(15), None)])
    channel = spark.createDataFrame([(1, "STORE", "Store", "d", 1, None, None)],
                                    "ChannelKey bigint, ChannelLabel string, ChannelName string, "
                                    "ChannelDescription string, ETLLoadID int, LoadDate timestamp_ntz, "
                                    "UpdateDate timestamp_ntz")
    return {"fact_sales": store, "fact_online_sales": online, "dim_channel": channel}


def test_line_rules_on_edge_rows(spark, edge_tables):
    lines = marts.sales_lines(edge_tables, ["channel"])
    got = {
        (r["SaleSource"], r["SaleKey"]): r
        for r in lines.select(
            "SaleSource", "SaleKey", "ChannelKey", "ChannelName",
            (F.col("SalesAmount") - F.col("TotalCost")).alias("gp"),
            gross_margin_pct("SalesAmount", "TotalCost").alias("m"),
        ).collect()
    }
    assert got[("Store", 1)]["ChannelName"] == "Store" and got[("Store", 1)]["m"] == D("40.00")
    assert got[("Store", 2)]["ChannelKey"] == -1 and got[("Store", 2)]["ChannelName"] == "Online"
    assert got[("Store", 2)]["m"] is None
    assert got[("Store", 3)]["ChannelKey"] == 99 and got[("Store", 3)]["ChannelName"] == "Online"
    assert got[("Store", 3)]["m"] is None
    assert got[("Online", 1)]["m"] == D("66.67")
    assert got[("Online", 2)]["m"] == D("-50.00")


def test_measures_as_one_group(spark, edge_tables):
    lines = marts.merge_sales(edge_tables["fact_sales"], edge_tables["fact_online_sales"])
    row = grouped_measures(lines, [], ["Revenue", "GrossProfit", "AvgMarginPct", "NetRevenue", "Transactions"]).first()
    assert row["Revenue"] == D("400.00")
    assert row["GrossProfit"] == D("215.00")
    assert row["NetRevenue"] == D("350.00")
    # Unweighted mean of 40.00, 66.67 and -50.00 (a weighted margin would be 53.75).
    assert row["AvgMarginPct"] == D("18.89")
    assert row["Transactions"] == 5


def test_source_split_and_key_collisions(spark, edge_tables):
    lines = marts.merge_sales(edge_tables["fact_sales"], edge_tables["fact_online_sales"])
    assert tuple(marts.mart_source_split(lines).first()) == (5, 3, 2)
    store_only = marts.mart_source_split(lines.where(F.col("SaleSource") == "Store")).first()
    assert tuple(store_only) == (3, 3, None)
    empty = marts.mart_source_split(lines.where(F.lit(False))).first()
    assert tuple(empty) == (0, None, None)


def test_quarter_labels_and_names(spark):
    df = spark.createDataFrame([("Q3", "Ada", "Lee"), ("Q 3", "Ada", None), ("q3", None, "Lee"), ("Q", "A", "B"),
                                (None, "A", "B"), ("Q3.5", "A", "B")], "label string, first string, last string")
    got = [(r[0], r[1]) for r in df.select(quarter_from_label("label"), customer_name("first", "last")).collect()]
    assert got == [(3, "Ada Lee"), (3, None), (None, None), (None, "A B"), (None, "A B"), (None, "A B")]


def test_year_month_label(spark):
    df = spark.createDataFrame([(2021, 3), (2021, 12), (None, 3), (2021, None)], "y int, m int")
    assert [r[0] for r in df.select(year_month_label("y", "m")).collect()] == ["2021-03", "2021-12", None, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame(
        [(D("1.005"), D("1")), (D("-2.675"), D("1")), (D("2"), D("3")), (D("1"), D("0")), (D("625"), D("100"))],
        "n decimal(20,4), d decimal(20,4)",
    )
    away = [r[0] for r in df.select(divide_round("n", "d", 2)).collect()]
    assert away == [D("1.01"), D("-2.68"), D("0.67"), None, D("6.25")]
    even = [r[0] for r in df.select(divide_round("n", "d", 1, half_even=True)).collect()]
    assert even == [D("1.0"), D("-2.7"), D("0.7"), None, D("6.2")]
    # 1.005 is stored as 1.00499999..., so rounding the binary value gives 1.0.
    doubles = spark.createDataFrame([(1.005,), (-2.5,), (0.125,), (-0.125,)], "x double")
    assert [r[0] for r in doubles.select(round_half_away("x", 2)).collect()] == [1.0, -2.5, 0.13, -0.13]


def test_channel_members(spark, edge_tables):
    rows = marts.dim_channel_enriched(edge_tables["dim_channel"]).collect()
    assert sorted((r[0], r[1]) for r in rows) == [(-1, "Unspecified"), (1, "Store")]
    twice = marts.dim_channel_enriched(marts.dim_channel_enriched(edge_tables["dim_channel"])
                                       .withColumn("ChannelLabel", F.lit("x")))
    assert [r[0] for r in twice.collect()].count(-1) == 2


def test_mart_shape_and_counts(spark, sf001):
    from martforge.sources.tables import load_tables

    t = load_tables(spark, sf001)
    mart = marts.all_sales(t)
    assert len(mart.columns) == 66 and mart.columns == list(marts.ALL_SALES_COLUMNS)
    facts = t["fact_sales"].count() + t["fact_online_sales"].count()
    dup_store_rows = (
        t["fact_sales"].select("StoreKey").unionByName(t["fact_online_sales"].select("StoreKey"))
        .join(t["dim_store"].groupBy("StoreKey").count().where("count = 2").select("StoreKey"), "StoreKey")
        .count()
    )
    assert mart.count() == facts + dup_store_rows


def test_mart_plan_does_not_shuffle_facts(spark, sf001):
    from martforge.sources.tables import load_tables

    plan = marts.all_sales(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_reports_agree_across_groupings(spark, sf001):
    from martforge.sources.tables import load_tables

    t = load_tables(spark, sf001)
    lines = marts.sales_lines(t, ["date", "channel", "product"])
    by_year = reports.revenue_by_year(lines).agg(F.sum("Revenue")).first()[0]
    by_channel = reports.revenue_by_channel(lines).agg(F.sum("Revenue")).first()[0]
    by_category = reports.revenue_by_category(lines).agg(F.sum("Revenue")).first()[0]
    exact = lines.agg(F.sum("SalesAmount")).first()[0]
    for total in (by_year, by_channel, by_category):
        assert abs(total - exact) < D("0.01") * 100


def test_single_joins_match_mart_attributes(spark, sf0001):
    from martforge.sources.tables import load_tables

    t = load_tables(spark, sf0001)
    lines = marts.merge_sales(t["fact_sales"], t["fact_online_sales"])
    one = marts.join_currency(marts.join_promotion(marts.join_channel(marts.join_date(lines, t["dim_date"]),
                                                                      t["dim_channel"]), t["dim_promotion"]),
                              t["dim_currency"])
    one = marts.join_product_hierarchy(
        marts.join_store_geography(one, t["dim_store"], t["dim_geography"]),
        t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"],
    )
    cols = ["SaleSource", "SaleKey", "CalendarYear", "FiscalQuarter", "ChannelName", "StoreCountry",
            "ProductCategoryName", "PromotionName", "CurrencyName", "SalesAmount"]
    mart = marts.all_sales(t).select(*cols)
    assert one.select(*cols).exceptAll(mart).count() == 0 and mart.exceptAll(one.select(*cols)).count() == 0


def test_warehouse_query(spark, scratch):
    from martforge.sources.warehouse import Warehouse, table_replace

    wh = Warehouse(spark, scratch + "/wh")
    assert table_replace(wh, "t", spark.range(4)) == 4
    assert wh.query("t").count() == 4
    assert wh.query("SELECT sum(id) AS s FROM t").first()["s"] == 6


def test_mart_without_broadcasts_equals_broadcast_mart(spark, sf001):
    from martforge.sources.tables import load_tables

    t = load_tables(spark, sf001)
    small = marts.all_sales(t, max_broadcast_bytes=0)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    big = marts.all_sales(t)
    assert small.count() == big.count()
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


def test_skew_split_lookup_keeps_every_row(spark):
    from martforge.operators.lookups import hot_keys, skew_split_lookup

    # Made-up lines: key 1 holds a third of all rows, key 7 is missing from the side, NULL keys never match.
    lines = spark.createDataFrame([(1 if i % 3 == 0 else (7 if i % 50 == 1 else i % 40), i) for i in range(3000)]
                                  + [(None, -1)], "k long, line long")
    side = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40) if k != 7] + [(1, "again")], "k long, name string")
    assert [r["k"] for r in hot_keys(lines, "k", share=0.1, fraction=0.5).collect()] == [1]
    got = skew_split_lookup(lines, side, "k", share=0.1)
    expected = lines.join(side, "k", "left")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_report_scans_read_only_needed_columns(spark, sf001):
    import re

    from martforge import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = jobs.revenue_by_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = re.findall(r"ReadSchema: struct<([^>\n]*)>", plan)
    fact_schemas = [s for s in schemas if "SalesAmount" in s]
    assert len(fact_schemas) == 2
    for s in fact_schemas:
        cols = set(re.findall(r"(\w+):", s))
        assert cols <= {"DateKey", "SalesAmount", "TotalCost", "SalesQuantity", "ReturnAmount", "channelKey"}
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_without_a_key_are_spread_over_tasks(spark):
    from martforge.operators.lookups import lookup

    lines = spark.range(30_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("k"), "id")
    side = spark.createDataFrame([(i, f"n{i}") for i in range(50)] + [(None, "never")], "k bigint, name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup(lines, side, "k", broadcast=False, spread_by="id")
        assert joined.columns == ["k", "id", "name"]
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 30_000
    assert all(r["name"] == (f"n{r['k']}" if r["k"] is not None and r["k"] < 50 else None) for r in rows)
    without = [r["task"] for r in rows if r["k"] is None]
    assert len(without) == 10_000 and max(map(without.count, set(without))) < 2_000
