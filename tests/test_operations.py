"""Orders, stores, stock and currencies on small hand-worked tables, made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import contracts, curation, marts, operations, reports
from martforge.sources.tables import load_tables
from martforge.sources.warehouse import Warehouse

DAY, LATER = dt.date(2024, 1, 5), dt.date(2024, 2, 6)


@pytest.fixture(scope="module")
def dates(spark):
    return spark.createDataFrame([(DAY, 2024, 1), (LATER, 2024, 2)], "Datekey date, CalendarYear int, MonthNumber int")


def test_rates_convert_each_line_once(spark, dates):
    sales = spark.createDataFrame(
        [(1, DAY, Decimal("10")), (1, DAY, Decimal("5")), (1, LATER, Decimal("7")), (2, DAY, Decimal("3"))],
        "CurrencyKey bigint, DateKey date, SalesAmount decimal(19,4)",
    )
    rates = spark.createDataFrame(
        [(1, 1, DAY, 9.0), (2, 1, DAY, 2.0), (3, 2, DAY, 1.0)],
        "ExchangeRateKey bigint, CurrencyKey bigint, DateKey date, AverageRate double",
    )
    names = spark.createDataFrame([(1, "EUR")], "CurrencyKey bigint, CurrencyName string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in operations.exchange_rate_revenue(sales, rates, dates, names).collect()}
    assert got == {
        (2024, 1, "EUR"): (Decimal("15.00"), 30.0, 2, 0),
        (2024, 2, "EUR"): (Decimal("7.00"), None, 1, 1),
        (2024, 1, None): (Decimal("3.00"), 3.0, 1, 0),
    }


def test_stores_by_type(spark):
    sales = spark.createDataFrame(
        [(1, Decimal("100"), Decimal("60")), (1, Decimal("0"), Decimal("5")), (9, Decimal("50"), Decimal("25"))],
        "StoreKey bigint, SalesAmount decimal(19,4), TotalCost decimal(19,4)",
    )
    stores = spark.createDataFrame(
        [(1, "Store", "On", 20.0), (2, "Store", "On", None), (3, None, "Off", -1.0)],
        "StoreKey bigint, StoreType string, Status string, SellingAreaSize double",
    )
    got = {tuple(r[:2]): tuple(r[2:]) for r in operations.store_type_performance(sales, stores).collect()}
    assert got == {
        ("Store", "On"): (2, Decimal("100.00"), Decimal("35.00"), Decimal("40.00"), 20.0, 5.0),
        (None, "Off"): (1, Decimal("0.00"), Decimal("0.00"), None, None, None),
        (None, None): (0, Decimal("50.00"), Decimal("25.00"), Decimal("50.00"), None, None),
    }


def test_tied_versions_do_not_depend_on_order(spark, scratch):
    schema = "k int, ETLLoadID int, UpdateDate int, LoadDate int, v string"
    a, b = ([(1, 1, None, 1, v)] for v in "ab")
    results = []
    for k, batches in enumerate([(a, b, a), (b, a), (a + b,)]):
        warehouse = Warehouse(spark, f"{scratch}/{k}")
        for batch in batches:
            table = curation.upsert_latest(warehouse, "t", spark.createDataFrame(batch, schema), "k")
        results.append(table.collect())
    assert results[0] == results[1] == results[2]


def test_values_that_would_change_are_null(spark):
    row = spark.createDataFrame(
        [("123456789012345678901234.5", "1.255", 3.5, "2020", "2024-01-05 10:00:00", "2024-01-05", "1E2")],
        "a string, b string, c double, d string, e string, f string, g string",
    )
    schema = spark.createDataFrame(
        [], "a decimal(38,2), b decimal(9,2), c int, d date, e date, f date, g decimal(9,2)"
    ).schema
    got = contracts.conform_schema(row, schema).head()
    assert tuple(got) == (Decimal("123456789012345678901234.50"), None, None, None, None, DAY, Decimal("100.00"))


def test_second_runs_find_what_the_first_stored(spark, sf0001, tmp_path):
    source = str(tmp_path / "tables")
    for name in ("fact_sales", "fact_online_sales"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(50).write.parquet(f"{source}/{name}.parquet")
    first, second = (jobs.rebuild_if_empty(spark, source).head() for _ in range(2))
    assert (first["action"], second["action"]) == ("built", "skipped") and first["rows"] == second["rows"] == 100


def test_stored_queries_only_read(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.write("lines", spark.range(4).withColumn("y", F.col("id") % 2), partition_by=["y"])
    assert warehouse.query("SELECT count(*) AS n FROM LINES WHERE y = 1").head()["n"] == 2
    with pytest.raises(Exception, match="PARSE"):
        warehouse.query("DROP VIEW lines")


def test_analysis_holds_every_report(spark, odd):
    mart = marts.all_sales(load_tables(spark, odd))
    rows = jobs.sales_analysis_run(spark, odd).collect()
    for name in ("revenue_by_year", "revenue_by_channel", "revenue_by_category", "top_countries", "monthly_revenue", "top_products"):
        report = getattr(reports, name)(mart)
        own = sorted((r for r in rows if r["report"] == name), key=lambda r: r["position"])
        assert {tuple(r[c] for c in report.columns) for r in own} == {tuple(r) for r in report.collect()}
        assert own[0]["position"] == 1 and all(b["position"] in (a["position"], k) for k, (a, b) in enumerate(zip(own, own[1:]), 2))


def test_all_reports_come_from_one_scan_in_their_order(spark, odd):
    mart = jobs.all_sales_mart(spark, odd).cache()
    got = reports.sales_analysis(mart)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation") == 1
    rows = got.collect()
    for name in ("revenue_by_year", "revenue_by_channel", "revenue_by_category", "top_countries", "monthly_revenue", "top_products"):
        own = sorted((r for r in rows if r["report"] == name), key=lambda r: r["position"])
        assert [r["Revenue"] for r in own] == [r["Revenue"] for r in getattr(reports, name)(mart).collect()], name
    mart.unpersist()


def test_quotas_stand_beside_the_months_revenue(spark, dates):
    sales = spark.createDataFrame(
        [("Store", 1, 1, DAY, Decimal("30")), ("Store", 1, 7, DAY, Decimal("5")), ("Online", 1, -1, DAY, Decimal("4")),
         ("Store", 2, 1, None, Decimal("8"))],
        "SaleSource string, StoreKey bigint, ChannelKey int, DateKey date, SalesAmount decimal(19,4)",
    )
    quotas = spark.createDataFrame(
        [(1, 1, DAY, 1, Decimal("40")), (1, 1, DAY, 1, Decimal("20")), (1, 1, DAY, 2, Decimal("0")), (1, 1, LATER, 1, Decimal("9"))],
        "StoreKey bigint, ChannelKey int, DateKey date, ScenarioKey bigint, SalesAmountQuota decimal(19,4)",
    )
    # A channel with the key that online lines carry doesn't rename them.
    channels = spark.createDataFrame([(1, "Shop"), (-1, "Other")], "ChannelKey int, ChannelName string")
    got = {tuple(r[:5]): tuple(r[5:]) for r in operations.sales_vs_quota(sales, quotas, dates, channels).collect()}
    assert got == {
        (1, "Shop", 2024, 1, 1): (Decimal("30.00"), Decimal("60.00"), Decimal("50.00")),
        (1, "Shop", 2024, 1, 2): (Decimal("30.00"), Decimal("0.00"), None),
        (1, "Shop", 2024, 2, 1): (Decimal("0.00"), Decimal("9.00"), Decimal("0.00")),
        (1, "Online", 2024, 1, None): (Decimal("9.00"), None, None),
        (2, "Shop", None, None, None): (Decimal("8.00"), None, None),
    }
