"""Ready-to-run jobs: each takes a SparkSession and a folder of source tables.

These are the entry points a scheduler or a notebook calls. Each reads the
twelve-table retail warehouse from ``folder`` (``<table>.parquet`` per
table), composes only the joins its result needs and returns a lazy
DataFrame. Jobs that store or write something take the target location as an
argument.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.expressions import round_money
from martforge.operators.key_sets import key_sets, merge_key_sets
from martforge.operators.sequence import global_sequence
from martforge.plans import contracts, curation, marts, operations, profiling, quality, refresh, reports
from martforge.session import fresh_folder, lasting_folder
from martforge.sources import export
from martforge.sources.clustered import clustered_write
from martforge.sources.tables import load_tables, read_table
from martforge.sources.warehouse import Warehouse

# ------------------------------------------------------------------ marts


def merge_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store and online sales lines stacked into the conformed 20-column layout."""
    t = load_tables(spark, folder)
    return marts.merge_sales(t["fact_sales"], t["fact_online_sales"])


def all_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The 66-column sales mart."""
    return marts.all_sales(load_tables(spark, folder))


def _stored(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` as the warehouse table ``name``, wholly replacing an earlier one."""
    warehouse = _warehouse(spark, folder, None, "warehouse")
    warehouse.write(name, df)
    return warehouse.read(name)


def dim_channel_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Channel lookup with the 'Unspecified' member, stored as a table."""
    return _stored(spark, folder, "dim_channel_enriched", marts.dim_channel_enriched(load_tables(spark, folder)["dim_channel"]))


def dim_product_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their flattened hierarchy, stored as a table."""
    t = load_tables(spark, folder)
    return _stored(spark, folder, "dim_product_enriched", marts.dim_product_enriched(t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"]))


def dim_store_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with their geography, stored as a table."""
    t = load_tables(spark, folder)
    return _stored(spark, folder, "dim_store_enriched", marts.dim_store_enriched(t["dim_store"], t["dim_geography"]))


def dim_customer_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with full name and geography, stored as a table."""
    t = load_tables(spark, folder)
    return _stored(spark, folder, "dim_customer_enriched", marts.dim_customer_enriched(t["dim_customer"], t["dim_geography"]))


def mart_source_split(spark: SparkSession, folder: str) -> DataFrame:
    """Total, store and online line counts of the merged sales."""
    return marts.mart_source_split(merge_sales(spark, folder))


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the product, store and customer marts."""
    return marts.mart_row_counts(
        dim_product_enriched(spark, folder), dim_store_enriched(spark, folder), dim_customer_enriched(spark, folder)
    )


# ---------------------------------------------------------------- reports


def _lines(spark: SparkSession, folder: str, *attach: str, online_only: bool = False) -> DataFrame:
    sources = (marts.ONLINE_SOURCE,) if online_only else (marts.STORE_SOURCE, marts.ONLINE_SOURCE)
    return marts.sales_lines(load_tables(spark, folder), attach, sources=sources)


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annual revenue, profit, average margin, units and net revenue."""
    return reports.revenue_by_year(_lines(spark, folder, "date"))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin and lines per channel name."""
    return reports.revenue_by_channel(_lines(spark, folder, "channel"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin and units per product category."""
    return reports.revenue_by_category(_lines(spark, folder, "product"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 store countries with the highest revenue."""
    return reports.top_countries(_lines(spark, folder, "store"))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue over the whole history."""
    return reports.monthly_revenue(_lines(spark, folder, "date"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best-selling products by revenue."""
    return reports.top_products(_lines(spark, folder, "product"))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's percent of revenue."""
    return reports.channel_revenue_share(_lines(spark, folder, "channel"))


def sales_grouped_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Standard measures by store continent, calendar year and sales source."""
    return reports.sales_grouped_measures(_lines(spark, folder, "store", "date"))


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, units and lines per selling store."""
    return reports.revenue_by_store(_lines(spark, folder))


def revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, units and products per brand."""
    return reports.revenue_by_brand(_lines(spark, folder, "product"))


def revenue_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and units per product category and subcategory."""
    return reports.revenue_by_subcategory(_lines(spark, folder, "product"))


def revenue_by_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and discounts granted per promotion."""
    t = load_tables(spark, folder)
    return reports.revenue_by_promotion(marts.sales_lines(t), t["dim_promotion"])


def revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per transaction currency, unconverted."""
    return reports.revenue_by_currency(_lines(spark, folder, "currency"))


def revenue_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Online revenue and buying customers per customer country."""
    t = load_tables(spark, folder)
    online = marts.conform_online_sales(t["fact_online_sales"])
    return reports.revenue_by_customer_country(
        online, marts.dim_customer_enriched(t["dim_customer"], t["dim_geography"])
    )


def revenue_by_customer_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Online revenue by customer education and gender."""
    t = load_tables(spark, folder)
    return reports.revenue_by_customer_demographics(marts.conform_online_sales(t["fact_online_sales"]), t["dim_customer"])


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 online customers with the highest revenue."""
    return reports.top_customers(load_tables(spark, folder)["fact_online_sales"])


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per online customer."""
    return reports.customer_purchase_summary(load_tables(spark, folder)["fact_online_sales"])


def online_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per online order."""
    return reports.online_order_summary(load_tables(spark, folder)["fact_online_sales"])


def revenue_by_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and units per fiscal year and quarter."""
    return reports.revenue_by_fiscal_quarter(_lines(spark, folder, "date"))


def monthly_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per channel."""
    return reports.monthly_revenue_by_channel(_lines(spark, folder, "date", "channel"))


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units and amounts per product category."""
    return reports.returns_by_category(_lines(spark, folder, "product"))


def yearly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue growth per product category."""
    return reports.yearly_category_growth(_lines(spark, folder, "date", "product"))


def workday_vs_weekend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue on work days, weekends and holidays per year."""
    return reports.workday_vs_weekend_revenue(_lines(spark, folder, "date"))


def store_country_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store country and year."""
    return reports.store_country_year_revenue(_lines(spark, folder, "store", "date"))


def distinct_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers and orders per year of online sales."""
    return reports.distinct_customers_by_year(_lines(spark, folder, "date", online_only=True))


def distinct_customers_by_period(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Buying customers of every month, quarter and year of online sales, from stored sets of each month's customers.

    With ``root``, the lines in ``folder`` are added to the sets that are stored there: a load batch counts
    without the earlier ones being read, and counts once however often it is added.
    """
    warehouse = Warehouse(spark, root or fresh_folder(spark, "customer-sets"))
    sets = key_sets(_lines(spark, folder, "date", online_only=True), reports.PERIODS, "CustomerKey")
    if warehouse.exists("customer_sets"):
        sets = merge_key_sets(warehouse.read("customer_sets").unionByName(sets), reports.PERIODS)
    warehouse.write("customer_sets", sets)
    return reports.distinct_customers_by_period(warehouse.read("customer_sets"))


def active_stores_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Selling stores per year and sales source."""
    return reports.active_stores_by_year(_lines(spark, folder, "date"))


def unit_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How often lines are priced off the product's list price."""
    t = load_tables(spark, folder)
    return reports.unit_price_drift(marts.sales_lines(t), t["dim_product"])


def customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Online revenue by first-purchase cohort and months since."""
    t = load_tables(spark, folder)
    return reports.customer_cohort_revenue(t["fact_online_sales"], t["dim_date"])


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by revenue with cumulative share."""
    return reports.product_revenue_pareto(_lines(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue products per category."""
    return reports.top_products_per_category(_lines(spark, folder, "product"))


def product_hierarchy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose product hierarchy breaks, by break level."""
    t = load_tables(spark, folder)
    levels = reports.product_break_levels(t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"])
    return reports.product_hierarchy_gaps(marts.sales_lines(t), levels)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct online customers per month."""
    return reports.approx_distinct_customers_by_month(_lines(spark, folder, "date", online_only=True))


# -------------------------------------------------------------- profiling


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of every warehouse table; the total of all rows is printed."""
    return _printed(profiling.table_summary(load_tables(spark, folder)))


def _printed(summary: DataFrame) -> DataFrame:
    """A table summary, computed once, whose grand total is printed."""
    rows = summary.collect()
    print(f"{len(rows)} tables, {sum(r['rows'] for r in rows):,} rows")
    return summary.sparkSession.createDataFrame(rows, summary.schema)


def table_row_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's share of all warehouse rows."""
    return profiling.table_row_share(load_tables(spark, folder))


def column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs and exact distinct counts per column of the customer dimension."""
    return profiling.column_overview(load_tables(spark, folder)["dim_customer"])


def column_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of each column of the customer dimension."""
    return profiling.column_classify(load_tables(spark, folder)["dim_customer"])


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Range and mean of every numeric column of the online sales fact."""
    return profiling.numeric_stats(load_tables(spark, folder)["fact_online_sales"])


def date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Range of every date-like column of the online sales fact."""
    return profiling.date_ranges(load_tables(spark, folder)["fact_online_sales"])


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent values of the customer dimension's categorical columns."""
    return profiling.top_values(load_tables(spark, folder)["dim_customer"])


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Full profile of the online sales fact."""
    return profiling.profile_table(load_tables(spark, folder)["fact_online_sales"])


def approx_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass column overview of the online sales fact with estimated distinct counts."""
    return profiling.approx_column_overview(load_tables(spark, folder)["fact_online_sales"])


# ------------------------------------------------------------ data tests


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Store sales lines without a channel key."""
    return quality.check_not_null(load_tables(spark, folder)["fact_sales"], "channelKey")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Online sales keys held by more than one row."""
    return quality.check_unique(load_tables(spark, folder)["fact_online_sales"], "OnlineSalesKey")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store sales channel keys outside the four known channels."""
    return quality.check_accepted_values(load_tables(spark, folder)["fact_sales"], "channelKey", (1, 2, 3, 4))


def source_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 source data tests."""
    return quality.source_test_suite(load_tables(spark, folder))


def mart_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 mart data tests over freshly built marts."""
    t = load_tables(spark, folder)
    return quality.mart_test_suite(
        {
            "all_sales": marts.all_sales(t),
            "dim_product_enriched": marts.dim_product_enriched(
                t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"]
            ),
            "dim_store_enriched": marts.dim_store_enriched(t["dim_store"], t["dim_geography"]),
            "dim_customer_enriched": marts.dim_customer_enriched(t["dim_customer"], t["dim_geography"]),
        }
    )


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the declared required columns of online sales."""
    return quality.check_required_columns(
        load_tables(spark, folder)["fact_online_sales"], contracts.required_columns("fact_online_sales")
    )


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Declared primary and alternate key violations of the twelve sources."""
    return quality.check_keys(load_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts of the 16 declared references among the sources."""
    return quality.check_foreign_keys(load_tables(spark, folder))


# --------------------------------------------------------------- curation


def _warehouse(spark: SparkSession, folder: str, root: str | None, label: str) -> Warehouse:
    """The warehouse at ``root``, or else the one that all runs over the tables in ``folder`` share."""
    return Warehouse(spark, root or lasting_folder(spark, label, folder))


def online_sales_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Curated online sales: the latest version of every sales line, merged into a stored table."""
    fact = load_tables(spark, folder)["fact_online_sales"]
    return curation.upsert_latest(_warehouse(spark, folder, root, "curated"), "online_sales", fact, "OnlineSalesKey")


def store_sales_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Curated store sales: the latest version of every sales line, merged into a stored table."""
    fact = load_tables(spark, folder)["fact_sales"]
    return curation.upsert_latest(_warehouse(spark, folder, root, "curated"), "store_sales", fact, "SalesKey")


def customer_latest_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer extract cleaned to its current row per key, stored as dim_customer_current."""
    dim = load_tables(spark, folder)["dim_customer"]
    return curation.curate_latest(
        _warehouse(spark, folder, root, "curated"), "dim_customer_current", dim, "CustomerKey", curation.DIMENSION_VERSION_ORDER
    )


def store_latest_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The store extract cleaned to its current row per key, stored as dim_store_current."""
    dim = load_tables(spark, folder)["dim_store"]
    return curation.curate_latest(
        _warehouse(spark, folder, root, "curated"), "dim_store_current", dim, "StoreKey", curation.DIMENSION_VERSION_ORDER
    )


def fact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and multi-version keys in both sales facts."""
    t = load_tables(spark, folder)
    return curation.duplicate_report(t["fact_sales"], "fact_sales", "SalesKey").unionByName(
        curation.duplicate_report(t["fact_online_sales"], "fact_online_sales", "OnlineSalesKey")
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and amount by source and days from sale to load."""
    t = load_tables(spark, folder)
    cols = ["DateKey", "LoadDate", "SalesAmount"]
    lines = t["fact_sales"].select(F.lit(marts.STORE_SOURCE).alias("source"), *cols).unionByName(
        t["fact_online_sales"].select(F.lit(marts.ONLINE_SOURCE).alias("source"), *cols)
    )
    return curation.late_arrival_profile(lines)


def sale_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Sales keys shared by store and online sales."""
    t = load_tables(spark, folder)
    return curation.sale_key_collisions(
        t["fact_sales"].select(F.col("SalesKey").alias("key")),
        t["fact_online_sales"].select(F.col("OnlineSalesKey").alias("key")),
    )


# ------------------------------------------------------- storage and export


def rebuild_if_empty(spark: SparkSession, folder: str, root: str | None = None, force: bool = False) -> DataFrame:
    """Store the merged sales as all_sales_merged unless it is already stored and non-empty."""
    t = load_tables(spark, folder)
    warehouse = _warehouse(spark, folder, root, "warehouse")
    return refresh.build_if_empty(
        warehouse, "all_sales_merged", lambda: marts.merge_sales(t["fact_sales"], t["fact_online_sales"]), force
    )


def parquet_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Online sales exported as Snappy Parquet and read back."""
    target = path or f"{fresh_folder(spark, 'export')}/fact_online_sales.parquet"
    return export.parquet_export(load_tables(spark, folder)["fact_online_sales"], target)


def export_bundle(spark: SparkSession, folder: str, out_dir: str | None = None, only: str | None = None) -> DataFrame:
    """The sales mart and BI dimensions exported as Parquet, with a manifest."""
    t = load_tables(spark, folder)
    builders = refresh.mart_builders(t)
    bundle = {
        "all_sales": builders["all_sales"](),
        "dim_date": t["dim_date"],
        "dim_product_enriched": builders["dim_product_enriched"](),
        "dim_store_enriched": builders["dim_store_enriched"](),
        "dim_customer_enriched": builders["dim_customer_enriched"](),
        "dim_channel_enriched": builders["dim_channel_enriched"](),
        "dim_promotion": t["dim_promotion"],
        "dim_currency": t["dim_currency"],
    }
    return export.export_bundle(spark, bundle, out_dir or fresh_folder(spark, "bi-export"), only)


def mart_build_and_test(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and store the five marts, then run the 43 declared data tests."""
    return refresh.mart_build_and_test(_warehouse(spark, folder, root, "warehouse"), load_tables(spark, folder))


def profile_warehouse(spark: SparkSession, folder: str, only: str | None = None, summary_only: bool = False,
                      history: str | None = None) -> DataFrame:
    """Profile rows of all twelve tables, or of the one named ``only``; with ``summary_only`` the table summary instead.

    A run over all tables is appended, with its summary and time, to ``history``.
    The grand total of rows is printed.
    """
    summary, profile = profiling.profile_warehouse(load_tables(spark, folder), only, summary_only)
    summary = _printed(summary)
    if profile is None:
        return summary
    if only is None:
        return profiling.save_profile_run(profile, summary, history or lasting_folder(spark, "profile-runs", folder))
    return profile


# ------------------------------------------- orders, stores, stock, currencies


def basket_size_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average size of the online orders of each month."""
    t = load_tables(spark, folder)
    return operations.basket_size_by_month(t["fact_online_sales"], t["dim_date"])


def store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, margin and productivity of selling area by type and status of store."""
    return operations.store_type_performance(merge_sales(spark, folder), load_tables(spark, folder)["dim_store"])


def exchange_rate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by currency, also in US dollars at each day's rate."""
    t = load_tables(spark, folder)
    rates = read_table(spark, folder, "fact_exchange_rate")
    return operations.exchange_rate_revenue(merge_sales(spark, folder), rates, t["dim_date"], t["dim_currency"])


def inventory_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stock at the end of each month by store and product category."""
    t = load_tables(spark, folder)
    products = marts.dim_product_enriched(t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"])
    return operations.inventory_snapshot_report(read_table(spark, folder, "fact_inventory"), t["dim_date"], products)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """How often stock turns over, by product category and year."""
    t = load_tables(spark, folder)
    products = marts.dim_product_enriched(t["dim_product"], t["dim_product_subcategory"], t["dim_product_category"])
    return operations.inventory_turnover(merge_sales(spark, folder), read_table(spark, folder, "fact_inventory"), t["dim_date"], products)


def sales_vs_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against quota by store, channel, month and scenario."""
    t = load_tables(spark, folder)
    quotas = read_table(spark, folder, "fact_sales_quota")
    return operations.sales_vs_quota(merge_sales(spark, folder), quotas, t["dim_date"], t["dim_channel"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same online orders."""
    return operations.products_bought_together(load_tables(spark, folder)["fact_online_sales"])


COUNTRY_FLOWS = """
SELECT CustomerCountry, StoreCountry, COUNT(*) AS Lines, CAST(SUM(NetSalesAmount) AS DECIMAL(38,4)) AS NetSales
FROM all_sales WHERE SaleSource = 'Online' GROUP BY CustomerCountry, StoreCountry
"""


def warehouse_sql(spark: SparkSession, folder: str, query: str = COUNTRY_FLOWS) -> DataFrame:
    """The answer to a SQL query over the stored sales mart, here online sales between countries."""
    warehouse = _warehouse(spark, folder, None, "sql-warehouse")
    refresh.store_sales_mart(warehouse, load_tables(spark, folder))
    return warehouse.query(query)


def sales_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The six main sales reports, answered from a sales mart that is stored once."""
    return reports.sales_analysis(_stored(spark, folder, "all_sales", marts.all_sales(load_tables(spark, folder))))


def all_sales_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lines, revenue and profit by year and source of a stored sales mart, after adding the batches it lacks."""
    mart = refresh.extend_sales_mart(_warehouse(spark, folder, root, "growing-mart"), load_tables(spark, folder))
    return mart.groupBy("CalendarYear", "SaleSource").agg(
        F.count("*").alias("Lines"),
        round_money(F.sum("SalesAmount")).alias("Revenue"),
        round_money(F.sum("GrossProfit")).alias("GrossProfit"),
    )


#: The keys by which the sales mart is laid out for filters.
CLUSTER_KEYS = ("DateKey", "StoreKey", "ProductKey", "CustomerKey")


def clustered_sales_mart(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the sales mart so that a filter on date, store, product or customer reads few of its files, and try each.

    One row per key: the middle one of its values, the mart's rows and revenue
    with that value, the files of the mart and those that the filter read.
    """
    t = load_tables(spark, folder)
    lines = marts.merge_sales(t["fact_sales"], t["fact_online_sales"])
    mart = clustered_write(
        lambda deal: marts.all_sales(t, arrange=deal), path or fresh_folder(spark, "clustered-mart"), CLUSTER_KEYS, keys_from=lines
    )
    files, tried = mart.ranges().count(), []
    for key in CLUSTER_KEYS:
        values = mart.rows().select(key).where(F.col(key).isNotNull()).distinct()
        middle = global_sequence(values, [F.asc(key)]).where(F.col("__row") == (values.count() + 1) // 2).head()
        value = middle and middle[key]
        tried.append(
            mart.where(key, value).agg(F.count("*").alias("rows"), round_money(F.sum("SalesAmount")).alias("revenue")).select(
                F.lit(key).alias("column_name"),
                F.lit(None if value is None else str(value)).cast("string").alias("value"),
                "rows",
                "revenue",
                F.lit(files).cast("bigint").alias("files"),
                F.lit(len(mart.files_with(key, value))).cast("bigint").alias("files_read"),
            )
        )
    return reduce(DataFrame.unionByName, tried)
