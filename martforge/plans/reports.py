"""Sales reports over sales lines.

Every report takes a DataFrame of sales lines carrying the attributes it
groups by (see :func:`martforge.plans.marts.sales_lines`, or read the stored
mart) and returns a small aggregated DataFrame. The measures are those of
:mod:`martforge.functions.measures`; money is summed exactly as decimals and
rounded half away from zero to 2 places at the end.

Plan shape: one partial aggregate on each task, one shuffle of partial
results, one final aggregate; a distinct count adds one shuffle of distinct
pairs. Reports that need a dimension attribute of a large, growing dimension
(customers) aggregate by the dimension key first and look the attribute up on
that pre-aggregated result, so a hot key never meets a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.expressions import divide_round, round_money, year_month_label, zero_if_null
from martforge.functions.measures import MEASURE_NAMES, grouped_in_one_scan, grouped_measures
from martforge.operators.key_sets import set_sizes
from martforge.operators.lookups import lookup, plan_lookups
from martforge.operators.relational import sort_rows, top_k, top_k_per_group
from martforge.operators.sequence import global_sequence

MEASURES_FULL = ("Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold", "NetRevenue")


def revenue_by_year(sales: DataFrame) -> DataFrame:
    """Per CalendarYear: Revenue, GrossProfit, AvgMarginPct, UnitsSold, NetRevenue; year ascending, NULL last."""
    return sort_rows(grouped_measures(sales, ["CalendarYear"], MEASURES_FULL), [("CalendarYear", False)])


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Per ChannelName: Revenue, GrossProfit, AvgMarginPct, Transactions; Revenue descending."""
    out = grouped_measures(sales, ["ChannelName"], ["Revenue", "GrossProfit", "AvgMarginPct", "Transactions"])
    return sort_rows(out, [("Revenue", True), ("ChannelName", False)])


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Per ProductCategoryName (unknown categories form one NULL group): Revenue, GrossProfit, AvgMarginPct, UnitsSold."""
    out = grouped_measures(
        sales, ["ProductCategoryName"], ["Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold"]
    )
    return sort_rows(out, [("Revenue", True), ("ProductCategoryName", False)])


def top_countries(sales: DataFrame, k: int = 15) -> DataFrame:
    """The k store countries with the highest revenue, with profit, margin and the number of selling stores."""
    out = grouped_measures(
        sales.where(F.col("StoreCountry").isNotNull()),
        ["StoreCountry"],
        ["Revenue", "GrossProfit", "AvgMarginPct", "Stores"],
    )
    return top_k(out, "Revenue", k, ["StoreCountry"])


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar year and month with a YYYY-MM label, chronological; empty months are absent."""
    out = grouped_measures(sales, ["CalendarYear", "CalendarMonth"], ["Revenue"])
    out = out.select(
        "CalendarYear", "CalendarMonth",
        year_month_label("CalendarYear", "CalendarMonth").alias("YearMonth"), "Revenue",
    )
    return sort_rows(out, [("CalendarYear", False), ("CalendarMonth", False)])


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling (ProductName, BrandName, ProductCategoryName) groups by revenue."""
    keys = ["ProductName", "BrandName", "ProductCategoryName"]
    out = grouped_measures(
        sales.where(F.col("ProductName").isNotNull()), keys, ["Revenue", "AvgMarginPct", "UnitsSold"]
    )
    return top_k(out, "Revenue", k, keys)


def channel_revenue_share(sales: DataFrame) -> DataFrame:
    """Each channel's revenue and its percent of all revenue to 1 place (NULL when the total is 0)."""
    per = sales.groupBy("ChannelName").agg(F.sum("SalesAmount").alias("__rev"))
    total = F.sum("__rev").over(Window.partitionBy())
    return per.select(
        "ChannelName",
        round_money("__rev").alias("Revenue"),
        divide_round(F.col("__rev") * 100, total, 1).cast("decimal(10,1)").alias("SharePct"),
    ).orderBy(F.desc("Revenue"), "ChannelName")


def sales_grouped_measures(
    sales: DataFrame,
    by: Sequence[str] = ("StoreContinent", "CalendarYear", "SaleSource"),
    measures: Sequence[str] = ("Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold", "NetRevenue", "Transactions"),
) -> DataFrame:
    """Any one to three mart attributes with any of the standard measures; NULL keys form their own groups."""
    if not 1 <= len(by) <= 3:
        raise ValueError("group by one to three attributes")
    return grouped_measures(sales, list(by), list(measures))


def revenue_by_store(sales: DataFrame) -> DataFrame:
    """Per StoreKey (stores missing from the store dimension included): revenue, profit, units, lines per source."""
    agg = sales.groupBy("StoreKey").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.sum(F.col("SalesAmount") - F.col("TotalCost")).alias("__gp"),
        F.sum("SalesQuantity").alias("__units"),
        F.count(F.lit(1)).alias("__lines"),
        F.count(F.when(F.col("SaleSource") == "Store", 1)).alias("__store"),
        F.count(F.when(F.col("SaleSource") == "Online", 1)).alias("__online"),
    )
    return agg.select(
        "StoreKey",
        round_money("__rev").alias("Revenue"),
        round_money("__gp").alias("GrossProfit"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        F.col("__lines").cast("bigint").alias("Transactions"),
        F.col("__store").cast("bigint").alias("StoreLines"),
        F.col("__online").cast("bigint").alias("OnlineLines"),
    )


def revenue_by_brand(sales: DataFrame) -> DataFrame:
    """Per BrandName (lines without a known product form a NULL group): revenue, profit, units, products sold."""
    agg = sales.groupBy("BrandName").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.sum(F.col("SalesAmount") - F.col("TotalCost")).alias("__gp"),
        F.sum("SalesQuantity").alias("__units"),
        F.count_distinct("ProductKey").alias("__products"),
    )
    return agg.select(
        "BrandName",
        round_money("__rev").alias("Revenue"),
        round_money("__gp").alias("GrossProfit"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        F.col("__products").cast("bigint").alias("Products"),
    )


def revenue_by_subcategory(sales: DataFrame) -> DataFrame:
    """Per (ProductCategoryName, ProductSubcategoryName), unknown levels as NULL groups: revenue, profit, units."""
    return grouped_measures(
        sales, ["ProductCategoryName", "ProductSubcategoryName"], ["Revenue", "GrossProfit", "UnitsSold"]
    )


def revenue_by_promotion(sales: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Per PromotionKey in the lines: promotion name, type and percent, revenue, discounts granted, units, lines.

    Lines are aggregated by key first; the promotion attributes are looked up on
    the aggregated rows.
    """
    agg = sales.groupBy("PromotionKey").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.sum(zero_if_null("DiscountAmount")).alias("__disc"),
        F.count("DiscountAmount").alias("__disc_lines"),
        F.sum("SalesQuantity").alias("__units"),
        F.count(F.lit(1)).alias("__lines"),
    )
    side = dim_promotion.select("PromotionKey", "PromotionName", "PromotionType", "DiscountPercent")
    joined = lookup(agg, side, "PromotionKey")
    return joined.select(
        "PromotionKey", "PromotionName", "PromotionType", "DiscountPercent",
        round_money("__rev").alias("Revenue"),
        round_money("__disc").alias("Discounts"),
        F.col("__disc_lines").cast("bigint").alias("DiscountedLines"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        F.col("__lines").cast("bigint").alias("Transactions"),
    )


def revenue_by_currency(sales: DataFrame) -> DataFrame:
    """Per CurrencyName (unmatched lines as NULL): revenue as stored, without conversion, and lines."""
    return grouped_measures(sales, ["CurrencyName"], ["Revenue", "Transactions"])


def _per_customer(online: DataFrame) -> DataFrame:
    """Online lines pre-aggregated to one row per CustomerKey (partial aggregation absorbs hot customers)."""
    return online.groupBy("CustomerKey").agg(
        F.sum("SalesAmount").alias("__rev"), F.count(F.lit(1)).alias("__lines")
    )


def _customer_attribute_report(online: DataFrame, customers: DataFrame, by: Sequence[str]) -> DataFrame:
    per = _per_customer(online)
    joined = lookup(per, customers.select("CustomerKey", *by), "CustomerKey")
    agg = joined.groupBy(*by).agg(
        F.sum("__rev").alias("__rev"),
        F.count_distinct("CustomerKey").alias("__cust"),
        F.sum("__lines").alias("__lines"),
    )
    return agg.select(
        *by,
        round_money("__rev").alias("Revenue"),
        F.col("__cust").cast("bigint").alias("Customers"),
        F.col("__lines").cast("bigint").alias("Transactions"),
    )


def revenue_by_customer_country(online: DataFrame, customer_enriched: DataFrame) -> DataFrame:
    """Online revenue, buying customers and lines per customer country (NULL when a link is missing).

    A customer row present twice counts its lines twice, as the mart does.
    """
    return _customer_attribute_report(online, customer_enriched, ["CustomerCountry"])


def revenue_by_customer_demographics(online: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Online revenue, customers and lines per (Education, Gender) of the buying customer."""
    return _customer_attribute_report(online, dim_customer, ["Education", "Gender"])


def top_customers(online: DataFrame, k: int = 20) -> DataFrame:
    """The k online customers with the highest revenue, with distinct orders and lines."""
    agg = online.groupBy("CustomerKey").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.count_distinct("SalesOrderNumber").alias("__orders"),
        F.count(F.lit(1)).alias("__lines"),
    )
    out = agg.select(
        "CustomerKey",
        round_money("__rev").alias("Revenue"),
        F.col("__orders").cast("bigint").alias("Orders"),
        F.col("__lines").cast("bigint").alias("Transactions"),
    )
    return top_k(out, "Revenue", k, ["CustomerKey"])


def customer_purchase_summary(online: DataFrame) -> DataFrame:
    """One row per online customer: orders, lines, units, revenue, first and last purchase date."""
    agg = online.groupBy("CustomerKey").agg(
        F.count_distinct("SalesOrderNumber").alias("__orders"),
        F.count(F.lit(1)).alias("__lines"),
        F.sum("SalesQuantity").alias("__units"),
        F.sum("SalesAmount").alias("__rev"),
        F.min("DateKey").alias("FirstPurchase"),
        F.max("DateKey").alias("LastPurchase"),
    )
    return agg.select(
        "CustomerKey",
        F.col("__orders").cast("bigint").alias("Orders"),
        F.col("__lines").cast("bigint").alias("Transactions"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        round_money("__rev").alias("Revenue"),
        "FirstPurchase",
        "LastPurchase",
    )


def online_order_summary(online: DataFrame) -> DataFrame:
    """One row per order number as stored: lines, distinct line numbers, units, amount, order date, customers."""
    agg = online.groupBy("SalesOrderNumber").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.count_distinct("SalesOrderLineNumber").alias("__distinct_lines"),
        F.sum("SalesQuantity").alias("__units"),
        F.sum("SalesAmount").alias("__amount"),
        F.min("DateKey").alias("OrderDate"),
        F.count_distinct("CustomerKey").alias("__customers"),
    )
    return agg.select(
        "SalesOrderNumber",
        F.col("__lines").cast("bigint").alias("Lines"),
        F.col("__distinct_lines").cast("bigint").alias("DistinctLines"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        round_money("__amount").alias("OrderAmount"),
        "OrderDate",
        F.col("__customers").cast("bigint").alias("Customers"),
    )


def revenue_by_fiscal_quarter(sales: DataFrame) -> DataFrame:
    """Per fiscal year and quarter (unmatched dates as one NULL group): revenue, profit, units."""
    return grouped_measures(sales, ["FiscalYear", "FiscalQuarter"], ["Revenue", "GrossProfit", "UnitsSold"])


def monthly_revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Revenue and lines per YYYY-MM month and channel name."""
    labelled = sales.withColumn("YearMonth", year_month_label("CalendarYear", "CalendarMonth"))
    return grouped_measures(labelled, ["YearMonth", "ChannelName"], ["Revenue", "Transactions"])


def returns_by_category(sales: DataFrame) -> DataFrame:
    """Per product category: units sold, units and amount returned, and lines with a return."""
    agg = sales.groupBy("ProductCategoryName").agg(
        F.sum("SalesQuantity").alias("__units"),
        F.sum("ReturnQuantity").alias("__ret_units"),
        F.sum(zero_if_null("ReturnAmount")).alias("__ret_amount"),
        F.count(F.when(F.col("ReturnQuantity") > 0, 1)).alias("__ret_lines"),
    )
    return agg.select(
        "ProductCategoryName",
        F.col("__units").cast("bigint").alias("UnitsSold"),
        F.col("__ret_units").cast("bigint").alias("ReturnedUnits"),
        round_money("__ret_amount").alias("ReturnedAmount"),
        F.col("__ret_lines").cast("bigint").alias("ReturnLines"),
    )


def yearly_category_growth(sales: DataFrame) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and the growth percent.

    Lines without a year are left out. Growth uses unrounded sums and is NULL
    when the previous year has no lines or zero revenue.
    """
    per = (
        sales.where(F.col("CalendarYear").isNotNull())
        .groupBy("ProductCategoryName", "CalendarYear")
        .agg(F.sum("SalesAmount").alias("__rev"))
    )
    w = Window.partitionBy("ProductCategoryName").orderBy("CalendarYear")
    prev_year = F.lag("CalendarYear").over(w)
    prev_rev = F.when(prev_year == F.col("CalendarYear") - 1, F.lag("__rev").over(w))
    with_prev = per.withColumn("__prev", prev_rev)
    return with_prev.select(
        "ProductCategoryName",
        "CalendarYear",
        round_money("__rev").alias("Revenue"),
        round_money("__prev").alias("PrevRevenue"),
        divide_round((F.col("__rev") - F.col("__prev")) * 100, F.col("__prev"), 2).alias("GrowthPct"),
    )


def workday_vs_weekend_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, lines and distinct selling days per year, work-day flag and holiday flag."""
    agg = sales.groupBy("CalendarYear", "IsWorkDay", "IsHoliday").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.count(F.lit(1)).alias("__lines"),
        F.count_distinct("DateKey").alias("__days"),
    )
    return agg.select(
        "CalendarYear", "IsWorkDay", "IsHoliday",
        round_money("__rev").alias("Revenue"),
        F.col("__lines").cast("bigint").alias("Transactions"),
        F.col("__days").cast("bigint").alias("Days"),
    )


def store_country_year_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and gross profit per store country and calendar year, NULLs forming groups."""
    return grouped_measures(sales, ["StoreCountry", "CalendarYear"], ["Revenue", "GrossProfit"])


def distinct_customers_by_year(online: DataFrame) -> DataFrame:
    """Distinct buying customers, distinct orders and lines per calendar year of online sales."""
    agg = online.groupBy("CalendarYear").agg(
        F.count_distinct("CustomerKey").alias("__cust"),
        F.count_distinct("SalesOrderNumber").alias("__orders"),
        F.count(F.lit(1)).alias("__lines"),
    )
    return agg.select(
        "CalendarYear",
        F.col("__cust").cast("bigint").alias("Customers"),
        F.col("__orders").cast("bigint").alias("Orders"),
        F.col("__lines").cast("bigint").alias("Transactions"),
    )


PERIODS = ("CalendarYear", "CalendarQuarter", "CalendarMonth")


def distinct_customers_by_period(sets: DataFrame) -> DataFrame:
    """Distinct buying customers of each month, quarter and year, from the customer sets of the months.

    ``sets`` are key sets by ``PERIODS``. Quarters and years merge the sets of
    their months, so no sales line is read again and the counts are exact.
    Sales outside the calendar are a period of each kind without a year. A
    period in which no line names its customer has no row.
    """
    kinds = {"year": PERIODS[:1], "quarter": PERIODS[:2], "month": PERIODS}
    parts = [
        set_sizes(sets, by, "Customers").select(
            F.lit(kind).alias("Period"),
            *[F.col(c) if c in by else F.lit(None).cast(sets.schema[c].dataType).alias(c) for c in PERIODS],
            "Customers",
        )
        for kind, by in kinds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def active_stores_by_year(sales: DataFrame) -> DataFrame:
    """Distinct selling stores and lines per calendar year and sales source."""
    return grouped_measures(sales, ["CalendarYear", "SaleSource"], ["Stores", "Transactions"])


def unit_price_drift(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per known product: list price, priced lines, lines priced off list, lowest and highest line price.

    Only lines whose product exists and whose UnitPrice is set count; a NULL
    list price counts as no drift.
    """
    side = dim_product.select("ProductKey", F.col("UnitPrice").alias("ListPrice"), F.lit(True).alias("__known"))
    priced = sales.select("ProductKey", "UnitPrice").where(F.col("UnitPrice").isNotNull())
    joined = lookup(priced, side, "ProductKey").where(F.col("__known"))
    drift = F.coalesce(F.col("UnitPrice") != F.col("ListPrice"), F.lit(False))
    agg = joined.groupBy("ProductKey", "ListPrice").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.count(F.when(drift, 1)).alias("__drift"),
        F.min("UnitPrice").alias("MinUnitPrice"),
        F.max("UnitPrice").alias("MaxUnitPrice"),
    )
    return agg.select(
        "ProductKey", "ListPrice",
        F.col("__lines").cast("bigint").alias("Lines"),
        F.col("__drift").cast("bigint").alias("DriftLines"),
        "MinUnitPrice", "MaxUnitPrice",
    )


def customer_cohort_revenue(online: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Online revenue and customers by cohort month (month of first purchase) and months since it.

    Only lines whose date is in the calendar count. Lines are first reduced to
    one row per (customer, month); the cohort is the earliest of those rows, a
    window over one customer's months only, so no customer's lines gather in
    one task.
    """
    calendar = dim_date.select(F.col("Datekey").alias("DateKey"), F.lit(True).alias("__in_calendar"))
    counted = lookup(online.select("CustomerKey", "DateKey", "SalesAmount"), calendar, "DateKey").where(
        F.col("__in_calendar")
    )
    month_index = F.year("DateKey") * 12 + F.month("DateKey") - 1
    per_month = counted.groupBy("CustomerKey", month_index.alias("__month")).agg(
        F.sum("SalesAmount").alias("__rev")
    )
    first = F.min("__month").over(Window.partitionBy("CustomerKey"))
    with_cohort = per_month.withColumn("__cohort", first)
    agg = with_cohort.groupBy("__cohort", (F.col("__month") - F.col("__cohort")).alias("MonthsSince")).agg(
        F.count(F.lit(1)).alias("__cust"), F.sum("__rev").alias("__rev")
    )
    cohort_year = F.floor(F.col("__cohort") / 12).cast("int")
    cohort_month = (F.col("__cohort") % 12 + 1).cast("int")
    return agg.select(
        year_month_label(cohort_year, cohort_month).alias("CohortMonth"),
        F.col("MonthsSince").cast("int").alias("MonthsSince"),
        F.col("__cust").cast("bigint").alias("Customers"),
        round_money("__rev").alias("Revenue"),
    )


def product_revenue_pareto(sales: DataFrame) -> DataFrame:
    """Products ranked by revenue (ties by ProductKey) with the cumulative percent of total revenue."""
    per = sales.groupBy("ProductKey").agg(F.sum("SalesAmount").alias("__rev"))
    ranked = global_sequence(
        per, [F.desc("__rev"), F.asc_nulls_last("ProductKey")], index_col="__rank", sum_of="__rev",
        running_col="__cum", total_col="__total",
    )
    return ranked.select(
        "ProductKey",
        round_money("__rev").alias("Revenue"),
        F.col("__rank").cast("int").alias("Rank"),
        divide_round(F.col("__cum") * 100, F.col("__total"), 2).alias("CumSharePct"),
    )


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each product category (NULL category included), ranked 1..k."""
    per = sales.groupBy("ProductCategoryName", "ProductKey").agg(
        F.sum("SalesAmount").alias("__rev"), F.sum("SalesQuantity").alias("__units")
    )
    ranked = top_k_per_group(per, ["ProductCategoryName"], "__rev", k, ["ProductKey"], "Rank")
    return ranked.select(
        "ProductCategoryName", "ProductKey",
        round_money("__rev").alias("Revenue"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
        F.col("Rank").cast("int").alias("Rank"),
    )


def product_break_levels(
    dim_product: DataFrame, dim_product_subcategory: DataFrame, dim_product_category: DataFrame
) -> DataFrame:
    """Per product row: where its hierarchy breaks ('subcategory', 'category' or 'none')."""
    product = dim_product.select("ProductKey", F.col("ProductSubcategoryKey").alias("__subcat"))
    subcat = dim_product_subcategory.select(
        F.col("ProductSubcategoryKey").alias("__subcat"),
        F.col("ProductCategoryKey").alias("__cat"),
        F.lit(True).alias("__has_sub"),
    )
    category = dim_product_category.select(F.col("ProductCategoryKey").alias("__cat"), F.lit(True).alias("__has_cat"))
    fits = plan_lookups({"subcategory": subcat, "category": category})
    joined = lookup(lookup(product, subcat, "__subcat", fits["subcategory"]), category, "__cat", fits["category"])
    level = (
        F.when(F.col("__has_sub").isNull(), "subcategory")
        .when(F.col("__has_cat").isNull(), "category")
        .otherwise("none")
    )
    return joined.select("ProductKey", level.alias("BreakLevel"))


def product_hierarchy_gaps(sales: DataFrame, break_levels: DataFrame) -> DataFrame:
    """Lines, products and revenue per level at which the product hierarchy breaks ('product' when unknown)."""
    joined = lookup(sales.select("ProductKey", "SalesAmount"), break_levels, "ProductKey")
    level = F.coalesce(F.col("BreakLevel"), F.lit("product"))
    agg = joined.groupBy(level.alias("BreakLevel")).agg(
        F.count(F.lit(1)).alias("__lines"),
        F.count_distinct("ProductKey").alias("__products"),
        F.sum("SalesAmount").alias("__rev"),
    )
    return agg.select(
        "BreakLevel",
        F.col("__lines").cast("bigint").alias("Lines"),
        F.col("__products").cast("bigint").alias("Products"),
        round_money("__rev").alias("Revenue"),
    )


def approx_distinct_customers_by_month(online: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Lines and an estimate of distinct customers per YYYY-MM month (unmatched dates as NULL).

    Uses mergeable HLL sketches (about 0.8% standard error at the default
    size); small months are counted from the sketch's exact coupon list.
    """
    labelled = online.withColumn("YearMonth", year_month_label("CalendarYear", "CalendarMonth"))
    agg = labelled.groupBy("YearMonth").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.hll_sketch_agg("CustomerKey", lg_config_k).alias("__sketch"),
    )
    return agg.select(
        "YearMonth",
        F.col("__lines").cast("bigint").alias("Transactions"),
        F.hll_sketch_estimate("__sketch").cast("bigint").alias("ApproxCustomers"),
    )


ANALYSIS_COLUMNS = (
    "report", "position", "CalendarYear", "CalendarMonth", "YearMonth", "ChannelName", "ProductCategoryName", "StoreCountry",
    "ProductName", "BrandName", "Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold", "NetRevenue", "Transactions", "Stores",
)


#: The six main reports: what each groups by, its measures, whether revenue orders it, and how many rows it has at most.
_MAIN_REPORTS = {
    "revenue_by_year": (["CalendarYear"], MEASURES_FULL, False, None),
    "revenue_by_channel": (["ChannelName"], ("Revenue", "GrossProfit", "AvgMarginPct", "Transactions"), True, None),
    "revenue_by_category": (["ProductCategoryName"], ("Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold"), True, None),
    "top_countries": (["StoreCountry"], ("Revenue", "GrossProfit", "AvgMarginPct", "Stores"), True, 15),
    "monthly_revenue": (["CalendarYear", "CalendarMonth"], ("Revenue",), False, None),
    "top_products": (["ProductName", "BrandName", "ProductCategoryName"], ("Revenue", "AvgMarginPct", "UnitsSold"), True, 10),
}


def sales_analysis(sales: DataFrame) -> DataFrame:
    """The six main sales reports as one table, each row with its report's name and its position there.

    All are answered from one pass over the lines. Rows with equal revenue share a position in the reports that are
    ordered by it. Columns that a report lacks are NULL.
    """
    names = list(_MAIN_REPORTS)
    rows = grouped_in_one_scan(sales, [_MAIN_REPORTS[n][0] for n in names], MEASURE_NAMES)
    rows = rows.withColumn("report", F.element_at(F.array(*map(F.lit, names)), F.col("grouping") + 1))
    # Groups without a name are no candidates for the highest revenue.
    rows = rows.where("report != 'top_countries' or StoreCountry is not null").where("report != 'top_products' or ProductName is not null")
    by_revenue = F.when(F.col("report").isin(*[n for n in names if _MAIN_REPORTS[n][2]]), F.col("Revenue"))
    most = F.coalesce(*[F.when(F.col("report") == n, limit) for n, (_, _, _, limit) in _MAIN_REPORTS.items() if limit])
    order = [by_revenue.desc(), *[F.asc_nulls_last(F.when(by_revenue.isNull(), F.col(c))) for c in ("CalendarYear", "CalendarMonth")]]
    ties = [F.asc_nulls_last(c) for c in ("StoreCountry", "ProductName", "BrandName", "ProductCategoryName")]
    within = Window.partitionBy("report")
    placed = rows.withColumn("position", F.rank().over(within.orderBy(*order))).withColumn(
        "__row", F.row_number().over(within.orderBy(*order, *ties))
    )
    label = F.when(F.col("report") == "monthly_revenue", year_month_label("CalendarYear", "CalendarMonth"))
    kept = {m: [n for n in names if m in _MAIN_REPORTS[n][1]] for m in MEASURE_NAMES}
    return (
        placed.where(most.isNull() | (F.col("__row") <= most))
        .withColumns({m: F.when(F.col("report").isin(*reports), F.col(m)) for m, reports in kept.items()} | {"YearMonth": label})
        .select(*ANALYSIS_COLUMNS)
    )
