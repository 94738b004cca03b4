"""Reports on orders, stores, stock and currencies."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.expressions import divide_round, gross_profit, margin_hundredths, round_money
from martforge.plans.marts import FALLBACK_CHANNEL_NAME, ONLINE_SOURCE


def _months(dim_date: DataFrame) -> DataFrame:
    return dim_date.select(
        F.col("Datekey").alias("__date"), "CalendarYear", F.col("MonthNumber").alias("CalendarMonth")
    )


def basket_size_by_month(online: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average lines, units and amount of the orders of each month, and the percent of orders of one line.

    An order belongs to the month of its earliest line; orders outside the calendar are one group.
    """
    orders = online.groupBy("SalesOrderNumber").agg(
        F.count("*").alias("lines"),
        F.sum("SalesQuantity").alias("units"),
        F.sum("SalesAmount").alias("amount"),
        F.min("DateKey").alias("__date"),
    )
    totals = (
        orders.join(_months(dim_date), "__date", "left")
        .groupBy("CalendarYear", "CalendarMonth")
        .agg(
            F.count("*").alias("Orders"),
            *[F.sum(c).alias(c) for c in ("lines", "units", "amount")],
            F.count_if(F.col("lines") == 1).alias("single"),
        )
    )
    return totals.select(
        "CalendarYear",
        "CalendarMonth",
        "Orders",
        divide_round("lines", "Orders").alias("AvgLines"),
        divide_round("units", "Orders").alias("AvgUnits"),
        divide_round("amount", "Orders").alias("AvgAmount"),
        divide_round(F.col("single") * 100, "Orders").alias("SingleLinePct"),
    )


def store_type_performance(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue, profit, average margin and revenue for each unit of selling area, by type and status of store.

    Lines are summed by store before they meet the stores. Lines of unknown stores are one row without type and status.
    """
    margin = margin_hundredths("SalesAmount", "TotalCost")
    by_store = sales.groupBy("StoreKey").agg(
        F.sum("SalesAmount").alias("revenue"),
        F.sum(gross_profit("SalesAmount", "TotalCost")).alias("profit"),
        F.sum(margin).alias("margins"),
        F.count(margin).alias("margin_lines"),
    )
    known = dim_store.select("StoreKey", "StoreType", F.col("Status").alias("StoreStatus"), "SellingAreaSize")
    unknown = by_store.join(dim_store.select("StoreKey").distinct(), "StoreKey", "left_anti").select(
        F.lit(None).cast("bigint").alias("StoreKey"), F.lit(None).cast("string").alias("StoreType"),
        F.lit(None).cast("string").alias("StoreStatus"), F.lit(None).cast("double").alias("SellingAreaSize"),
        "revenue", "profit", "margins", "margin_lines",
    )
    has_area = F.col("SellingAreaSize") > 0
    totals = (
        known.join(by_store, "StoreKey", "left").unionByName(unknown)
        .groupBy("StoreType", "StoreStatus")
        .agg(
            F.count_distinct("StoreKey").alias("Stores"),
            *[F.sum(c).alias(c) for c in ("revenue", "profit", "margins", "margin_lines")],
            F.sum(F.when(has_area, F.col("SellingAreaSize"))).alias("SellingArea"),
            F.coalesce(F.sum(F.when(has_area, F.col("revenue"))), F.lit(0)).alias("area_revenue"),
        )
    )
    return totals.select(
        "StoreType", "StoreStatus", "Stores",
        round_money(F.coalesce("revenue", F.lit(0))).alias("Revenue"),
        round_money(F.coalesce("profit", F.lit(0))).alias("GrossProfit"),
        divide_round("margins", F.col("margin_lines") * 100).alias("AvgMarginPct"),
        "SellingArea",
        (F.col("area_revenue").cast("double") / F.col("SellingArea")).alias("RevenuePerArea"),
    )


def exchange_rate_revenue(sales: DataFrame, rates: DataFrame, dim_date: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Revenue by month and currency, as stored and in US dollars at the day's average rate.

    The rate with the highest key holds for a day. Lines without a rate are counted, not converted.
    """
    daily = sales.groupBy("CurrencyKey", "DateKey").agg(F.sum("SalesAmount").alias("amount"), F.count("*").alias("lines"))
    current = rates.groupBy("CurrencyKey", "DateKey").agg(F.max_by("AverageRate", "ExchangeRateKey").alias("rate"))
    named = dim_currency.select("CurrencyKey", "CurrencyName")
    return (
        daily.join(current, ["CurrencyKey", "DateKey"], "left")
        .join(_months(dim_date), F.col("DateKey") == F.col("__date"), "left")
        .join(named, "CurrencyKey", "left")
        .groupBy("CalendarYear", "CalendarMonth", "CurrencyName")
        .agg(
            round_money(F.sum("amount")).alias("Revenue"),
            F.sum(F.col("amount").cast("double") * F.col("rate")).alias("RevenueUSD"),
            F.sum("lines").alias("Transactions"),
            F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("lines"))), F.lit(0)).alias("UnconvertedLines"),
        )
    )


def _month_end_counts(inventory: DataFrame, dim_date: DataFrame, product_categories: DataFrame) -> DataFrame:
    """The last count of each month for every store and product, as ``last``, with the product's category.

    Counts of different days don't add up, so one stands for its month; of a day's recounts the highest key holds.
    """
    last = F.max_by(F.struct("OnHandQuantity", "OnOrderQuantity", "UnitCost"), F.struct("DateKey", "InventoryKey"))
    counts = (
        inventory.join(_months(dim_date), F.col("DateKey") == F.col("__date"), "left")
        .groupBy("StoreKey", "ProductKey", "CalendarYear", "CalendarMonth")
        .agg(last.alias("last"))
    )
    return counts.join(product_categories.select("ProductKey", "ProductCategoryName"), "ProductKey", "left")


def inventory_snapshot_report(inventory: DataFrame, dim_date: DataFrame, product_categories: DataFrame) -> DataFrame:
    """On-hand and on-order stock at the end of each month by store and product category.

    ``product_categories`` has a ProductCategoryName for each ProductKey.
    """
    return (
        _month_end_counts(inventory, dim_date, product_categories)
        .groupBy("StoreKey", "ProductCategoryName", "CalendarYear", "CalendarMonth")
        .agg(
            F.count("*").alias("Products"),
            F.sum("last.OnHandQuantity").alias("OnHandQuantity"),
            F.sum("last.OnOrderQuantity").alias("OnOrderQuantity"),
        )
    )


def _full_match(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys``, nulls matching each other."""
    other = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    # A key of the side without a match is null, so the other side's holds for both.
    joined = left.join(other, same, "full")
    return joined.withColumns({k: F.coalesce(k, f"__{k}") for k in keys}).drop(*[f"__{k}" for k in keys])


def inventory_turnover(sales: DataFrame, inventory: DataFrame, dim_date: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Cost of goods sold against the average month-end value of stock, by product category and year.

    Lines are summed by product and day before they meet the calendar and the products.
    """
    keys = ["ProductCategoryName", "CalendarYear"]
    cost = (
        sales.groupBy("ProductKey", "DateKey").agg(F.sum("TotalCost").alias("cost"))
        .join(_months(dim_date), F.col("DateKey") == F.col("__date"), "left")
        .join(product_categories.select("ProductKey", "ProductCategoryName"), "ProductKey", "left")
        .groupBy(*keys).agg(F.sum("cost").cast("decimal(29,4)").alias("cost"))
    )
    value = F.sum(F.col("last.OnHandQuantity") * F.col("last.UnitCost")).cast("decimal(29,4)")
    stock = (
        _month_end_counts(inventory, dim_date, product_categories)
        .groupBy(*keys, "CalendarMonth").agg(value.alias("value"))
        .groupBy(*keys).agg(F.sum("value").cast("decimal(29,4)").alias("value"), F.count("*").alias("months"))
    )
    both = _full_match(cost, stock, keys).withColumn("cost", F.coalesce("cost", F.lit(0).cast("decimal(29,4)")))
    return both.select(
        *keys,
        round_money("cost").alias("CostOfSales"),
        divide_round("value", "months").alias("AvgStockValue"),
        F.when(F.col("value") > 0, divide_round(F.col("cost") * F.col("months"), "value")).alias("Turnover"),
    )


def sales_vs_quota(sales: DataFrame, quotas: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Revenue against quota by store, channel and month, with a row for each scenario.

    Scenarios restate the same targets, so the month's revenue stands beside each of them. Months with
    sales and no quota have one row without a scenario. ``sales`` are merged lines, where an unknown
    channel counts as online; so it does for quotas. Online lines are online whatever the channels say.
    """
    names = dim_channel.select("ChannelKey", "ChannelName")
    month = ["StoreKey", "ChannelName", "CalendarYear", "CalendarMonth"]

    def by_month(rows: DataFrame, amount: str, total: str, *more: str) -> DataFrame:
        # Reduced to days first, so that few rows meet the calendar and the channels.
        return (
            rows.groupBy("StoreKey", "ChannelKey", "online", "DateKey", *more).agg(F.sum(amount).alias(total))
            .join(_months(dim_date), F.col("DateKey") == F.col("__date"), "left")
            .join(names, "ChannelKey", "left")
            .withColumn("ChannelName", F.coalesce(F.when(~F.col("online"), F.col("ChannelName")), F.lit(FALLBACK_CHANNEL_NAME)))
            .groupBy(*month, *more).agg(F.sum(total).cast("decimal(29,4)").alias(total))
        )

    actual = by_month(sales.withColumn("online", F.col("SaleSource") == ONLINE_SOURCE), "SalesAmount", "revenue")
    target = by_month(quotas.withColumn("online", F.lit(False)), "SalesAmountQuota", "quota", "ScenarioKey")
    both = _full_match(actual, target, month).withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(29,4)")))
    return both.select(
        *month,
        "ScenarioKey",
        round_money("revenue").alias("Revenue"),
        round_money("quota").alias("Quota"),
        F.when(F.col("quota") > 0, divide_round(F.col("revenue") * 100, "quota")).alias("AttainmentPct"),
    )


def products_bought_together(online: DataFrame) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than by chance (``Lift``)."""
    held = online.select("SalesOrderNumber", "ProductKey").distinct()
    each = held.groupBy("ProductKey").agg(F.count("*").alias("orders"))
    total = held.agg(F.count_distinct("SalesOrderNumber").alias("total"))
    a, b = (held.withColumnRenamed("ProductKey", f"ProductKey{side}") for side in "AB")
    pairs = (
        a.join(b, "SalesOrderNumber").where("ProductKeyA < ProductKeyB")
        .groupBy("ProductKeyA", "ProductKeyB").agg(F.count("*").alias("Orders"))
    )
    for side in "AB":
        pairs = pairs.join(each.select(F.col("ProductKey").alias(f"ProductKey{side}"), F.col("orders").alias(f"Orders{side}")), f"ProductKey{side}")
    lift = F.col("Orders").cast("double") * F.col("total") / (F.col("OrdersA") * F.col("OrdersB"))
    return pairs.crossJoin(F.broadcast(total)).select("ProductKeyA", "ProductKeyB", "Orders", "OrdersA", "OrdersB", lift.alias("Lift"))
