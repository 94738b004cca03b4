"""The standard sales measures and how to aggregate them.

Each measure is a pair: partial aggregates computed by ``groupBy().agg()``
(all of them combine map-side), and a final expression over those partials.
Splitting them lets one aggregation serve any set of measures and keeps the
average margin exact: row margins are summed as whole hundredths and divided
once, so the result does not depend on summation order.

Measures (over sales lines with SalesAmount, TotalCost, SalesQuantity, ReturnAmount):

- Revenue: sum of SalesAmount, 2 places.
- GrossProfit: sum of SalesAmount - TotalCost, 2 places.
- AvgMarginPct: unweighted mean of the per-line margin (rounded to 2 places) over
  lines with a positive amount, 2 places; NULL when there is none.
- UnitsSold: sum of SalesQuantity; returns are not deducted.
- NetRevenue: sum of SalesAmount - ReturnAmount (NULL as 0), 2 places.
- Transactions: number of lines.
- Stores: distinct StoreKey values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.expressions import (
    divide_round,
    gross_profit,
    margin_hundredths,
    net_sales,
    round_money,
)

MEASURE_NAMES: tuple[str, ...] = (
    "Revenue", "GrossProfit", "AvgMarginPct", "UnitsSold", "NetRevenue", "Transactions", "Stores",
)


def _definitions() -> dict[str, tuple[list[tuple[str, Column]], Column]]:
    """name -> (partial aggregates as (alias, aggregate) pairs, final expression)."""
    margin = margin_hundredths("SalesAmount", "TotalCost")
    defs = {
        "Revenue": ([("__rev", F.sum("SalesAmount"))], round_money("__rev")),
        "GrossProfit": ([("__gp", F.sum(gross_profit("SalesAmount", "TotalCost")))], round_money("__gp")),
        "AvgMarginPct": (
            [("__mh_sum", F.sum(margin)), ("__mh_n", F.count(margin))],
            divide_round(F.col("__mh_sum"), F.col("__mh_n") * 100, 2),
        ),
        "UnitsSold": ([("__units", F.sum("SalesQuantity"))], F.col("__units").cast("bigint")),
        "NetRevenue": ([("__net", F.sum(net_sales("SalesAmount", "ReturnAmount")))], round_money("__net")),
        "Transactions": ([("__lines", F.count(F.lit(1)))], F.col("__lines").cast("bigint")),
        "Stores": ([("__stores", F.count_distinct("StoreKey"))], F.col("__stores").cast("bigint")),
    }
    return {name: (partials, final.alias(name)) for name, (partials, final) in defs.items()}


def _partials(measures: Sequence[str]) -> dict[str, Column]:
    """The aggregates, by alias, that these measures need."""
    defs = _definitions()
    unknown = [m for m in measures if m not in defs]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; known: {list(MEASURE_NAMES)}")
    return {alias: agg for m in measures for alias, agg in defs[m][0]}


def finals(measures: Sequence[str]) -> list[Column]:
    """The measures from their aggregates."""
    return [_definitions()[m][1] for m in measures]


def grouped_measures(sales: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group sales lines by ``by`` (NULL keys form their own group) and compute ``measures``.

    An empty ``by`` gives one row over all lines.
    """
    aggregated = sales.groupBy(*by).agg(*[agg.alias(alias) for alias, agg in _partials(measures).items()])
    return aggregated.select(*by, *finals(measures))


def grouped_in_one_scan(sales: DataFrame, groups: Sequence[Sequence[str]], measures: Sequence[str]) -> DataFrame:
    """``measures`` for several groupings at once, from one pass over the lines.

    Lines are first added up by all grouping attributes and the store. These
    sums are then merged for every grouping, so the lines themselves are neither
    read nor sent again. Returns ``grouping``, the place of each row's grouping
    in ``groups``, the attributes (NULL where the grouping lacks them) and the
    measures.
    """
    by = list(dict.fromkeys(c for group in groups for c in group))
    partials = _partials(measures)
    stores = partials.pop("__stores", None)
    fine = sales.groupBy(*by, "StoreKey").agg(*[agg.alias(alias) for alias, agg in partials.items()])
    merged = [F.sum(alias).alias(alias) for alias in partials]
    if stores is not None:
        merged.append(stores.alias("__stores"))
    # An attribute's bit is set where a grouping lacks it.
    ids = [sum(1 << k for k, c in enumerate(reversed(by)) if c not in group) for group in groups]
    sets = [[F.col(c) for c in group] for group in groups]
    rows = fine.groupingSets(sets, *map(F.col, by)).agg(F.grouping_id().alias("__id"), *merged)
    place = F.array_position(F.array(*map(F.lit, ids)), F.col("__id").cast("int")) - 1
    return rows.select(place.cast("int").alias("grouping"), *by, *finals(measures))
