"""Data tests and schema checks.

A data test selects the rows or values that break a rule and passes when
there are none. Suites batch many tests: all not-null tests of one table are
counted in one aggregate, each uniqueness test is one map-side-combined
group-by, and the per-test counts (one row each) are stacked into one result.

Key checks pre-aggregate before joining: a foreign-key check first reduces
the child column to its distinct values with their row counts, so a child key
held by a third of all rows becomes one row before any join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.lookups import lookup, plan_lookups

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged; each failing row counts once."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for each non-NULL value held by two or more rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """(value, n_records) for each non-NULL value outside ``values``; compared exactly."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    )


@dataclass(frozen=True)
class DataTest:
    """One declared data test on a table column."""

    table: str
    column: str
    test: str
    values: tuple[Any, ...] = field(default=())


def _not_null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    one_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    structs = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(NOT_NULL).alias("test"),
            F.col(f"__n{i}").cast("bigint").alias("failures"),
        )
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def _count_of(failing: DataFrame, table: str, column: str, test: str) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"
    )


def run_data_tests(tables: Mapping[str, DataFrame], tests: Iterable[DataTest]) -> DataFrame:
    """(table_name, column_name, test, failures, passed), one row per test, in declaration order.

    not_null counts NULL rows; unique and accepted_values count failing distinct values.
    """
    tests = list(tests)
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for t in tests:
        if t.test == NOT_NULL:
            by_table.setdefault(t.table, []).append(t.column)
    for table, cols in by_table.items():
        parts.append(_not_null_counts(tables[table], table, cols))
    for t in tests:
        if t.test == UNIQUE:
            parts.append(_count_of(check_unique(tables[t.table], t.column), t.table, t.column, UNIQUE))
        elif t.test == ACCEPTED_VALUES:
            failing = check_accepted_values(tables[t.table], t.column, t.values)
            parts.append(_count_of(failing, t.table, t.column, ACCEPTED_VALUES))
        elif t.test != NOT_NULL:
            raise ValueError(f"unknown test {t.test!r}")
    order = {(t.table, t.column, t.test): i for i, t in enumerate(tests)}
    order_col = F.create_map(*[x for k, i in order.items() for x in (F.lit("|".join(k)), F.lit(i))])
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.select(
        "table_name", "column_name", "test", "failures", (F.col("failures") == 0).alias("passed"),
        order_col[F.concat_ws("|", "table_name", "column_name", "test")].alias("__order"),
    ).orderBy("__order").drop("__order")


# The first column of each source table is its key.
SOURCE_KEYS: dict[str, str] = {
    "fact_sales": "SalesKey",
    "fact_online_sales": "OnlineSalesKey",
    "dim_date": "Datekey",
    "dim_channel": "ChannelKey",
    "dim_store": "StoreKey",
    "dim_geography": "GeographyKey",
    "dim_product": "ProductKey",
    "dim_product_subcategory": "ProductSubcategoryKey",
    "dim_product_category": "ProductCategoryKey",
    "dim_customer": "CustomerKey",
    "dim_promotion": "PromotionKey",
    "dim_currency": "CurrencyKey",
}


def source_tests() -> list[DataTest]:
    """The 26 source tests: not-null and unique on every key, not-null on store sales date and product."""
    tests: list[DataTest] = []
    for table, key in SOURCE_KEYS.items():
        tests += [DataTest(table, key, NOT_NULL), DataTest(table, key, UNIQUE)]
        if table == "fact_sales":
            tests += [DataTest(table, "DateKey", NOT_NULL), DataTest(table, "ProductKey", NOT_NULL)]
    return tests


def mart_tests() -> list[DataTest]:
    """The 17 tests declared on the sales mart and the product, store and customer marts."""
    tests = [DataTest("all_sales", c, NOT_NULL) for c in
             ("SaleKey", "SaleSource", "SalesAmount", "CalendarYear", "ProductKey", "StoreKey")]
    tests += [DataTest("all_sales", "SaleKey", UNIQUE),
              DataTest("all_sales", "SaleSource", ACCEPTED_VALUES, ("Store", "Online"))]
    tests += [DataTest("dim_product_enriched", c, NOT_NULL) for c in ("ProductKey", "ProductName", "ProductCategoryName")]
    tests += [DataTest("dim_product_enriched", "ProductKey", UNIQUE)]
    tests += [DataTest("dim_store_enriched", c, NOT_NULL) for c in ("StoreKey", "StoreName")]
    tests += [DataTest("dim_store_enriched", "StoreKey", UNIQUE)]
    tests += [DataTest("dim_customer_enriched", "CustomerKey", NOT_NULL),
              DataTest("dim_customer_enriched", "CustomerKey", UNIQUE)]
    return tests


def source_test_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 26 source tests over the twelve source tables."""
    return run_data_tests(tables, source_tests())


def mart_test_suite(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 17 mart tests; ``marts`` maps all_sales and the three enriched dimensions to their tables."""
    return run_data_tests(marts, mart_tests())


# ------------------------------------------------------------ declared schema checks


def check_required_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """(column_name, violations): NULL rows in each column declared required, in declaration order."""
    one_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(required)])
    structs = [
        F.struct(F.lit(i).alias("__pos"), F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("violations"))
        for i, c in enumerate(required)
    ]
    return one_row.select(F.inline(F.array(*structs))).orderBy("__pos").drop("__pos")


# Alternate keys declared unique, NULLs exempt.
ALTERNATE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_product_subcategory": ("ProductSubcategoryLabel",),
    "dim_product_category": ("ProductCategoryLabel",),
    "dim_customer": ("CustomerLabel",),
    "dim_promotion": ("PromotionLabel",),
    "dim_currency": ("CurrencyLabel",),
}


def key_violations(df: DataFrame, table: str, columns: Sequence[str], primary: bool) -> DataFrame:
    """One row: violations of a primary key (rows with a NULL key part plus repeated key values)
    or of a unique key (repeated values without NULL parts). One group-by, combined map-side."""
    grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    repeated = F.count_if(~any_null & (F.col("__n") > 1))
    if primary:
        violations = F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)) + repeated
    else:
        violations = repeated
    return grouped.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary" if primary else "unique").alias("key_type"),
        F.lit(",".join(columns)).alias("column_name"), "violations",
    )


def check_keys(tables: Mapping[str, DataFrame],
               primary_keys: Mapping[str, str] = SOURCE_KEYS,
               alternate_keys: Mapping[str, tuple[str, ...]] = ALTERNATE_KEYS) -> DataFrame:
    """(table_name, key_type, column_name, violations) for every declared primary and alternate key."""
    parts = [key_violations(tables[t], t, [c], primary=True) for t, c in primary_keys.items()]
    parts += [key_violations(tables[t], t, list(cols), primary=False) for t, cols in alternate_keys.items()]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Declared references among the twelve source tables.
SOURCE_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fact_sales", "channelKey", "dim_channel", "ChannelKey"),
    ForeignKey("fact_sales", "CurrencyKey", "dim_currency", "CurrencyKey"),
    ForeignKey("fact_sales", "DateKey", "dim_date", "Datekey"),
    ForeignKey("fact_sales", "ProductKey", "dim_product", "ProductKey"),
    ForeignKey("fact_sales", "PromotionKey", "dim_promotion", "PromotionKey"),
    ForeignKey("fact_sales", "StoreKey", "dim_store", "StoreKey"),
    ForeignKey("fact_online_sales", "CurrencyKey", "dim_currency", "CurrencyKey"),
    ForeignKey("fact_online_sales", "CustomerKey", "dim_customer", "CustomerKey"),
    ForeignKey("fact_online_sales", "DateKey", "dim_date", "Datekey"),
    ForeignKey("fact_online_sales", "ProductKey", "dim_product", "ProductKey"),
    ForeignKey("fact_online_sales", "PromotionKey", "dim_promotion", "PromotionKey"),
    ForeignKey("fact_online_sales", "StoreKey", "dim_store", "StoreKey"),
    ForeignKey("dim_store", "GeographyKey", "dim_geography", "GeographyKey"),
    ForeignKey("dim_customer", "GeographyKey", "dim_geography", "GeographyKey"),
    ForeignKey("dim_product", "ProductSubcategoryKey", "dim_product_subcategory", "ProductSubcategoryKey"),
    ForeignKey("dim_product_subcategory", "ProductCategoryKey", "dim_product_category", "ProductCategoryKey"),
)


def _parent_keys(parent: DataFrame, parent_column: str) -> DataFrame:
    return parent.select(F.col(parent_column).alias("__key")).distinct().withColumn("__present", F.lit(True))


def orphan_count(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                 broadcast: bool | None = None) -> DataFrame:
    """One row with the number of child rows whose non-NULL key matches no parent key.

    ``broadcast`` is a decision already taken for the parent keys (measured here when None).
    """
    keys = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    matched = lookup(keys, _parent_keys(parent, parent_column), "__key", broadcast=broadcast)
    return matched.agg(
        F.coalesce(F.sum(F.when(F.col("__present").isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("orphans")
    )


def check_foreign_keys(tables: Mapping[str, DataFrame],
                       references: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS) -> DataFrame:
    """(child_table, child_column, parent_table, orphans), one row per declared reference.

    The parent key sets are measured together in one job before any check runs.
    """
    parents = {f"{r.parent_table}.{r.parent_column}": _parent_keys(tables[r.parent_table], r.parent_column)
               for r in references}
    fits = plan_lookups(parents)
    parts = [
        orphan_count(tables[r.child_table], r.child_column, tables[r.parent_table], r.parent_column,
                     fits[f"{r.parent_table}.{r.parent_column}"]).select(
            F.lit(r.child_table).alias("child_table"), F.lit(r.child_column).alias("child_column"),
            F.lit(r.parent_table).alias("parent_table"), "orphans",
        )
        for r in references
    ]
    return reduce(DataFrame.unionByName, parts)
