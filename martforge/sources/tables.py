"""Source tables of the retail warehouse and how to read them.

The warehouse has two sales facts and ten dimensions. Source folders hold one
Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES: tuple[str, ...] = ("fact_sales", "fact_online_sales")

DIMENSION_TABLES: tuple[str, ...] = (
    "dim_date",
    "dim_channel",
    "dim_store",
    "dim_geography",
    "dim_product",
    "dim_product_subcategory",
    "dim_product_category",
    "dim_customer",
    "dim_promotion",
    "dim_currency",
)

# The twelve tables that feed the marts, facts first.
SOURCE_TABLES: tuple[str, ...] = FACT_TABLES + DIMENSION_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class TableSet(Mapping[str, DataFrame]):
    """Name -> DataFrame map over a folder of tables; each table is opened on first use only."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES):
        self.spark = spark
        self.folder = folder
        self.names = tuple(names)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def load_tables(spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES) -> TableSet:
    """The named source tables of ``folder`` (all twelve by default), opened lazily."""
    return TableSet(spark, folder, names)
