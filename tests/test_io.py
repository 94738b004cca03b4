"""CSV loading, stored tables, build-if-empty, export round trips and the refresh run."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from martforge.plans import marts
from martforge.sources.tables import load_tables
from martforge.sources.warehouse import Warehouse


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_incomplete_version_is_invisible(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.write("t", spark.range(3))
    # A version folder without the completion marker, as a stopped write leaves it.
    partial = os.path.join(scratch, "wh", "t", "version-999999999999999-deadbeef")
    os.makedirs(partial)
    spark.range(100).write.parquet(os.path.join(partial, "data"))
    assert wh.read("t").count() == 3


def test_files_of_a_folder_follow_its_size(spark, scratch):
    # Made-up rows: one year holds nearly all of them, spread over 20 tasks as the others are.
    rows = spark.range(0, 200_000, 1, 20).select(
        F.col("id"), F.when(F.col("id") % 100 < 98, 2024).otherwise(2020 + F.col("id") % 2).alias("year"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    wh, files = Warehouse(spark, scratch), {}
    for size in ("64MB", "1MB"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        try:
            assert wh.write("t", rows, partition_by=["year"]) == 200_000
        finally:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        stored = wh.read("t")
        assert stored.select("id", "year", "v").exceptAll(rows.select("id", F.col("year").cast("int"), "v")).isEmpty()
        files[size] = len(stored.inputFiles())
    assert files["64MB"] <= 3 and files["1MB"] > 3


def test_arranged_mart_has_the_same_rows_where_lookups_shuffle(spark, sf0001):
    tables = load_tables(spark, sf0001)
    mart = marts.all_sales(tables, 0, arrange=lambda lines: lines.repartition(3, "CalendarYear"))
    plain = marts.all_sales(tables)
    assert mart.columns == plain.columns and mart.exceptAll(plain).isEmpty() and plain.exceptAll(mart).isEmpty()
