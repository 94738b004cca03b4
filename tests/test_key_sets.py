"""Distinct counts from key sets against direct counts, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators.key_sets import key_sets, merge_key_sets, set_sizes


def test_sets_of_parts_give_the_count_of_the_whole(spark):
    # Keys on both sides of the borders between buckets, negative ones, repeats and NULL.
    keys = [None, 0, 1, -1, 32767, 32768, 32769, -32768, 65536, 65537, 2**40, 2**40 + 1]
    rows = [(year, month, key) for year in (2023, None) for month in (1, 2) for key in keys[month:] * 2] + [(2024, 1, None)]
    lines = spark.createDataFrame(rows, "year int, month int, key bigint")
    sets = key_sets(lines, ["year", "month"], "key")
    for by in (["year", "month"], ["year"], ["month"], []):
        wanted = lines.where("key IS NOT NULL").groupBy(*by).agg(F.count_distinct("key").alias("n"))
        assert sorted(set_sizes(sets, by, "n").collect(), key=str) == sorted(wanted.collect(), key=str)


def test_adding_lines_again_changes_nothing(spark):
    a = key_sets(spark.range(0, 50000), [], "id")
    b = key_sets(spark.range(40000, 90000), [], "id")
    merged = merge_key_sets(a.unionByName(b).unionByName(a), [])
    assert set_sizes(merged, [], "n").head()["n"] == 90000


@pytest.fixture()
def batches(spark, sf0001, tmp_path):
    """Two folders of tables, each with one half of the online sales."""
    folders = []
    for half in (0, 1):
        folder = tmp_path / f"half{half}"
        folder.mkdir()
        online = spark.read.parquet(f"{sf0001}/fact_online_sales.parquet")
        online.where(F.col("OnlineSalesKey") % 2 == half).write.parquet(f"{folder}/fact_online_sales.parquet")
        for name in ("fact_sales", "dim_date"):
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        folders.append(str(folder))
    return folders


def test_batches_add_up(spark, sf0001, batches, scratch):
    whole = {tuple(r) for r in jobs.distinct_customers_by_period(spark, sf0001).collect()}
    first = {tuple(r) for r in jobs.distinct_customers_by_period(spark, batches[0], f"{scratch}/sets").collect()}
    assert first != whole
    for folder in (batches[1], batches[0]):
        assert {tuple(r) for r in jobs.distinct_customers_by_period(spark, folder, f"{scratch}/sets").collect()} == whole
