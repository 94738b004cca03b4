"""The layout by several keys: nothing is lost, and every filter reads few files. All rows are made up for the tests."""

import datetime
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from martforge import jobs
from martforge.sources.clustered import ClusteredTable, clustered_write

KEYS = ("day", "shop", "buyer")


def _table(spark, n=6000):
    """One buyer has a third of the rows, another third has none, and shops go with days."""
    draw = random.Random(8)
    rows = []
    for k in range(n):
        day = draw.randrange(700)
        buyer = [1, None, draw.randrange(2, 900)][k % 3]
        rows.append((datetime.date(2020, 1, 1) + datetime.timedelta(day), day // 10 + draw.randrange(40), buyer, k // 2))
    return spark.createDataFrame(rows, "day date, shop int, buyer bigint, amount int")


def test_filters_read_few_files_and_find_all_rows(spark, scratch):
    df = _table(spark)
    table = clustered_write(df, os.path.join(scratch, "t"), KEYS, rows_per_file=100)
    rows = df.collect()
    assert Counter(table.rows().collect()) == Counter(rows)
    ranges = table.ranges().collect()
    assert len(ranges) >= 64 and sum(r["rows"] for r in ranges) == len(rows)
    # Pieces with a third of all rows are dealt over several files.
    assert max(r["rows"] for r in ranges) < 250
    for key, most in zip(KEYS, (0.35, 0.35, 0.35)):
        values = sorted({r[key] for r in rows if r[key] is not None})
        for value in (values[0], values[len(values) // 2], values[-1]):
            assert Counter(table.where(key, value).collect()) == Counter(r for r in rows if r[key] == value)
        assert len(table.files_with(key, values[len(values) // 2])) <= most * len(ranges)
    assert table.where("shop", -5).collect() == []


def test_empty_table_and_one_value(spark, scratch):
    df = _table(spark, 3)
    empty = clustered_write(df.limit(0), os.path.join(scratch, "e"), KEYS)
    assert empty.rows().columns == df.columns and empty.where("shop", 1).collect() == []
    same = spark.createDataFrame([(7, k) for k in range(900)], "shop int, line int")
    table = clustered_write(same, os.path.join(scratch, "s"), ["shop"], rows_per_file=100)
    assert table.where("shop", 7).count() == 900 and 5 <= table.ranges().count() <= 128


def test_sales_mart_is_whole_and_filters_skip_files(spark, sf0001, scratch):
    path = os.path.join(scratch, "mart")
    got = {r["column_name"]: r for r in jobs.clustered_sales_mart(spark, sf0001, path).collect()}
    stored, fresh = ClusteredTable(spark, path).rows(), jobs.all_sales_mart(spark, sf0001)
    assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
    for key, row in got.items():
        values = sorted(r[0] for r in fresh.select(key).where(f"{key} is not null").distinct().collect())
        assert row["value"] == str(values[(len(values) - 1) // 2])
        assert row["rows"] == fresh.where(f"{key} = '{row['value']}'").count()
        assert row["files"] >= 64 and row["files_read"] <= row["files"] // 2


def test_rows_are_dealt_before_they_get_wide(spark, scratch):
    df, seen = _table(spark, 900), []

    def widened(deal):
        seen.append(deal(df))
        return seen[0].withColumn("note", F.repeat(F.lit("x"), 100))

    table = clustered_write(widened, os.path.join(scratch, "w"), KEYS, rows_per_file=100, keys_from=df)
    assert seen[0].columns == df.columns
    assert Counter(table.rows().select(df.columns).collect()) == Counter(df.collect())
    assert table.rows().where("length(note) = 100").count() == 900
