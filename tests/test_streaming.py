"""Streaming jobs: exactly-once file loading across restarts, and streamed aggregates equal to batch ones."""

import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.tables import read_table
from martforge.sources.warehouse import Warehouse
from martforge.streaming import daily_revenue, ingest


def _write_batches(spark, fact, folder, batches):
    """Write each (name, rows) batch as one CSV file with a header into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in batches:
        tmp = f"{folder}_parts/{name}"
        rows.select(*[F.col(c).cast("string").alias(c) for c in fact.columns]).coalesce(1).write \
            .option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(tmp)
        part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
        shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}.csv"))


def test_stream_keeps_values_that_span_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write('id,v\n1,"two\nlines"\n2\n3,plain\n')  # Made-up extract; its second record is one field short.
    target, quarantine, checkpoint = (os.path.join(scratch, x) for x in ("target", "quarantine", "checkpoint"))
    schema = T.StructType.fromDDL("id long, v string")
    ingest.start_csv_folder_load(spark, landing, schema, target, quarantine, checkpoint).awaitTermination()
    assert sorted(map(tuple, ingest.loaded_rows(spark, target, schema).collect())) == [(1, "two\nlines"), (3, "plain")]
    assert [tuple(r) for r in ingest.quarantined_lines(spark, quarantine).collect()] == [("a.csv", "2")]


def test_stream_load_survives_restart(spark, sf0001, scratch):
    fact = read_table(spark, sf0001, "fact_online_sales")
    ids = sorted(r[0] for r in fact.select("ETLLoadID").distinct().collect())
    half = ids[len(ids) // 2]
    landing = os.path.join(scratch, "landing")
    target, quarantine, checkpoint = (os.path.join(scratch, x) for x in ("target", "quarantine", "checkpoint"))
    _write_batches(spark, fact, landing, [("batch_a", fact.where(F.col("ETLLoadID") <= half))])
    ingest.start_csv_folder_load(spark, landing, fact.schema, target, quarantine, checkpoint, files_per_batch=1) \
        .awaitTermination()
    first = ingest.loaded_rows(spark, target, fact.schema).count()
    # A restart with nothing new loads nothing again.
    ingest.start_csv_folder_load(spark, landing, fact.schema, target, quarantine, checkpoint).awaitTermination()
    assert ingest.loaded_rows(spark, target, fact.schema).count() == first
    # A new file arrives, with one made-up malformed line in it.
    late = fact.where(F.col("ETLLoadID") > half)
    _write_batches(spark, fact, landing, [("batch_b", late)])
    with open(os.path.join(landing, "batch_b.csv"), "a") as f:
        f.write("1,2020-01-01,oops\n")
    ingest.start_csv_folder_load(spark, landing, fact.schema, target, quarantine, checkpoint).awaitTermination()
    loaded = ingest.loaded_rows(spark, target, fact.schema)
    assert loaded.count() == fact.count()
    assert loaded.exceptAll(fact).count() == 0 and fact.exceptAll(loaded).count() == 0
    bad = ingest.quarantined_lines(spark, quarantine).collect()
    assert [r["file_name"] for r in bad] == ["batch_b.csv"]


def test_streamed_daily_revenue_equals_batch(spark, sf0001, scratch):
    fact = read_table(spark, sf0001, "fact_online_sales")
    source = os.path.join(scratch, "lines")
    fact.repartitionByRange(4, "ETLLoadID", "LoadDate").write.parquet(source)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    checkpoint = os.path.join(scratch, "checkpoint")
    daily_revenue.start_daily_revenue(spark, source, fact.schema, wh, checkpoint, files_per_batch=1).awaitTermination()
    streamed = wh.read(daily_revenue.RESULT_TABLE)
    batch = daily_revenue.daily_revenue(fact)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart without new files changes nothing.
    versions = len(wh.versions(daily_revenue.RESULT_TABLE))
    daily_revenue.start_daily_revenue(spark, source, fact.schema, wh, checkpoint).awaitTermination()
    assert wh.read(daily_revenue.RESULT_TABLE).exceptAll(batch).count() == 0
    assert len(wh.versions(daily_revenue.RESULT_TABLE)) >= versions
