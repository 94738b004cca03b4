"""Daily online revenue kept current as sales lines stream in.

Lines are aggregated by sale date with no watermark, so a line arriving
months late still updates its day; the state holds one row per day, which
grows with the calendar, not with the number of lines. After every
micro-batch the complete aggregate is stored as a new version of the result
table, so readers always see one consistent result, and the checkpoint lets
a restarted query resume without losing or double-counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.expressions import round_money
from martforge.sources.warehouse import Warehouse

RESULT_TABLE = "daily_online_revenue"


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Per DateKey: revenue (2 places), lines and units. Works on a stream or a batch alike."""
    agg = lines.groupBy("DateKey").agg(
        F.sum("SalesAmount").alias("__rev"),
        F.count(F.lit(1)).alias("__lines"),
        F.sum("SalesQuantity").alias("__units"),
    )
    return agg.select(
        "DateKey",
        round_money("__rev").alias("Revenue"),
        F.col("__lines").cast("bigint").alias("Transactions"),
        F.col("__units").cast("bigint").alias("UnitsSold"),
    )


def start_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the Parquet files of ``source_dir`` (in arrival order) into the daily revenue table."""
    lines = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        .select("DateKey", "SalesAmount", "SalesQuantity")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(RESULT_TABLE, batch)

    writer = (
        daily_revenue(lines).writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
