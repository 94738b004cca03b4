"""Continuous loading of CSV extracts landing in a folder.

The file source records every file it has taken in the checkpoint, so each
file is loaded once even across restarts. Each micro-batch writes its
well-formed rows to ``<target>/batch_id=<n>`` and its malformed lines, with
their file names, to ``<quarantine>/batch_id=<n>``, replacing that batch's
folder if a restart replays it: the output is exactly-once although the sink
is plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CORRUPT = "_corrupt_record"


def start_csv_folder_load(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    target: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading new CSV files of ``source_dir`` with the declared ``schema`` (never inferred).

    ``available_now`` processes every file present and then stops; otherwise
    the query keeps watching the folder. Quoted values may span lines, so each
    file is read by one task.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    stream = (
        spark.readStream.schema(with_corrupt)
        .option("header", "true").option("escape", '"').option("multiLine", "true").option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT).option("maxFilesPerTrigger", files_per_batch)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(source_dir)
        .withColumn("__file", F.col("_metadata.file_name"))
    )
    columns = [f.name for f in schema.fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col(CORRUPT).isNull()).select(*columns).write.mode("overwrite").parquet(
                f"{target}/batch_id={batch_id}"
            )
            batch.where(F.col(CORRUPT).isNotNull()).select(
                F.col("__file").alias("file_name"), F.col(CORRUPT).alias("line")
            ).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loaded_rows(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The target table: every row loaded so far, in the declared columns."""
    return spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])) \
        .parquet(target).select(*[f.name for f in schema.fields])


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """Malformed lines set aside so far, with the file each came from."""
    return spark.read.parquet(quarantine).select("file_name", "line")
