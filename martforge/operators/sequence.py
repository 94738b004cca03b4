"""Global row numbers and running totals without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY moves every row into a single
partition. Instead, rows are range-partitioned on the ordering, numbered and
summed inside each partition, and shifted by the counts and sums of all
earlier partitions. Those per-partition totals are one row per partition, so
they are small by construction and broadcast safely.

Rows tying on the ordering are told apart by a row identity taken before the
shuffle (partition and position of the input, stable for a deterministic
input), so a value shared by a large share of all rows is still split across
range partitions instead of landing in one task. End the ordering with a
unique key when tied rows must be numbered in a particular order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import ensure_checkpoint_dir

_PID = "__pid"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_sequence(
    df: DataFrame,
    order: Sequence[Column],
    index_col: str | None = "__row",
    sum_of: str | None = None,
    running_col: str = "__running",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (``index_col``) and/or a running sum of ``sum_of``.

    ``order`` holds sort expressions such as ``F.desc("x")``. The running sum of
    a row includes the row itself and every row before it in the ordering;
    ``total_col`` also attaches the sum over all rows.
    """
    n = num_partitions or _partitions(df)
    ensure_checkpoint_dir(df.sparkSession)
    order = [*order, F.asc("__tie")]
    # Range bounds come from a random sample, so two evaluations of the same
    # range partitioning can differ. The partitioned rows are therefore
    # written once to the shared checkpoint folder, and both the per-row
    # numbering and the per-partition totals read that same copy.
    ranged = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy(_PID).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    aggs = [F.count(F.lit(1)).alias("__n")]
    if sum_of is not None:
        aggs.append(F.sum(sum_of).alias("__s"))
    totals = ranged.groupBy(_PID).agg(*aggs)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        *([F.sum("__s").over(before).alias("__s_before")] if sum_of is not None else []),
        *([F.sum("__s").over(Window.partitionBy()).alias("__s_total")] if sum_of is not None else []),
    )

    out = ranged
    if index_col is not None:
        out = out.withColumn("__local_row", F.row_number().over(local))
    if sum_of is not None:
        out = out.withColumn("__local_sum", F.sum(sum_of).over(upto))
    out = out.join(F.broadcast(offsets), _PID, "left")
    if index_col is not None:
        out = out.withColumn(index_col, (F.col("__local_row") + F.col("__n_before")).cast("bigint"))
    if sum_of is not None:
        out = out.withColumn(
            running_col, F.col("__local_sum") + F.coalesce(F.col("__s_before"), F.lit(0))
        )
    if sum_of is not None and total_col is not None:
        out = out.withColumnRenamed("__s_total", total_col)
    return out.drop(_PID, "__tie", "__local_row", "__local_sum", "__n_before", "__s_before", "__s_total")
