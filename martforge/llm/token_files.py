"""Count the tokens of every document in flat token files without an index.

A file is nothing but token identifiers of one width, and a reserved identifier
ends each document. Tasks search blocks of identifiers for it with one array
operation each and pass on where the ends are. A prefix scan over the blocks of a
file then tells every block where the document that enters it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Identifiers in a block.
BLOCK = 1 << 20


def token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 2) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document of the files in ``folder``.

    Identifiers are little-endian whole numbers of ``width`` bytes (1, 2, 4 or
    8). ``document`` counts from 0 within its file and ``start`` is the place of
    its first token; the end is not counted. Two ends in a row enclose an empty
    document. Tokens after a file's last end are a document that is not
    ``ended``. An empty file has none. Bytes that don't fill an identifier are
    an error. Spark reads a file as one value, so a file must be under 2 GB.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.frombuffer(content.as_buffer(), kind)
                for first in range(0, len(tokens), BLOCK):
                    part = tokens[first : first + BLOCK]
                    ends = first + np.flatnonzero(part == end_id)
                    yield pa.record_batch(
                        [
                            pa.array([path.as_py()]),
                            pa.array([first], pa.int64()),
                            pa.array([len(tokens)], pa.int64()),
                            pa.array([ends], pa.list_(pa.int64())),
                        ],
                        ["file", "first", "size", "ends"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    blocks = files.mapInArrow(search, "file string, first bigint, size bigint, ends array<bigint>")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("first") + BLOCK >= F.col("size")
    open_end = F.when(
        last & (F.coalesce(F.array_max("ends"), F.max(F.array_max("ends")).over(earlier), F.lit(-1)) < F.col("size") - 1),
        F.array("size"),
    )
    scanned = (
        blocks.withColumn("entered", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)) + 1)
        .withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
        .withColumn("stops", F.concat("ends", F.coalesce(open_end, F.array().cast("array<bigint>"))))
        .withColumn("starts", F.concat(F.array("entered"), F.transform("ends", lambda end: end + 1)))
    )
    return scanned.select(
        "file", "before", "size", F.posexplode(F.arrays_zip("stops", "starts")).alias("k", "d")
    ).where("d.stops is not null").select(
        "file",
        (F.col("before") + F.col("k")).alias("document"),
        F.col("d.starts").alias("start"),
        (F.col("d.stops") - F.col("d.starts")).alias("n_tokens"),
        (F.col("d.stops") < F.col("size")).alias("ended"),
    )
