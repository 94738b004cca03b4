"""What the corpus operators share: the columns they work on and their word rule.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split()`` splits on exactly these bytes, and
``bytes.lower()`` changes A-Z alone, so workers treat texts as UTF-8 bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import ensure_checkpoint_dir, shared_folder

#: White space in Java's regular expressions.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the filter that tells all workers which rows are chosen: 8 MB.
FILTER_BITS = 1 << 26
#: A key with more than this share of all rows is hot; there are fewer such keys than its inverse.
HOT_SHARE = 1 / 1000


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased; none for a null."""
    return text.lower().split() if text else []


def in_fold(key: Column, folds: int) -> Column:
    """True on the rows whose key, as text, has a CRC-32 divisible by ``folds``; a null key is in no fold."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder, so that later jobs and lost executors reread it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """A path not yet in use under the cluster's shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def rows_in(chosen: DataFrame, *keys: str) -> Callable[[Column], Column]:
    """A test for the xxhash64 of ``keys`` that holds for all rows of ``chosen``; a few others pass it too.

    It is a Bloom filter of ``FILTER_BITS`` with one place for each key,
    whatever the number of rows.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    parts = chosen.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        own = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
    sent = chosen.sparkSession.sparkContext.broadcast(found)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy() % FILTER_BITS
        return pa.array((sent.value[at >> 3] >> (at & 7)) & 1 == 1)

    return test


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with their ``groups``: one row for each ``key``, with its number of rows in ``size``.

    Rows of a hot key would all meet in one task. So its group is sent to where
    the rows are; fewer than ``1 / HOT_SHARE`` groups can be that large.
    """
    hot = F.col(size) > rows.count() * HOT_SHARE
    large = F.broadcast(groups.where(hot))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(~hot), key)
    return others.unionByName(rows.join(large, key))
