"""Tables laid out by several keys at once, so that a filter on any one of them reads few files.

Each key's values are ranked into equally filled ranges, and the bits of a row's
ranks are dealt out in turn, as on a Z-order curve. The curve's binary tree is
followed down until the rows below a branch fit into one file. So every file
covers one box of the keys, however unevenly they are spread. What each file
covers is stored beside the table, and a filter looks there first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.warehouse import keep_order

#: The curve has 8 pieces for each wanted file, up to this power of two; a larger piece is dealt over several files.
_FINER, _MOST_BITS = 3, 18


def _edges_below(edges: Sequence[Any], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value))


def _place_on_curve(df: DataFrame, keys: Sequence[str], bits: int) -> Column:
    """A row's piece of the curve; a null key ranks lowest. Ranges come from one approximate aggregate."""
    owned = [range(bits - 1 - k, -1, -len(keys)) for k in range(len(keys))]
    shares = [[i / 2 ** len(own) for i in range(1, 2 ** len(own))] or [0.5] for own in owned]
    bounds = df.agg(*[F.percentile_approx(c, s, 10_000).alias(f"_{k}") for k, (c, s) in enumerate(zip(keys, shares))]).head()
    place = F.lit(0)
    for key, own, edges in zip(keys, owned, bounds):
        if own and edges:
            rank = _edges_below(edges, F.col(key))
            # For each rank its bits, moved to the places on the curve that belong to the key.
            dealt = [sum((r >> k & 1) << at for k, at in enumerate(reversed(own))) for r in range(2 ** len(own))]
            place = place + F.element_at(F.array(*map(F.lit, dealt)), rank + 1)
    return place.cast("int")


def _files_of_pieces(counts: dict[int, int], bits: int, rows_per_file: int) -> list[tuple[int, int, int]]:
    """(piece, first file, files) for every piece of the curve that has rows."""
    sums = [dict(counts)]
    for _ in range(bits):
        above: dict[int, int] = {}
        for piece, n in sums[-1].items():
            above[piece >> 1] = above.get(piece >> 1, 0) + n
        sums.append(above)
    out, files = [], 0
    branches = [(bits, 0)] if counts else []
    while branches:
        height, branch = branches.pop()
        n = sums[height].get(branch, 0)
        if height and n > rows_per_file:
            branches += [(height - 1, 2 * branch + 1), (height - 1, 2 * branch)]
        elif n:
            many = -(-n // rows_per_file)
            first = branch << height
            inside = range(first, first + (1 << height)) if height < 6 else sorted(p for p in counts if p >> height == branch)
            out += [(piece, files, many) for piece in inside if piece in counts]
            files += many
    return out


class ClusteredTable:
    """A table written by :func:`clustered_write`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows")

    def ranges(self) -> DataFrame:
        """One row for each file: ``file``, ``rows`` and for each key the least and greatest value, as (least, greatest)."""
        return self.spark.read.parquet(f"{self.path}/ranges")

    def files_with(self, key: str, value: Any) -> list[str]:
        """The files that may hold rows where ``key`` is ``value``."""
        found = self.ranges().where(F.lit(value).between(F.col(f"`{key}`.least"), F.col(f"`{key}`.greatest")))
        return sorted(r["file"] for r in found.select("file").collect())

    def where(self, key: str, value: Any) -> DataFrame:
        """The rows where ``key`` is ``value``, from the files that may hold some."""
        files = self.files_with(key, value)
        if not files:
            return self.rows().where("false")
        rows = self.spark.read.schema(self.rows().schema).parquet(*[f"{self.path}/rows/{file}" for file in files])
        return rows.where(F.col(key) == F.lit(value))


def clustered_write(df: DataFrame | Callable[[Callable[[DataFrame], DataFrame]], DataFrame], path: str, keys: Sequence[str],
                    rows_per_file: int = 1_000_000, least_files: int = 128, keys_from: DataFrame | None = None) -> ClusteredTable:
    """Store ``df`` at the new ``path`` so that a filter on any one of ``keys`` (numbers, dates or times) reads few files.

    A file has at most about ``rows_per_file`` rows, and fewer where the table
    would otherwise have under ``least_files``. ``keys_from`` may hold the keys
    of the same rows at less cost, such as the facts that a joined ``df`` comes
    from; they only decide on the layout. Then ``df`` may also be a function
    that returns the rows: it gets another one, which deals rows over the files,
    and applies it to them while they are narrow. What it adds to them later must
    not shuffle them. The ranges are written last: a stopped
    write leaves a folder without them, which :class:`ClusteredTable` can't open.
    """
    known = (df if keys_from is None else keys_from).select(*keys)
    spark = known.sparkSession
    total = known.count()
    size = max(1, min(rows_per_file, -(-total // least_files)))
    bits = min(_MOST_BITS, (max(total, 1) // size).bit_length() + _FINER)
    place = _place_on_curve(known, keys, bits)
    counts = {r["piece"]: r["n"] for r in known.groupBy(place.alias("piece")).agg(F.count("*").alias("n")).collect()}
    pieces = _files_of_pieces(counts, bits, size)
    # One row for each piece of the curve, of which there are 2^18 at most.
    files = spark.createDataFrame(pieces, "__piece int, __first int, __files int")
    many = max((first + n for _, first, n in pieces), default=1)

    def deal(rows: DataFrame) -> DataFrame:
        spread = F.pmod(F.xxhash64(*rows.columns), F.col("__files")).cast("int")
        dealt = rows.withColumn("__piece", place).join(F.broadcast(files), "__piece", "left")
        dealt = dealt.withColumn("__file", F.coalesce(F.col("__first") + spread, F.lit(0)))
        return keep_order(dealt.repartitionById(many, "__file").sortWithinPartitions(*keys).select(*rows.columns))

    (deal(df) if isinstance(df, DataFrame) else df(deal)).write.mode("errorifexists").parquet(f"{path}/rows")

    table = ClusteredTable(spark, path)
    covered = [F.struct(F.min(k).alias("least"), F.max(k).alias("greatest")).alias(k) for k in keys]
    ranges = table.rows().groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *covered)
    ranges.coalesce(1).write.mode("errorifexists").parquet(f"{path}/ranges")
    return table
