"""Exact nearest vectors by inner product, as a join of Voronoi cells.

Every vector belongs to the cell of its nearest pivot. Summaries of the cells,
their sizes and radii, bound the inner products that a query can have with any
vector of a cell: at least q.p - |q|r and at most q.p + |q|r. A query goes only to
cells whose upper bound reaches what other cells surely offer. Cells are cut into
blocks, and each pair of a block and a part of the queries is a unit of work, which
multiplies two matrices and returns the best of each query. A cell with many units
is spread over a grid of tasks, so one that holds a large share of all vectors is
not the work of one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import stored

#: Vectors in a block of a cell, and queries in a block.
BLOCK = 4096
QUERIES = 512
#: Pairs of blocks that one task multiplies, about.
PAIRS = 256
#: Below every score, and still a 64-bit integer when its sign is turned.
_LEFT_OUT = np.iinfo(np.int64).min + 1


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles where no sum can leave their whole numbers, else as 64-bit integers."""
    most = max(1, int(np.abs(a).max(initial=0))) * max(1, int(np.abs(b).max(initial=0))) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _grid(blocks: int, parts: int) -> tuple[int, int]:
    """Rows and columns of the grid of tasks for a cell of so many blocks, asked by so many parts of queries.

    A block is sent once for each column and a part once for each row, so a
    square grid sends the least.
    """
    tasks = math.ceil(blocks * parts / PAIRS)
    columns = min(parts, math.ceil(math.sqrt(tasks)))
    rows = min(blocks, math.ceil(tasks / columns))
    return rows, min(parts, math.ceil(tasks / rows))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 48) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers. Returns
    (query_id, rank, vec_id, score); ties go to the smaller vec_id, and a query
    has fewer rows if there are fewer vectors. Rows with a null vector, id or
    component take no part; shorter vectors count as filled up with zeros.
    Rows that repeat an id are candidates each, but for queries of that id.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(
        ~F.exists("vector", lambda x: x.isNull())
    )
    usable = usable.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    length = usable.agg(F.max(F.size("vector"))).head()[0] or 0
    picked = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    if not picked or not length:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    centres = np.unique([row["vector"] + [0] * (length - len(row["vector"])) for row in picked], axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = centres.astype(np.float64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.zeros((batch.num_rows, length), np.int64)
            column = batch.column(1)
            sizes = np.diff(column.offsets.to_numpy())
            own[np.arange(length) < sizes[:, None]] = column.flatten().to_numpy()
            x = own.astype(np.float64)
            apart = (x * x).sum(1)[:, None] - 2 * x @ points.T + (points * points).sum(1)
            cell = apart.argmin(1)
            gap = np.sqrt(((x - points[cell]) ** 2).sum(1))
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(cell.astype(np.int32)),
                    pa.array(gap),
                    pa.array([row.tobytes() for row in own], pa.binary()),
                ],
                ["vec_id", "is_query", "cell", "gap", "data"],
            )

    placed = stored(
        usable.select("vec_id", "vector", "is_query").mapInArrow(
            assign, "vec_id bigint, is_query boolean, cell int, gap double, data binary"
        )
    )
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).collect()
    count, radius = np.zeros(len(centres)), np.zeros(len(centres))
    for row in summary:
        count[row["cell"]], radius[row["cell"]] = row["n"], row["radius"]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = centres.astype(np.float64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _matrix(batch.column(1).to_pylist()).astype(np.float64)
            # Rows with the query's id are left out later, so k others must be sure besides them.
            wanted = k + batch.column(2).to_numpy()
            middle = own @ points.T
            # The margin covers the rounding of doubles.
            reach = np.sqrt((own * own).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
            least = np.where(count > 0, middle - reach, -np.inf)
            order = np.argsort(-least, axis=1)
            enough = (np.cumsum(count[order], axis=1) >= wanted[:, None]).argmax(1)
            sure = np.take_along_axis(least, order, 1)[np.arange(len(own)), enough]
            sure[count.sum() < wanted] = -np.inf
            query, cell = np.nonzero((middle + reach >= sure[:, None]) & (count > 0))
            at = pa.array(query)
            yield pa.record_batch(
                [batch.column(0).take(at), pa.array(cell.astype(np.int32)), batch.column(1).take(at)],
                ["query_id", "cell", "query"],
            )

    def by_cell(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(int(x)) for pair in values.items() for x in pair])[F.col("cell")]

    queries = placed.where("is_query").select("vec_id", "data").distinct()
    parts = max(1, -(-queries.count() // QUERIES))
    blocks = {row["cell"]: -(-row["n"] // BLOCK) for row in summary}
    grids = {cell: _grid(n, parts) for cell, n in blocks.items()}
    rows, columns = (by_cell({cell: grid[side] for cell, grid in grids.items()}) for side in (0, 1))
    # Queries and vectors of one block meet as two lists of bounded length.
    data = (
        placed.withColumn("block", F.pmod(F.xxhash64("vec_id", "data"), by_cell(blocks)).cast("int"))
        .groupBy("cell", "block")
        .agg(F.collect_list("vec_id").alias("ids"), F.collect_list("data").alias("rows"))
        .withColumn("row", F.pmod("block", rows))
        .withColumn("column", F.explode(F.sequence(F.lit(0), columns - 1)))
    )
    alike = placed.groupBy("vec_id").agg(F.count("*").alias("alike"))
    asked = (
        queries.join(alike, "vec_id").select("vec_id", "data", "alike").mapInArrow(needed, "query_id bigint, cell int, query binary")
        .groupBy("cell", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"))
        .agg(F.collect_list("query_id").alias("query_ids"), F.collect_list("query").alias("queries"))
        .withColumn("column", F.pmod("part", columns))
        .withColumn("row", F.explode(F.sequence(F.lit(0), rows - 1)))
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, rows, query_ids, queries = (batch.column(c)[i].as_py() for c in range(4))
                ids, query_ids = np.array(ids), np.array(query_ids)
                order = np.argsort(ids)
                ids = ids[order]
                score = _products(_matrix(queries), _matrix(rows)[order])
                score[query_ids[:, None] == ids] = _LEFT_OUT
                # A stable sort keeps the smaller id first among equal scores.
                best = np.argsort(-score, axis=1, kind="stable")[:, :k] if score.shape[1] <= 4 * k else _best(score, k)
                found = np.take_along_axis(score, best, 1)
                real = found > _LEFT_OUT
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(query_ids, best.shape[1])[real.ravel()]),
                        pa.array(ids[best][real]),
                        pa.array(found[real]),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = data.join(asked, ["cell", "row", "column"]).select("ids", "rows", "query_ids", "queries")
    solved = found.mapInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row, the leftmost of equal ones."""
    edge = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
    out = np.empty((len(score), k), np.int64)
    for row, (own, least) in enumerate(zip(score, edge, strict=True)):
        chosen = np.flatnonzero(own >= least)
        out[row] = chosen[np.argsort(-own[chosen], kind="stable")[:k]]
    return out
