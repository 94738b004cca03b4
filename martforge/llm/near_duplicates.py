"""Group documents whose sets of word shingles are nearly the same.

Documents with equal sets are one from the start. The others get a SuperMinHash
signature, cut into bands; documents that agree on a band share a bucket. Every
pair in a bucket is then compared on full sets, inside tasks: buckets with equal
members are compared once, a large bucket is cut into blocks and every pair of
blocks is a unit of work, and a unit returns the links of a spanning forest
rather than all pairs. Linked documents are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.corpus import rows_in, stored
from martforge.llm.shingles import TOGETHER, band_hashes, shingle_sets

ROWS = 4
#: Share of linked pairs, right at the threshold, that may meet in no band.
MISSED = 1e-5
#: Members in a block of a bucket.
BLOCK = 256
#: Bytes kept of each shingle's hash: two of 1,000 shingles agree by chance once in a million pairs.
HASH_BYTES = 5


def _sketches(size: int, bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, at, start = [], 0, 0
            for own in shingle_sets(batch.column(1).cast(pa.binary()).to_pylist(), size):
                held.append(own)
                at += len(own)
                if at >= TOGETHER:
                    yield told(batch.column(0).slice(start, len(held)), held)
                    start, held, at = start + len(held), [], 0
            if held:
                yield told(batch.column(0).slice(start, len(held)), held)

    def told(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes = band_hashes(sets, bands, ROWS)
        packed = [own.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes() for own in sets]
        ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands)
        return pa.record_batch(
            [
                ids,
                pa.array(map(len, sets), pa.int64()),
                pa.array([blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(hashes.ravel())),
                pa.array(packed, pa.binary()),
            ],
            ["doc_id", "n_shingles", "digest", "bands", "shingles"],
        )

    return sketch


def _unpacked(shingles: bytes) -> np.ndarray:
    own = np.frombuffer(shingles, np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(own, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For all pairs of sets, whether 100 times what they share is ``percent`` times their union or more."""
    size = np.array([len(own) for own in sets])
    every, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    held = np.bincount(place)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    # What one set alone holds is in no intersection, what all hold is in every one.
    common += (held == len(sets)).sum()
    some = (held > 1) & (held < len(sets))
    column = np.cumsum(some) - 1
    chosen = some[place]
    place, owner = column[place[chosen]], owner[chosen]
    for first in range(0, int(some.sum()), 4096):
        a, b = np.searchsorted(place, (first, first + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (size[:, None] + size - common)


def _forest(links: np.ndarray, ids: list[int]) -> list[tuple[int, int]]:
    """Links that join the same documents as all of ``links``: from each to the smallest it reaches."""
    left, out = set(range(len(ids))), []
    for start in sorted(left, key=ids.__getitem__):
        if start not in left:
            continue
        left.discard(start)
        edge = [start]
        while edge:
            near = [k for k in np.flatnonzero(links[edge.pop()]).tolist() if k in left]
            left.difference_update(near)
            edge += near
            out += [(ids[k], ids[start]) for k in near]
    return out


def _links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int]] = []
            for k in range(batch.num_rows):
                members = batch.column(0)[k].as_py()
                sets = [_unpacked(m["shingles"]) for m in members]
                out += _forest(linked(sets, percent), [m["doc_id"] for m in members])
            yield pa.record_batch([pa.array([e[i] for e in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every document.

    Returns (doc_id, n_shingles, component_id, kept), one row for each row of
    ``docs``. Two documents are linked if what their sets of ``size``-word
    shingles share is at least ``percent`` hundredths of their union; linked
    documents are one component, named by its smallest doc_id, and that
    document is ``kept``. A text of fewer words is one shingle. Null texts and
    texts without words are linked with nothing. Rows that repeat a doc_id are
    in one component if their texts are linked; a document without a doc_id is
    linked with nothing and kept.
    """
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))
    sketches = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            _sketches(size, bands),
            "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, shingles binary",
        )
    )
    able = sketches.where("n_shingles > 0 and doc_id is not null")
    first = able.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = able.select("doc_id", "digest").join(first, "digest").where("doc_id != first")
    # Of equal sets one stands for all.
    single = able.select("doc_id", "digest", "bands").join(
        first.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"]
    )
    # Different texts may share a doc_id, so both name a member.
    text_id = F.xxhash64("digest").alias("text_id")
    members = stored(
        single.dropDuplicates(["doc_id", "digest"]).select(
            "doc_id", text_id, F.posexplode("bands").alias("band", "bucket")
        )
    )
    who = F.xxhash64("doc_id", "text_id").cast("decimal(38,0)")
    buckets = (
        members.groupBy("band", "bucket")
        .agg(F.count("*").alias("n"), F.sum(who).alias("who"))
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min_by(F.struct("band", "bucket"), "band").alias("at"))
        .select("at.*", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("bucket", "doc_id", "text_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = stored(
        members.join(buckets, ["band", "bucket"])
        .select("doc_id", "text_id", "band", "bucket", block.alias("block"), other.alias("other"))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("block", "other")
    )
    # Most documents share no bucket, and their sets stay where they are.
    chosen = rows_in(units, "doc_id", "text_id")
    sets = able.select("doc_id", text_id, "shingles").where(chosen(F.xxhash64("doc_id", "text_id")))
    sets = sets.dropDuplicates(["doc_id", "text_id"])
    links = (
        units.join(sets, ["doc_id", "text_id"])
        .groupBy("band", "bucket", "low", "high")
        .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(_links(percent), "a bigint, b bigint")
    )
    found = connected_components(links.union(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    component = F.coalesce("component", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )
