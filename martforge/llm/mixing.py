"""Mix documents of several sources so that each source supplies its target of words.

Targets divide the wanted number of words by weight, none above a multiple of
its source's size. They are met in blocks of equally many words, allocated by
Sainte-Laguë's method of highest quotients: first to sources by their targets,
then within a source to its shards by their sizes. In every shard the documents
stand end to end in a seeded random order; after its complete passes over the
source, the shard gives the first blocks of one more pass, as many as its quota.

The highest quotients are found without listing all quotients. With m parties
and n blocks, every party surely gets the seats it has at a divisor m/2n above
the plain one, at most m seats are then still open, and at most 2m quotients
compete for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import WORD, stored


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str]) -> DataFrame:
    """Adds ``quota``, the parties' whole seats by Sainte-Laguë; ``seats`` is what each group of ``within`` has to give.

    The rows of ``parties`` need distinct values of ``party``. Equal quotients
    go to the lower ``party``. Parties without votes get nothing.
    """
    group = Window.partitionBy(*within)
    ideal = F.try_divide(F.col(votes) * F.col("__seats"), F.col("__votes"))
    slack = F.try_divide(F.col("__parties"), 2 * F.col("__seats"))
    sized = (
        parties.withColumn("__seats", seats.cast("double"))
        .withColumn("__votes", F.sum(F.col(votes).cast("double")).over(group))
        .withColumn("__parties", F.count("*").over(group))
        .withColumn("__sure", F.greatest(F.lit(0), F.floor(ideal * (1 - slack) + 0.5)))
        .withColumn("__most", F.floor(ideal * (1 + slack) + 0.5))
        .withColumn("__open", F.col("__seats") - F.sum("__sure").over(group))
    )
    some = (F.col(votes) > 0) & (F.col("__seats") > 0)
    contests = F.when(some & (F.col("__most") > F.col("__sure")), F.sequence("__sure", F.col("__most") - 1))
    ranked = sized.withColumn("__seat", F.explode_outer(contests)).withColumn(
        "__rank",
        F.row_number().over(group.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("__seat") + 1)), "party", "__seat")),
    )
    won = F.sum((F.col("__seat").isNotNull() & (F.col("__rank") <= F.col("__open"))).cast("bigint"))
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*within, "party")]
    return ranked.groupBy(*within, "party").agg(
        *kept, (F.coalesce(F.first("__sure"), F.lit(0)) + won).cast("bigint").alias("quota")
    )


def source_targets(sizes: DataFrame, weights: list[float], total: float, repeats: float) -> DataFrame:
    """Adds to (source, source_size) each source's ``target`` words.

    Sources in code-point order, null last, have the ``weights`` in turn. They
    share ``total`` times all words; a target stops at ``repeats`` times its
    source's size and what is above is shared again by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    # In the order in which rising words for each weight fill the sources, the
    # full ones come first; the level is what is left for each weight after them.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "party")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total - (F.sum("most").over(by_level) - F.col("most"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    )
    full = F.col("level") * F.col("weight") >= F.col("most")
    return (
        sizes.withColumn("party", turn)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(~full, F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), "most"), F.col("most")))
        .drop("weight", "most", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    repeats: int = 2,
    block_words: int = 32,
    shard_words: int = 100_000,
    max_shards: int = 512,
    seed: int = 11,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (doc_id, source, size, source_size, target, taken, text_hash), one
    row for each row of ``docs``. ``size`` is the number of words of the text,
    0 for null. ``taken`` counts repeats and is at most ``repeats`` times the
    size. A null source is a source of its own. Ties in the seeded order go to
    the lower doc_id, then the lower hash of the text, so that reruns agree.
    """
    raw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max_shards)).cast("int")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD + "+")), F.lit(0)).cast("bigint")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), raw.alias("slot"), F.xxhash64("text").alias("text_hash")))

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    sources = source_targets(
        slots.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), total, repeats
    )
    everything = Window.partitionBy()
    blocks = F.round(F.sum("target").over(everything) / block_words)
    sources = apportion(sources.withColumn("blocks", blocks), "target", F.col("blocks"), ["blocks"])
    words = F.least(F.col("quota") * block_words, F.col("source_size") * repeats)
    sources = sources.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)).alias("passes"),
        F.greatest(F.lit(1), F.least(F.lit(max_shards), F.ceil(F.col("source_size") / shard_words))).alias("shards"),
        words.alias("words"),
    )
    slots = slots.join(sources, F.col("source").eqNullSafe(F.col("of")))
    shards = slots.groupBy("of", (F.col("slot") % F.col("shards")).alias("party")).agg(
        F.sum("size").alias("shard_size"),
        F.first((F.col("words") - F.col("passes") * F.col("source_size")) / block_words).alias("rest"),
    )
    quotas = apportion(shards, "shard_size", F.round("rest"), ["of", "rest"]).select(
        F.col("of").alias("quota_of"), "party", "quota"
    )
    by_slot = slots.withColumn("party", F.col("slot") % F.col("shards")).join(
        quotas, F.col("of").eqNullSafe(F.col("quota_of")) & (slots["slot"] % F.col("shards") == quotas["party"])
    ).select("of", F.col("slot").alias("of_slot"), quotas["party"], "source_size", "target", "passes", "quota")

    order = Window.partitionBy("of", "party").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "text_hash")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("quota") * block_words - before))
    return (
        sized.join(by_slot, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("of_slot")))
        .withColumn("part", part)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.least(F.col("passes") * F.col("size") + F.col("part"), F.col("size") * repeats).cast("bigint").alias("taken"),
            "text_hash",
        )
    )


def mixed_texts(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix: a row for each time that one is taken, with all columns of ``docs``.

    Takes the ``options`` of ``mix_sources``. Every document is whole: what is
    taken of it is rounded to the nearest number of times, a half down. Rows
    that repeat both doc_id and text are rounded together and share the times.
    """
    taken = (
        mix_sources(docs, **options)
        .where("size > 0")
        .groupBy(F.struct("doc_id", "source", "text_hash").alias("__key"))
        .agg(F.count("*").alias("__rows"), F.ceil(F.sum("taken") / F.first("size") - 0.5).cast("int").alias("__times"))
        .where("__times > 0")
        .withColumn("__each", F.floor(F.col("__times") / F.col("__rows")).cast("int"))
        .withColumn("__over", F.col("__times") % F.col("__rows"))
    )
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    every = docs.join(taken.where("__each > 0"), key == F.col("__key"))
    every = every.withColumn("__time", F.explode(F.sequence(F.lit(1), "__each")))
    # Only repeated rows at the edge of a shard's last block leave times over, so these are few.
    some = docs.join(F.broadcast(taken.where("__over > 0")), key == F.col("__key"))
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    some = some.withColumn("__turn", turn).where(F.col("__turn") <= F.col("__over"))
    return every.select(docs.columns).unionByName(some.select(docs.columns))
