"""Mixing sources to target weights by Sainte-Lague apportionment.

Blocks of equally many words are given out one by one, each to the source whose
quotient ``wanted words / (2 * blocks so far + 1)`` is highest.  The corpus is dealt
into shards by a seeded hash, and a source's blocks are shared among its shards by
their size, to the word: what one shard's share is rounded off by goes to the next.
In every shard a source then takes its share from a tape of its documents in seeded
order, beginning at a seeded block and starting over at the tape's end, so a source
that is short of words is repeated and one that has plenty is cut.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tavola.llm.texts import GAP_CHARACTERS, WORD, read_table, saved

MOST_REPEATS, SEED = 3, 7


def word_count(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets_of(sizes: list[int], weights: list[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Words wanted of each source: all words shared by weight, none above ``most_repeats`` times its size.

    What a source at its limit cannot take is shared among the others by weight.
    """
    total, open_, wanted = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        each = total / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * each > most_repeats * sizes[k]}
        for k in full or open_:
            wanted[k] = float(most_repeats * sizes[k]) if full else weights[k] * each
        total -= sum(wanted[k] for k in full)
        open_ = open_ - full if full else set()
    return wanted


def apportion(wanted: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Lague: ``blocks`` given to the highest quotients ``wanted / (2 * given + 1)``; ties to the first.

    Starts from the quotas that a common divisor gives and moves single blocks
    until exactly ``blocks`` are given out, which is what giving them out one by
    one from the start leads to.
    """
    if wanted.sum() <= 0 or blocks <= 0:
        return np.zeros(len(wanted), np.int64)
    given = np.maximum(np.ceil(wanted * (blocks / wanted.sum()) - 0.5), 0).astype(np.int64)
    while given.sum() < blocks:
        given[np.argmax(wanted / (2 * given + 1))] += 1
    while given.sum() > blocks:
        last = np.where(given > 0, wanted / np.maximum(2 * given - 1, 1), np.inf)
        given[len(given) - 1 - np.argmin(last[::-1])] -= 1
    return given


def shard_of(doc_id: Column, shards: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed + 1)), F.lit(shards))


def place_of(doc_id: Column, seed: int) -> Column:
    """What documents are ordered by on the tape of their source and shard."""
    return F.xxhash64(doc_id, F.lit(seed))


def mix_sources(docs: DataFrame, weight_of: Callable[[int], float], seed: int = SEED, block_words: int = 32,
                shard_words: int = 4_000_000) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources are numbered in
    order of their names, null last, and source ``k`` weighs ``weight_of(k)``.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (the
    source's), ``taken``, its ``shard`` of ``shards``, and where the mix cuts: it takes ``whole`` full
    copies, and the words from ``first_start`` to ``first_end`` and from
    ``second_start`` to ``second_end`` once more (counted from zero, end not
    included).

    One row per source is brought to the driver; no other data is.  Documents
    without words take nothing.  Rows may repeat: each is a document of its own.
    """
    sized = saved(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("texts")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["source_size"] for r in sources]
    wanted = targets_of(sizes, [weight_of(k) for k in range(len(sources))])
    # Texts without words are dealt out as well, so each text counts like one word more.
    shards = max(1, round(sum(r["source_size"] + r["texts"] for r in sources) / shard_words))
    blocks = apportion(np.array(wanted), round(sum(wanted) / block_words)).tolist()
    plan = sized.sparkSession.createDataFrame(
        [(r["source"], k, n, t, min(b * block_words, n * MOST_REPEATS)) for k, (r, n, t, b) in enumerate(zip(sources, sizes, wanted, blocks))],
        "source string, source_number int, source_size long, target double, quota long")

    dealt = (sized.withColumn("shard", shard_of(F.col("doc_id"), shards, seed))
             .join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    cells = dealt.groupBy("shard", "source_number", "source_size", "quota").agg(F.sum("size").alias("cell_size"))
    up_to = F.sum("cell_size").over(Window.partitionBy("source_number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    # Shares are differences of rounded running totals, so they add up to the source's quota.
    ends = [F.floor(F.col("quota") / F.greatest("source_size", F.lit(1)) * words + 0.5) for words in (up_to, up_to - F.col("cell_size"))]
    quotas = cells.select("shard", "source_number", "cell_size", (ends[0] - ends[1]).alias("tape"))
    order = Window.partitionBy("shard", "source_number").orderBy(place_of(F.col("doc_id"), seed), "doc_id", "size")
    placed = (dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .join(quotas, ["shard", "source_number"]))
    # Positions on the cell's tape: [start, end) of the document, and the run [begin, stop) taken beyond full rounds.
    start, end, length = F.col("end") - F.col("size"), F.col("end"), F.greatest("cell_size", F.lit(1))
    first_block = F.pmod(F.xxhash64("shard", "source_number", F.lit(seed)), F.ceil(length / block_words))
    placed = (placed.withColumn("whole", F.floor(F.col("tape") / length))
              .withColumn("begin", first_block * block_words)
              .withColumn("stop", F.col("begin") + F.col("tape") % length))
    ahead = F.greatest(start, F.col("begin")), F.least(end, F.col("stop"))
    around = start, F.least(end, F.col("stop") - length)
    cut = {"first": ahead, "second": around}
    for name, (low, high) in cut.items():
        placed = (placed.withColumn(f"{name}_start", F.when(high > low, low - start).otherwise(0))
                  .withColumn(f"{name}_end", F.when(high > low, high - start).otherwise(0)))
    taken = (F.col("whole") * F.col("size") + F.col("first_end") - F.col("first_start")
             + F.col("second_end") - F.col("second_start"))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "whole",
                         "first_start", "first_end", "second_start", "second_end", "shard", F.lit(shards).alias("shards"))


def repeating_weights(number: int) -> float:
    """5, 2 and 1 in turn."""
    return (5.0, 2.0, 1.0)[number % 3]


def taken_stretches(plan: DataFrame, seed: int) -> DataFrame:
    """What the mix takes of each shard's tape of a source, one short row per tape.

    All documents are taken ``mix_whole`` times.  Those from ``mix_from`` to ``mix_to``, and those
    up to ``mix_around``, are taken once more; all three are places with ids.
    ``mix_cuts`` lists the stretches of words taken of the few documents that the ends of the run cut.
    """
    place = F.struct(place_of(F.col("doc_id"), seed).alias("place"), "doc_id")
    length = {name: F.col(f"{name}_end") - F.col(f"{name}_start") for name in ("first", "second")}
    cuts = [F.collect_list(F.when((n > 0) & (n < F.col("size")), F.struct(
        "doc_id", F.col(f"{name}_start").alias("start"), n.alias("words")))) for name, n in length.items()]
    first, second = (F.when(n == F.col("size"), place) for n in length.values())
    return plan.where("taken > 0").groupBy(F.col("shard").alias("mix_shard"), F.col("source").alias("mix_source")).agg(
        F.max("whole").cast("int").alias("mix_whole"), F.min(first).alias("mix_from"), F.max(first).alias("mix_to"),
        F.max(second).alias("mix_around"), F.concat(*cuts).alias("mix_cuts"), F.max("shards").alias("mix_shards"))


def mixed_documents(docs: DataFrame, weight_of: Callable[[int], float] = repeating_weights, seed: int = SEED) -> DataFrame:
    """The mix itself, with the columns of ``docs``: repeated documents come in several rows.

    A document that the mix cuts comes with the words taken and the white space
    between them.  Every ``doc_id`` is expected once; documents with a null id are left out.
    Texts stay where they are: they meet one row per shard and source, not one per document.
    """
    gap = f"[{GAP_CHARACTERS}]"
    plan = mix_sources(docs.where("doc_id is not null"), weight_of, seed)
    tapes = saved(taken_stretches(plan, seed), "mix")
    shards = tapes.agg(F.max("mix_shards")).first()[0] or 1
    # Each row travels as one struct, so its columns may have any names.
    rows, doc = docs.select(F.struct(*docs.columns).alias("doc")), F.col("doc")
    own = F.struct(place_of(doc["doc_id"], seed).alias("place"), doc["doc_id"])
    again = [F.coalesce(held.cast("int"), F.lit(0)) for held in (own.between(F.col("mix_from"), F.col("mix_to")), own <= F.col("mix_around"))]
    whole = F.struct(doc["doc_id"], F.lit(0).alias("start"), F.lit(None).cast("long").alias("words"))
    parts = F.concat(F.array_repeat(whole, F.col("mix_whole") + again[0] + again[1]),
                     F.filter("mix_cuts", lambda cut: cut["doc_id"] == doc["doc_id"]))
    taken = rows.where(doc["text"].rlike(WORD)).join(tapes, (shard_of(doc["doc_id"], shards, seed) == F.col("mix_shard"))
                                                      & doc["source"].eqNullSafe(F.col("mix_source")))
    taken = taken.select("doc", F.explode(parts).alias("mix_part"))
    pieces = F.split(F.regexp_replace(doc["text"], f"^{gap}+", ""), f"(?<={gap})(?!{gap})")
    start, words = F.col("mix_part.start").cast("int"), F.col("mix_part.words").cast("int")
    text = F.when(words.isNull(), doc["text"]).otherwise(F.array_join(F.slice(pieces, start + 1, words), ""))
    return taken.select([(text if c == "text" else doc[c]).alias(c) for c in docs.columns])


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"), repeating_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
