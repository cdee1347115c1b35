"""Drawing the documents that look most like a target collection, by importance weights over hashed words.

Every word, or short run of words, falls into one of a fixed number of buckets.  A
bucket's gain is the logarithm of how much more often the target collection uses it
than the documents do, and a document's weight is the mean gain of its features.

Weights are summed exactly, bit by bit.  A document's bucket counts are a row of
bit planes: plane ``k`` has the bit of each bucket whose count has bit ``k``.  The
gains are bit planes in two's complement.  A document's total is then the number of
bits that a count plane and a gain plane share, times a power of two, over all pairs
of planes.

Adding a Gumbel value per document to its weight and keeping the highest scores
draws documents without replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.texts import read_table, saved

DOCUMENTS_AT_ONCE = 64
# Lower-cases A-Z, keeps digits, letters and everything beyond ASCII, and turns all else into spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features_of(text: bytes | None, longest_run: int) -> tuple[int, list[bytes]]:
    """How many words a text has, and all its runs of one to ``longest_run`` words."""
    words = (text or b"").translate(FOLDED).split()
    runs = (map(b" ".join, zip(*(words[k:] for k in range(length)))) for length in range(2, longest_run + 1))
    return len(words), [*words, *chain.from_iterable(runs)]


def bucket_counts(texts: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                features = features_of(text.as_py(), longest_run)[1]
                total += np.bincount(np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit ``k`` of all values of a row packed into 64-bit words, for each ``k`` below ``planes``."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    return np.stack([np.packbits((padded >> k & 1).astype(np.uint8), axis=1).view(np.uint64) for k in range(planes)], axis=1)


def summed_gains(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """Each row's counts times the gains, added up from the bits that their planes share."""
    places = 1 << np.arange(len(gain_planes), dtype=np.int64)
    places[-1] *= -1
    totals = np.zeros(len(counts), np.int64)
    for k in range(int(counts.max(initial=0)).bit_length()):
        shared = np.bitwise_count(bit_planes(counts >> k, 1) & gain_planes).sum(2, dtype=np.int64)
        totals += (shared @ places) << k
    return totals


def weigh(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features."""
    buckets = len(gains)
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    gain_planes = bit_planes(gains[None, :], width)[0]

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                counts = np.zeros((part.num_rows, buckets), np.int64)
                words = np.zeros(part.num_rows, np.int64)
                for row, text in enumerate(part["text"].cast(pa.large_binary())):
                    words[row], features = features_of(text.as_py(), longest_run)
                    counts[row] = np.bincount(np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets, minlength=buckets)
                n = counts.sum(1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words), pa.array(n), pa.array(summed_gains(counts, gain_planes) // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` likelier.

    Both tables have a ``text``; a null counts as empty.  Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.
    Drawn documents are ranked from 1 by falling score, ties by ``doc_id`` with
    nulls first; ``rank`` is null for all others.  A text without words weighs 0,
    and rows that share an id share the random part of their score.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    drawn_hash = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_hash.cast("double") + 0.5) / 4294967296)))
    scored = saved(weigh(docs, gains, longest_run).withColumn("score", F.col("weight") + noise)
                   .withColumn("eligible", F.col("n_words") >= least_words), "weights")
    # Scores are thousandths of logarithms, so there are at most some hundred thousand different ones however many documents.
    levels = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.lit(True).alias("eligible"), "n",
        F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    quota = scored.where("eligible").count() * percent // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    return scored.join(F.broadcast(levels), ["eligible", "score"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= quota, place).alias("rank"))


def resample_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark items."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)
