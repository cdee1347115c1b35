"""Removing passages that an earlier document already holds.

Seeds are *anchors*: of the runs of seven words in a window of 13 words, the one
with the smallest hash.  Two documents that share a window share its anchor.
Documents are joined on anchors, and each occurrence is extended to both sides:
it carries a hash of every window that it is the anchor of, so occurrences of an
anchor agree on exactly the windows that their texts share.  Windows that follow
each other merge into maximal repeats.

Only the first document with a window matters to all others.  Windows that occur
in several documents of one piece of text are therefore settled there, and only
the piece's first document is compared with other pieces: a passage found in
very many documents costs one comparison per piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import byte_view, joined, prime_from, read_table, runs_of
from tavola.llm.word_hashes import hash_runs, hash_words

SEED_WORDS = 7
PIECE_BYTES = 1 << 22
OTHER_BASE = 0xC2B2AE3D27D4EB4F
SENT = "bucket int, anchors binary, lengths binary, windows binary, docs binary, places binary, settled boolean"


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of words, the hash and the place of its anchor."""
    seeds = hash_runs(words, SEED_WORDS)
    count = len(words) - window + 1
    least, place = seeds[:count].copy(), np.arange(count)
    for ahead in range(1, window - SEED_WORDS + 1):
        lower = np.flatnonzero(seeds[ahead : ahead + count] < least)
        least[lower], place[lower] = seeds[lower + ahead], lower + ahead
    return least, place


def first_in_group(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among those with the same key."""
    order = np.argsort(keys, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    least = np.empty(len(keys), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(docs[order], edges), np.diff(np.append(edges, len(keys))))
    return least


def joint_key(anchors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return anchors ^ windows.astype(np.uint64) * np.uint64(OTHER_BASE)


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of stretches in which places rise by one and the other columns stay the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = columns[0][1:] != columns[0][:-1] + 1
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def sent_windows(texts: pa.Array, ids: np.ndarray, window: int, buckets: int) -> Iterator[dict]:
    """What a piece of text sends to the buckets of its anchors, and what it settles by itself."""
    data, starts = byte_view(texts)
    words, offsets = hash_words(data, starts)
    if len(words) < window:
        return
    anchors, anchor_places = window_anchors(words, window)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.flatnonzero(text[: len(anchors)] == text[window - 1 :])
    if not len(at):
        return
    anchors, anchor_places = anchors[at], anchor_places[at]
    windows = (hash_runs(words, window, OTHER_BASE)[at] >> np.uint64(32)).astype(np.uint32)
    docs, places = ids[text[at]], at - offsets[text[at]]
    first = first_in_group(joint_key(anchors, windows), docs)
    repeated = docs > first
    starts, lengths = _runs(places[repeated], docs[repeated])
    if len(starts):
        yield {"bucket": int(ids[0] % buckets), "anchors": b"", "windows": b"", "lengths": lengths.astype(np.uint32).tobytes(),
               "docs": docs[repeated][starts].tobytes(), "places": places[repeated][starts].astype(np.uint32).tobytes(), "settled": True}
    open_ = np.flatnonzero(~repeated)
    bucket = (anchors[open_] % np.uint64(buckets)).astype(np.int64)
    open_ = open_[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for number, (low, high) in enumerate(zip([0, *ends], ends)):
        own = open_[low:high]
        if len(own):
            starts, lengths = _runs(places[own], docs[own], anchor_places[own])
            yield {"bucket": number, "anchors": anchors[own][starts].tobytes(), "windows": windows[own].tobytes(),
                   "lengths": lengths.astype(np.uint8).tobytes(), "docs": docs[own][starts].tobytes(),
                   "places": places[own][starts].astype(np.uint32).tobytes(), "settled": False}


def repeats_in_bucket(rows: pa.Table, window: int, parts: int) -> pa.Table:
    """The repeated stretches of words: windows whose first document is another one.

    One row for each part of the documents, a document's part being its id modulo ``parts``.
    """
    settled, rows = rows.filter(rows["settled"]), rows.filter(pc.invert(rows["settled"]))
    docs, places, lengths = (joined(settled[c], k).astype(np.int64) for c, k in (("docs", "<i8"), ("places", "<u4"), ("lengths", "<u4")))
    many = joined(rows["lengths"], "<u1").astype(np.int64)
    if len(many):
        own = np.repeat(joined(rows["docs"], "<i8"), many)
        steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(joined(rows["places"], "<u4").astype(np.int64), many) + steps
        keys = joint_key(np.repeat(joined(rows["anchors"], "<u8"), many), joined(rows["windows"], "<u4"))
        repeated = np.flatnonzero(own > first_in_group(keys, own))
        starts, found = _runs(at[repeated], own[repeated])
        docs = np.concatenate([docs, own[repeated][starts]])
        places, lengths = np.concatenate([places, at[repeated][starts]]), np.concatenate([lengths, found])
    order = np.argsort(docs % parts, kind="stable")
    found = {"docs": docs[order], "firsts": places[order], "ends": (places + lengths + window - 1)[order]}
    numbers, edges = np.unique(docs[order] % parts, return_index=True)
    spans = list(zip(edges, np.append(edges[1:], len(docs))))
    return pa.table({"part": pa.array(numbers, pa.int64()),
                     **{name: pa.array([column[a:b].tobytes() for a, b in spans], pa.binary()) for name, column in found.items()}})


def words_left(documents: pa.Table, repeats: pa.Table) -> pa.Table:
    """Each document of a part without its repeated stretches."""
    docs, firsts, ends = (joined(repeats[c], "<i8") for c in ("docs", "firsts", "ends"))
    order = np.argsort(docs, kind="stable")
    docs, firsts, ends = docs[order], firsts[order], ends[order]
    out = []
    for doc_id, text in zip(documents["doc_id"], documents["text"]):
        words, own = (text.as_py() or "").encode().split(), slice(0, 0)
        if doc_id.is_valid and text.is_valid:
            own = slice(*np.searchsorted(docs, [doc_id.as_py(), doc_id.as_py() + 1]))
        if own.stop == own.start:
            out.append((len(words), 0, b" ".join(words).decode()))
            continue
        edges = np.bincount(firsts[own], minlength=len(words) + 1) - np.bincount(ends[own], minlength=len(words) + 1)
        left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        out.append((len(words), len(words) - len(left), b" ".join([words[k] for k in left]).decode()))
    counts, removed, kept = zip(*out) if out else ((), (), ())
    return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_repeats(docs: DataFrame, window: int = 13, bucket_characters: int = 24_000_000) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one space).

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller id.  Windows are judged on the texts as given, not on
    what is left of them.  Null texts have no words; rows with a null id keep all.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null and text is not null")
    buckets = max(1, (named.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_characters)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy())])
            for first, last in runs_of(sizes, PIECE_BYTES):
                for row in sent_windows(batch["text"][first:last], batch["doc_id"][first:last].to_numpy(), window, buckets):
                    yield pa.RecordBatch.from_pylist([row], pa.schema([
                        ("bucket", pa.int32()), *((c, pa.binary()) for c in ("anchors", "lengths", "windows", "docs", "places")),
                        ("settled", pa.bool_())]))

    parts = prime_from(buckets)
    repeats = named.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(
        lambda rows: repeats_in_bucket(rows, window, parts), "part long, docs binary, firsts binary, ends binary")
    dealt = docs.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(parts)), F.lit(0)))
    return dealt.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(
        words_left, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
