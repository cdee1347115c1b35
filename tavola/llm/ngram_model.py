"""Scoring texts with a word bigram model that backs off after Katz.

A pair of words seen in the learning texts, be it once, is scored by its
Good-Turing discounted share of what followed its first word.  Any other pair is
scored by the second word alone, weighted so that everything that can follow the
first word adds up to exactly one.  Words alone have additive smoothing, with one
unseen word standing for all others.

Counts are gathered piece by piece: a piece of text sends each of its pairs
once, so the most frequent words cost one entry per piece.  Words and pairs are
known by 64-bit hashes and dealt to buckets.  Whoever needs counts, be it to weigh
a word's followers or to score a part of the documents, asks the buckets that hold
them, so questions never outnumber the words and pairs asked about; discounts are
applied to the counts that come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import byte_view, id_fold, joined, prime_from, read_table, runs_of, saved
from tavola.llm.word_hashes import BASE, hash_words, mixed

END = np.uint64(0x5BD1E9955BD1E995)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
PIECE_BYTES = 1 << 22
HASH_BYTES = 1 << 20
LARGEST_DISCOUNTED = 5
WORD_BYTES, PAIR_BYTES = 6, 6


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text closed by an end token, and the texts' offsets."""
    data, starts = byte_view(texts)
    parts, counts = [], [np.zeros(1, np.int64)]
    for first, last in runs_of(starts, HASH_BYTES):
        words, offsets = hash_words(LOWER[data[starts[first] : starts[last]]], starts[first : last + 1] - starts[first])
        parts.append(np.insert(words, offsets[1:], END))
        counts.append(np.diff(offsets) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum(np.concatenate(counts))


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; an end token comes before a text's first word."""
    return np.concatenate([np.full(min(1, len(tokens)), END), tokens[:-1]])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(BASE) + second)


def packed(keys: np.ndarray, width: int) -> bytes:
    """The upper ``width`` bytes of every key, keys being sorted: their number, then the compressed steps between them.

    Buckets do not grow with the corpus, so within one these tell keys apart: an
    unknown pair is taken for a known one less than once in a hundred million times.
    """
    steps = np.diff(keys >> np.uint64(64 - 8 * width), prepend=np.uint64(0))
    # All first bytes, then all second ones: the last ones are mostly zeros.
    planes = steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(keys).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(keys: bytes, width: int) -> np.ndarray:
    count = int.from_bytes(keys[:8], "little")
    out = np.zeros((count, 8), np.uint8)
    if count:
        planes = pa.decompress(keys[8:], count * width, "zstd", asbytes=True)
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return np.cumsum(out.view(np.uint64)[:, 0], dtype=np.uint64)


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts keys by bucket and value, and where each bucket starts in it."""
    bucket = keys.view(np.int64) % buckets
    order = np.lexsort((keys, bucket))
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys, sorted; many times faster than ``np.unique``, which puts them into a hash table first."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


def distinct_by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The different keys of each bucket, sorted."""
    keys = distinct(keys)
    order, edges = _by_bucket(keys, buckets)
    return [keys[order[a:b]] for a, b in zip(edges, edges[1:])]


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """All pairs of words and how often each was seen, one row per bucket of first words.

    ``words`` are the bucket's words in order, ``n`` how often each was seen and
    ``followers`` how many different words came after it.  ``second`` and
    ``pair_n`` are those words, one first word after the other, and how often each
    came.  ``seen`` is how many pairs were seen once, twice and so on, for the small
    numbers that discounts are made of.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in runs_of(byte_view(batch["text"])[1], PIECE_BYTES):
                second, _ = token_hashes(batch["text"][low:high])
                first = before(second)
                bucket = first.view(np.int64) % buckets
                order = np.lexsort((second, first, bucket))
                starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                first, second = first[order], second[order]
                new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
                n = np.diff(np.append(new, len(first))).astype("<u4")
                edges = np.searchsorted(new, starts)
                first, second = first[new], second[new]
                spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in spans], pa.int64()),
                     *(pa.array([c[a:b].tobytes() for _, a, b in spans], pa.binary()) for c in (first, second, n))],
                    ["bucket", "first", "second", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        first, second, n = joined(rows["first"], "<u8"), joined(rows["second"], "<u8"), joined(rows["n"], "<u4")
        order = np.lexsort((second, first))
        first, second, n = first[order], second[order], n[order].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
        first, second, n = first[new], second[new], np.add.reduceat(n, new)
        words = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        columns = {"words": first[words], "n": np.add.reduceat(n, words), "second": second, "pair_n": n.astype("<f4"),
                   "followers": np.diff(np.append(words, len(first))).astype("<u4")}
        seen = np.bincount(n[n <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:]
        return pa.table({"bucket": rows["bucket"][:1], "n_tokens": [int(n.sum())], "n_words": [len(words)],
                         "seen": pa.array([seen.tolist()], pa.list_(pa.int64())),
                         **{k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()}})

    return texts.mapInArrow(send, "bucket long, first binary, second binary, n binary").groupBy("bucket").applyInArrow(
        add_up, "bucket long, n_tokens long, n_words long, seen array<long>, words binary, n binary, followers binary, second binary, pair_n binary")


def discounts(seen: dict[int, int]) -> list[float]:
    """The share that a pair seen 0, 1, 2, ... times keeps; above the last one it keeps everything.

    Good-Turing estimates scaled as Katz does.  Where the counts are too few or
    too uneven for them to lie between zero and one, a pair gives up half a count.
    """
    top, kept = LARGEST_DISCOUNTED, [0.0]
    beyond = (top + 1) * seen.get(top + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, top + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / max(1, r * seen.get(r, 0))
        share = (turing - beyond) / (1 - beyond) if beyond < 1 else 0.0
        kept.append(share if 0 < share < 1 else 1 - 0.5 / r)
    return kept


@dataclass(frozen=True)
class Smoothing:
    """What turns counts into probabilities: the learning tokens, the distinct ones, and the share that rare pairs keep."""

    total: int
    different: int
    kept: list[float]

    @property
    def mass(self) -> float:
        return self.total + 0.5 * (self.different + 1)

    def alone(self, n: np.ndarray) -> np.ndarray:
        """The probability of words seen ``n`` times, whatever comes before them."""
        return (n + 0.5) / self.mass

    def discounted(self, n: np.ndarray) -> np.ndarray:
        """What pairs seen ``n`` times still count."""
        return np.append(self.kept, 1.0)[np.minimum(n, len(self.kept)).astype(np.int64)] * n


def learn_ngrams(texts: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame, Smoothing]:
    """The model's words, its pairs and its smoothing.

    Both tables have one row per bucket or more.  The first has ``words``, ``n``
    and ``backoff`` (log10 of the weight of what follows a word unseen); the
    second has ``pairs``, packed keys, and ``pair_n``.
    """
    counts = saved(count_pairs(texts, buckets), "ngram-counts", "zstd")
    total, different, *seen = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (
        "n_tokens", "n_words", *(F.get("seen", F.lit(k)) for k in range(LARGEST_DISCOUNTED + 1))))).first()
    smoothing = Smoothing(total, different, discounts(dict(enumerate(seen, 1))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asker, second in zip(batch["bucket"].to_pylist(), batch["second"]):
                words = {k: w for k, w in enumerate(distinct_by_bucket(np.frombuffer(second.as_buffer(), "<u8"), buckets)) if len(w)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.keys(), pa.int64()), pa.array([asker] * len(words), pa.int64()),
                     pa.array([packed(w, WORD_BYTES) for w in words.values()], pa.binary())], ["bucket", "asker", "words"])

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        keys, n = joined(counted["words"], "<u8") >> np.uint64(64 - 8 * WORD_BYTES), joined(counted["n"], "<i8")
        found = [_look_up(unpacked(words.as_py(), WORD_BYTES), keys, n)[0].tobytes() for words in asked["words"]]
        return pa.table({"bucket": asked["bucket"], "asker": asked["asker"], "n": pa.array(found, pa.binary())})

    def weigh(counted: pa.Table, answers: pa.Table) -> pa.Table:
        n, followers, second, pair_n = (joined(counted[c], k) for c, k in (("n", "<i8"), ("followers", "<u4"), ("second", "<u8"), ("pair_n", "<f4")))
        keys = np.concatenate(distinct_by_bucket(second, buckets))
        order = np.argsort(keys)
        second_n = joined(answers.sort_by("bucket")["n"], "<i8")[order][np.searchsorted(keys[order], second)]
        starts = np.cumsum(followers, dtype=np.int64) - followers
        # What is left when nothing was discounted is rounding; a word always leaves something to unseen followers.
        left = np.maximum(1 - np.add.reduceat(smoothing.discounted(pair_n), starts) / n, 1e-9)
        backoff = np.log10(left / (1 - np.add.reduceat(second_n + 0.5, starts) / smoothing.mass))
        return pa.table({"bucket": counted["bucket"], "words": counted["words"], "n": counted["n"],
                         "backoff": pa.array([backoff.astype("<f4").tobytes()], pa.binary())})

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("words", "followers", "second", "pair_n"))):
                words, followers, second, n = (np.frombuffer(v.as_buffer(), k) for v, k in zip(row, ("<u8", "<u4", "<u8", "<f4")))
                keys = pair_keys(np.repeat(words, followers), second)
                order, edges = _by_bucket(keys, buckets)
                keys, n = keys[order], n[order]
                spans = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in spans], pa.int64()), pa.array([packed(keys[a:b], PAIR_BYTES) for _, a, b in spans], pa.binary()),
                     pa.array([n[a:b].tobytes() for _, a, b in spans], pa.binary())], ["bucket", "pairs", "pair_n"])

    asked = counts.select("bucket", "second").mapInArrow(ask, "bucket long, asker long, words binary")
    answers = asked.groupBy("bucket").cogroup(counts.select("bucket", "words", "n").groupBy("bucket")).applyInArrow(
        answer, "bucket long, asker long, n binary")
    words = counts.drop("n_tokens", "n_words", "seen").groupBy("bucket").cogroup(answers.groupBy("asker")).applyInArrow(
        weigh, "bucket long, words binary, n binary, backoff binary")
    pairs = counts.select("words", "followers", "second", "pair_n").mapInArrow(keyed, "bucket long, pairs binary, pair_n binary")
    return saved(words, "ngram-words", "zstd"), pairs, smoothing


def asked_keys(texts: pa.ChunkedArray, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct words and pairs of a part of the documents, sorted, for each bucket."""
    words, pairs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    whole = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    for low, high in runs_of(byte_view(whole)[1], PIECE_BYTES):
        tokens, _ = token_hashes(whole[low:high])
        words.append(distinct(tokens))
        pairs.append(distinct(pair_keys(before(tokens), tokens)))
    return distinct_by_bucket(np.concatenate(words), buckets), distinct_by_bucket(np.concatenate(pairs), buckets)


def _look_up(keys: np.ndarray, table_keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The columns' values at some keys, zero where the table has none."""
    if not len(table_keys):
        return [np.zeros(len(keys), c.dtype) for c in columns]
    at = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
    return [np.where(table_keys[at] == keys, c[at], c.dtype.type(0)) for c in columns]


def score_texts(docs: DataFrame, learn_from: DataFrame, part_characters: int = 8_000_000) -> DataFrame:
    """Score every document with a model of the texts of ``learn_from``.

    Both have ``doc_id`` and ``text``; null texts count as empty.  Returns
    ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in the
    learning texts), ``train_tokens``, ``base_score`` (log10 probability by the
    words alone) and ``score`` (by the whole model).
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, buckets = prime_from(size // part_characters), max(1, size // (2 * part_characters))
    words, pairs, smoothing = learn_ngrams(learn_from.select("text"), buckets)
    none = F.lit("").cast("binary")
    table = words.select("bucket", "words", "n", "backoff", none.alias("pairs"), none.alias("pair_n")).union(
        pairs.select("bucket", none, none, none, "pairs", "pair_n"))
    dealt = docs.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(parts)), F.lit(0)))

    def ask(part: pa.Table) -> pa.Table:
        asked = [(k, w, p) for k, (w, p) in enumerate(zip(*asked_keys(part["text"], buckets))) if len(w) or len(p)]
        return pa.table({"bucket": pa.array([k for k, _, _ in asked], pa.int64()), "part": pa.array([part["part"][0].as_py()] * len(asked), pa.int64()),
                         "words": pa.array([packed(w, WORD_BYTES) for _, w, _ in asked], pa.binary()),
                         "pairs": pa.array([packed(p, PAIR_BYTES) for _, _, p in asked], pa.binary())})

    def answer(asked: pa.Table, entries: pa.Table) -> pa.Table:
        words, pairs = joined(entries["words"], "<u8") >> np.uint64(64 - 8 * WORD_BYTES), np.concatenate([
            np.zeros(0, np.uint64), *(unpacked(v.as_py(), PAIR_BYTES) for v in entries["pairs"])])
        n, backoff, order = joined(entries["n"], "<i8"), joined(entries["backoff"], "<f4"), np.argsort(pairs)
        pairs, pair_n = pairs[order], joined(entries["pair_n"], "<f4")[order]
        found = {"n": [], "backoff": [], "pair_n": []}
        for word_keys, keys in zip(asked["words"], asked["pairs"]):
            own_n, own_backoff = _look_up(unpacked(word_keys.as_py(), WORD_BYTES), words, n, backoff)
            own_pair_n, = _look_up(unpacked(keys.as_py(), PAIR_BYTES), pairs, pair_n)
            for name, values, kind in (("n", own_n, "<i8"), ("backoff", own_backoff, "<f4"), ("pair_n", own_pair_n, "<f4")):
                # All first bytes, then all second ones: most counts are small, so long runs of zeros compress well.
                own = values.astype(kind)
                found[name].append(own.view(np.uint8).reshape(-1, own.itemsize).T.tobytes())
        return pa.table({"bucket": asked["bucket"], "part": asked["part"], **{k: pa.array(v, pa.binary()) for k, v in found.items()}})

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        words, pairs = (np.concatenate(k) for k in asked_keys(part["text"], buckets))
        word_order, pair_order = np.argsort(words), np.argsort(pairs)

        def answered(column: str, kind: str) -> np.ndarray:
            planes = (np.frombuffer(v.as_py(), np.uint8).reshape(np.dtype(kind).itemsize, -1) for v in answers[column])
            return np.concatenate([np.ascontiguousarray(p.T).view(kind)[:, 0] for p in planes])

        n, backoff = answered("n", "<i8")[word_order], answered("backoff", "<f4")[word_order]
        pair_n = answered("pair_n", "<f4")[pair_order]
        words, pairs, texts, rows = words[word_order], pairs[pair_order], part["text"].combine_chunks(), []
        for low, high in runs_of(byte_view(texts)[1], PIECE_BYTES):
            tokens, offsets = token_hashes(texts[low:high])
            at, first = np.searchsorted(words, tokens), before(tokens)
            # The first token follows an end token, as the first one of every text does.
            first_n, weight = (np.concatenate([_look_up(END[None], words, c)[0][:len(at)], c[at][:-1]]) for c in (n, backoff))
            alone, together = np.log10(smoothing.alone(n[at])), pair_n[np.searchsorted(pairs, pair_keys(first, tokens))]
            score = np.where(together > 0, np.log10(np.maximum(smoothing.discounted(together), 1e-9) / np.maximum(first_n, 1)), alone + weight)
            sums = np.add.reduceat(np.stack([n[at] > 0, alone, score], axis=1), offsets[:-1], axis=0)
            rows.append(np.column_stack([np.diff(offsets), sums]))
        rows = np.concatenate([np.zeros((0, 4)), *rows])
        return pa.table({"doc_id": part["doc_id"], "n_tokens": rows[:, 0].astype(np.int64), "n_known": rows[:, 1].astype(np.int64),
                         "train_tokens": np.full(len(rows), smoothing.total, np.int64), "base_score": rows[:, 2], "score": rows[:, 3]})

    asked = dealt.groupBy("part").applyInArrow(ask, "bucket long, part long, words binary, pairs binary")
    answers = saved(asked.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(
        answer, "bucket long, part long, n binary, backoff binary, pair_n binary"), "ngram-answers", "zstd")
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = id_fold("doc_id", 5) == 1
    return score_texts(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
