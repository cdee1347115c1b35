"""Near-duplicate documents by SimHash fingerprints that meet at the words of a covering code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  To find fingerprints that differ in at most ``d`` bits
without comparing all of them, the bits are cut into two halves; two such
fingerprints differ in at most ``d // 2`` bits of one half.  The *anchors* of a
half are the words of a covering code: every possible half lies within the
code's covering radius of an anchor, its home.  A fingerprint is replicated to
each anchor, no further than the covering radius plus ``d // 2``, that is home
to something within ``d // 2`` bits.  Two close fingerprints therefore meet at
the home of either one, and fingerprints are compared per anchor only.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.texts import read_table, saved

HASH_SEED = 42
PAIRS_AT_ONCE = 1 << 21
# Perfect cyclic codes as (bits, message bits, errors corrected, generator polynomial): the
# binary Golay code and the Hamming code of 7 bits.  With two plain bits they cover a half.
GOLAY, HAMMING = (23, 12, 3, 0b101011100011), (7, 4, 1, 0b1011)


def _remainder(words: np.ndarray, bits: int, generator: int) -> np.ndarray:
    degree = generator.bit_length() - 1
    rest = words.astype(np.int64)
    for k in range(bits - 1, degree - 1, -1):
        rest = np.where(rest >> k & 1, rest ^ (generator << (k - degree)), rest)
    return rest


def _corrections(bits: int, message: int, radius: int, generator: int) -> np.ndarray:
    """The error that each remainder stands for; a perfect code has exactly one for each."""
    errors = np.array([sum(1 << k for k in c) for n in range(radius + 1) for c in combinations(range(bits), n)])
    correction = np.zeros(1 << (bits - message), np.int64)
    correction[_remainder(errors, bits, generator)] = errors
    return correction


CODES = [(bits, message, generator, _corrections(bits, message, radius, generator))
         for bits, message, radius, generator in (GOLAY, HAMMING)]


def home_anchor(halves: np.ndarray) -> np.ndarray:
    """The number of the anchor nearest to each 32-bit half."""
    anchor, rest = np.zeros(halves.shape, np.int64), halves.astype(np.int64)
    for bits, message, generator, correction in CODES:
        word = rest & (1 << bits) - 1
        word ^= correction[_remainder(word, bits, generator)]
        anchor, rest = anchor << message | word >> (bits - message), rest >> bits
    return anchor << 2 | rest


def anchors_of(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, anchor and whether it is the home, for every anchor of every fingerprint."""
    flips = [sum(1 << k for k in c) for n in range(distance // 2 + 1) for c in combinations(range(32), n)]
    rows, anchors, homes = [], [], []
    for half in (0, 1):
        own = (fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        reached = np.stack([home_anchor(own ^ flip) for flip in flips], axis=1)
        home = reached[:, :1].copy()
        reached.sort(axis=1)
        new = np.ones(reached.shape, bool)
        new[:, 1:] = reached[:, 1:] != reached[:, :-1]
        rows.append(np.nonzero(new)[0])
        anchors.append(reached[new] << 1 | half)
        homes.append((reached == home)[new])
    return np.concatenate(rows), np.concatenate(anchors), np.concatenate(homes)


def texts_fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """SimHash of each text: ASCII letters lower-cased, ``shingle`` words joined by a space, hashed with XXH64."""
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
        own = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64)
        hashes.append(own)
        counts[k] = len(own)
    out = np.zeros(len(texts), np.uint64)
    if not hashes:
        return out
    # Eight bits are counted at once, each in a byte of a 64-bit sum of at most 255 hashes.
    values, full = np.concatenate(hashes), np.flatnonzero(counts)
    starts = np.cumsum(counts[full]) - counts[full]
    place = np.arange(len(values)) - np.repeat(starts, counts[full])
    blocks = np.flatnonzero(place % 255 == 0)
    ones = np.zeros((len(full), 64), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat(values >> np.uint64(bit) & np.uint64(0x0101010101010101), blocks)
        ones[:, bit::8] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), np.searchsorted(blocks, starts), axis=0, dtype=np.int64)
    set_bits = ones * 2 > counts[full, None]
    out[full] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of a text as a long; zero for a null text or one without words."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        parts = [texts_fingerprints(texts[k : k + 256].to_pylist(), shingle) for k in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return of_texts(text)


def _joined_labels(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes joined by pairs, the smallest node that each is connected to."""
    labels = np.arange(nodes)
    while True:
        least = np.minimum(labels[left], labels[right])
        lower = labels.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def links_at_anchors(at: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect all ``node``s whose fingerprints meet at an anchor and are close.

    Every home fingerprint is compared with all others at its anchor.  What is
    returned is no more than one link per row and block of comparisons, however
    many fingerprints of a group are close to each other.
    """
    at = at.sort_values(["anchor", "node"], ignore_index=True)
    anchor, bits, node = at["anchor"].to_numpy(), at["fingerprint"].to_numpy().view(np.uint64), at["node"].to_numpy()
    homes = np.flatnonzero(at["home"].to_numpy())
    first = np.searchsorted(anchor, anchor[homes])
    many = np.searchsorted(anchor, anchor[homes], "right") - first
    done = np.concatenate([[0], np.cumsum(many)])
    links, start = [], 0
    while start < len(homes):
        end = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, "right")) - 1)
        one = np.repeat(homes[start:end], many[start:end])
        two = np.arange(len(one)) + np.repeat(first[start:end] - done[start:end] + done[start], many[start:end])
        close = np.bitwise_count(bits[one] ^ bits[two]) <= distance
        one, two = one[close], two[close]
        used, places = np.unique(np.concatenate([one, two]), return_inverse=True)
        label = used[_joined_labels(len(used), places[: len(one)], places[len(one) :])] if len(used) else used
        links.append(np.stack([node[used], node[label]])[:, used != label])
        start = end
    return pd.DataFrame(np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1).T, columns=["a", "b"]).drop_duplicates()


def near_duplicate_groups(docs: DataFrame, shingle: int, distance: int, rows_per_group: int = 20_000) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (long) and ``component_id``, one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to, the own one
    included.  Equal fingerprints are compared once.  Texts without words have
    fingerprint zero and are linked like any other.  Rows with a null id belong
    to no group and get a null ``component_id`` unless others share their fingerprint.
    """
    marked = saved(docs.select("doc_id", simhash(docs["text"], shingle).alias("fingerprint")), "fingerprints")
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")

    def replicate(batches):
        for batch in batches:
            bits = batch["fingerprint"].to_numpy().view(np.uint64)
            rows, anchors, homes = anchors_of(bits, distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), batch["fingerprint"].take(pa.array(rows)), batch["node"].take(pa.array(rows)), pa.array(homes)],
                ["anchor", "fingerprint", "node", "home"])

    parts = max(1, nodes.count() * 22 // rows_per_group)
    at = nodes.where("node is not null").mapInArrow(replicate, "anchor long, fingerprint long, node long, home boolean")
    links = at.groupBy(F.pmod(F.hash("anchor"), F.lit(parts))).applyInPandas(
        lambda rows: links_at_anchors(rows, distance), "a long, b long")
    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows are unchanged.

    Rows with a null id are kept.  Of rows that share the smallest id all are kept.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), shingle, distance)
    surplus = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(saved(surplus, "surplus"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
