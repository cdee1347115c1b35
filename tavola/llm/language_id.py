"""Language identification by prediction by partial matching.

All languages share one tree of byte contexts.  It goes as deep as contexts stay
frequent, so common word endings get long contexts and rare ones short, and it knows
every byte of the learning texts.  After a context, a byte that a language has seen
there is coded by its share of the counts; any other byte costs an escape and is coded
by the next shorter context, among the bytes not seen in the longer one.  The counts
are frozen after learning, so the code length of every byte after every context is
computed once into a table, and a text's exact code length is a sum of table entries.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import byte_view, id_fold, read_table, runs_of, sums_per_row

UNDETERMINED = "und"
PIECE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModels:
    """A tree of contexts and, per language, the code length in bits of every symbol after each of them.

    ``symbol_of`` numbers the bytes that were learned; all others share the last symbol.
    ``children[c, s]`` is the context ``c`` with ``s`` before it, 0 where the tree ends.
    """

    languages: list[str]
    symbol_of: np.ndarray
    children: np.ndarray
    bits: np.ndarray


def one_longer(active: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, room: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places among ``active`` with ``depth`` symbols of their text before them, and context and next symbol as one number."""
    active = active[room[active] >= depth]
    return active, contexts[active] << 8 | symbols[active - depth]


def room_before(starts: np.ndarray) -> np.ndarray:
    """How many bytes of its own text lie before each byte."""
    return np.arange(starts[-1], dtype=np.int32) - np.repeat(starts[:-1].astype(np.int32), np.diff(starts))


def longest_contexts(children: np.ndarray, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The deepest context in the tree of every byte; contexts never reach into the text before."""
    contexts, room = np.zeros(len(symbols), np.int32), room_before(starts)
    active, depth = np.arange(len(symbols), dtype=np.int32), 0
    while len(active):
        depth += 1
        active, steps = one_longer(active, contexts, symbols, room, depth)
        found = children[steps >> 8, steps & 255]
        deeper = np.flatnonzero(found)
        active = active[deeper]
        contexts[active] = found[deeper]
    return contexts


def code_shares(seen: np.ndarray, shorter: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The share of every symbol after some contexts, from its counts and its shares after the next shorter ones.

    Symbols lie along the second-last axis; ``weights`` is how many bytes each stands for.
    """
    weights = weights[:, None]
    total = seen.sum(-2, keepdims=True)
    left = (np.where(seen > 0, 0, shorter) * weights).sum(-2, keepdims=True)
    escape = np.where(left > 0, (seen > 0).sum(-2, keepdims=True), 0)
    whole = np.maximum(total + escape, 1)
    coded = np.where(seen > 0, seen / whole, escape / whole * shorter / np.where(left > 0, left, 1))
    return np.where(total > 0, coded, shorter)


def grow_models(texts: dict[str, list[bytes]], least_share: float, longest_context: int = 8) -> LanguageModels:
    """The tree and tables for texts by language.

    A context of up to ``longest_context`` bytes is in the tree if at least ``least_share`` of all bytes follow it.
    """
    languages = sorted(texts)
    data = np.frombuffer(b"".join(t for k in languages for t in sorted(texts[k])), np.uint8)
    sizes = [[len(t) for t in sorted(texts[k])] for k in languages]
    starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
    language = np.repeat(np.arange(len(languages), dtype=np.int32), [sum(s) for s in sizes])
    lower = np.arange(256)
    lower[ord("A") : ord("Z") + 1] += 32
    known = np.unique(lower[data])
    symbol_of = np.minimum(np.searchsorted(known, lower), len(known))
    symbol_of[~np.isin(lower, known)] = len(known)
    symbol_of, count = symbol_of.astype(np.uint8), len(known) + 1
    # A-Z are learned as a-z and so never come up themselves.
    weights = np.append(np.ones(len(known)), 256 - 26 - len(known))
    symbols, room = symbol_of[data], room_before(starts)
    contexts, active, depth = np.zeros(len(data), np.int32), np.arange(len(data), dtype=np.int32), 0
    nodes, before, parents = 1, 0, np.zeros(1, np.int64)
    shares = np.full((1, count, len(languages)), 1 / weights.sum())
    tables, edges = [], []
    while nodes:
        places = (contexts[active].astype(np.int64) - before) * count + symbols[active]
        seen = np.bincount(places * len(languages) + language[active], minlength=nodes * count * len(languages))
        shares = code_shares(seen.reshape(nodes, count, len(languages)), shares[parents], weights)
        tables.append(shares)
        depth += 1
        active, steps = one_longer(active, contexts, symbols, room, depth)
        frequency = np.bincount(steps)
        kept = (frequency >= max(2, least_share * len(data))) & (depth <= longest_context)
        found, number = np.flatnonzero(kept), np.cumsum(kept) - 1 + before + nodes
        edges.append((found, number[found]))
        parents = (found >> 8) - before
        before, nodes = before + nodes, len(found)
        stays = kept[steps]
        active = active[stays]
        contexts[active] = number[steps[stays]]
    children = np.zeros((before, count), np.int32)
    for found, number in edges:
        children[found >> 8, found & 255] = number
    return LanguageModels(languages, symbol_of, children, -np.log2(np.concatenate(tables)).astype(np.float32))


def learn_languages(labelled: DataFrame, documents_per_language: int = 600, bytes_per_language: int = 1_000_000,
                    least_share: float = 1 / 8192) -> LanguageModels | None:
    """Fit the context tree on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    The sample holds whole texts, chosen by a hash of their id: of each language about
    ``documents_per_language``, and fewer where these would have more than
    ``bytes_per_language``.  None if there is nothing to learn from.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(documents_per_language / r["n"], bytes_per_language / max(1, r["bytes"])))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < shares[F.col("lang")]
    texts: dict[str, list[bytes]] = {}
    for row in labelled.where(drawn).select("lang", F.col("text").cast("binary").alias("text")).collect():
        texts.setdefault(row["lang"], []).append(bytes(row["text"]))
    return grow_models(texts, least_share) if any(map(any, texts.values())) else None


def texts_code_lengths(models: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits of every text under every language, and the texts' lengths in bytes."""
    data, starts = byte_view(texts)
    bits = np.zeros((len(texts), len(models.languages)))
    for first, last in runs_of(starts, PIECE_BYTES):
        own = starts[first : last + 1] - starts[first]
        symbols = models.symbol_of[data[starts[first] : starts[last]]]
        bits[first:last] = sums_per_row(models.bits[longest_contexts(models.children, symbols, own), symbols], own)
    return bits, np.diff(starts)


def language_of(text: Column, models: LanguageModels | None) -> Column:
    """A struct of ``lang``, ``score`` (the winner's share of probability) and ``bits_per_byte``.

    ``lang`` is ``und`` and ``score`` 0 for a null text, a text without any
    letter, and when nothing was learned.  Ties go to the first language by name.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if models is None:
        return unknown

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def shortest_code(texts: pa.Array) -> pa.Array:
        bits, lengths = texts_code_lengths(models, texts)
        best = bits.argmin(1) if len(bits) else np.zeros(0, int)
        least = bits.min(1, keepdims=True) if len(bits) else bits
        score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(models.languages, pa.string()).take(pa.array(best)), pa.array(score),
             pa.array(least[:, 0] / np.maximum(lengths, 1))], ["lang", "score", "bits_per_byte"])

    return F.when(text.rlike(r"\p{L}"), shortest_code(text)).otherwise(unknown)


def keep_known_languages(docs: DataFrame, models: LanguageModels | None, most_bits_per_byte: float = 12.0) -> DataFrame:
    """Rows whose text is in one of the learned languages, unchanged.

    A text goes if it has no letter, or if even its best language's code is half as
    long again as the text itself: it then mostly consists of characters that none of
    the learned languages uses.  Numbers and codes among words do not cost that much.
    """
    found = language_of(docs["text"], models)
    return docs.where((found["lang"] != UNDETERMINED) & (found["bits_per_byte"] < most_bits_per_byte))


def learning_documents(documents: DataFrame) -> DataFrame:
    """The three quarters of the documents that models may learn from."""
    return documents.where(id_fold("doc_id", 4) != 2)


def predict_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    models = learn_languages(learning_documents(documents))
    found = documents.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"),
                             language_of(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")
