"""Toxicity of documents by a factorization machine over hashed terms.

The terms of a text are its distinct words and their first four and five
letters, which also catch other endings of an insult.  Beside a weight per term,
the machine has a short vector per term; the inner product of two terms' vectors
is the weight of both occurring together, so an insult counts for more next to
the mention of a group than either does alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import id_fold, read_table, runs_of

HASHED_TERMS = 1 << 22
PIECE_BYTES = 1 << 22
MARKS = ".,;:!?\"'()[]{}*_-"


@dataclass(frozen=True)
class ToxicityModel:
    """``column`` numbers the hashed terms that carry weight; the rest count for nothing."""

    column: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def hashed_terms(word: str) -> list[int]:
    """A word's terms: itself without surrounding marks, in lower case, and its beginnings."""
    word = word.strip(MARKS).lower()
    terms = [word, *(f"{word[:n]}~" for n in (4, 5) if len(word) >= n)] if word else []
    return [zlib.crc32(t.encode()) % HASHED_TERMS for t in terms]


def text_terms(text: str | None) -> np.ndarray:
    """All different terms of a whole text, in order."""
    return np.unique([t for w in set((text or "").encode().split()) for t in hashed_terms(w.decode())]).astype(np.int32)


def weighty_terms(texts: pa.Array, column: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and column, each once, for the terms that carry weight."""
    words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    flat = words.flatten().dictionary_encode()
    columns = [[column[t] for t in hashed_terms(w) if t in column] for w in flat.dictionary.to_pylist()]
    many = np.fromiter(map(len, columns), np.int64, len(columns))
    listed, first = np.array([c for own in columns for c in own], np.int64), np.cumsum(many) - many
    codes = flat.indices.to_numpy()
    at = np.flatnonzero(many[codes])
    codes, offsets = codes[at], words.offsets.to_numpy()
    text = np.searchsorted(offsets - offsets[0], at, "right") - 1
    repeats = many[codes]
    index = np.arange(repeats.sum()) + np.repeat(first[codes] - np.cumsum(repeats) + repeats, repeats)
    pairs = np.unique(np.repeat(text, repeats) * max(1, len(column)) + listed[index])
    return pairs // max(1, len(column)), pairs % max(1, len(column))


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, v, count) for v in np.atleast_2d(values.T)], axis=1)


def scores(model: ToxicityModel, text: np.ndarray, column: np.ndarray, texts: int) -> np.ndarray:
    """The probability that each text is toxic, from its terms."""
    own = model.vectors[column]
    together = (_sums(text, own, texts) ** 2 - _sums(text, own**2, texts)).sum(1) / 2
    value = model.bias + np.bincount(text, model.weights[column], texts) + together
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, factors: int = 4, chance_terms: int = 100,
        rounds: int = 300, rate: float = 0.05, shrink: float = 1e-4) -> ToxicityModel:
    """Fit the machine to labelled texts, given as their terms (:func:`text_terms`).

    Every term whose presence goes with the label enters it: those whose
    log-likelihood ratio is so high that no more than about ``chance_terms`` of all
    terms would reach it if none had to do with the label.
    """
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.array([len(t) for t in texts], np.int64))
    term = np.concatenate([np.zeros(0, np.int32), *texts])
    kinds, place = np.unique(term, return_inverse=True)
    hits = np.stack([np.bincount(place, toxic[row] == k, len(kinds)) for k in (0, 1)])
    sizes = np.array([[np.sum(toxic == 0)], [np.sum(toxic == 1)]], float)
    expected = sizes * hits.sum(0) / max(1, len(texts))
    missing, expected_missing = sizes - hits, sizes - expected
    evidence = 2 * sum(np.where(n > 0, n * np.log(np.maximum(n, 1e-9) / np.maximum(e, 1e-9)), 0).sum(0)
                       for n, e in ((hits, expected), (missing, expected_missing)))
    odds = np.log(max(3.0, len(kinds) / chance_terms))
    chosen = np.flatnonzero(evidence >= 2 * odds - np.log(np.pi * odds))
    used = np.isin(place, chosen)
    row, column = row[used], np.searchsorted(chosen, place[used])
    model = ToxicityModel({int(t): k for k, t in enumerate(kinds[chosen])}, 0.0, np.zeros(len(chosen)),
                          np.random.default_rng(3).normal(0, 0.01, (len(chosen), factors)))
    moments = [0.0, 0.0]
    for step in range(1, rounds + 1):
        error = (scores(model, row, column, len(texts)) - toxic) / max(1, len(texts))
        own = model.vectors[column]
        others = _sums(row, own, len(texts))[row] - own
        slope = np.concatenate([[error.sum()], np.bincount(column, error[row], len(chosen)) + shrink * model.weights,
                                (_sums(column, error[row, None] * others, len(chosen)) + shrink * model.vectors).ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        model = ToxicityModel(model.column, model.bias - move[0], model.weights - move[1 : len(chosen) + 1],
                              model.vectors - move[len(chosen) + 1 :].reshape(model.vectors.shape))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents_per_label: int = 4000) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  About ``documents_per_label`` documents
    of either label are drawn by a hash of their id and read whole; only the numbers of
    their terms leave the tasks.  Without any labelled text every score is one half.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, documents_per_label / sizes.get(1, 1)).otherwise(documents_per_label / sizes.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([text_terms(t).tobytes() for t in texts.to_pylist()], pa.binary())

    # The sample's size is bounded by the parameters, so it can be sent to every task.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = texts.select("doc_id", terms("text").alias("terms"), "toxic").toArrow().sort_by([(c, "ascending") for c in ("doc_id", "terms", "toxic")])
    return fit([np.frombuffer(t.as_buffer(), np.int32) for t in rows["terms"]], rows["toxic"].to_numpy().astype(float))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a text is toxic; a null text is read as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy())])
        parts = [np.zeros(0)]
        for first, last in runs_of(sizes, PIECE_BYTES):
            parts.append(scores(model, *weighty_terms(texts[first:last], model.column), last - first))
        return pa.array(np.concatenate(parts))

    return score(text)


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_toxicity(documents, labels.where(id_fold("doc_id", 3) != 1))
    scored = documents.select("doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), toxicity_of(documents["text"], model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
