"""Drawing documents by importance weights, against the formula worked out feature by feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tavola.llm.importance_resampling import bit_planes, resample, summed_gains

SCHEMA = "doc_id long, text string, score double, rank string, n long, eligible boolean"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest_run):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in range(1, longest_run + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, percent, least_words, longest_run, buckets):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for _, text in docs for f in features(text, longest_run)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest_run)[1])
    every_s, every_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest_run)
        gains = [math.floor(1000 * math.log((t[b] + 1) * every_s / ((s[b] + 1) * every_t))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    drawn = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k for k, r in enumerate(drawn[: len(drawn) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize(("longest_run", "buckets"), [(1, 10_000), (3, 97)])
def test_weights_and_draw_match_the_formula(spark, longest_run, buckets):
    rng = random.Random(4)
    words = ["The", "river", "über", "Éte", "数据", "x1", "don't", "a-b", "end.", "\x00z", *("".join(rng.choices("abcde", k=4)) for _ in range(80))]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(150)]
    docs += [(None, None), (7, ""), (8, " .,- "), (9, " ".join(rng.choices(words, k=40_000))), *docs[20:23] * 4, (None, docs[3][1])]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(5)] + [None, ""]
    table = spark.createDataFrame([(*d, 0.5, "r", 1, True) for d in docs], SCHEMA).repartition(3)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, longest_run, buckets)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == expected(docs, target, 30, 10, longest_run, buckets)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two", 0.5, "r", 1, True)], SCHEMA)
    assert resample(none, some, 10).count() == 0
    assert resample(some, none, 100, least_words=1).first()["rank"] == 1


def test_planes_sum_exactly():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 1 << 20, (5, 300)), rng.integers(-40_000, 40_000, 300)
    width = int(np.abs(gains).max()).bit_length() + 1
    assert (summed_gains(counts, bit_planes(gains[None], width)[0]) == counts @ gains).all()
