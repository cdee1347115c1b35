"""The corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

import itertools
import math
import random
import time

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tavola.llm import (
    decontamination,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    ngram_model,
    repeated_passages,
    token_files,
    toxicity,
    vector_search,
)
from tavola.llm.components import connected_components
from tavola.llm.labelled_pages import LABELLED_PAGES

SCHEMA = "doc_id long, text string, lang string, source string, score double, part string"


def made_up_documents(seed=1, count=120):
    """Texts with copies, shared passages, nulls, blanks, odd white space and one very long text."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "river", "stone", "Light", "über", "garçon", "naïve,", "end.", "x1", "don't", "数据", " ", "áb"]
    words += ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=20))
    texts = [rng.choice([" ", "  ", "\n", "\t"]).join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(count)]
    texts[10:14] = [texts[3]] * 4
    for k in range(20, 40, 3):
        texts[k] = f"{texts[k]} {passage} {texts[k + 1]}"
    texts[50:56] = [None, "", " \n ", "word", "two words", " ".join(rng.choices(words, k=30_000))]
    return [(k * 7 + 3, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), 0.5, "p") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_components_reach_the_smallest_node(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 200), (200, 150), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 150: 100, 200: 100}


def test_fingerprints_and_groups_match_brute_force(docs, rows):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 3, 3).collect()}
    prints = {}
    for doc_id, text, *_ in rows:
        words = [w.lower() for w in words_of(text)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {k: r["fingerprint"] % 2**64 for k, r in found.items()} == prints
    component = {k: k for k in prints}
    for _ in range(5):
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r["component_id"] for k, r in found.items()} == component


def test_close_fingerprints_always_meet_at_a_home_anchor():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    two = one.copy()
    for k in range(3):
        two ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
    (rows1, anchors1, homes), (rows2, anchors2, _) = near_duplicates.anchors_of(one, 3), near_duplicates.anchors_of(two, 3)
    home = set(zip(rows1[homes].tolist(), anchors1[homes].tolist()))
    assert {r for r, _ in home & set(zip(rows2.tolist(), anchors2.tolist()))} == set(range(400))


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < doc_id for j in range(13)}
        want[doc_id] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = repeated_passages.without_repeats(docs, bucket_characters=40_000).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_scores_are_those_of_a_normalised_backoff_model(docs, rows):
    found = {r["doc_id"]: r for r in ngram_model.score_texts(docs, docs.where("doc_id % 2 = 1"), part_characters=20_000).collect()}
    from collections import Counter
    words, pairs = Counter(), Counter()
    tokens = {i: [w.lower() for w in words_of(t)] + [None] for i, t, *_ in rows}
    for i, own in tokens.items():
        if i % 2:
            words.update(own)
            pairs.update(zip([None, *own], own))
    total = sum(words.values())
    alone = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))
    kept = ngram_model.discounts(Counter(pairs.values()))
    share = {p: (kept[n] if n < len(kept) else 1) * n / words[p[0]] for p, n in pairs.items()}
    followers = {}
    for (a, b), s in share.items():
        followers.setdefault(a, []).append((s, alone(b)))
    backoff = {a: max(1 - sum(s for s, _ in f), 1e-9) / (1 - sum(p for _, p in f)) for a, f in followers.items()}
    chance = lambda a, b: share.get((a, b)) or backoff.get(a, 1) * alone(b)
    assert sum(chance(None, w) for w in words) + backoff.get(None, 1) * alone("never seen") == pytest.approx(1)
    for i, own in tokens.items():
        assert found[i]["n_tokens"] == len(own) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(words[w] > 0 for w in own)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(alone(w)) for w in own))
        assert found[i]["score"] == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip([None, *own], own)), rel=1e-5)


def test_a_pair_seen_once_scores_above_an_unseen_one(spark):
    texts = spark.createDataFrame([(0, "red fox"), (1, "blue hen"), (2, "red hen")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in ngram_model.score_texts(texts, texts.where("doc_id < 2")).collect()}
    assert found[0]["base_score"] == pytest.approx(found[2]["base_score"])
    assert found[0]["score"] > found[2]["score"] + 0.1


def test_scores_do_not_depend_on_how_texts_are_dealt(spark):
    texts = spark.createDataFrame([(k, f"the fox {k % 5} saw the hen {k % 3}") for k in range(20)], "doc_id long, text string")
    whole, dealt = ({tuple(r) for r in ngram_model.score_texts(texts, texts.where("doc_id % 2 = 0"), n).collect()} for n in (8_000_000, 4))
    assert whole == dealt


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer()
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packed_ranks_of_every_length_come_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    for count in range(len(ranks) + 1):
        assert token_files.unpack(*token_files.pack(ranks[:count]), count).tolist() == ranks[:count].tolist()


def test_blocks_go_to_the_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(50):
        wanted, blocks = rng.integers(0, 100, 6).astype(float), int(rng.integers(0, 60))
        given = np.zeros(6, int)
        for _ in range(blocks if wanted.sum() else 0):
            given[np.argmax(wanted / (2 * given + 1))] += 1
        assert mixing.apportion(wanted, blocks).tolist() == given.tolist()


def test_mix_meets_its_targets_and_its_texts_agree(docs):
    plan = mixing.mix_sources(docs, mixing.repeating_weights, block_words=8, shard_words=8000).toPandas()
    assert (plan["taken"] <= 3 * plan["size"]).all()
    for _, own in plan.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= max(60, 0.02 * own["target"].iloc[0])
    named_alike = docs.withColumns({c: F.lit(1) for c in ("mix_shard", "mix_part", "mix_source", "mix_cuts", "doc", "size")})
    assert mixing.mixed_documents(named_alike).columns == named_alike.columns
    assert mixing.mixed_documents(named_alike).drop("doc", "size").count() == mixing.mixed_documents(docs).count()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, mixing.repeating_weights).collect() if r["taken"]}
    counted = mixed.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == taken


def test_a_small_source_spread_over_many_shards_is_taken(spark):
    texts = [(k, "word " * 400, "large") for k in range(200)] + [(1000 + k, "two words", "small") for k in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs, lambda number: (400.0, 1.0)[number], shard_words=1000).toPandas()
    own = plan[plan["source"] == "small"]
    assert own["shard"].nunique() > 30 and own["target"].iloc[0] > 150
    assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 16


def test_targets_never_exceed_three_times_the_size():
    assert mixing.targets_of([10, 1000, 1000], [5, 2, 1]) == pytest.approx([30, 1980 * 2 / 3, 1980 / 3])
    assert mixing.targets_of([0, 0], [1, 1]) == [0, 0]


def test_contained_items_match_sql(spark, docs, rows):
    passage = next(t for t in (r[1] for r in rows[20:]) if t and len(t.split()) > 40)
    items = [(1, " ".join(passage.split()[5:30]).upper()), (2, "nowhere to be found in any of these texts"), (3, None), (4, ""), (5, "word"), (1, None)]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    own = {"documents": docs.select("doc_id", "text").toPandas(), "benchmark": spark.createDataFrame(items, "item_id long, text string").toPandas()}
    con = duckdb.connect()
    for name, table in own.items():
        con.register(name, table)
    want = con.sql(decontamination.CONTAMINATED_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 1


def test_short_items_are_found_inside_long_documents(spark):
    docs = spark.createDataFrame([(1, "we all know that The Cat sat down on a mat"), (2, "the cat"), (3, "cat the"), (4, " ")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "the cat"), (8, "mat"), (9, "cat sat on")], "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(1, 7, 1.0), (1, 8, 1.0), (2, 7, 1.0)]


def test_languages_are_told_apart(spark):
    """Invented syllables stand in for two languages."""
    rng = random.Random(4)
    speak = lambda parts, n: " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))
    known = [(k, speak(*((["tha", "wer", "ing"], 40) if k % 2 else (["ção", "lho", "que"], 40))), ("en", "pt")[k % 2 == 0]) for k in range(60)]
    models = language_id.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    tests = [(0, speak(["tha", "wer", "ing"], 4), "en"), (1, speak(["ção", "lho", "que"], 4), "pt"), (2, None, "und"), (3, "12 + 3 = 15", "und"), (4, "", "und")]
    table = spark.createDataFrame(tests, "doc_id long, text string, want string")
    for row in table.select("want", language_id.language_of(table["text"], models).alias("found")).collect():
        assert row["found"]["lang"] == row["want"] and 0 <= row["found"]["score"] <= 1
    assert language_id.keep_known_languages(table, models).count() == 2


def context_shares(texts, context):
    """The share of each lower-case byte after a context, worked out directly from all its shorter ones."""
    shares = {b: 1 / 230 for b in range(256) if not 65 <= b <= 90}
    for depth in range(len(context) + 1):
        ending = context[len(context) - depth :]
        seen = [t[k] for t in texts for k in range(depth, len(t)) if t[k - depth : k] == ending]
        if seen:
            left = sum(p for b, p in shares.items() if b not in seen)
            escape = len(set(seen)) if left else 0
            shares = {b: (seen.count(b) if b in seen else escape * p / left) / (len(seen) + escape) for b, p in shares.items()}
    return shares


def test_code_lengths_match_direct_partial_matching():
    rng = random.Random(2)
    texts = {k: ["".join(rng.choices(letters, k=300)).encode() for _ in range(5)] for k, letters in (("x", "aab cé"), ("y", "bbc ad"))}
    models = language_id.grow_models(texts, least_share=0.01)
    contexts, bits = {0: b""}, models.bits
    known = {int(models.symbol_of[b]): bytes([b]) for b in range(255, -1, -1) if not 65 <= b <= 90 and models.symbol_of[b] < bits.shape[1] - 1}
    for parent, row in enumerate(models.children):
        contexts |= {int(child): known[s] + contexts[parent] for s, child in enumerate(row) if child}
    assert max(map(len, contexts.values())) >= 3 and len(contexts) == len(bits)
    for node in rng.sample(sorted(contexts), 12):
        for k, language in enumerate(models.languages):
            shares = context_shares(texts[language], contexts[node])
            assert sum(shares.values()) == pytest.approx(1)
            assert [2.0 ** -bits[node, models.symbol_of[b], k] for b in shares] == pytest.approx(list(shares.values()), rel=1e-4)
    text = b"Abca\xc3\xa9 Z"
    lengths, _ = language_id.texts_code_lengths(models, pa.array([text.decode(), None, "c"]))
    deepest = [max((c for c in contexts.values() if text[:k].lower().endswith(c)), key=len) for k in range(len(text))]
    expected = -sum(math.log2(context_shares(texts["y"], c)[b]) for c, b in zip(deepest, text.lower()))
    assert lengths[0, 1] == pytest.approx(expected, rel=1e-4) and lengths[1].tolist() == [0, 0]


def test_interaction_of_two_terms_is_learned(spark):
    """Made-up texts that are toxic only where two harmless words meet."""
    rng = random.Random(3)
    filler = ["bread", "water", "music", "green", "table"]
    texts = [" ".join(rng.choices(filler, k=12)) + f" {a} {b}" for k in range(400)
             for a, b in [(("dullard", "plain")[k % 2], ("northerners", "weather")[k // 2 % 2])]]
    toxic = np.array([float("dullard" in t and "northerners" in t) for t in texts])
    model = toxicity.fit(list(map(toxicity.text_terms, texts[:300])), toxic[:300], rounds=800)
    table = spark.createDataFrame([(t, float(y)) for t, y in zip(texts[300:], toxic[300:])] + [(None, 0.0), ("", 0.0)], "text string, toxic double")
    found = table.select("toxic", toxicity.toxicity_of(table["text"], model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in found]) > 0.95


def test_scores_are_those_of_all_pairs_of_terms(spark):
    """The factorization machine against the plain sum over every pair, on texts made up here."""
    texts = ["You dullard, dullards!", "northern bread (dullard)", "bread", "", None, "music " * 50_000 + "dullard"]
    terms = sorted({int(t) for text in texts for t in toxicity.text_terms(text)})[::2]
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel({t: k for k, t in enumerate(terms)}, -0.3, rng.normal(size=len(terms)), rng.normal(size=(len(terms), 3)))
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in table.select("n", toxicity.toxicity_of(table["text"], model).alias("score")).collect():
        own = [model.column[int(t)] for t in toxicity.text_terms(texts[row["n"]]) if int(t) in model.column]
        value = model.bias + sum(model.weights[a] for a in own) + sum(model.vectors[a] @ model.vectors[b] for a in own for b in own if a < b)
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-value)))


def test_toxicity_learns_from_whole_long_texts(spark):
    """Made-up texts whose only insult stands behind tens of thousands of harmless words."""
    docs = spark.createDataFrame([(k, "music and bread " * 3000 + ("dullard" if k % 2 else "baker")) for k in range(40)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    found = docs.select("doc_id", toxicity.toxicity_of(docs["text"], model).alias("score")).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in found)


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:140] = vectors[100] * 9 / np.linalg.norm(vectors[100])
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, v array<double>")
    usable = vector_search.usable(table, "vec_id", "v")
    found = vector_search.nearest_vectors(usable, usable.where("id % 20 = 0"), 10, shard_rows=300).toPandas()
    assert usable.count() == 900 and (found.groupby("query_id").size() == 10).all()
    recalls = []
    for query, own in found.groupby("query_id"):
        score = np.einsum("ij,j->i", vectors, vectors[query])
        score[query] = -np.inf
        recalls.append(len(set(np.lexsort((np.arange(900), -score))[:10]) & set(own["vec_id"])) / 10)
    assert np.mean(recalls) >= 0.9
    assert found[found.query_id == 100].sort_values("rank")["vec_id"].tolist() == list(range(101, 111))
    few = usable.where("id < 5")
    assert vector_search.nearest_vectors(few, few.where("id = 0"), 10).count() == 4


def test_main_text_of_a_page_not_trained_on():
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Menu</a></nav>
    <div class='cookie-banner'><p>We use cookies.</p></div><article><h1>Caf&eacute;  &amp; more</h1><p>First <b>bold</b>
    line.<p>Second one, which goes on.<section class="comments"><p>Nice, I liked this one.</p></section></article>
    <script>var t = "</p>";</script><footer>Imprint.</footer>"""
    model = main_text.train(LABELLED_PAGES)
    assert main_text.main_text(model, page) == "Café & more\n\nFirst bold line.\n\nSecond one, which goes on."
    assert [main_text.main_text(model, p) for p in (None, "", "<", "<nav><a href=x>y</a></nav>")][:2] == ["", ""]


@pytest.mark.parametrize("menu", ["<button>Menu", "<svg><path d='M0 0'>", "<object data=x>", "<select><option>One", "<template><i>", "<button>Menu</button>"])
def test_an_element_left_open_in_a_menu_does_not_take_the_article(menu):
    """Made-up pages."""
    article = ("<article><h1>Bread</h1><p>It rises <svg><text>icon</text></svg>overnight, then it is baked.</p>"
               "<p>Here <math><semantics><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow><annotation>a+b</annotation></semantics></math> is the weight."
               "<object><p>No plugin.</p></object><button><div>Share</div></button></p></article>")
    found = main_text.main_text(main_text.train(LABELLED_PAGES), f"<body><nav><a href=/>Home</a>{menu}</nav>{article}</body>")
    assert found == "Bread\n\nIt rises overnight, then it is baked.\n\nHere a+b is the weight."


@pytest.mark.parametrize("menu", [
    "<img alt=Bob's src=x>", "<a href=/x title=it's>Bob</a>", "<a title='a > b' href=\"/'\">x</a>", '<img alt=5" src=x>', "<a href=?a=b'c>x</a>"])
def test_quotes_inside_values_do_not_take_the_article(menu):
    """Made-up page."""
    page = f"<body><nav>{menu}</nav><article><h1>Bread</h1><p>It isn't done before it's brown.</p></article></body>"
    assert main_text.main_text(main_text.train(LABELLED_PAGES), page) == "Bread\n\nIt isn't done before it's brown."


@pytest.mark.parametrize("name", ["gdpr-overlay", "signup-box", "cookie-banner", "promo", "newsletter", "comments"])
def test_notices_and_adverts_are_left_out(name):
    """Made-up page."""
    page = f"<body><article><h1>Bread</h1><p>It rises overnight, then it is baked.</p></article><div class='{name}'><p>Give us your address today.</p></div></body>"
    assert main_text.main_text(main_text.train(LABELLED_PAGES), page) == "Bread\n\nIt rises overnight, then it is baked."


def test_exact_marginals_of_small_pages():
    """Messages along the tree give the same marginals as adding up all states of all elements."""
    model = main_text.train(LABELLED_PAGES)
    for source in ("<nav>a<p>Text.</nav><div class=x>b<ul><li>c<li>d</ul></div>", "Only text.", "<div><div><p>One.<p>Two</div></div><footer>x</footer>"):
        page = main_text.parse_page(source)
        weights = np.zeros((len(page.tags), 2))
        for states in itertools.product((0, 1), repeat=len(page.tags)):
            log = model.root[states[0]] + sum(model.child[states[p]][states[k]] for k, p in enumerate(page.parents) if k)
            log += sum(model.traits[t][s] for s, traits in zip(states, main_text.looks(page)) for t in traits if t in model.traits)
            weights[range(len(states)), states] += math.exp(log)
        assert main_text.marginals(model, page) == pytest.approx(weights[:, 1] / weights.sum(1))


def test_very_long_and_deep_pages_take_time_in_proportion():
    def seconds(count):
        start = time.process_time()
        for part in ("<div>", "<div></p>", "<li><div>", "</section><div>", "<svg></svg><div>"):
            main_text.main_text(model, part * count + "<p>End.</p>")
        return time.process_time() - start

    model = main_text.train(LABELLED_PAGES)
    assert seconds(16_000) < 12 * seconds(4_000)
    assert main_text.main_text(model, f"<article><p>{'word ' * 2_000_000}</p></article>").count("word") == 2_000_000


def test_empty_tables_give_empty_results(spark, no_docs, tmp_path):
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicate_groups(no_docs, 3, 3), repeated_passages.without_repeats(no_docs),
                  ngram_model.score_texts(no_docs, no_docs), mixing.mix_sources(no_docs, mixing.repeating_weights),
                  mixing.mixed_documents(no_docs), decontamination.contained_items(no_docs, items),
                  token_files.token_file_digest(no_docs, token_files.default_tokenizer()),
                  language_id.keep_known_languages(no_docs, language_id.learn_languages(no_docs)),
                  vector_search.nearest_vectors(*[spark.createDataFrame([], "id long, vector array<double>")] * 2, 3)):
        assert found.count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(no_docs, labels).bias == 0
