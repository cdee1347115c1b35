"""Finding benchmark items inside documents, so that they can be kept out of training data.

An item counts as contained in a document if at least ``threshold`` of its
distinct word shingles occur there.  Items are partitioned by size.  Each item is
represented by a MinHash sketch: its shingles with the smallest hashes, one more
than an item of its size class may miss.  A document that contains the item
therefore holds at least one shingle of the sketch, however long the document
is, and only documents that do are compared with the item in full.

All steps are DataFrame operations; texts are never handed to Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import read_table, saved, word_array

MINHASH_SEED = 17


def shingle_hashes(text: Column, shingle: int, shorter: Sequence[int] = ()) -> Column:
    """Hashes of all runs of ``shingle`` lower-cased words, repeats included, and of all runs of the ``shorter`` lengths.

    A text of fewer words has its whole word sequence as a shingle; a text without
    words, or a null one, has none.
    """
    def runs(words: Column, length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)),
                           lambda k: F.xxhash64(*[F.get(words, k + (n - 1)) for n in range(length)]))

    def of_words(words: Column) -> Column:
        own = F.when(F.size(words) >= shingle, runs(words, shingle)).when(words[0] != "", F.array(F.xxhash64(words)))
        more = [F.when(F.size(words) >= n, runs(words, n)).otherwise(F.array().cast("array<long>")) for n in shorter]
        return F.concat(own, *more) if more else own

    # The outer transform evaluates the word array once for all shingles.
    return F.transform(F.array(word_array(F.lower(text))), of_words)[0]


def item_shingles(items: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Columns ``item_id``, ``shingle``, ``n_shingles`` and ``in_sketch``, one row per distinct shingle.

    Rows with the same id are read as one item.  The sketch length follows from
    the item's size class: the largest size is the next power of two.
    """
    own = items.select("item_id", F.explode(shingle_hashes(items["text"], shingle)).alias("shingle")).distinct()
    sizes = own.groupBy("item_id").agg(
        F.count("*").alias("n_shingles"),
        F.sort_array(F.collect_list(F.xxhash64("shingle", F.lit(MINHASH_SEED)))).alias("order"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    may_miss = F.floor(largest * (1 - threshold) + 1e-9).cast("int")
    sizes = sizes.select("item_id", "n_shingles", F.get("order", F.least(may_miss, F.size("order") - 1)).alias("last"))
    return own.join(sizes, "item_id").select(
        "item_id", "shingle", "n_shingles", (F.xxhash64("shingle", F.lit(MINHASH_SEED)) <= F.col("last")).alias("in_sketch"))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Columns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and ``containment``, one row per contained item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Rows with the same ``doc_id`` are read as one document; texts without words
    and null ids take no part.  An item of fewer than ``shingle`` words is one
    shingle, looked for anywhere in a document.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    own = saved(item_shingles(items.where("item_id is not null"), shingle, threshold), "items")

    lengths = items.where("item_id is not null").select(F.size(word_array(items["text"])).alias("n")).where(F.col("n").between(1, shingle - 1))
    shorter = sorted(r["n"] for r in lengths.distinct().collect())

    def shingles_of(some: DataFrame) -> DataFrame:
        return some.select("doc_id", F.explode(shingle_hashes(some["text"], shingle, shorter)).alias("shingle"))

    sketches = own.where("in_sketch").select("shingle", "item_id")
    found = saved(shingles_of(docs).join(sketches, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    candidates = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = (shingles_of(candidates).join(own.select("item_id", "shingle", "n_shingles"), "shingle").distinct()
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles"))
              .join(found, ["doc_id", "item_id"], "left_semi"))
    return (shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("n_shared") >= F.ceil(F.col("n_shingles") * threshold - 1e-9)))


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, unchanged."""
    found = saved(contained_items(docs, items, shingle, threshold).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds four fifths or more."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


# The same pairs without sketches: every shingle of every item against every document.
CONTAMINATED_DOCUMENTS_SQL = r"""
with words as (
    select 'd' as kind, doc_id as id, string_split_regex(trim(lower(text), e' \t\n\x0b\f\r'), '[\x20\x09-\x0D]+') as w from documents
    union all
    select 'i', item_id, string_split_regex(trim(lower(text), e' \t\n\x0b\f\r'), '[\x20\x09-\x0D]+') from benchmark
), shingles as (
    select distinct kind, id, unnest(case when len(w) >= 5 then list_transform(range(1, len(w) - 3), lambda k: list_slice(w, k, k + 4)) else [w] end) as s
    from words where w[1] <> ''
    union
    select 'd', id, unnest(list_transform(range(1, len(w) - n + 2), lambda k: list_slice(w, k, k + n - 1)))
    from words, (select distinct len(w) as n from words where kind = 'i' and w[1] <> '' and len(w) < 5) as short_items
    where kind = 'd' and w[1] <> '' and len(w) >= n
), sizes as (
    select id, count(*) as n_shingles from shingles where kind = 'i' group by id
)
select d.id as doc_id, i.id as item_id, count(*) as n_shared, n_shingles, count(*) / n_shingles as containment
from shingles d join shingles i on d.s = i.s and d.kind = 'd' and i.kind = 'i' join sizes on sizes.id = i.id
group by d.id, i.id, n_shingles having count(*) >= ceil(n_shingles * 0.8 - 1e-9)
"""
