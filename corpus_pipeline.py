"""From raw documents to token files for training, one written table per stage.

Documents in no known language go, then all but one of each group of near
duplicates, then those that hold benchmark items; what is left is mixed to
target weights per source and written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.llm.decontamination import drop_contaminated
from tavola.llm.language_id import keep_known_languages, learn_languages, learning_documents
from tavola.llm.mixing import mixed_documents
from tavola.llm.near_duplicates import drop_near_duplicates
from tavola.llm.texts import read_table, saved
from tavola.llm.token_files import default_tokenizer, token_file_digest


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them are in."""
    return keep_known_languages(docs, learn_languages(learning_documents(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in three bits or fewer."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold less than four fifths of every benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their source ask for."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns where each document lies in them."""
    return token_file_digest(docs, default_tokenizer())


STAGES = [
    ("language ID", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing and rereading what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
