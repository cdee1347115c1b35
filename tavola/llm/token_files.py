"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

The ids of all documents are replaced by their rank in the corpus, most frequent
first, and each rank is stored in the one to four bytes that it needs.  The
lengths are kept apart in control bytes, two bits per rank and four ranks per
byte, so that a reader finds all lengths by one table lookup and never branches.

The files are Parquet tables written by Spark, so a lost task leaves nothing
behind.  Each row is a block of consecutive documents in ascending order of
``doc_id``: ``part`` and ``block`` give the blocks' order, ``doc_ids`` and
``n_tokens`` describe the documents, ``control`` and ``data`` hold the ranks.
The ids by rank are a table of their own beside them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.texts import read_table, runs_of, saved
from tavola.session import new_run_dir

END_ID = 2
BLOCK_TOKENS = 1 << 18
PIECE_BYTES = 1 << 23
# Letters that lower-casing maps one to one, and a run of symbols that tokenizers split from them.
LETTERS_AND_SYMBOLS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<symbols>[!-/:-@\[-`{-~]*)$"
# Bytes of each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                          ("n_tokens", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and mark the ends of words.

    Such a tokenizer gives a text the ids of its words, and letters followed by ordinary
    symbols those of both parts.  So each different run of letters and each run of symbols
    is encoded once per batch of texts, all runs of letters in one go.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _of_letters(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one row and how many each run of letters has."""
        encoded = self.tokenizer.encode_batch_fast(["\n".join(runs.to_pylist())], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, "<u4")
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _of_others(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(map(len, encoded), np.int64, len(encoded))

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row of ids with two spans in it for each word, one after the other: their starts and lengths, two columns each."""
        parts = pc.extract_regex(words, LETTERS_AND_SYMBOLS)
        plain = parts.is_valid()
        letters = pc.utf8_lower(pc.struct_field(parts, "letters").filter(plain)).dictionary_encode()
        rest = pc.if_else(plain, pc.struct_field(parts, "symbols"), words).dictionary_encode()
        (first_ids, first), (rest_ids, other) = self._of_letters(letters.dictionary), self._of_others(rest.dictionary)
        starts, lengths = np.zeros((len(words), 2), np.int64), np.zeros((len(words), 2), np.int64)
        codes, rows = letters.indices.to_numpy(), plain.to_numpy(zero_copy_only=False)
        starts[rows, 0], lengths[rows, 0] = (np.cumsum(first) - first)[codes], first[codes]
        codes = rest.indices.to_numpy()
        starts[:, 1], lengths[:, 1] = (np.cumsum(other) - other)[codes] + len(first_ids), other[codes]
        return np.concatenate([first_ids, rest_ids]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and each text's start with the end appended; null is empty."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        flat = words.flatten().dictionary_encode()
        ids, starts, lengths = self.of_words(flat.dictionary)
        # Each different word's ids stand in one piece, so that an occurrence is a single span to copy.
        table = ids[spans(starts.ravel(), lengths.ravel())]
        lengths = lengths.sum(1)
        starts, codes = np.cumsum(lengths) - lengths, flat.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        offsets = words.offsets.to_numpy()
        return table[spans(starts[codes], lengths[codes])], ends[offsets - offsets[0]]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a row of ranks."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    control[: len(ranks)] = more
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that :func:`pack` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    stored = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = stored[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= stored[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Tokenize ``text`` of every row and write the token files of ``doc_id`` to ``folder``.

    Every document ends with ``end_id``.  Null texts count as empty, and rows
    that share an id follow each other.  The tokenizer's definition is read here
    and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            texts = batch["text"].fill_null("")
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            for first, last in runs_of(sizes, PIECE_BYTES):
                ids, starts = encoder.encode(texts[first:last])
                narrow = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
                wide = narrow.itemsize
                offsets = pa.array(starts * wide, pa.int32())
                payload = pa.Array.from_buffers(pa.binary(), last - first, [None, offsets.buffers()[1], pa.py_buffer(narrow.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(np.full(last - first, wide, np.int32)), payload], ["doc_id", "wide", "ids"])

    tokens = saved(docs.select("doc_id", "text").mapInArrow(tokenize, "doc_id long, wide int, ids binary"), "tokens", "zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for wide in (2, 4):
                own = batch.filter(pc.equal(batch["wide"], wide))
                found = np.bincount(np.frombuffer(b"".join(own["ids"].to_pylist()), f"<u{wide}"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = tokens.select("wide", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    frequent = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]
    by_rank = np.array([end_id, *(i for i in frequent if i != end_id)], np.uint32)
    rank_of = np.zeros(int(by_rank.max()) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = batch["ids"].to_pylist()
            wide = batch["wide"].to_numpy()
            sizes = np.array([len(x) for x in ids], np.int64) // wide + 1
            for first, last in runs_of(np.concatenate([[0], np.cumsum(sizes)]), BLOCK_TOKENS):
                row = np.concatenate([np.append(np.frombuffer(ids[k], f"<u{wide[k]}"), end_id) for k in range(first, last)])
                control, data = pack(rank_of[row])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "doc_ids": batch["doc_id"][first:last].to_pylist(),
                    "n_tokens": sizes[first:last].tolist(), "control": control, "data": data}], BLOCK_SCHEMA)
                block += 1

    blocks = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write_blocks, "part int, block int, doc_ids array<long>, n_tokens array<long>, control binary, data binary")
    blocks.write.option("compression", "zstd").parquet(f"{folder}/blocks")
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank.astype(np.int64)})).write.parquet(f"{folder}/ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.  The table
    of ids, no longer than the tokenizer's vocabulary, is sent to every task.
    """
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ids").orderBy("rank").collect()], "<u4")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before)), F.lit(0))).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"])
                ids = by_rank[unpack(row["control"], row["data"], int(sizes.sum()))]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + offsets[:-1]), pa.array(sizes),
                     pa.array([ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and describe each document as read back from them.

    ``folder`` tells where the files are.
    """
    folder = new_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, folder)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, checked by reading them back."""
    return token_file_digest(read_table(spark, folder, "documents"), default_tokenizer())
