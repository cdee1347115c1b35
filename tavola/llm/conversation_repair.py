"""Repair of chat conversations whose turns were lost, repeated, cut short or given the wrong role.

A well-formed conversation is empty, or an optional system message followed by one
or more pairs of a user's and an assistant's message.  The cheapest edits that make
a conversation well-formed are found by generalised LR parsing: every row may be
kept, get another role or be deleted, and messages may be inserted between rows.
All ways are followed at once on one graph-structured stack, and where two ways
reach the same stack top only the one with the smaller (cost, audit) goes on.

The *audit* has one letter per edit, in order: ``K`` keep (cost 0), ``R`` rerole to
user or assistant (3), ``D`` delete (4) and ``I`` insert an empty message (3).
Blank and duplicate rows must be deleted; a truncated row that stays costs 3 more.

Rows go by ``turn``, nulls first, then by role and a hash of the text.  Only roles
and faults are parsed; texts are streamed past the finished audit in a second pass,
so a conversation of any length takes a few hundred bytes per turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.texts import GAP_CHARACTERS, WORD, saved

ROWS_AT_ONCE = 4096
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
INSERT, REROLE, DELETE, LEFT_TRUNCATED = 3, 3, 4, 3
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
# The parse table of:  conversation = nothing | opening turns;  opening = nothing | s;  turns = u a | turns u a
SHIFT = {("start", "s"): "system", ("opened", "u"): "first user", ("first user", "a"): "first pair",
         ("turns", "u"): "user", ("user", "a"): "pair"}
REDUCE = {"start": (0, "opening"), "system": (1, "opening"), "first pair": (2, "turns"), "pair": (3, "turns")}
GOTO = {("start", "opening"): "opened", ("opened", "turns"): "turns"}
ACCEPTING = {"start", "turns"}
DIAGNOSIS = pa.schema([*((name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def reduced(stack: tuple) -> tuple:
    """The stack after the reduction that its top state asks for; a stack is (state, stack below)."""
    length, symbol = REDUCE[stack[0]]
    for _ in range(length):
        stack = stack[1]
    return GOTO[stack[0], symbol], stack


class RoleParser:
    """Follows all ways to repair a conversation, fed with one row after the other.

    ``ways`` maps each stack to its best (cost, rank of its audit among all stacks',
    letters since the last row, steps before), so audits are compared without being built.
    """

    def __init__(self):
        start = ("start", None)
        self.ways = {start: (0, 0, "", None), reduced(start): (0, 0, "", None)}

    @staticmethod
    def _offer(ways: dict, stack: tuple, way: tuple) -> bool:
        if stack in ways and ways[stack][:3] <= way[:3]:
            return False
        ways[stack] = way
        return True

    def _shift(self, ways: dict, stack: tuple, role: str, way: tuple) -> bool:
        """Put a role on a stack where the grammar allows it."""
        state = SHIFT.get((stack[0], role))
        if not state:
            return False
        stack = (state, stack)
        return self._offer(ways, reduced(stack) if state in REDUCE else stack, way)

    def _insert(self) -> None:
        """Let every way insert messages as long as that reaches a stack more cheaply."""
        fresh = list(self.ways)
        while fresh:
            stack = fresh.pop()
            cost, rank, letters, before = self.ways[stack]
            if any([self._shift(self.ways, stack, role, (cost + INSERT, rank, letters + "I", before)) for role in "ua"]):
                fresh = list(self.ways)

    def feed(self, initial: str, fault: str | None) -> None:
        """Go on with a row, given its role's first letter and its fault."""
        self._insert()
        found: dict = {}
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for stack, (cost, rank, letters, before) in self.ways.items():
            self._offer(found, stack, (cost + DELETE, rank, letters + "D", before))
            if fault not in (BLANK, DUPLICATE):
                self._shift(found, stack, initial, (cost + extra, rank, letters + "K", before))
                for role in "ua":
                    self._shift(found, stack, role, (cost + extra + REROLE, rank, letters + "R", before))
        audits = {way[1:3] for way in found.values()}
        ranks = {audit: k for k, audit in enumerate(sorted(audits))}
        self.ways = {stack: (cost, ranks[rank, letters], "", (letters, before)) for stack, (cost, rank, letters, before) in found.items()}

    def best(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair; the ASCII-least audit among equals."""
        self._insert()
        cost, _, letters, before = min((way for stack, way in self.ways.items() if stack[0] in ACCEPTING), key=itemgetter(0, 1, 2))
        parts = [letters]
        while before:
            letters, before = before
            parts.append(letters)
        return cost, "".join(reversed(parts))


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Pack rows into record batches, each closed after some thousand rows or some megabytes of text."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= ROWS_AT_ONCE or size > most_bytes:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)


def with_text_key(rows: DataFrame) -> DataFrame:
    """The four columns of a conversation's rows, nulls in role and text as one space, and a hash of the text."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                       text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_key"))


def diagnose(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults, and the cheapest repair.

    A ``blank`` row has no word; a ``duplicate`` has role and text of an earlier row; a
    ``truncated`` one does not end in ``.``, ``!`` or ``?``.  Each row counts for the
    first of these that holds.  ``gaps`` are the turn numbers missing between the first
    and the last; ``illegal`` counts neighbours whose roles cannot follow each other.
    Rows with a null id are one conversation; a null role or text counts as one space.
    """
    ends = F.right(F.rtrim(F.col("text"), F.lit(GAP_CHARACTERS)), F.lit(1))
    # Numbered per role and text, not per conversation, so even an endless conversation is spread over many tasks.
    copies = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")
    faults = with_text_key(rows).select(
        "conv_id", "turn", "role", "text_key", F.rlike("text", F.lit(WORD)).alias("filled"), ends.isin(".", "!", "?").alias("ended")
    ).withColumn("copy", F.row_number().over(copies)).withColumn(
        "fault", F.when(~F.col("filled"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("ended"), TRUNCATED))

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows_in(batches), itemgetter(0)):
            parser, found, illegal, before = RoleParser(), Counter(), 0, None
            turns, first, latest = 0, None, None
            for _, turn, initial, fault in group:
                if turn is not None and turn != latest:
                    turns, first, latest = turns + 1, turn if first is None else first, turn
                illegal += before is not None and before + initial not in LEGAL_NEIGHBOURS
                before = initial
                found[fault] += 1
                parser.feed(initial, fault)
            gaps = latest - first + 1 - turns if turns else 0
            yield conv_id, gaps, found[BLANK], found[DUPLICATE], found[TRUNCATED], illegal, *parser.best()

    ordered = faults.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_key", "copy")
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1), "fault").mapInArrow(
        lambda batches: in_batches(repairs(batches), DIAGNOSIS), ddl(DIAGNOSIS))


def apply_repairs(rows: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and the ``edit`` made.

    ``diagnoses`` is what :func:`diagnose` found for the same rows.  A conversation's
    messages follow each other in one partition; emptied conversations have none.
    """
    audits = diagnoses.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                              F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("text_key"))
    texts = with_text_key(rows).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "text_key")

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows_in(batches), itemgetter(0)):
            audit, place = next(group)[2], 0
            opening = (len(audit) - audit.count("D")) % 2
            for edit in audit:
                role, text = next(group)[1:] if edit != "I" else (None, "")
                if edit == "D":
                    continue
                yield conv_id, place, role if edit == "K" else ("user", "assistant")[(place - opening) % 2], text, edit
                place += 1

    ordered = audits.union(texts).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text_key")
    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: in_batches(messages(batches), REPAIRED), ddl(REPAIRED))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for messages that lie in order as :func:`apply_repairs` leaves them."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows_in(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in group:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return messages.select("conv_id", "place", "role", "text").mapInArrow(lambda batches: in_batches(digests(batches), schema), ddl(schema))


def repair_report(rows: DataFrame) -> DataFrame:
    """Diagnosis of every conversation together with the digest of its repaired messages."""
    diagnoses = saved(diagnose(rows), "diagnoses")
    digests = conversation_digests(apply_repairs(rows, diagnoses)).withColumnRenamed("conv_id", "repaired_id")
    return diagnoses.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *DIAGNOSIS.names, F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
