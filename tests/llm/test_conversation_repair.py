"""Conversation repair against a search through all edits.  All chat turns here are made up for the test."""

import hashlib
import heapq
import random

import pytest

from tavola.llm.conversation_repair import RoleParser, apply_repairs, diagnose, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int, kind string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_edits(rows):
    """Best-first search over all edit sequences of (role initial, fault) rows: cost and least audit."""
    heap, best, seen = [(0, "", 0, "")], None, set()
    while heap and (best is None or heap[0][0] <= best[0]):
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last, audit) in seen:
            continue
        seen.add((at, last, audit))
        if at == len(rows) and last in ("", "a"):
            best = min(best or (cost, audit), (cost, audit))
        steps = [(3, "I", 0, r) for r in "ua"]
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                steps += [(extra, "K", 1, initial), *((3 + extra, "R", 1, r) for r in "ua")]
        for price, edit, taken, role in steps:
            if (last, role) in FOLLOWS:
                heapq.heappush(heap, (cost + price, audit + edit, at + taken, FOLLOWS[last, role]))
    return best


def test_parser_finds_the_cheapest_and_least_audit():
    rng = random.Random(3)
    for _ in range(1500):
        rows = [(rng.choice("suaua x"), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 6))]
        parser = RoleParser()
        for row in rows:
            parser.feed(*row)
        assert parser.best() == cheapest_edits(rows), rows


@pytest.fixture(scope="module")
def broken(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Cut off in the mid"), (2, 3, "assistant", "Yes.\n"),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "user", " \t"), (3, 2, "assistant", "Fine."),
        (4, 0, "assistant", "First?"), (5, None, None, None), (6, 1, "user", None),
        (None, None, "user", "No id."), (None, 4, "assistant", "Nor here."),
    ]
    return spark.createDataFrame([(*r, "c", 0, "k") for r in rows], SCHEMA).repartition(3)


def test_faults_and_repairs_of_known_conversations(broken):
    found = {r["conv_id"]: tuple(r)[1:] for r in diagnose(broken).collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 0, 3, "KK"), 3: (0, 1, 1, 0, 2, 8, "KDDK"),
        4: (0, 0, 0, 0, 0, 3, "IK"), 5: (0, 1, 0, 0, 0, 4, "D"), 6: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    messages = apply_repairs(broken, diagnose(broken)).where("conv_id in (3, 4, 5)").orderBy("conv_id", "place").collect()
    assert [tuple(m) for m in messages] == [
        (3, 0, "user", "Same.", "K"), (3, 1, "assistant", "Fine.", "K"), (4, 0, "user", "", "I"), (4, 1, "assistant", "First?", "K")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_report(broken).collect()}
    assert digests[3] == hashlib.sha256(b"user:Same.\nassistant:Fine.").hexdigest()
    assert digests[5] == hashlib.sha256(b"").hexdigest()


def test_long_conversation_and_empty_table(spark):
    turns = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.", "c", 0, "k") for k in range(20_000)]
    report = repair_report(spark.createDataFrame([*turns, (1, 20_000, "user", "x" * 3_000_000 + ".", "c", 0, "k")], SCHEMA)).first()
    assert (report["cost"], report["audit"]) == (3, "K" * 20_001 + "I")
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
