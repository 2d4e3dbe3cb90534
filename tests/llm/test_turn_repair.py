"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from dimspark.llm.turn_repair import Repair, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def cheapest(rows):
    """Cost, letters and lines of the best repair: (role, text, must go, cut off) rows; a search in order of cost, then letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        state = (at, initials[-1:], audit)
        if state in done or len(audit) > len(rows) + 4:
            continue
        done.add(state)
        nexts = []
        for role in ("user", "assistant"):
            nexts.append((5, "I", 0, role, ""))
        if at < len(rows):
            role, text, must_go, cut_off = rows[at]
            nexts.append((2, "D", 1, None, None))
            if not must_go:
                nexts.append((5 * cut_off, "K", 1, role, text))
                nexts += [(1 + 5 * cut_off, "R", 1, other, text) for other in ("user", "assistant")]
        for price, letter, step, role, text in nexts:
            if role is None:
                heapq.heappush(heap, (cost + price, audit + letter, at + step, initials, lines))
            elif role[:1] and re.fullmatch("s?(ua)*u?", initials + role[0]):
                heapq.heappush(heap, (cost + price, audit + letter, at + step, initials + role[0], (*lines, f"{role}:{text}")))


def test_search_finds_the_cheapest_first_repair():
    rnd = random.Random(5)
    for _ in range(400):
        rows = [
            (rnd.choice(["user", "assistant", "system", "user", "assistant", "tool", " ", ""]), f"t{i}", rnd.random() < 0.15, rnd.random() < 0.15)
            for i in range(rnd.randrange(7))
        ]
        repair = Repair()
        edits = [edit for row in rows for edit in repair.turn(*row)] + repair.end()
        lines = tuple(f"{e.role}:{e.text}" for e in edits if e.letter != "D")
        assert (repair.cost, "".join(e.letter for e in edits), lines) == cheapest(rows), rows


def test_settled_turns_are_forgotten():
    repair, most = Repair(), 0
    for i in range(20_000):
        repair.turn("user" if i % 2 == 0 else "assistant", "x" * 100, i % 97 == 0, i % 53 == 0)
        depth = 0
        for _, _, edit in repair.survivors.values():
            while edit is not None:
                edit, depth = edit.before, depth + 1
        most = max(most, depth)
    assert most < 100


def odd_rows():
    rows = [(1, t, r, x, "clash") for t, r, x in [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", "No end"), (None, "system", " \t"), (5, None, None)]]
    rows += [(2, None, "user", "A?"), (2, None, "assistant", "B!"), (None, 1, "user", "Lost."), (3, 0, "assistant", "word. " * 50_000), (4, 0, "user", "")]
    return rows + [(5, i, ["user", "assistant"][i % 2], f"{i}.", None) for i in range(300)]


def test_reports_of_odd_rows(spark):
    rows = [row if len(row) == 5 else (*row, None) for row in odd_rows()]
    found = {row.conv_id: row for row in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {None, 1, 2, 3, 4, 5}
    # In order: a blank system turn without number, two equal greetings, an answer that is cut off, a turn of spaces.
    assert found[1][1:7] == (3, 2, 1, 1, 2, 10) and found[1].audit == "DDDDD"
    assert found[2].audit == "RR" or found[2].cost <= 2
    assert found[5][1:8] == (0, 0, 0, 0, 0, 0, "K" * 300)
    assert found[5].repaired_sha256 == hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows if r[0] == 5).encode()).hexdigest()
    assert found[4][1:8] == (0, 1, 0, 0, 0, 2, "D")


def test_turns_and_reports_agree(spark):
    turns = spark.createDataFrame([row if len(row) == 5 else (*row, None) for row in odd_rows()], SCHEMA)
    lines = F.transform(F.filter(F.array_sort(F.collect_list(F.struct("step", "edit", "role", "text"))), lambda e: e.edit != "D"), lambda e: F.concat(e.role, F.lit(":"), e.text))
    hashed = repaired_turns(turns).groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    assert sorted(hashed.collect(), key=str) == sorted(repair_reports(turns).select("conv_id", "repaired_sha256").collect(), key=str)


@pytest.mark.parametrize("build", [repair_reports, repaired_turns])
def test_no_turns(spark, build):
    assert build(spark.createDataFrame([], SCHEMA)).count() == 0
