"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or it alternates between user and assistant, ends with
the assistant, and may open with a system turn.  A Viterbi search keeps, for each role that
may come last, the cheapest way to edit the turns read so far.  These survivors end in one
tree of edits, in which every edit counts its successors.  Once all survivors share an
ancestor, the edits up to it are certain: they are put out and forgotten, so memory holds
only the turns that are still open.

Among equally cheap repairs the one whose edit letters come first in ASCII order wins.
Neither of two survivors' open edits begins with the other's, so their order never changes
once it is known, and each survivor carries its rank from turn to turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
KEEP, CHANGE_ROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, CHANGE_ROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # for a turn that stays although its text is cut off
ROLES = {"u": "user", "a": "assistant"}

# Which initials may follow the last one; none has been put out at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# What a survivor pays at most, whatever follows, to end as well as another would: [has][other].
DETOUR = {
    "": {"s": 0, "u": 5, "a": 0},
    "s": {"": 10, "u": 5, "a": 10},
    "u": {"": 7, "s": 5, "a": 5},
    "a": {"": 2, "s": 0, "u": 5},
}


class Edit:
    """One edit in the tree: a letter, and the role and text that it puts out or deletes."""

    __slots__ = ("before", "letter", "role", "text", "uses", "after")

    def __init__(self, before: Edit | None, letter: str, role: str | None, text: str | None):
        self.before, self.letter, self.role, self.text = before, letter, role, text
        self.uses, self.after = 0, []
        if before is not None:
            before.uses += 1
            before.after.append(self)

    def release(self) -> None:
        """Forget this edit, and those before it, as far as nothing else builds on them."""
        edit = self
        edit.uses -= 1
        while not edit.uses and edit.before is not None:
            before = edit.before
            before.after.remove(edit)
            before.uses -= 1
            edit = before


class Repair:
    """Takes the turns of one conversation in order and gives back edits as soon as they are certain."""

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.root.uses = 1
        self.survivors = {"": (0, 0, self.root)}  # last initial: cost, rank, edit

    def turn(self, role: str, text: str, must_go: bool, cut_off: bool) -> list[Edit]:
        """Read a turn.  One that must go is deleted at any cost."""
        found: dict[str, tuple] = {}

        def offer(last, cost, order, start, edits):
            if last not in found or (cost, order) < found[last][:2]:
                found[last] = (cost, order, start, edits)

        for last, (cost, rank, edit) in self.survivors.items():
            # Deletions come before insertions in order, so nothing is inserted before a turn that goes.
            offer(last, cost + COSTS[DELETE], (rank, DELETE), edit, [(DELETE, role, text)])
            inserted: list[tuple] = []
            while not must_go and len(inserted) < 3:
                for letter, initial in [(KEEP, role[:1]), *((CHANGE_ROLE, x) for x in ROLES)]:
                    if initial and initial in FOLLOWS[last]:
                        put_out = (letter, role if letter == KEEP else ROLES[initial], text)
                        price = cost + COSTS[letter] + CUT_OFF * cut_off
                        offer(initial, price, (rank, INSERT * len(inserted) + letter), edit, [*inserted, put_out])
                last = FOLLOWS[last][-1]
                cost += COSTS[INSERT]
                inserted.append((INSERT, ROLES[last], ""))
        return self._settle(found)

    def end(self) -> list[Edit]:
        """Close the conversation and give back what was still open."""
        found: dict[str, tuple] = {}
        for last, (cost, rank, edit) in self.survivors.items():
            inserted: list[tuple] = []
            while last not in ("", "a"):
                last = FOLLOWS[last][-1]
                cost += COSTS[INSERT]
                inserted.append((INSERT, ROLES[last], ""))
            option = (cost, (rank, INSERT * len(inserted)), edit, inserted)
            found["end"] = min(found.get("end", option), option, key=lambda x: x[:2])
        return self._settle(found)

    @property
    def cost(self) -> int:
        return min(cost for cost, _, _ in self.survivors.values())

    def _settle(self, found: dict[str, tuple]) -> list[Edit]:
        """Make the best offers the new survivors, and give back the edits that all of them share."""
        costs = {last: offer[0] for last, offer in found.items()}
        hopeless = {x for x in costs for y in costs if x != y and costs[x] > costs[y] + DETOUR[y][x]}
        order = sorted((last for last in found if last not in hopeless), key=lambda last: found[last][1])
        old, self.survivors = self.survivors, {}
        for rank, last in enumerate(order):
            cost, _, edit, edits = found[last]
            for letter, role, text in edits:
                edit = Edit(edit, letter, role, text)
            edit.uses += 1
            self.survivors[last] = (cost, rank, edit)
        for _, _, edit in old.values():
            edit.release()
        certain = []
        while self.root.uses == 1 and self.root.after:
            self.root = self.root.after[0]
            self.root.before = None
            certain.append(self.root)
        return certain


class Report:
    """Counts of one conversation, and the edits that repair it."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.distinct = self.illegal = 0
        self.repair, self.audit, self.hash, self.empty = Repair(), [], hashlib.sha256(), True

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> list[Edit]:
        if turn is not None:
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        seen = text.rstrip(WHITE_SPACE)
        fault = "blank" if not seen else "duplicate" if repeated else "truncated" if seen[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        return self._noted(self.repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated"))

    def end(self) -> list[Edit]:
        return self._noted(self.repair.end())

    def _noted(self, edits: list[Edit]) -> list[Edit]:
        for edit in edits:
            self.audit.append(edit.letter)
            if edit.letter != DELETE:
                self.hash.update(("" if self.empty else "\n").encode() + f"{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                self.empty = False
        return edits

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        repaired = {"cost": self.repair.cost, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, **repaired}


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, marked where role and text came before.

    Nulls in role and text are read as one space.  Turns without a number come first, and
    turns of one number are ordered by role and text.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", F.sha2(F.concat_ws("\n", "role", "text"), 256)).orderBy(F.col("turn").asc_nulls_first())
    marked = said.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its turns, which may stretch over many batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


TEXTS = ("edit", "role", "text", "audit", "repaired_sha256")


def _ddl(names: list[str]) -> str:
    return ", ".join(f"{name} {'string' if name in TEXTS else 'long'}" for name in names)


def _in_batches(rows: Iterator[dict], names: list[str], most: int = 1000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if name in TEXTS else pa.int64()) for name in names])
    while held := list(islice(rows, most)):
        yield pa.RecordBatch.from_pylist(held, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit in order: conv_id, step (from 0), edit (K, R, D or I), role and text.

    `turns` has conv_id, turn, role and text; other columns are ignored, and turns without
    conv_id make up one conversation.  Edits K, R and I are the repaired conversation; a D
    shows the turn that was deleted.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, rows in _conversations(batches):
            report, step = Report(), count()
            found_in = chain((report.read(*row[1:]) for row in rows), (report.end() for _ in range(1)))
            for found in chain.from_iterable(found_in):
                yield {"conv_id": conversation, "step": next(step), "edit": found.letter, "role": found.role, "text": found.text}

    names = ["conv_id", "step", "edit", "role", "text"]
    return in_order(turns).mapInArrow(lambda batches: _in_batches(edits(batches), names), _ddl(names))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (see `repaired_turns`), with its faults and its cheapest repair.

    gaps: turn numbers missing between the smallest and the greatest.  blank, duplicate and
    truncated: turns with that fault, each counted for its first one.  illegal: neighbours
    whose roles do not follow one another.  cost and audit: of the repair and its edit
    letters.  repaired_sha256: of the repaired `role:text` lines.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conversation, rows in _conversations(batches):
            report = Report()
            for row in rows:
                report.read(*row[1:])
            report.end()
            yield {"conv_id": conversation, **report.row()}

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return in_order(turns).mapInArrow(lambda batches: _in_batches(reports(batches), names), _ddl(names))
