"""Cheapest repair of conversations to one system turn at most and then pairs of user and assistant.

Turns are read one by one, and for each role that may come next the cheapest edits so far are kept.
All these survivors share their older edits: these form a tree, of which each node counts its
branches. As soon as a single branch leaves the root its edits are certain and are given out,
so memory holds the turns still in doubt and not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: From wherever the cheapest edits are, so much is enough to go on as any other edits would: insert a
#: pair, and delete a system turn that could have been kept at the start.
CATCH_UP_COST = 2 * INSERT_COST + DELETE_COST

#: What came last, and for each initial that may follow, what then came last.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"},
        "assistant": {"u": "user"}}
#: Turns to insert at the end so that the last pair is complete.
MISSING_AT_END = {"start": 0, "system": 2, "user": 1, "assistant": 0}
ROLES = {"u": "user", "a": "assistant"}


def due_role(last: str) -> str:
    """Initial of the role to insert, or to give a turn, after ``last``."""
    return "a" if last == "user" else "u"


@lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """The cheapest ``(last, new last, cost, edits)`` for a turn: inserted turns, then its own edit."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for last in NEXT:
        state = last
        for inserted in range(3):
            options = [(state, DELETE_COST, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                options.append((NEXT[state][due_role(state)], REROLE_COST + extra, REROLE))
                if initial in NEXT[state]:
                    options.append((NEXT[state][initial], extra, KEEP))
            for after, cost, edit in options:
                way = (cost + inserted * INSERT_COST, INSERT * inserted + edit)
                best[last, after] = min(best.get((last, after), way), way)
            state = NEXT[state][due_role(state)]
    return [(last, after, *way) for (last, after), way in best.items()]


@dataclass(eq=False)
class Node:
    """Edits for one turn, and the branches that follow from it."""
    edits: str = ""
    turn: tuple | None = None
    parent: Node | None = None
    branches: list[Node] = field(default_factory=list)


class OpenEdits:
    """The cheapest edits of a conversation so far, for each role that can have come last."""

    def __init__(self):
        self._root = Node()
        # For each survivor: cost, place among the survivors' edits in ASCII order, last node.
        self._survivors = {"start": (0, 0, self._root)}

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[Node]:
        """Take in the next turn; yield what has become certain."""
        best: dict[str, tuple] = {}
        for last, after, cost, edits in moves(initial, fault):
            if last in self._survivors:
                before, place, node = self._survivors[last]
                # Equally cheap edits are compared in full. Two survivors differ before either
                # ends, so their order holds for all that follows and needn't be found anew.
                way = (before + cost, place, edits, node)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        limit = min(way[0] for way in best.values()) + CATCH_UP_COST
        best = {after: way for after, way in best.items() if way[0] <= limit}
        old = [node for _, _, node in self._survivors.values()]
        order = sorted({way[1:3] for way in best.values()})
        self._survivors = {}
        for last, (cost, place, edits, parent) in best.items():
            node = Node(edits, turn, parent)
            parent.branches.append(node)
            self._survivors[last] = (cost, order.index((place, edits)), node)
        for node in old:
            self._release(node)
        while len(self._root.branches) == 1:
            self._root = self._root.branches[0]
            self._root.parent = None
            yield self._root

    def _release(self, node: Node) -> None:
        while not node.branches and node.parent is not None:
            node.parent.branches.remove(node)
            node = node.parent

    def finish(self) -> Iterator[Node]:
        """What is left, with the turns that are missing at the end."""
        last, (_, _, node) = min(self._survivors.items(), key=lambda item: (
            item[1][0] + INSERT_COST * MISSING_AT_END[item[0]], item[1][1]))
        left = [Node(INSERT * MISSING_AT_END[last])]
        while node is not self._root:
            left.append(node)
            node = node.parent
        yield from reversed(left)


REPAIRED = ("conv_id {}, place long, edit string, turn long, role string, text string, old_role string, "
            "fault string")
_BLANKS = " \t\n\v\f\r"


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    written = text.rstrip(_BLANKS)
    if not written:
        return "blank"
    if repeated:
        return "duplicate"
    return None if written[-1] in ".!?" else "truncated"


class ConversationRepair:
    """Turns certain edits into rows of ``REPAIRED``."""

    def __init__(self, conversation):
        self._conversation, self._edits, self._last, self._place = conversation, OpenEdits(), "start", 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[tuple]:
        fault = fault_of(text, repeated)
        return self._rows(self._edits.add((turn, role, text, fault), role[:1], fault))

    def finish(self) -> list[tuple]:
        return self._rows(self._edits.finish())

    def _rows(self, nodes: Iterable[Node]) -> list[tuple]:
        rows = []
        for node in nodes:
            for edit in node.edits:
                turn, old, text, fault = (None, None, "", None) if edit == INSERT else node.turn
                role = old
                if edit in (INSERT, REROLE):
                    role = ROLES[due_role(self._last)]
                if edit != DELETE:
                    self._last = NEXT[self._last][role[:1]]
                rows.append((self._conversation, self._place, edit, turn, role, text, old, fault))
                self._place += 1
        return rows


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order, with ``_copy``: the how manieth of its kind."""
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return (turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("_copy", F.row_number().over(said))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_copy"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation begin with one system turn at most and go on
    in pairs of user and assistant, one row for each edit, in order within each partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn`` (NULL first), then
    role and text. ``edit`` is K (keep), R (give it the role that is due), D (delete) or I (insert a turn
    without text). Roles count by their first letter. Blank turns and those said before in the same role
    must go; a turn whose last written character isn't one of ``.!?`` may stay at a cost. Among equally
    cheap repairs, the one whose edits come first in ASCII order is taken.

    ``role`` and ``text`` are as repaired, or for deleted turns as given; ``old_role`` is the role before.
    NULL roles and texts count as empty. Turns without ``conv_id`` form a conversation of their own. Other
    columns are ignored; an empty table gives an empty result. A conversation is repaired in one task,
    which keeps the turns whose edits later turns can still change.
    """
    schema = StructType.fromDDL(REPAIRED.format(turns.schema["conv_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), arrow.types)],
                                   schema=arrow)

        for batch in batches:
            for conversation, turn, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conversation != current[0]:
                    rows += current[1].finish() if current else []
                    current = conversation, ConversationRepair(conversation)
                rows += current[1].add(turn, role, text, copy > 1)
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows = []
        rows += current[1].finish() if current else []
        if rows:
            yield batch_of(rows)

    return _sorted_turns(turns).mapInArrow(repair, schema)


SUMMARY = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class Summary:
    """Faults, cost and digest of one conversation, from its edits in order."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.turns, self.first, self.last, self.illegal, self.cost = 0, None, None, 0, 0
        self.role, self.audit, self.digest = None, [], hashlib.sha256()
        self.empty = True

    def add(self, edit: str, turn: int | None, role: str, text: str, old_role: str | None,
            fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if fault:
            self.counts[fault] += 1
            self.cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if edit != DELETE:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conversation, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults and how it is repaired.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours that are
    neither system and user nor user and assistant in turn, and ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, all before the repair. ``audit`` holds the edits, one
    letter each, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    schema = StructType.fromDDL(SUMMARY.format(turns.schema["conv_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conversation, _, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or conversation != summary.conversation:
                    done += [summary.row()] if summary else []
                    summary = Summary(conversation)
                summary.add(*edit)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in done], schema=arrow)
        if summary:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, summary.row()))], schema=arrow)

    # The edits stay in the partitions and the order in which they were found.
    return repair_conversations(turns).mapInArrow(summarise, schema)
