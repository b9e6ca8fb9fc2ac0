"""Cheapest repairs of damaged conversations, by tables of whole blocks of turns.

A conversation is sound if a system turn may open it and user and assistant then
take turns, the assistant last. Each turn is kept, deleted or given the other
role, and empty turns may be inserted; each edit has its cost. What the turns
from a place on will cost at least depends on who spoke before it: a vector of
four costs. Only a few dozen vectors differ by more than a constant, so tables
hold how every run of ``BLOCK`` turns changes each of them (the method of the
Four Russians). A conversation is read backward, a block at a time, and then
forward, where each block is opened again to find its edits. Of equally cheap
repairs the one whose edits come first in the alphabet is taken.

Turns are sorted over the whole cluster, so that a conversation of any length is
spread over tasks. Each task sums up its part as a small table for every vector
that may follow it, and the parts are put together from these tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.llm.batches import slices
from meshwork.operators.iterate import RoundTables

BLOCK = 4
RENAME, DELETE, INSERT = 1, 2, 5
#: Cost of leaving a turn that breaks off.
TRUNCATED = 5
#: Who spoke last: nobody yet, or one of these roles.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who has to speak next. A system turn may also open a conversation.
NEXT = (USER, USER, ASSISTANT, USER)
#: A turn is one of ten symbols: 0 fills up a block, 1 must be deleted, and the
#: others are 2 * role, and one more if the turn breaks off. Role 4 is any other.
SYMBOLS = 10
FILL, DROP = 0, 1
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def _leave(symbol: int, said: int, after: tuple[int, ...]) -> dict[str, tuple[int, int]]:
    """Cost and new state for each edit of one turn after ``said``: ``D`` deletes
    it, ``K`` keeps it, ``U`` and ``A`` make it a user's or an assistant's."""
    found = {"D": (DELETE + after[said], said)}
    if symbol != DROP:
        # Roles are numbered from 1, so that 2 and 3 are the symbols of a system turn.
        role, late = symbol // 2, TRUNCATED * (symbol % 2)
        if role == NEXT[said] or (said, role) == (START, SYSTEM):
            found["K"] = (late + after[role], role)
        to = NEXT[said]
        found["U" if to == USER else "A"] = (RENAME + late + after[to], to)
    return found


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[said]]) for said, c in enumerate(costs)]
    return tuple(costs)


class Tables:
    """``vectors`` that can occur, the first at the end of a conversation;
    ``before[symbol, vector]`` and ``block[code, vector]``: the vector in front of a
    turn or block for the one behind it; ``edits[said, symbol, vector]``: a turn's
    edits, among them inserts in front of it (``u``, ``a``); ``said`` likewise: who
    spoke last after them."""

    def __init__(self) -> None:
        far = 3 * INSERT
        self.vectors = [_with_inserts([0, far, far, 0])]
        known = {self.vectors[0]: 0}
        before: list[list[int]] = []
        edits: list[list[list[str]]] = []
        ends: list[list[list[int]]] = []
        for after in self.vectors:  # grows meanwhile
            row = []
            for symbol in range(SYMBOLS):
                costs = after
                if symbol != FILL:
                    costs = _with_inserts([min(_leave(symbol, said, after).values())[0] for said in range(4)])
                least = min(costs)
                norm = tuple(c - least for c in costs)
                if norm not in known:
                    known[norm] = len(self.vectors)
                    self.vectors.append(norm)
                row.append(known[norm])
            before.append(row)
            traced = [[self._trace(symbol, said, after) for symbol in range(SYMBOLS)] for said in range(4)]
            edits.append([[t[0] for t in line] for line in traced])
            ends.append([[t[1] for t in line] for line in traced])
        self.before = np.array(before, np.int16).T
        self.edits = np.array(edits, object).transpose(1, 2, 0)
        self.said = np.array(ends, np.int8).transpose(1, 2, 0)
        every = np.arange(len(self.vectors))
        self.block = np.stack([self._through(every, code) for code in product(range(SYMBOLS), repeat=BLOCK)])

    def _through(self, vector: np.ndarray, symbols: tuple[int, ...]) -> np.ndarray:
        for symbol in reversed(symbols):
            vector = self.before[symbol, vector]
        return vector

    @staticmethod
    def _trace(symbol: int, said: int, after: tuple[int, ...]) -> tuple[str, int]:
        """The first in the alphabet of a turn's cheapest edits, and who spoke last then."""
        if symbol == FILL:
            return "", said
        costs = _with_inserts([min(_leave(symbol, k, after).values())[0] for k in range(4)])
        steps = ""
        while True:
            ways = {edit: end for edit, (cost, end) in _leave(symbol, said, after).items() if cost == costs[said]}
            if "D" in ways:
                return steps + "D", said
            if costs[said] == INSERT + costs[NEXT[said]]:
                said = NEXT[said]
                steps += "u" if said == USER else "a"
                continue
            edit = min(ways, key="KUA".index)
            return steps + edit, ways[edit]

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        filled = np.pad(symbols, (0, -len(symbols) % BLOCK)).reshape(-1, BLOCK)
        return filled @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))

    def _behind(self, symbols: np.ndarray, vector) -> Iterator:
        """Each turn's symbol with the vector behind it, from a known last one.
        Blocks are passed by lookup and opened only on the way forward."""
        codes = self.codes(symbols).tolist()
        borders = []
        for code in reversed(codes):
            borders.append(vector)
            vector = self.block[code, vector]
        for at, vector in zip(range(0, len(symbols), BLOCK), reversed(borders)):
            inner = []
            for symbol in reversed(symbols[at : at + BLOCK].tolist()):
                inner.append((symbol, vector))
                vector = self.before[symbol, vector]
            yield from reversed(inner)

    def trace(self, symbols: np.ndarray, vector: int, said: int, ends: bool) -> list[str]:
        """Edits of each turn. If the conversation ``ends`` here, the last turn's
        are followed by the inserts that complete it."""
        steps = []
        for symbol, after in self._behind(symbols, vector):
            steps.append(self.edits[said, symbol, after])
            said = self.said[said, symbol, after]
        if ends:
            steps[-1] += {SYSTEM: "ua", USER: "a"}.get(int(said), "")
        return steps

    def summary(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector that may stand behind some turns: the one in front of
        them, and who spoke last after them for each who may have before."""
        every = np.arange(len(self.vectors))
        front = every
        for code in reversed(self.codes(symbols).tolist()):
            front = self.block[code, front]
        said = np.tile(np.arange(4), (len(every), 1))
        for symbol, after in self._behind(symbols, every):
            said = self.said[said, symbol, after[:, None]]
        return front, said


@lru_cache(1)
def tables() -> Tables:
    return Tables()


def _marked(turns: DataFrame, saved: RoundTables) -> DataFrame:
    """``turns`` with their place ``at`` in the order of all, the ``part`` of that
    order in which they stand, and their ``fault``."""
    filled = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", *filled)
    order = ["conv_id", "turn", "role"]
    # The start of a text is enough to part turns, and bounds what is sampled for it.
    placed = turns.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    rows = saved.save(
        "turns", placed.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    )
    content = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    repeats = (
        rows.groupBy(content.alias("content")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    repeats = saved.save("repeats", repeats.select("content", "first"))
    return (
        rows.withColumn("content", content)
        .join(repeats, "content", "left")
        .withColumn(
            "fault",
            F.when(~F.col("text").rlike(WORD), "blank")
            .when(F.col("at") > F.col("first"), "duplicate")
            .when(~F.col("text").rlike(rf"[.!?]{BLANK}*\z"), "truncated"),
        )
        .drop("content", "first")
    )


def _symbols(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(s.encode(), np.uint8) - ord("0") for s in column.to_pylist())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 16):
        found = [tables().summary(s) for s in _symbols(batch.column("symbols"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("first")]
            + [pa.array([x[k].ravel().tolist() for x in found], pa.list_(pa.int32())) for k in range(2)],
            names=["conv_id", "first", "front", "said"],
        )


def _chained(parts: pa.Table) -> pa.Table:
    """What stands around each part of one conversation: the vector behind it, who
    spoke before it, and whether it is the last."""
    parts = parts.sort_by("first")
    vector, behind = 0, []
    for front in reversed(parts.column("front").to_pylist()):
        behind.insert(0, vector)
        vector = front[vector]
    said, before = START, []
    for ends, vector in zip(parts.column("said").to_pylist(), behind):
        before.append(said)
        said = ends[4 * vector + said]
    ends = [k == len(behind) for k in range(1, len(behind) + 1)]
    columns = [parts.column("first"), pa.array(behind, pa.int32()), pa.array(before, pa.int32()), pa.array(ends)]
    return pa.table(columns, ["first", "vector", "before", "ends"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        at, edits = [], []
        around = (batch.column(name).to_pylist() for name in ("first", "vector", "before", "ends"))
        for symbols, first, *known in zip(_symbols(batch.column("symbols")), *around):
            edits += tables().trace(symbols, *known)
            at.append(np.arange(len(symbols)) + first)
        if at:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(at)), pa.array(edits, pa.string())], ["at", "edits"])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit that mends the conversations of ``turns`` (``conv_id, turn, role,
    text``) at the least cost, one row each.

    ``at`` and ``step`` order the edits. ``edit`` is ``K`` (kept), ``R`` (role
    changed), ``D`` (deleted) or ``I`` (inserted, with an empty text). ``role`` and
    ``text`` are those after the edit, ``old_role`` and ``turn`` those before it, both
    null for inserted turns. ``fault`` is ``blank``, ``duplicate`` (role and text stood
    in an earlier turn), ``truncated`` (no full stop, ``!`` or ``?`` at the end) or null.

    Turns are taken in the order of ``turn``, null first, then of role and text. A
    null role or text counts as one space. Turns with a null ``conv_id`` make up one
    conversation. Repeated rows are duplicates. Roles count by their first letter.
    Texts may be of any length; other columns are ignored; no turns give no rows.
    """
    saved = RoundTables(turns.sparkSession, "repairs")
    marked = saved.save("marked", _marked(turns, saved))
    role = F.instr(F.lit("sua"), F.rpad(F.substring("role", 1, 1), 1, " "))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), DROP).otherwise(
        2 * F.when(role == 0, 4).otherwise(role) + F.when(F.col("fault") == "truncated", 1).otherwise(0)
    )
    in_order = F.array_sort(F.collect_list(F.struct("at", symbol.cast("string").alias("symbol"))))
    # No longer than a part of the sorted turns.
    stretches = saved.save(
        "stretches",
        marked.groupBy("conv_id", "part").agg(
            F.min("at").alias("first"), F.array_join(F.transform(in_order, lambda s: s["symbol"]), "").alias("symbols")
        ),
    )
    # At most two stretches of each part belong to a conversation that goes beyond it.
    spread = stretches.groupBy(F.col("conv_id").alias("_id")).count().where("count > 1")
    spread = stretches.join(F.broadcast(spread), F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi")
    kind = turns.schema["conv_id"].dataType.simpleString()
    around = (
        spread.select("conv_id", "first", "symbols")
        .mapInArrow(_summaries, f"conv_id {kind}, first bigint, front array<int>, said array<int>")
        .groupBy("conv_id")
        .applyInArrow(_chained, "first bigint, vector int, before int, ends boolean")
    )
    known = (
        stretches.join(F.broadcast(saved.save("around", around)), "first", "left")
        .fillna({"vector": 0, "before": START, "ends": True})
        .select("first", "symbols", "vector", "before", "ends")
    )
    edits = known.mapInArrow(_edits, "at bigint, edits string")
    letters = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda k: F.substr("edits", k, F.lit(1)))
    done = marked.join(edits, "at").select("*", F.posexplode(letters).alias("step", "code")).drop("edits", "part")
    code, inserted = F.col("code"), F.col("code").isin("u", "a")
    new = F.when(F.upper(code) == "U", "user").when(F.upper(code) == "A", "assistant")
    return done.select(
        "conv_id", "at", "step",
        F.translate(code, "UAua", "RRII").alias("edit"),
        F.coalesce(new, "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        *(F.when(~inserted, F.col(name)).alias(to) for name, to in (("role", "old_role"), ("turn", "turn"), ("fault", "fault"))),
    )


LEGAL = {"su", "ua", "au"}
EDIT_COSTS = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """Faults and edits of one conversation, met in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.lines = 0
        self.speaker = self.low = self.turn = None
        self.turns = 0

    def add(self, edit: str, role: str, text: str, old_role: str | None, turn: int | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += EDIT_COSTS[edit]
        if fault:
            self.counts[fault] += 1
            self.counts["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            line = f"{role}:{text}"
            self.text.update((line if not self.lines else "\n" + line).encode("utf-8", "surrogatepass"))
            self.lines += 1
        if edit != "I":
            if self.speaker is not None:
                self.counts["illegal"] += self.speaker + old_role[:1] not in LEGAL
            self.speaker = old_role[:1]
            if turn is not None and turn != self.turn:
                self.low = turn if self.low is None else self.low
                self.turn = turn
                self.turns += 1
                self.counts["gaps"] = self.turn - self.low + 1 - self.turns

    def row(self) -> tuple:
        return (*self.counts.values(), "".join(self.audit), self.text.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: ``gaps`` (numbers missing
    between its first and last turn), ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` changes of speaker, the least ``cost`` of repairing it, the
    ``audit`` (its edits' letters in order) and ``repaired_sha256`` (hash of the
    repaired lines ``role:text``). A conversation without ``turns`` has zeros, no
    edits and the hash of an empty text; repeated ids count once.

    A conversation's lines pass through one hash in order, as a stream that holds
    one slice of rows at a time.
    """
    fields = ("edit", "role", "text", "old_role", "turn", "fault")

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, report, ids, rows = None, None, [], []

        def done() -> pa.RecordBatch:
            columns = [pa.array(ids, id_type), *(pa.array([r[k] for r in rows]) for k in range(len(COUNTS) + 2))]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *COUNTS, "audit", "repaired_sha256"])

        for batch in slices(batches):
            id_type = batch.schema.field("conv_id").type
            for this, *edit in zip(*(batch.column(name).to_pylist() for name in ("conv_id", *fields))):
                if report is None or this != conv_id:
                    if report:
                        ids.append(conv_id)
                        rows.append(report.row())
                    conv_id, report = this, _Report()
                if edit[0]:
                    report.add(*edit)
            if rows:
                yield done()
                ids, rows = [], []
        if report:
            ids, rows = [conv_id], [report.row()]
            yield done()

    found = repaired_turns(turns)
    marks = conversations.select("conv_id").distinct()
    kind = found.schema["conv_id"].dataType.simpleString()
    return (
        found.unionByName(marks, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "at", "step")
        .select("conv_id", *fields)
        .mapInArrow(
            reports,
            f"conv_id {kind}, " + "".join(f"{name} bigint, " for name in COUNTS) + "audit string, repaired_sha256 string",
        )
    )
