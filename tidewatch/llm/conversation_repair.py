"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant in
turn.  For each length that this grammar allows, the given turns are aligned to
its one string of roles at least cost, as in the edit distance of Wagner and
Fischer.  A first, simple repair bounds the cost, and with it how far the
alignment can stray from the diagonal (Ukkonen's band).  Of the cheapest
alignments the one with the least audit, the string of its edits, is taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .storage import stored
from .text import joined_hashes

WHITE = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Which speaker may follow which, by the first letters of their roles.
LEGAL_PAIRS = {"su", "ua", "au"}
FAR = 1 << 40


class Alignment:
    """Least costs of finishing a conversation from turn i with ``left`` roles still to fill.

    The role to fill next is user where ``left`` is even and assistant where it
    is odd, so one table serves all lengths.  Each row has a second line of
    costs, for when a system turn is to come before those roles.  Only cells that
    a repair within the bound can reach are kept, and of the rows only about
    their square root; the others are worked out again in blocks when read.
    """

    def __init__(self, initials: str, faults: list[int]):
        self.initials, self.faults, self.n = initials, faults, len(initials)
        bound = self.simple_cost()
        # a system turn fills no role of its own, so one cell more below
        self.below, above = bound // DELETE + 1, bound // INSERT
        self.steps = np.arange(self.below + above + 1, dtype=np.int64)
        self.block = math.isqrt(self.n) + 1
        left = self._left(self.n)
        row = np.stack([np.where(left >= 0, left * INSERT, FAR), np.full(len(left), FAR)])
        self.kept, self.read = {self.n: row}, {}
        for i in range(self.n - 1, -1, -1):
            row = self._row(i, row)
            if i % self.block == 0:
                self.kept[i] = row

    def simple_cost(self) -> int:
        """The cost of a repair that looks one turn ahead, or of deleting everything if that is less."""
        cost = filled = 0
        for i, fault in enumerate(self.faults):
            role = "ua"[filled % 2]
            if fault in (BLANK, DUPLICATE) or (self.initials[i] != role and self.initials[i + 1:i + 2] == role):
                cost += DELETE
            else:
                cost += self.keeping(i, role)
                filled += 1
        return min(cost + filled % 2 * INSERT, DELETE * self.n)

    def _left(self, i: int) -> np.ndarray:
        """The numbers of roles still to fill that row i has cells for."""
        return self.steps + (self.n - i - self.below)

    def keeping(self, i: int, role: str) -> int:
        """What it costs to let turn i fill ``role``."""
        if self.faults[i] in (BLANK, DUPLICATE) or (role == "s" != self.initials[i]):
            return FAR
        return (self.initials[i] != role) * REROLE + (self.faults[i] == TRUNCATED) * CUT_OFF

    def _row(self, i: int, after: np.ndarray) -> np.ndarray:
        left = self._left(i)
        same = np.append(after[:, 1:], [[FAR], [FAR]], axis=1)  # the next row's costs for as many roles left
        row = same + DELETE
        row[0] = np.minimum(row[0], after[0] + np.where(left % 2 == 0, self.keeping(i, "u"), self.keeping(i, "a")))
        row[1] = np.minimum(row[1], same[0] + self.keeping(i, "s"))
        row[:, left < 0] = FAR
        # an inserted turn leaves one role less to fill in the same row
        row[0] = np.minimum.accumulate(row[0] - self.steps * INSERT) + self.steps * INSERT
        return np.minimum(row, FAR)

    def costs(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        if i not in self.read:
            start = i - i % self.block
            end = min(self.n, start + self.block)
            row, self.read = self.kept[end], {}
            for k in range(end - 1, start, -1):
                row = self.read[k] = self._row(k, row)
        return self.read[i]

    def cost(self, i: int, left: int, system: int) -> int:
        at = left - (self.n - i - self.below)
        return int(self.costs(i)[system, at]) if left >= 0 and 0 <= at < len(self.steps) else FAR

    def _edits(self, i: int, left: int, system: int) -> Iterator[tuple[str, tuple[int, int]]]:
        """The edits that lie on a cheapest way from here, each with what is then left to fill."""
        now = self.cost(i, left, system)
        if i < self.n and now == DELETE + self.cost(i + 1, left, system):
            yield "D", (left, system)
        if left and not system and now == INSERT + self.cost(i, left - 1, 0):
            yield "I", (left - 1, 0)
        role, then = ("s", left) if system else ("ua"[left % 2], left - 1)
        if i < self.n and then >= 0 and now == self.keeping(i, role) + self.cost(i + 1, then, 0):
            yield "K" if self.initials[i] == role else "R", (then, 0)

    def best(self) -> tuple[int, str]:
        """The cost and the audit of the cheapest repair, over all lengths that the grammar allows.

        Lengths of equal cost are followed together, by the least edit that one of them can take.
        """
        left, costs = self._left(0), self.costs(0)
        costs = np.where((left >= [[0], [1]]) & (left % 2 == 0), costs, FAR)
        least = int(costs.min())
        tied = {(int(left[at]), int(system)) for system, at in np.argwhere(costs == least)}
        audit, i = [], 0
        while i < self.n or (0, 0) not in tied:
            edits = [found for state in tied for found in self._edits(i, *state)]
            edit = min(letter for letter, _ in edits)
            tied = {state for letter, state in edits if letter == edit}
            audit.append(edit)
            i += edit != "I"
        return least, "".join(audit)


def repaired_roles(initials: str, audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation: its place among the given turns and its new role, None where it has none."""
    left, at, out = len(audit) - audit.count("D"), 0, []
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else ("user", "assistant")[left % 2]
            out.append((None if edit == "I" else at, role))
            left -= 1
        at += edit != "I"
    return out


def _said(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with empty texts for nulls, and a hash of what was said by whom."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("said"))


_AUDITS = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("turns", pa.list_(pa.struct([("said", pa.binary()), ("role", pa.string())])))])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its turns (conv_id, said, initial, fault) in order."""
    def row(conv: int, said: list[bytes], initials: list[str], faults: list[int]) -> dict:
        seen: set[bytes] = set()
        for i, what in enumerate(said):
            if faults[i] != BLANK and what in seen:
                faults[i] = DUPLICATE
            seen.add(what)
        cost, audit = Alignment("".join(initials), faults).best()
        return {"conv_id": conv, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED), "cost": cost, "audit": audit,
                "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
                "turns": [{"said": None if at is None else said[at], "role": role}
                          for at, role in repaired_roles("".join(initials), audit)]}

    current, held = None, ([], [], [])
    for batch in batches:
        done = []
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv != current:
                if current is not None:
                    done.append(row(current, *held))
                current, held = conv, ([], [], [])
            for values, value in zip(held, turn, strict=True):
                values.append(value)
        yield pa.RecordBatch.from_pylist(done, _AUDITS)
    if current is not None:
        yield pa.RecordBatch.from_pylist([row(current, *held)], _AUDITS)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row a conversation: what is wrong with it and the cheapest edits that mend it.

    Turns (conv_id, turn, role, text) are taken by number, null first, then
    role, then a hash of the text.  Returns gaps (missing turn numbers), blank,
    duplicate and truncated (turns by their first fault: no text, said before,
    no end of a sentence), illegal (neighbours that may not follow each other),
    cost, audit (the edits in order: Keep, Rerole, Delete, Insert) and turns
    (what the repaired conversation consists of).

    A null role or text is an empty one; rows without conv_id are left out;
    other columns are ignored; an empty table has no rows.  Only hashes and
    single letters of a conversation's turns meet in a task, not their texts.
    """
    given = _said(turns)
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    # a role without letters gets a blank as its first one, which no other role has
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    flags = given.select("conv_id", "turn", "role", "said", initial.alias("initial"), fault.alias("fault"))
    ordered = flags.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "said")
    audits = ordered.select("conv_id", "said", "initial", "fault").mapInArrow(_judged, from_arrow_schema(_AUDITS))
    numbers = given.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return stored(audits.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"), "audits")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, numbered from 0.

    ``audits`` is what ``conversation_audits`` found for ``turns``.  Inserted turns have an empty text.
    """
    places = audits.select("conv_id", F.posexplode("turns").alias("turn", "new")).select(
        "conv_id", "turn", "new.said", F.col("new.role").alias("_role"))
    texts = _said(turns).drop("turn").dropDuplicates(["conv_id", "said"])
    return places.join(texts, ["conv_id", "said"], "left").select(
        "conv_id", "turn", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """``conversation_audits`` without the turns, but with repaired_sha256 of the repaired ``role:text`` lines."""
    audits = conversation_audits(turns)
    lines = repaired_turns(turns, audits).select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = joined_hashes(lines, "conv_id", "turn", "line", "\n", "repaired_sha256")
    return audits.drop("turns").join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
