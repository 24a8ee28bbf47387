"""Finds the cheapest edits that give a conversation a proper structure.

A proper conversation has an optional system message and then pairs of a user's and
an assistant's message.  Rows can be kept, given another role or deleted, and empty
messages can be inserted.  The cheapest edits come from a dynamic programme over the
four things that a repaired conversation can have ended with so far.  It runs from
the last row to the first, so that afterwards the edits can be read off from the
front, the first in alphabetical order wherever several are equally cheap.

The costs of the four cases, less their least, take only a few different forms.  So
the programme works by table (the method of the Four Russians): for each form and
each possible block of rows, a table made beforehand says which form comes next and
what is added to the costs.  Only while the edits are read off, a block is worked
through row by row again.

The rows of a conversation pass through one task in order, as its edits and its text
do in the result, but they are not held there: a task keeps one byte for each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, saved

#: White space at the ends of a text: space, and tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"

DELETE, CHANGE_ROLE, INSERT, TRUNCATED = 3, 2, 2, 1

#: What a repaired conversation ends with so far, and what must be added to end it well.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Kinds of rows: 0 has to go; the others are two for each first letter of a role, the second of them for truncated texts.
INITIALS = "sua"
KINDS = 1 + 2 * (len(INITIALS) + 1)
BLOCK = 4


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """``costs``, where inserting messages first isn't cheaper."""
    for _ in costs:
        costs = [min(c, INSERT + costs[FOLLOWING[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def edits_of_row(state: int, kind: int) -> list[tuple[str, int, int]]:
    """Ways to treat a row after ``state``: edit, its cost, and the state after it."""
    ways = [("D", DELETE, state)]
    if kind:
        role, truncated = divmod(kind - 1, 2)
        own = role + 1
        if own == FOLLOWING[state] or (state, own) == (START, SYSTEM):
            ways.append(("K", TRUNCATED * truncated, own))
        ways.append(("R", CHANGE_ROLE + TRUNCATED * truncated, FOLLOWING[state]))
    return ways


class Tables:
    """Forms of the costs still to come, and how rows and blocks of rows change them."""

    def __init__(self) -> None:
        self.end = with_insertions([0, 99, 99, 0])
        self.forms = [self.end]
        numbers, after, added = {self.end: 0}, [], []
        for form in self.forms:
            for kind in range(KINDS):
                costs = with_insertions([min(c + form[to] for _, c, to in edits_of_row(s, kind)) for s in range(4)])
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.forms)
                    self.forms.append(costs)
                after.append(numbers[costs])
                added.append(least)
        self.row_after = np.array(after).reshape(-1, KINDS)
        self.row_added = np.array(added).reshape(-1, KINDS)
        # A block's number has the kind of its last row in the highest place.
        self.block_after = np.arange(len(self.forms))[:, None]
        self.block_added = np.zeros_like(self.block_after)
        for _ in range(BLOCK):
            self.block_added = (self.block_added[:, :, None] + self.row_added[self.block_after]).reshape(len(self.forms), -1)
            self.block_after = self.row_after[self.block_after].reshape(len(self.forms), -1)

    @cache
    def edits(self, state: int, kind: int, form: int) -> tuple[str, int]:
        """The cheapest edits for one row after ``state``, and the state after them; ``form`` is that of the costs behind the row."""
        to_come, done = self.forms[form], ""
        before = with_insertions([min(c + to_come[to] for _, c, to in edits_of_row(s, kind)) for s in range(4)])
        while True:
            ways = [(edit, c + to_come[to], to) for edit, c, to in edits_of_row(state, kind)]
            ways.append(("I", INSERT + before[FOLLOWING[state]], FOLLOWING[state]))
            edit, _, state = min(way for way in ways if way[1] == before[state])
            done += edit
            if edit != "I":
                return done, state

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """The least cost for rows of these ``kinds``, given from the last to the first, and the edits from the first on."""
        form, cost, behind = 0, 0, []
        whole = len(kinds) - len(kinds) % BLOCK
        for at in range(0, whole, BLOCK):
            behind.append(form)
            block = 0
            for kind in kinds[at : at + BLOCK]:
                block = block * KINDS + kind
            cost += int(self.block_added[form, block])
            form = int(self.block_after[form, block])
        behind.append(form)
        for kind in kinds[whole:]:
            cost += int(self.row_added[form, kind])
            form = int(self.row_after[form, kind])
        cost += self.forms[form][START]
        state, done = START, []
        for number in range(len(behind) - 1, -1, -1):
            form, rows = behind[number], []
            for kind in kinds[number * BLOCK : (number + 1) * BLOCK]:
                rows.append((kind, form))
                form = int(self.row_after[form, kind])
            for kind, form in reversed(rows):
                edit, state = self.edits(state, kind, form)
                done.append(edit)
        while self.end[state]:
            done.append("I")
            state = FOLLOWING[state]
        return cost, "".join(done)


def _ordered(conversations: DataFrame) -> DataFrame:
    """The rows with what puts them in order: turn, role, the beginning of the text, and a digest of it."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    return conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role"), F.lit(" ")).alias("role"),
        text.alias("text"),
        F.left(text, F.lit(32)).alias("head"),
        F.md5(text).alias("digest"),
    )


_ORDER = ["turn", "role", "head", "digest"]

FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

FOUND_COLUMNS = [c.split()[0] for c in FOUND.split(", ")]


def _values(batch: pd.DataFrame) -> Iterator[tuple]:
    """Rows of a batch, with None for nulls."""
    return zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch))


def cheapest_edits(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair, from rows of conv_id, turn, role and text.

    ``gaps`` counts turns that are missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the rows with that fault (the first that applies), ``illegal`` the neighbours whose roles
    can't follow each other.  ``audit`` has a letter for each edit (Delete, Insert, Keep, Role changed).
    Rows go by turn, those without one first, and then by role and text.  A missing role or text counts as
    one space, and rows without a conv_id as one conversation.  Repeated rows are duplicates."""
    body = F.rtrim(F.col("text"), F.lit(WHITE))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    letter = F.left(F.col("role"), F.lit(1))
    rows = _ordered(conversations).select(
        "conv_id",
        *_ORDER,
        F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        F.when(letter.isin(*INITIALS), F.position(letter, F.lit(INITIALS))).otherwise(len(INITIALS) + 1).alias("letter"),
        F.row_number().over(copies).alias("copy"),
    )
    known = F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    # Of copies within one turn, the one that isn't a duplicate has to stand first.
    backward = [F.col(c).desc() for c in ("conv_id", *_ORDER, "copy")]
    rows = rows.withColumn("fault", known).repartition("conv_id").sortWithinPartitions(*backward)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, none = Tables(), object()
        conv, kinds, letters = none, bytearray(), bytearray()
        counts, turns, done = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [None, None, 0], []

        def finish() -> None:
            cost, audit = tables.repair(bytes(kinds))
            illegal = sum(before > ASSISTANT or after != FOLLOWING[before] for after, before in zip(letters, letters[1:]))
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
            done.append((conv, gaps, *counts.values(), illegal, cost, audit))

        for batch in batches:
            for own, turn, fault, letter in _values(batch):
                if own != conv:
                    if conv is not none:
                        finish()
                    conv, kinds, letters = own, bytearray(), bytearray()
                    counts, turns = dict.fromkeys(counts, 0), [None, None, 0]
                if fault:
                    counts[fault] += 1
                kinds.append(0 if fault in ("blank", "duplicate") else 2 * letter - (fault is None))
                letters.append(letter)
                if turn is not None and turn != turns[0]:
                    turns = [turn, turn if turns[1] is None else turns[1], turns[2] + 1]
            yield pd.DataFrame(done, columns=FOUND_COLUMNS)
            done.clear()
        if conv is not none:
            finish()
        yield pd.DataFrame(done, columns=FOUND_COLUMNS)

    return for_python(rows).select("conv_id", "turn", "fault", "letter").mapInPandas(repair, FOUND)


def repaired(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, role and text of every message.

    ``edits`` is what :func:`cheapest_edits` found for the same rows.  A conversation's messages stand next
    to each other in one partition, in order; one of which nothing is left has no rows.  The edits are sent
    along with the rows, before the first of their conversation, so that no conversation is held in memory."""
    first = edits.select("conv_id", F.lit(True).alias("leads"), *[F.lit(None).alias(c) for c in _ORDER], F.col("audit").alias("text"))
    rows = _ordered(conversations).withColumn("leads", F.lit(False)).unionByName(first)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("leads").desc(), *_ORDER)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, at, place, state = None, "", 0, 0, START
        for batch in batches:
            out = []
            for own, leads, role, text in _values(batch):
                if leads:
                    conv, audit, at, place, state = own, text, 0, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = SYSTEM if edit == "K" and role[:1] == "s" else FOLLOWING[state]
                        out.append((conv, place, ROLES[state] if edit == "R" else role, text))
                        place += 1
                while audit[at : at + 1] == "I":
                    state, at = FOLLOWING[state], at + 1
                    out.append((conv, place, ROLES[state], ""))
                    place += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])

    return for_python(rows).select("conv_id", "leads", "role", "text").mapInPandas(apply, "conv_id long, place long, role string, text string")


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, from the rows of :func:`repaired`: conv_id, repaired_sha256."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, running, done = None, None, []
        for batch in batches:
            for own, place, role, text in _values(batch):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = own, hashlib.sha256()
                running.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done.clear()
        if running:
            done.append((conv, running.hexdigest()))
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])

    return messages.mapInPandas(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text for every conversation in ``conv_ids``.

    A conversation without rows has no faults, no edits and the digest of an empty text."""
    edits = saved(cheapest_edits(conversations), "edits")
    found = edits.join(digests(repaired(conversations, edits)).withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    wanted = conv_ids.select(F.col("conv_id").alias("wanted")).distinct()
    nothing = {c: 0 for c in FOUND_COLUMNS[1:-1]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("wanted", "conv_id").fillna(nothing)
