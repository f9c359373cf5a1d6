"""Finds structural faults in conversations and repairs them at the least cost.

A valid transcript is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  ``plan_repairs`` chooses edits for each conversation, ``repaired_turns``
applies them.  An edit is one letter of the plan's ``audit``:

* ``K`` keeps a turn, at no cost; ``R`` gives it the role that is due, for 3;
* ``D`` deletes a turn, for 4: always a blank one, or one that repeats an earlier turn;
* ``I`` inserts an empty turn of the role that is due, for 3;
* a turn that breaks off and is not deleted costs 3 more.

Turns are taken by ``turn``, null first; those that share one by role and a digest of their
text.  Null roles and texts count as empty, and a role by its first letter.  A conversation
is planned from two letters a turn and repaired as a stream of rows, so that a very long one
needs no more memory than its audit; its texts are never gathered.  Empty tables give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
LEGAL_PAIRS = {"su", "ua", "au"}

#: Order of a conversation's turns; ascending puts nulls first.
_IN_ORDER = ["turn", "role", "digest"]

#: What stands before the next turn: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURNS = "conv_id long, step long, edit string, role string, text string"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up ``turn`` after ``state``: letter, cost and the state after it."""
    yield "D", DELETE, state
    if turn == "x":
        return
    own, extra = turn.lower(), CUT_OFF * turn.isupper()
    due = "a" if state == USER else "u"
    if own == due or own == "s" and state == NOTHING:
        yield "K", extra, _AFTER[own]
    yield "R", extra + REROLE, _AFTER[due]


def _lower_bounds(turns: str) -> list[list[int]]:
    """The least that the turns from each one on cost after each state, if a transcript
    could stop anywhere."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        now = [min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        now[USER], now[ASSISTANT] = min(now[USER], INSERT + now[ASSISTANT]), min(now[ASSISTANT], INSERT + now[USER])
        bounds.append([min(now[s], INSERT + now[USER]) for s in (NOTHING, SYSTEM)] + now[USER:])
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, of equal ones the first in ASCII order.

    ``turns`` has a letter for each turn: the initial of its role, or ``o`` if that is none
    of ``s``, ``u`` and ``a``; a capital if the text breaks off; ``x`` if the turn must go.

    Depth-first branch and bound.  Edits are tried in ASCII order, so a prefix that reaches a
    turn and state at no less cost than an earlier one can't lead to a better audit: the table
    of the cheapest prefixes drops it.  Two insertions complete any transcript, which limits
    the cost before a first repair is found.
    """
    bounds = _lower_bounds(turns)
    limit = bounds[0][NOTHING] + 2 * INSERT
    reached = [[limit + 1] * 4 for _ in bounds]
    audit: list[str] = []
    incumbent = (limit + 1, "")
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] > limit or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        audit[depth:] = edit
        if at == len(turns) and state in (NOTHING, ASSISTANT):
            incumbent, limit = (cost, "".join(audit)), cost - 1
            continue
        branches = [(at, ASSISTANT if state == USER else USER, cost + INSERT, len(audit), "I")]
        if at < len(turns):
            branches += [(at + 1, to, cost + more, len(audit), letter) for letter, more, to in _edits(turns[at], state)]
        stack += sorted(branches, key=lambda branch: branch[-1], reverse=True)
    return incumbent


def _ordered(conversations: DataFrame, *more: Column) -> DataFrame:
    """The columns that order and describe turns; ``more`` are added to them."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("digest"), *more)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 500)):
        yield pa.RecordBatch.from_arrays([pa.array(column, schema.field(name).type) for name, column in zip(names, zip(*some))], schema=schema)


_ARROW = {"long": pa.int64(), "string": pa.string()}


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest edits.

    ``gaps`` counts turn numbers missing between the first and the last.  Each turn counts
    under its first fault: ``blank``, ``duplicate`` (role and text occurred earlier) or
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  ``illegal`` counts neighbours whose
    roles may not follow each other.
    """
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), -1, 1)
    rows = _ordered(conversations, last.alias("last")).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("last") == "", "b").when(nth > 1, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    marked = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *_IN_ORDER)

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        common = lru_cache(100_000)(cheapest_edits)  # short conversations are much alike
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            initials, faults, first, seen, distinct = bytearray(), bytearray(), None, None, 0
            for _, turn, role, found in turns:
                initials += role[:1].encode() if role[:1] in _AFTER else b"o"
                faults += found.encode()
                if turn is not None and turn != seen:
                    first, seen, distinct = turn if first is None else first, turn, distinct + 1
            roles, found = initials.decode(), faults.decode()
            letters = "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, found))
            cost, audit = (common if len(letters) < 50 else cheapest_edits)(letters)
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            yield conv_id, seen - first + 1 - distinct if distinct else 0, *(found.count(f) for f in "bdt"), illegal, cost, audit

    schema = _arrow_schema(_PLAN)
    return marked.select("conv_id", "turn", "role", "fault").mapInArrow(lambda batches: _batches(plans(batches), schema.names, schema), _PLAN)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` leave of ``conversations``: ``step`` from 0, ``edit``, role, text.

    A conversation's turns come out together and in order.  One without a plan is left out.
    """
    turns = _ordered(conversations, F.coalesce("text", F.lit("")).alias("text")).withColumn("is_turn", F.lit(1))
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("is_turn"))
    stream = turns.unionByName(heads, allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_IN_ORDER)

    def edited(turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        _, is_turn, _, audit = next(turns)
        if is_turn:
            return
        before = ""
        for letter in audit:
            due = "assistant" if before == "u" else "user"
            _, _, role, text = (None, None, due, "") if letter == "I" else next(turns)
            if letter != "D":
                role = due if letter == "R" else role
                before = role[:1]
                yield letter, role, text

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            for step, turn in enumerate(edited(turns)):
                yield conv_id, step, *turn

    schema = _arrow_schema(_TURNS)
    return stream.select("conv_id", "is_turn", "role", "text").mapInArrow(lambda batches: _batches(repaired(batches), schema.names, schema), _TURNS)
