"""Repair of conversations whose turns are out of order, repeated, cut off or missing.

A sound conversation is empty, or it has an optional system message followed by pairs of
a user's and an assistant's message. Each message can be kept, given another role or
deleted, and empty messages can be inserted. The cheapest edits are found by a
depth-first branch and bound with an explicit stack: bounds on what the messages behind
a node cost at least, the best complete repair so far, and a table of the least cost
that has reached each node cut all worse prefixes off, until the best is proved.

One task sees all messages of a conversation in order, but it holds only a few bytes of
each. The texts pass it in a second run, next to the edits found in the first.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored

#: What stands before the next message: nothing, a system message, a user's, an assistant's.
START, OPENED, ASKED, ANSWERED = range(4)
#: The state that a kept role leads to, by its initial; other steps are not allowed.
FOLLOWS = {"s": {START: OPENED}, "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
#: The state after a message with the role that is due, and that role.
DUE = (ASKED, ASKED, ANSWERED, ASKED)
DUE_ROLE = ("user", "user", "assistant", "user")
RIGHT_PAIRS = ("su", "ua", "au")

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_NEVER = 1 << 60


def _steps(initial: str, fault: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one message in a state: letter, cost, and the state after it."""
    yield "D", DELETE_COST, state
    if fault in (SOUND, TRUNCATED):
        left = TRUNCATED_COST * (fault == TRUNCATED)
        follows = FOLLOWS.get(initial, {}).get(state)
        if follows is not None:
            yield "K", left, follows
        yield "R", left + RENAME_COST, DUE[state]


def _bounds(initials: str, faults: bytes) -> array:
    """What the messages from each one on cost at least, for every state before it."""
    bounds = array("q", bytes(32 * (len(faults) + 1)))
    later = [0, _NEVER, _NEVER, 0]
    for i in range(len(faults), -1, -1):
        if i < len(faults):
            later = [min(cost + later[after] for _, cost, after in _steps(initials[i], faults[i], s)) for s in range(4)]
        for _ in range(2):  # a message may be inserted in any state, and another after it
            later = [min(later[s], INSERT_COST + later[DUE[s]]) for s in range(4)]
        bounds[4 * i : 4 * i + 4] = array("q", later)
    return bounds


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits, of equally cheap ones the first in ASCII order.

    ``initials`` has the first letter of every role and ``faults`` the fault of every
    message. The edits are K (keep), R (give the role that is due), D (delete) and
    I (insert a message with the role that is due).
    """
    n, bounds = len(faults), _bounds(initials, faults)
    best_cost, best = _NEVER, ""
    reached: dict[int, int] = {}
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]  # depth, last edit, messages done, state, cost
    while stack:
        depth, edit, i, state, cost = stack.pop()
        # Equally cheap branches are tried in ASCII order, so a later one must be cheaper.
        if cost + bounds[4 * i + state] >= best_cost or reached.get(4 * i + state, _NEVER) <= cost:
            continue
        reached[4 * i + state] = cost
        path[max(depth - 1, 0) :] = [edit] if edit else []
        if i == n and state in (START, ANSWERED):
            best_cost, best = cost, "".join(path)
            continue
        ahead = [(depth + 1, "I", i, DUE[state], cost + INSERT_COST)]
        if i < n:
            ahead += [(depth + 1, e, i + 1, after, cost + c) for e, c, after in _steps(initials[i], faults[i], state)]
        stack += sorted(ahead, key=lambda x: (x[4] + bounds[4 * x[2] + x[3]], x[1]), reverse=True)
    return best_cost, best


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of counts, cost and edits for each conversation of the sorted messages."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def closed(conversation, turns, initials, faults) -> tuple:
        low, high, distinct = turns
        gaps = high - low + 1 - distinct if distinct else 0
        pairs = zip(initials, initials[1:], strict=False)
        counts = [faults.count(k) for k in (BLANK, DUPLICATE, TRUNCATED)]
        return conversation, gaps, *counts, sum(a + b not in RIGHT_PAIRS for a, b in pairs), *cheapest_edits("".join(initials), bytes(faults))

    current, turns, initials, faults, seen = None, [0, 0, 0], [], bytearray(), set()
    kind = None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conversation, turn, initial, digest, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "digest", "fault")), strict=True):
            if faults and conversation != current:
                done.append(closed(current, turns, initials, faults))
                turns, initials, faults, seen = [0, 0, 0], [], bytearray(), set()
            current = conversation
            if turn is not None:
                turns = [turns[0] if turns[2] else turn, turn, turns[2] + (not turns[2] or turn != turns[1])]
            initials.append(initial)
            faults.append(DUPLICATE if fault != BLANK and digest in seen else fault)
            seen.add(digest)
        if done:
            yield _table(done, names, kind)
    if faults:
        yield _table([closed(current, turns, initials, faults)], names, kind)


def _table(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    """Rows whose first column is of type ``kind``."""
    columns = list(zip(*rows, strict=True))
    return pa.record_batch([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names)


def _ordered(messages: DataFrame, *before: str) -> DataFrame:
    """Each conversation's messages together in one task and in order; ties in ``turn`` go by role and text."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *before, F.asc_nulls_first("turn"), "role", "digest")


def _messages(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))


def _fault() -> Column:
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest way to mend it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. A message has at
    most one fault: blank; duplicate (its role and text came before); or truncated (it
    doesn't end in a full stop, exclamation or question mark).

    Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles
    don't follow each other), ``cost`` and ``audit`` (the edits' initials, see
    ``cheapest_edits``). NULL roles and texts count as empty, NULL turns come first and
    leave no gap, and messages without ``conv_id`` form one conversation.
    """
    rows = _ordered(_messages(conversations).withColumn("fault", _fault()).drop("text").withColumn("initial", F.rpad(F.substring("role", 1, 1), 1, " ")))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return rows.select("conv_id", "turn", "initial", "digest", "fault").mapInArrow(_judge, f"conv_id {kind}, {counts}, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The messages left by the edits: conversation, role, text. Each conversation begins with a row of two NULLs."""
    current, edits, at, state = None, "", 0, START

    def inserted():
        nonlocal at, state
        while edits[at : at + 1] == "I":
            yield current, DUE_ROLE[state], ""
            at, state = at + 1, DUE[state]

    for batch in batches:
        for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                yield from inserted()
                current, edits, at, state = conversation, audit, 0, START
                yield current, None, None
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == "K":
                yield current, role, text
                state = FOLLOWS[role[0]][state]
            elif edit == "R":
                yield current, DUE_ROLE[state], text
                state = DUE[state]
    yield from inserted()


def _with_edits(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation's edits, followed by its messages."""
    messages = _messages(conversations).withColumn("audit", F.lit(None).cast("string")).withColumn("body", F.lit(1))
    edits = repairs.select("conv_id", "audit", F.lit(0).alias("body"))
    return _ordered(edits.unionByName(messages, allowMissingColumns=True), "body").select("conv_id", "audit", "role", "text")


def repaired_messages(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, position = [], 0
        for conversation, role, text in _edited(batches):
            if role is None:
                position = 0
                continue
            rows.append((conversation, position, role, text))
            position += 1
            if len(rows) == 1000:
                yield _table(rows, names, kind)
                rows = []
        if rows:
            yield _table(rows, names, kind)

    names, field = ["conv_id", "position", "role", "text"], conversations.schema["conv_id"].dataType
    kind = _arrow_type(field)
    return _with_edits(conversations, repairs).mapInArrow(write, f"conv_id {field.simpleString()}, position long, role string, text string")


def _arrow_type(field) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field)


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The SHA-256 of each mended conversation, its messages written as lines ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sha, separator = [], None, ""
        for conversation, role, text in _edited(batches):
            if role is None:
                if sha:
                    rows.append((current, sha.hexdigest()))
                current, sha, separator = conversation, hashlib.sha256(), ""
                if len(rows) == 1000:
                    yield _table(rows, names, kind)
                    rows = []
                continue
            sha.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if sha:
            yield _table([*rows, (current, sha.hexdigest())], names, kind)

    names, field = ["conv_id", "repaired_sha256"], conversations.schema["conv_id"].dataType
    kind = _arrow_type(field)
    return _with_edits(conversations, repairs).mapInArrow(digest, f"conv_id {field.simpleString()}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` with the digest of every mended conversation."""
    repairs = stored(plan_repairs(conversations), "conversation-repairs")
    digests = repaired_digests(conversations, repairs).withColumnRenamed("conv_id", "_conv_id")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
