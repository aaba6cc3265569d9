"""Repair of conversations: the cheapest edits that make the roles alternate.

A good conversation is empty, or may start with a system turn, after which user and
assistant take turns and the assistant has the last word. A dynamic program finds the
cheapest edits: how much it costs to finish from each state, worked out backwards.
It keeps these costs only at checkpoints, about as many as the square root of the
number of turns, and works out each stretch again while it walks forward through it.

Turns are sorted by Spark into pieces of limited size, and texts stay in their pieces:
only one byte for each turn of a conversation meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import arrow_schema, quoted, written

PIECE_TURNS = 500
PIECE_CHARS = 1 << 16
WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: A turn's code: 4 times its fault, plus the place of its role's initial.
INITIALS = "sua"
SOUND, CUT_OFF, REPEATED, BLANK = range(4)

#: States: at the start, after the system turn, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or re-roled turn, and after a turn whose role is s, u, a or another.
MADE = [USER, USER, ASSISTANT, USER]
KEPT = [[SYSTEM, USER, None, None], [None, USER, None, None], [None, None, ASSISTANT, None], [None, USER, None, None]]
ROLES = {USER: "user", ASSISTANT: "assistant"}

_PIECE = "conv_id {id}, piece long, codes binary, low long, high long, distinct long, {turns}"
_TURNS = "turns array<struct<role: string, text: string>>"
_REPORT = (
    "report struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, "
    "cost: bigint, audit: string>"
)


def _inserting(costs: list[float]) -> tuple[float, ...]:
    """Costs to finish from each state, when turns may be inserted before going on."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


END = _inserting([0, inf, inf, 0])


def _before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to finish from before a turn, given those from after it."""
    fault, role = divmod(code, 4)
    if fault > CUT_OFF:
        return _inserting([DELETE + c for c in after])
    extra = TRUNCATED if fault == CUT_OFF else 0
    return _inserting([
        min(DELETE + after[s], REROLE + extra + after[MADE[s]], inf if KEPT[s][role] is None else extra + after[KEPT[s][role]])
        for s in range(4)
    ])


def cheapest_edits(codes: bytes) -> tuple[int, list[str], list[int]]:
    """Least cost, the edits up to and with each turn (and those at the end), and the state before each.

    Edits are D (delete), I (insert), K (keep) and R (re-role); of equally cheap
    ones the first in alphabetical order is taken.
    """
    step = isqrt(len(codes)) + 1
    checkpoints = {len(codes): END}
    costs = END
    for i in range(len(codes) - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    least, state = int(costs[START]), START
    edits, states = [], []
    for first in range(0, len(codes), step):
        last = min(first + step, len(codes))
        stretch = [checkpoints[last]]
        for code in reversed(codes[first:last]):
            stretch.append(_before(code, stretch[-1]))
        for i in range(first, last):
            here, after = stretch[last - i], stretch[last - i - 1]
            fault, role = divmod(codes[i], 4)
            extra = TRUNCATED if fault == CUT_OFF else 0
            states.append(state)
            made = ""
            while True:
                if here[state] == DELETE + after[state]:
                    made += "D"
                    break
                if here[state] == INSERT + here[MADE[state]]:
                    made, state = made + "I", MADE[state]
                    continue
                kept = KEPT[state][role]
                if kept is not None and here[state] == extra + after[kept]:
                    made, state = made + "K", kept
                else:
                    made, state = made + "R", MADE[state]
                break
            edits.append(made)
    states.append(state)
    made = ""
    while END[state]:
        made, state = made + "I", MADE[state]
    return least, [*edits, made], states


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 500):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))


def _pieces(turns: DataFrame, id_type: str) -> DataFrame:
    """Sorted turns in pieces: their codes, the span of their numbers, and texts that may stay."""
    fields = _PIECE.format(id=id_type, turns=_TURNS)
    schema = arrow_schema(fields)

    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        before = None
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            rows, more = iter(rows), True
            while more:
                codes, kept, numbers, size, more = bytearray(), [], [], 0, False
                for row in rows:
                    _, turn, role, text, fault, digest = row
                    # Copies with one number stand next to each other; only the first is no repeat.
                    same = (conv_id, turn, role, digest)
                    fault, before = (REPEATED if fault < REPEATED and before == same else fault), same
                    codes.append(4 * fault + (INITIALS.find(role[:1]) if role[:1] else -1) % 4)
                    kept.append((role, text) if fault < REPEATED else None)
                    size += len(role) + len(text)
                    if turn is not None:
                        numbers.append(turn)
                    if len(codes) >= PIECE_TURNS or size >= PIECE_CHARS:
                        more = True
                        break
                if codes:
                    span = (numbers[0], numbers[-1]) if numbers else (None, None)
                    texts = [None if k is None else {"role": k[0], "text": k[1]} for k in kept]
                    yield conv_id, number, bytes(codes), *span, len(set(numbers)), texts
                    number += 1

    return turns.mapInArrow(lambda batches: _batches(run(batches), schema), fields)


def _plans(pieces: DataFrame) -> DataFrame:
    """For each piece its edits and the state before it; the first piece of a conversation has its report."""
    fields = f"piece long, edits string, state int, {_REPORT}"
    schema = arrow_schema(fields)

    def run(batches):
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            parts = list(rows)
            codes = b"".join(p[2] for p in parts)
            cost, edits, states = cheapest_edits(codes)
            spans = [(low, high, n) for *_, low, high, n in parts if n]
            distinct = sum(n for *_, n in spans) - sum(a[1] == b[0] for a, b in zip(spans, spans[1:]))
            roles = [c % 4 for c in codes]
            legal = {(0, 1), (1, 2), (2, 1)}
            faults = [sum(codes.count(4 * f + r) for r in range(4)) for f in (BLANK, REPEATED, CUT_OFF)]
            report = dict(zip(
                ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
                [spans[-1][1] - spans[0][0] + 1 - distinct if spans else 0, *faults,
                 sum(pair not in legal for pair in zip(roles, roles[1:])), cost, "".join(edits)],
            ))
            start = 0
            for part in parts:
                end = start + len(part[2])
                own = " ".join(edits[start:end] + edits[-1:] * (end == len(codes)))
                yield part[1], own, states[start], report
                start, report = end, None

    work = pieces.select("conv_id", "piece", "codes", "low", "high", "distinct")
    return work.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(lambda batches: _batches(run(batches), schema), fields)


def repaired_turns(edits: str, state: int, turns: list[dict | None]) -> list[tuple[str, str]]:
    """Role and text of the turns of a piece after its edits."""
    done = []
    for made, turn in zip(edits.split(" "), chain(turns, [None])):
        for edit in made:
            if edit == "K":
                done.append((turn["role"], turn["text"]))
                state = KEPT[state][INITIALS.find(turn["role"][0])]
            elif edit != "D":
                state = MADE[state]
                done.append((ROLES[state], "" if edit == "I" else turn["text"]))
    return done


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repaired conversations in pieces: ``conv_id``, ``piece`` (sorts them), ``turns``, ``report``.

    ``turns`` holds role and text of the piece's repaired turns. ``report``, in the
    first piece of each conversation, has the gaps in the turn numbers, the faults
    (blank, duplicate, truncated; the first that fits a turn counts), the neighbours
    with illegal roles, the cost and the edits. Deleting costs 4, and blank turns and
    repeats must go; inserting an empty turn or changing a role costs 3, and so does
    every turn that stays without an end mark (. ! ?).

    Turns are taken by number, those without one first; equal numbers by role and a
    digest of the text. A null role or text is one space. A null id is one
    conversation. Other columns are left out.
    """
    plain = turns.select(
        F.col(quoted(conv_id)).alias("conv_id"), F.col(quoted(turn)).cast("long").alias("turn"),
        F.coalesce(quoted(role), F.lit(" ")).alias("role"), F.coalesce(quoted(text), F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))
    # Where each text of a role stands first; copies are counted together before any shuffle.
    first = plain.groupBy(*(F.col(c).alias(f"first {c}") for c in ("conv_id", "role", "digest"))).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first")
    )
    same = F.expr("conv_id <=> `first conv_id` and role = `first role` and digest = `first digest`")
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(end == "", BLANK).when(~F.col("turn").eqNullSafe(F.col("first.turn")), REPEATED)
        .when(end.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    )
    judged = plain.join(first, same).select("conv_id", "turn", "role", "text", fault.alias("fault"), "digest")
    order = ["conv_id", "turn", "role", "digest"]
    id_type = plain.schema["conv_id"].dataType.simpleString()
    pieces = written(_pieces(judged.repartitionByRange(*order).sortWithinPartitions(*order), id_type), "conversation-pieces")
    done = pieces.select("conv_id", "piece", "turns").join(_plans(pieces), "piece")
    fields = f"conv_id {id_type}, piece long, {_TURNS}, {_REPORT}"
    schema = arrow_schema(fields)

    def run(batches):
        for piece, conv, texts, edits, state, report in _rows(batches):
            yield conv, piece, [dict(zip(("role", "text"), t)) for t in repaired_turns(edits, state, texts)], report

    return done.select("piece", "conv_id", "turns", "edits", "state", "report").mapInArrow(lambda batches: _batches(run(batches), schema), fields)


def repair_report(turns: DataFrame, **names: str) -> DataFrame:
    """One row for each conversation: its report and the SHA-256 of the repaired ``role:text`` lines.

    The lines of a conversation are hashed one after another, as they come sorted.
    """
    repaired = repair_conversations(turns, **names)
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {id_type}, {_REPORT}, repaired_sha256 string"
    schema = arrow_schema(fields)

    def run(batches):
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            whole, found, between = hashlib.sha256(), None, ""
            for _, _, some, report in rows:
                found = found or report
                for turn in some:
                    whole.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
            yield conv_id, found, whole.hexdigest()

    work = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return work.mapInArrow(lambda batches: _batches(run(batches), schema), fields).select("conv_id", "report.*", "repaired_sha256")
