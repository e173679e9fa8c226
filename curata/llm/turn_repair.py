"""Repair of broken conversations by generalised LR parsing with weighted edits.

The role grammar allows an optional system turn and then pairs of a user and an assistant turn:

    conversation -> "" | pairs | system pairs        pairs -> user assistant | pairs user assistant

The parser reads a conversation's turns with every edit at once: keep a turn, give it another
role, delete it, or insert an empty one before it. The stacks that result share what lies beneath
them. As the grammar recurses only to the left, they form a graph of eight nodes, which is laid
out once below. Where two edits lead to the same stack top, the cheaper one stays, and of equally
cheap ones that with the lesser audit, the string of the edits' initials.

Two audits of the same turns never start one another unless they are equal, as both end with an
edit of the last turn. So it is enough to keep the rank of each top's audit, not the string.

Turns are parsed in parts of up to 1000. A part of a longer conversation is first reduced to the
cheapest way between each pair of tops, and these tables settle the tops at the parts' ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.operators.keys import row_numbers

PART_TURNS, ROWS_PER_BATCH = 1000, 2000
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
PAIRS = ("ua", "au")

# The grammar's LR table: states 0 start, 1 system, 2 user, 3 user assistant, 4 pairs,
# 5 system pairs, 6 pairs user, 7 pairs user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
REDUCE = {3: 2, 7: 3}  # number of symbols that the finished rule for pairs takes off
GOTO = {0: 4, 1: 5}
ACCEPT = {0, 4, 5}

#: An edited turn: cost, edits' initials, and the roles of the turns inserted before it.
Move = tuple[int, str, tuple[str, ...]]
#: By stack top after a turn, the ways to get there: top before it, cost, edits' initials.
Step = dict[int, list[tuple[int, int, str]]]


def push(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after shifting a turn with the initial ``role`` and reducing; None where it's illegal."""
    if (stack[-1], role) not in SHIFT:
        return None
    stack += (SHIFT[stack[-1], role],)
    if stack[-1] in REDUCE:
        stack = stack[: -REDUCE[stack[-1]]]
        stack += (GOTO[stack[-1]],)
    return stack


def _stack_graph() -> tuple[list[tuple[int, ...]], dict[tuple[int, str], int]]:
    """Every stack that the grammar can reach, and the one that each role leads to."""
    stacks, edges = [(0,)], {}
    for top, stack in enumerate(stacks):
        for role in ROLES:
            after = push(stack, role)
            if after:
                if after not in stacks:
                    stacks.append(after)
                edges[top, role] = stacks.index(after)
    return stacks, edges


STACKS, EDGES = _stack_graph()
TOPS, END = range(len(STACKS)), len(STACKS)


def _insertions(top: int) -> dict[int, Move]:
    """The cheapest insertions that lead from ``top`` to each other top."""
    found = {top: (0, "", ())}
    for _ in TOPS:
        for at, (cost, audit, roles) in list(found.items()):
            for role in "ua":
                after = EDGES.get((at, role))
                if after is not None:
                    found[after] = min(found.get(after, (cost + INSERT + 1,)), (cost + INSERT, audit + "I", (*roles, role)))
    return found


INSERTIONS = {top: _insertions(top) for top in TOPS}


@cache
def moves(role: str, fault: str | None) -> dict[tuple[int, int], tuple[Move, str | None]]:
    """By tops before and after a turn, the cheapest edit and the turn's new role (None: deleted)."""
    out: dict = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for top in TOPS:
        for at, (cost, audit, roles) in INSERTIONS[top].items():
            ways = [(at, (cost + DELETE, audit + "D", roles), None)]
            if fault not in ("blank", "duplicate"):
                ways += [(EDGES.get((at, r)), (cost + extra + (0 if r == role else REROLE), audit + ("K" if r == role else "R"), roles), r)
                         for r in ROLES if r == role or r != "s"]
            for after, move, new in ways:
                if after is not None and ((top, after) not in out or move < out[top, after][0]):
                    out[top, after] = move, new
    return out


@cache
def step(role: str, fault: str | None) -> Step:
    """The moves of a turn, by the top that they lead to."""
    out: Step = {}
    for (top, after), ((cost, audit, _), _) in moves(role, fault).items():
        out.setdefault(after, []).append((top, cost, audit))
    return out


#: After the last turn: insert what is missing and accept.
LAST: Step = {END: [(top, *min(found[at][:2] for at in found if STACKS[at][-1] in ACCEPT)) for top, found in INSERTIONS.items()]}


def ways(steps: list[Step], first: int = 0) -> tuple[dict[int, tuple[int, int]], list[dict[int, tuple[int, str]]]]:
    """Cost and audit rank of each top reached from ``first``, and how each step got to its tops."""
    reached, back = {first: (0, 0)}, []
    for turn in steps:
        best = {}
        for after, origins in turn.items():
            found = [(reached[top][0] + cost, reached[top][1], audit, top) for top, cost, audit in origins if top in reached]
            if found:
                best[after] = min(found)
        ranks = {key: n for n, key in enumerate(sorted({(rank, audit) for _, rank, audit, _ in best.values()}))}
        reached = {after: (cost, ranks[rank, audit]) for after, (cost, rank, audit, _) in best.items()}
        back.append({after: (top, audit) for after, (_, _, audit, top) in best.items()})
    return reached, back


def trace(back: list[dict[int, tuple[int, str]]], last: int) -> tuple[list[int], str]:
    """The tops passed on the way to ``last``, and the audit of that way."""
    tops, audits = [last], []
    for origins in reversed(back):
        top, audit = origins[tops[-1]]
        tops.append(top)
        audits.append(audit)
    return tops[::-1], "".join(reversed(audits))


def part_table(turns: list[tuple[str, str | None]]) -> list[tuple[int, int, int, str]]:
    """The cheapest way through a part between each pair of tops: before, after, cost, audit."""
    out = []
    for first in TOPS:
        reached, back = ways([step(*t) for t in turns], first)
        out += [(first, last, cost, trace(back, last)[1]) for last, (cost, _) in reached.items()]
    return out


TURN = pa.schema({
    "conv_id": pa.int64(), "at": pa.int64(), "nth": pa.int32(), "turn": pa.int64(), "old_role": pa.string(), "fault": pa.string(),
    "edit": pa.string(), "cost": pa.int64(), "role": pa.string(), "text": pa.string(),
})
TURN_DDL = "conv_id long, at long, nth int, turn long, old_role string, fault string, edit string, cost long, role string, text string"


def _repaired(rows: list[dict]) -> Iterator[tuple]:
    """The rows of one part with their edits, inserted turns included."""
    head, is_end = rows[0], rows[-1]["at"] == rows[-1]["size"] - 1
    turns = [((r["role"] or "")[:1], r["fault"]) for r in rows]
    _, back = ways([step(*t) for t in turns] + [LAST] * is_end, head["first"] or 0)
    tops, _ = trace(back, END if is_end else head["last"])
    for r, turn, before, after in zip(rows, turns, tops, tops[1:], strict=False):
        (cost, audit, inserted), new = moves(*turn)[before, after]
        for n, role in enumerate(inserted):
            yield r["conv_id"], r["at"], n, None, None, None, "I", INSERT, ROLES[role], ""
        role = r["role"] if audit[-1] == "K" else new and ROLES[new]
        yield r["conv_id"], r["at"], len(inserted), r["turn"], r["role"], r["fault"], audit[-1], cost - INSERT * len(inserted), role, r["text"]
    if is_end:
        at = min((INSERTIONS[tops[-2]][t] for t in INSERTIONS[tops[-2]] if STACKS[t][-1] in ACCEPT), key=lambda m: m[:2])
        for n, role in enumerate(at[2]):
            yield rows[-1]["conv_id"], rows[-1]["at"] + 1, n, None, None, None, "I", INSERT, ROLES[role], ""


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "") if isinstance(row[-1], str) else 0
        if len(held) == ROWS_PER_BATCH or size > 1 << 24:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[Iterator[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
        yield group


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order (at, from 0 in each conversation of ``size`` turns) with the first fault of each.

    ``blank`` has no character but white space, ``duplicate`` repeats role and text of an earlier turn,
    and ``truncated`` doesn't end in ``.``, ``!`` or ``?``.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).filter("conv_id is not null")
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    same = F.sha2(F.concat_ws(":", "conv_id", F.length("role"), "role", "text"), 256)
    ranked = stored(row_numbers(turns, order).withColumn("same", same), "ranked_turns")
    sizes = stored(ranked.groupBy("conv_id").agg(F.min("rank").alias("begin"), F.count("*").alias("size")), "conversations")
    firsts = stored(ranked.groupBy("same").agg(F.min("rank").alias("earliest"), F.count("*").alias("copies")), "first_turns")
    placed = join_groups(stored(join_groups(ranked, sizes, "conv_id", "size"), "placed_turns"), firsts, "same", "copies")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("rank") > F.col("earliest"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.select("conv_id", (F.col("rank") - F.col("begin")).alias("at"), "size", "turn", "role", "text", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) with the cheapest edits that mend them.

    Returns a row per turn and per inserted turn, in the order of conv_id, at and nth: turn, old_role,
    fault, edit (K keep, R new role, D delete, I insert), its cost, and the new role and text (no role
    when deleted). Blank and repeated turns are always deleted. Turns are taken by number, null first,
    ties by role and text. A null role or text counts as a space; rows without conv_id are left out.
    """
    placed = stored(with_faults(turns).withColumn("part", F.floor(F.col("at") / PART_TURNS)), "turns_with_faults")

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "conv_id", "part"):
            rows = list(group)
            table = part_table([(r["role"][:1], r["fault"]) for r in rows])
            columns = [[rows[0]["conv_id"]] * len(table), [rows[0]["part"]] * len(table), *zip(*table, strict=True)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.string()], strict=True)], ["conv_id", "part", "before", "after", "cost", "audit"])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "conv_id"):
            steps, parts = [], []
            for part, rows in groupby(group, key=lambda r: r["part"]):
                steps.append({})
                parts.append(part)
                for r in rows:
                    conv = r["conv_id"]
                    steps[-1].setdefault(r["after"], []).append((r["before"], r["cost"], r["audit"]))
            tops, _ = trace(ways([*steps, LAST])[1], END)
            columns = [[conv] * len(parts), parts, tops[: len(parts)], tops[1 : len(parts) + 1]]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["conv_id", "part", "first", "last"])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for group in _groups(batches, "conv_id", "part") for row in _repaired(list(group))), TURN)

    def by_part(df: DataFrame) -> DataFrame:
        return df.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")

    long = by_part(placed.filter(F.col("size") > PART_TURNS).select("conv_id", "part", "at", F.substring("role", 1, 1).alias("role"), "fault"))
    long = long.mapInArrow(tables, "conv_id long, part long, before long, after long, cost long, audit string")
    states = long.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(ends, "conv_id long, part long, first long, last long")
    joined = by_part(placed.join(stored(states, "part_tops"), ["conv_id", "part"], "left"))
    return joined.mapInArrow(edited, TURN_DDL)


def summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result.

    Returns conv_id, gaps (numbers missing between the first and last turn), the numbers of blank,
    duplicate and truncated turns, illegal (neighbours whose roles may not follow each other), cost,
    audit, and repaired_sha256, the digest of the repaired ``role:text`` lines. A conversation's rows
    pass one task in order, as its digest needs; only the audit is held.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema({"conv_id": pa.int64(), **dict.fromkeys(counts, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})

    def one(rows: Iterator[dict]) -> tuple:
        n = dict.fromkeys(counts, 0)
        audit, text, kept = [], hashlib.sha256(), 0
        lowest = highest = role = None
        seen = 0
        for r in rows:
            audit.append(r["edit"])
            n["cost"] += r["cost"]
            if r["edit"] != "I":
                if r["fault"]:
                    n[r["fault"]] += 1
                if role is not None:
                    n["illegal"] += role + r["old_role"][:1] not in ("su", *PAIRS)
                role = r["old_role"][:1]
                if r["turn"] is not None:
                    seen += r["turn"] != highest
                    lowest, highest = r["turn"] if lowest is None else lowest, r["turn"]
            if r["edit"] != "D":
                text.update(f"{chr(10) * bool(kept)}{r['role']}:{r['text']}".encode())
                kept += 1
        n["gaps"] = highest - lowest + 1 - seen if seen else 0
        return r["conv_id"], *n.values(), "".join(audit), text.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((one(group) for group in _groups(batches, "conv_id")), schema)

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
    return rows.mapInArrow(run, ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"]))
