"""Chat formatting with minimum-cost role repair.

A legal conversation has at most one system turn, at its start, and then user and assistant
turns in alternation, the user first. Dynamic programming over the automaton of these rules
finds the cheapest way to make a conversation legal: merge a turn into the one before it,
give a turn another role, or insert an empty turn. The repaired conversation is then rendered.

Turns are handled in parts of up to ``PART_TURNS``, unless the caller sets another size. A part of a longer conversation is first reduced to
the costs between each state before and after it; those small tables settle the states at the
part's ends, and the parts are then repaired on their own. So one endless conversation is
spread over many tasks, and its repair is still the cheapest one overall.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import join_groups, stored
from curata.operators.keys import row_numbers
from curata.session import read_table

PART_TURNS = 1000
#: The automaton: a state is the role of the last turn, "" before the first.
STATES = ("", "system", "user", "assistant")
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
ALIASES = {"human": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant", "ai": "assistant", "developer": "system"}
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 0.5, 3.0  # NAME: a role to a turn without a known one
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _moves(role: str | None) -> dict[tuple[int, int], tuple[float, tuple[str, ...], bool]]:
    """By state before and after a turn with ``role``: cost, roles inserted before it, merged or not."""
    moves = {}
    for i, state in enumerate(STATES):
        for j, new in enumerate(STATES[1:], 1):
            label = 0.0 if new == role else NAME if role is None else RELABEL
            ways = [(label + MERGE, (), True)] if state == new else []
            ways += [(label, (), False)] if new in NEXT[state] else []
            ways += [(label + INSERT, (x,), False) for x in NEXT[state] if new in NEXT[x]]
            if ways:
                moves[i, j] = min(ways)
    return moves


MOVES = {role: _moves(role) for role in (*STATES[1:], None)}
COSTS = {role: np.array([[moves.get((i, j), (np.inf,))[0] for j in range(4)] for i in range(4)]) for role, moves in MOVES.items()}


def known_role(role: str | None) -> str | None:
    """One of the three roles, or None for a null or unknown one."""
    role = (role or "").strip().lower()
    role = ALIASES.get(role, role)
    return role if role in STATES[1:] else None


def part_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of ``roles`` from each state before them to each state after."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(1)
    return total


def cheapest_path(tables: list[np.ndarray], first: int = 0, last: int | None = None) -> tuple[float, list[int]]:
    """Least cost through the tables from state ``first`` (to ``last``, if given), and the states passed."""
    cost, back = np.full(4, np.inf), []
    cost[first] = 0.0
    for table in tables:
        ways = cost[:, None] + table
        back.append(ways.argmin(0))
        cost = ways.min(0)
    state = int(cost.argmin()) if last is None else last
    total, path = float(cost[state]), [state]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return total, path[::-1]


def render(roles: list[str | None], texts: list[str | None], first: int, last: int | None, is_end: bool) -> tuple[float, str]:
    """Cost and text of repaired turns; a part that isn't the end leaves its last turn open."""
    cost, path = cheapest_path([COSTS[r] for r in roles], first, last)
    out = []
    for role, text, before, after in zip(roles, texts, path, path[1:], strict=False):
        _, inserted, merged = MOVES[role][before, after]
        text = (text or "").replace("<|im_", "<| im_")
        if merged:
            out.append(f"\n{text}")
            continue
        out.append(f"{CLOSE}\n" if before else "")
        out += [f"{OPEN}{x}\n{CLOSE}\n" for x in inserted]
        out.append(f"{OPEN}{STATES[after]}\n{text}")
    return cost, "".join(out) + (f"{CLOSE}\n" if is_end else "")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """The rows of each (conversation, part), from batches sorted by them and by position."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda r: (r["conv_id"], r["part"])):
        yield key, list(group)


def format_chats(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair and render the conversations of ``turns`` (conv_id, turn, role, text).

    Returns a row per ``part_turns`` turns of a conversation: conv_id, part (from 0), parts (the
    conversation's number of rows), n_turns, cost of the repair and the rendered chat. The chats of a
    conversation's parts, joined in order, are its whole chat. Turns are taken by number, null last, ties by role and text. Repeated rows
    count once. Null or unknown roles get the cheapest one, a null text is empty, and the marks
    of the format inside a text get a space. Rows without a conv_id are left out; an empty
    table gives an empty result.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null").distinct()
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last()]
    ranked = stored(row_numbers(turns, order), "turns")
    begins = stored(ranked.groupBy("conv_id").agg(F.min("rank").alias("begin"), F.count("*").alias("size")), "conversations")
    placed = join_groups(ranked, begins, "conv_id", "size").withColumn("at", F.col("rank") - F.col("begin"))
    placed = stored(placed.withColumn("part", F.floor(F.col("at") / part_turns)).select("conv_id", "part", "at", "size", "role", "text"), "placed_turns")

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, part), rows in _parts(batches):
            costs = part_costs([known_role(r["role"]) for r in rows]).ravel().tolist()
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "part": part, "costs": costs}], schema=pa.schema({"conv_id": pa.int64(), "part": pa.int64(), "costs": pa.list_(pa.float64())}))

    def ends(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        _, path = cheapest_path([np.array(c).reshape(4, 4) for c in table["costs"].to_pylist()])
        return pa.table({"conv_id": table["conv_id"], "part": table["part"], "first": pa.array(path[:-1], pa.int32()), "last": pa.array(path[1:], pa.int32())})

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")

    long = in_order(placed.filter(F.col("size") > part_turns).select("conv_id", "part", "at", "role"))
    long = long.mapInArrow(tables, "conv_id long, part long, costs array<double>")
    states = stored(long.groupBy("conv_id").applyInArrow(ends, "conv_id long, part long, first int, last int"), "part_states")

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (conv, part), rows in _parts(batches):
            head = rows[0]
            is_end = rows[-1]["at"] == head["size"] - 1
            cost, chat = render([known_role(r["role"]) for r in rows], [r["text"] for r in rows], head["first"] or 0, head["last"], is_end)
            out.append((conv, part, -(-head["size"] // part_turns), len(rows), cost, chat))
            if len(out) == 500:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"conv_id": pa.int64(), "part": pa.int64(), "parts": pa.int64(), "n_turns": pa.int64(), "cost": pa.float64(), "chat": pa.string()}
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))

    joined = in_order(placed.join(states, ["conv_id", "part"], "left"))
    return joined.mapInArrow(rendered, "conv_id long, part long, parts long, n_turns long, cost double, chat string")


def conversation_chats(spark: SparkSession, root: str) -> DataFrame:
    """All ``conversations``, repaired and rendered."""
    return format_chats(read_table(spark, root, "conversations"))
