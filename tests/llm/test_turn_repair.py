"""Conversation repair against an exhaustive search: broken conversations made up for the tests."""

import hashlib
import random
import re

import pytest

from curata.llm import turn_repair

LEGAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns, faults):
    """Cost, audit and turns of the best repair, by trying every edit."""
    best = (4 * len(turns), "D" * len(turns), [])

    def go(at, cost, audit, out, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and LEGAL.fullmatch("".join(r[:1] for r, _ in out)) and (cost, audit) < best[:2]:
            best = (cost, audit, out)
        if inserted < 3:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*out, (role, "")], inserted + 1)
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            go(at + 1, cost + 4, audit + "D", out, 0)
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                go(at + 1, cost, audit + "K", [*out, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 3, audit + "R", [*out, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


@pytest.fixture(scope="module")
def broken():
    rng = random.Random(1)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool"], ["Hi.", "ok", "Yes!", " ", "Well? ", "no.\n"]
    return [(c, t if rng.random() > 0.1 else None, rng.choice(roles), rng.choice(texts)) for c in range(150) for t in range(rng.randint(1, 5))]


@pytest.mark.parametrize("part", [1000, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, broken, part):
    monkeypatch.setattr(turn_repair, "PART_TURNS", part)
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.summary(turn_repair.repair(spark.createDataFrame(broken, SCHEMA))).collect()}
    assert len(got) == 150
    for conv, found in got.items():
        rows = sorted((r for r in broken if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, *r[2:]))
        turns, numbers = [r[2:] for r in rows], [r[1] for r in rows if r[1] is not None]
        faults = faults_of(turns)
        cost, audit, out = cheapest(turns, faults)
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert found == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (2, 1, "user", "a. " * 50_000), (2, 2, "assistant", "b."), (2, 2, "assistant", "b."), (None, 1, "user", "x."), (3, 1, "user", "x.")]
    turns = spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA + ", edit string")
    got = {}
    for r in turn_repair.repair(turns).orderBy("conv_id", "at", "nth").collect():
        got.setdefault(r["conv_id"], []).append((r["edit"], r["role"]))
    assert got == {1: [("D", None)], 2: [("K", "user"), ("K", "assistant"), ("D", None)], 3: [("K", "user"), ("I", "assistant")]}
    assert turn_repair.summary(turn_repair.repair(turns.limit(0))).count() == 0
