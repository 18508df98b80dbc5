"""Repaired conversations against a search over all edits. The turns are made up, faults included."""

import hashlib
import random
import re
from collections import defaultdict

from sealwright.llm import turnrepair

SCHEMA = "conv_id long, turn long, role string, text string, kind string"
LEGAL = re.compile("(s?(ua)+)?$")
PARTS = [re.compile(p) for p in ("s?$", "s?(ua)*u?$")]


def brute_edits(turns):
    """Cheapest (cost, audit, repaired turns) by trying every edit; ``turns`` are (role, text, fault)."""
    best = {(0, ""): (0, "", [])}
    for i in range(len(turns) + 1):
        for _ in range(2):  # more inserts in a row never pay
            for (_, roles), (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    _offer(best, i, roles + role[0], (cost + 3, audit + "I", [*out, (role, "")]))
        if i == len(turns):
            break
        role, text, fault = turns[i]
        after = {}
        for (_, roles), (cost, audit, out) in best.items():
            _offer(after, i + 1, roles, (cost + 4, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1] in tuple("sua"):
                    _offer(after, i + 1, roles + role[0], (cost + more, audit + "K", [*out, (role, text)]))
                for new in ("user", "assistant"):
                    _offer(after, i + 1, roles + new[0], (cost + 3 + more, audit + "R", [*out, (new, text)]))
        best = after
    return min(v for (_, roles), v in best.items() if LEGAL.match(roles))


def _offer(best, i, roles, found):
    if any(p.match(roles) for p in PARTS) and (0, roles) not in best or found < best.get((0, roles), found):
        best[0, roles] = found


def brute(rows):
    groups, out = defaultdict(list), {}
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text, turn))
    for conv, group in groups.items():
        seen, faults, turns = set(), [], []
        group.sort(key=lambda r: (r[:3], hashlib.md5(f"{len(r[2])}:{r[2]}{r[3]}".encode()).digest()))
        for *_, role, text, _ in group:
            words = text.strip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
            seen.add((role, text))
            turns.append((role, text, faults[-1]))
        numbers = {r[-1] for r in group} - {None}
        initials = [t[0][:1] for t in turns]
        cost, audit, repaired = brute_edits(turns)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
    return out


def made_up():
    rng = random.Random(7)
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice(["Yes.", "No!", "Why?", "cut", "", " \n", None, "Fine. ", f"No {conv}\x0b."]), "x")
            for conv in range(300) for _ in range(rng.randrange(1, 10))]
    return [*rows, *rows[:40], (None, 1, "user", "Hi.", None), (None, 2, "assistant", "Hello.", None)]


def test_repairs_equal_a_search_over_all_edits(spark):
    ids = spark.createDataFrame([(1,), (1,), (999,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in turnrepair.repair(spark.createDataFrame(made_up(), SCHEMA), ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == brute(made_up())


def test_long_conversation_with_many_copies(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", "") for i in range(20_001)] + [(1, 7, "assistant", "Turn 7.", "")] * 5000
    row = turnrepair.plan_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.duplicate, row.illegal, row.cost) == (5000, 5000, 4 * 5000 + 3)
    assert row.audit == "K" * 8 + "D" * 5000 + "K" * (20_001 - 8) + "I"


def test_repaired_turns_are_numbered(spark):
    talk = spark.createDataFrame([(1, 0, "assistant", "Hi.", ""), (1, 1, "user", "Bye.", "")], SCHEMA)
    turns = turnrepair.repaired_turns(talk, turnrepair.plan_repairs(talk)).collect()
    assert [tuple(t) for t in turns] == [
        (1, 0, "user", ""), (1, 1, "assistant", "Hi."), (1, 2, "user", "Bye."), (1, 3, "assistant", "")]


def test_empty_table(spark):
    assert turnrepair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
