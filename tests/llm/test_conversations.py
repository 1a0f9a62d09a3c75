import hashlib
import random
from itertools import groupby

import pytest

from footfall.llm import conversations as c

PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}
PUT_IN = {"": "user", "s": "user", "a": "user", "u": "assistant"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain_repair(rows):
    """The cheapest audit of one conversation, from all prefixes and last roles."""
    best = {"": (0, "", ())}
    for _, role, text, fault in [*rows, (None, None, None, "end")]:
        for _ in range(2):
            for q, (cost, audit, kept) in list(best.items()):
                new = (cost + 5, audit + "I", (*kept, f"{PUT_IN[q]}:"))
                best[PUT_IN[q][0]] = min(best.get(PUT_IN[q][0], new), new)
        if fault == "end":
            break
        after = {}
        for q, (cost, audit, kept) in best.items():
            options = [(2, "D", q, None)]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [(1 + extra, "R", PUT_IN[q][0], PUT_IN[q])]
                if (q, role[:1]) in FOLLOWS:
                    options += [(extra, "K", role[0], role)]
            for price, letter, to, said in options:
                new = (cost + price, audit + letter, kept if said is None else (*kept, f"{said}:{text}"))
                after[to] = min(after.get(to, new), new)
        best = after
    return min(best[q] for q in ("", "a") if q in best)


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, rows = set(), []
    for turn, role, text in turns:
        told = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((turn, role, text, fault))
    cost, audit, kept = plain_repair(rows)
    known = [t for t, *_ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    faults = [sum(r[3] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up_turns(seed, n_conversations, longest):
    """Conversations invented for the test, with every kind of fault."""
    rng = random.Random(seed)
    rows = []
    for conv in range(n_conversations):
        for i in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["Yes.", "No!", " ", "", "Why?\n", "cut off", "two\nlines.", f"Turn {i}.", f"Turn {i}"])
            rows.append((conv, rng.choice([None, i, i, i, i + 2, 7]), role, text))
    return rows


@pytest.mark.parametrize("chunk, longest", [(c.CHUNK_TURNS, 9), (5, 40)])
def test_reports_equal_plain_search(spark, chunk, longest):
    rows = made_up_turns(chunk, 150, longest)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    empty = spark.createDataFrame([(-1,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in c.repair_reports(turns, turns.select("conv_id").union(empty), chunk).collect()}
    want = {k: plain_report([r[1:] for r in g]) for k, g in groupby(rows, lambda r: r[0])}
    assert got.pop(-1) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == want


def test_repaired_turns_are_sound(spark):
    rows = made_up_turns(3, 60, 12) + [(60, 0, None, None), (None, 1, "user", "No id."), (61, None, "user", "x" * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn int, role string, text string, at string")
    repaired = c.repaired_turns(turns).toPandas().sort_values(["conv_id", "at"])
    assert len(repaired[repaired.edit != "I"]) == len(rows)
    for _, turn in repaired[repaired.edit != "D"].groupby("conv_id", dropna=False):
        roles = list(turn.role)
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert c.repaired_turns(turns.limit(0)).count() == 0


def test_costs_of_the_rest_take_few_values():
    costs = c.repair_costs()
    assert len(costs.before) < 50 and costs.before_block.shape == (len(costs.before), c.N_SYMBOLS ** c.BLOCK_TURNS)
