"""Repairs against a search over whole strings of edits."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hubtide.llm.conversation_repair import Costs, repair_turns, summarise

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows, costs):
    """(faults, cost, audit, repaired text) of one conversation's turns in order."""
    seen, counts, best = set(), Counter(), {"": (0, "", ())}

    def offer(table, state, path):
        if state not in table or path[:2] < table[state][:2]:
            table[state] = path

    def inserted(table):
        for _ in range(3):
            for state, (cost, audit, out) in list(table.items()):
                for role in AFTER[state].replace("s", ""):
                    offer(table, role, (cost + costs.insert, audit + "I", (*out, NAMES[role] + ":")))
        return table

    for _, role, text in rows:
        kept, now = re.findall(r"[^\x20\x09-\x0D]", text), {}
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        for state, (cost, audit, out) in inserted(best).items():
            offer(now, state, (cost + costs.delete, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = costs.truncated * (fault == "truncated")
            if role[:1] and role[:1] in AFTER[state]:
                offer(now, role[:1], (cost + extra, audit + "K", (*out, f"{role}:{text}")))
            for new in AFTER[state].replace("s", ""):
                offer(now, new, (cost + costs.rerole + extra, audit + "R", (*out, f"{NAMES[new]}:{text}")))
        best = now
    cost, audit, out = min(path for state, path in inserted(best).items() if state in ("", "a"))
    return counts["blank"], counts["duplicate"], counts["truncated"], cost, audit, "\n".join(out)


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns, some without role, text or number, some repeated."""
    rng = np.random.default_rng(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why", "So? ", " ", None, *(f"{k}." for k in range(30))]
    rows = [(int(c), None if rng.random() < 0.1 else int(rng.integers(12)), roles[min(5, rng.geometric(0.45) - 1)], texts[rng.integers(len(texts))])
            for c in range(60) for _ in range(rng.integers(1, 9))]
    return rows + [(None, 1, "user", "Lost."), (99, 0, "user", "Long."), *((99, k, ("user", "assistant")[k % 3 % 2], f"{k}.") for k in range(1, 90))]


@pytest.mark.parametrize("costs, block", [(Costs(), 1024), (Costs(), 4), (Costs(rerole=4, delete=9, insert=1, truncated=2), 4)])
def test_cheapest_edits(spark, turns, costs, block):
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, place int").repartition(5)
    got = {r.conv_id: r for r in summarise(repair_turns(table, costs, block)).collect()}
    conversations = defaultdict(list)
    for conversation, turn, role, text in turns:
        conversations[conversation].append((turn, role or "", text or ""))
    assert got.keys() == conversations.keys()
    audits = ""
    for conversation, rows in conversations.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        r = got[conversation]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired) == cheapest(rows, costs)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        numbers = {t for t, _, _ in rows if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        audits += r.audit
    assert ("I" in audits) == (costs.insert == 1)


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert summarise(repair_turns(table)).count() == 0
