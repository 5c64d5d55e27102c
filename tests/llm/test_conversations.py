"""Conversation operators against plain searches. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from payerlake.llm.conversation_repair import repair_conversations, summarise_repairs
from payerlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, prefix int, edit int"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Random conversations, most with common openings; columns named like the operators' own stand beside them."""
    random = np.random.default_rng(5)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "...", "é 🙂."]
    roles = ["system", "user", "assistant", "tool", None]
    out = []
    for c in range(120):
        for turn in range(random.integers(0, 8)):
            role = roles[random.choice(5, p=[0.1, 0.4, 0.4, 0.05, 0.05])]
            out.append((c, turn if turn % 7 != 6 else None, role, str(random.choice(texts)) if turn else "Yes.", 1, 2))
    out += [(500, turn, ("user", "assistant")[turn % 2], f"turn {turn}.", 1, 2) for turn in range(3000)] + [(501, 0, "user", None, 1, 2)] * 3
    return out


def in_order(rows) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found[c].append((turn, role or "", text or ""))
    return found


def test_trie_equals_grouping_all_openings(spark, rows):
    conversations = {c: [t[1:] for t in turns] for c, turns in in_order(r for r in rows if r[0] != 500).items()}
    conversations |= {900: [], 901: []}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    want, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = sum(saved[n] for n in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        want[min(members[node]), len(node)] = parent, len(members[node]), len(children[node]), leaves[node], saved[node], sha(ends)
    frame = spark.createDataFrame([r for r in rows if r[0] != 500], SCHEMA)
    got = prefix_trie(frame, spark.createDataFrame([(900,), (901,)], "conv_id bigint")).collect()
    assert len(got) == len(want) and {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == want


def faults(turns) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, fault) -> tuple[int, str, str]:
    """The least (cost, audit, repaired text) over all edits, with whole audits compared."""
    best = {}
    for i in range(len(turns), -1, -1):
        for inserted in (3, 2, 1, 0):
            for state, roles in NEXT.items():
                found = [(0, "", ())] if i == len(turns) and state in (0, 3) else []
                if inserted < 3:
                    found += [(c + 5, "I" + a, (f"{NAMES[r]}:", *t)) for r, n in roles.items() if r in NAMES for c, a, t in best.get((i, n, inserted + 1), [])]
                if i < len(turns):
                    found += [(c + 2, "D" + a, t) for c, a, t in best.get((i + 1, state, 0), [])]
                    _, role, text = turns[i]
                    more = 5 if fault[i] == "truncated" else 0
                    for r, n in roles.items() if fault[i] in (None, "truncated") else ():
                        if r == role[:1] or r in NAMES:
                            edit, name = (0, role) if r == role[:1] else (1, NAMES[r])
                            found += [(c + edit + more, "KR"[edit] + a, (f"{name}:{text}", *t)) for c, a, t in best.get((i + 1, n, 0), [])]
                best[i, state, inserted] = [min(found)] if found else []
    cost, audit, lines = best[0, 0, 0][0]
    return cost, audit, sha("\n".join(lines))


def test_repairs_are_the_cheapest_of_all(spark, rows):
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    conversations = in_order(rows)
    assert set(got) == set(conversations)
    for c, turns in conversations.items():
        row, fault = got[c], faults(turns)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [fault.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(x[1][:1] + y[1][:1] not in ("su", "ua", "au") for x, y in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if len(turns) < 100:
            assert (row.cost, row.audit, row.repaired_sha256) == cheapest(turns, fault)
    assert got[500].cost == 0 and got[500].audit == "K" * 3000


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).isEmpty() and summarise_repairs(repair_conversations(none)).isEmpty()
