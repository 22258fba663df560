"""Prefix tries and repairs of conversations against plain Python. All turns are made up for these tests."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from flowcast.llm.conversation_repair import apply_repairs, cheapest_edits, plan_repairs
from flowcast.llm.prefix_trie import build_prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def trie_of(conversations):
    """Every node as the trie's columns, from the members of every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(p):
        parts = [below(c) for c in children[p]]
        return sum(x for x, _ in parts) or 1, (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(y for _, y in parts)

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below(p),
                   sha256(",".join(str(c) for c in sorted(m) if conversations[c] == p).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_trie_equals_brute_force(spark, container):
    rng = random.Random(container)
    turns = [("user", "a"), ("user", "bb"), ("", "bb"), ("assistant", ""), ("u", "ser:a"), ("us", "er:a"), ("user", "long " * 20_000)]
    conversations = {c: tuple(rng.choices(turns, [9, 3, 1, 3, 1, 1, 1], k=rng.choice([0, 1, 1, 3, 5]))) for c in range(-5, 150)}
    conversations |= {c: (turns[0],) * 9 for c in range(1000, 1600)}
    rows = [(c, d or None, r or None, t or None, "x") for c, ts in conversations.items() for d, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = build_prefix_trie(spark.createDataFrame(rows + [(None, 0, "user", "a", None)], SCHEMA), ids, container)
    got = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect()]
    assert sorted(got) == trie_of(conversations)
    nodes = {bytes(r.node): r for r in found.collect()}
    assert all(nodes[bytes(r.parent)].depth == r.depth - 1 and nodes[bytes(r.parent)].conv_id == r.parent_conv_id for r in nodes.values() if r.depth)


def test_trie_of_no_conversations(spark):
    assert build_prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def sound(roles):
    rest = roles.removeprefix("s")
    return not roles or (bool(rest) and rest == "ua" * (len(rest) // 2))


def all_repairs(turns, most):
    """Every list of edits that costs at most ``most`` and gives a sound conversation."""
    open_, found = [(0, 0, "", "")], []
    while open_:
        cost, i, audit, roles = open_.pop()
        if cost > most:
            continue
        if i == len(turns) and sound(roles):
            found.append((cost, audit))
        open_ += [(cost + 2, i, audit + "I", roles + r) for r in "ua"]
        if i < len(turns):
            t = turns[i]
            open_.append((cost + 3, i + 1, audit + "D", roles))
            if t != "x":
                open_.append((cost + t.isupper(), i + 1, audit + "K", roles + t.lower()))
                open_ += [(cost + 2 + t.isupper(), i + 1, audit + "R", roles + r) for r in "ua"]
    return found


def test_cheapest_edits_equal_exhaustive_search():
    for turns in ("".join(t) for n in range(4) for t in product("suaoxUA", repeat=n)):
        cost, audit, written = cheapest_edits(turns)
        assert (cost, audit) == min(all_repairs(turns, cost)), turns
        assert len(written) == len(audit) - audit.count("D")
    assert cheapest_edits("ua" * 5000)[:2] == (0, "K" * 10_000)


def test_repairs_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"), (1, 1, "assistant", "Hello!", "x"), (1, 4, "user", "So", "x"),
            (2, None, "system", "Rules.", "x"), (2, 0, None, "What?", "x"), (3, 0, "user", None, "x"), (3, 1, "user", " \n", None), (None, 0, "user", "x", "x"),
            (4, 0, "user", "word " * 50_000 + ".", "x"), (4, 1, "assistant", "Yes.", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 0, 0, 0, 1, 4, "KIR"), 3: (0, 2, 0, 0, 1, 6, "DD"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    fixed = sorted((r.conv_id, r.turn, r.role, r.text[:6]) for r in apply_repairs(turns, plans).collect())
    assert fixed == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "system", "Rules."), (2, 1, "user", ""), (2, 2, "assistant", "What?"),
                     (4, 0, "user", "word w"), (4, 1, "assistant", "Yes.")]
    assert plan_repairs(turns.limit(0)).count() == 0 and apply_repairs(turns.limit(0), plans.limit(0)).count() == 0
