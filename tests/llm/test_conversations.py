"""Conversation repair on small conversations made up for the test."""

from __future__ import annotations

import itertools

import pytest

from visitstar.llm.conversations import END, before, cheapest, edits, findings, ordered, repaired

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"


def mended(spark, turns):
    rows = ordered(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA))
    found = findings(rows)
    texts = {}
    for row in repaired(rows, found).orderBy("conv_id", "position").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    facts = {row.conv_id: (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) for row in found.collect()}
    return facts, texts


def test_faults_and_repairs_written_out(spark):
    facts, texts = mended(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 0, "user", "Well?"), (2, 3, "user", "Yes."),
        (3, 1, "assistant", " \t"), (3, 1, "assistant", " \t"),
        (4, 0, "user", "And"), (4, 1, "assistant", "Fine."), (4, 2, "user", "Fine."), (4, 3, "user", "Fine."), (4, 4, "assistant", "Good."),
        (5, None, None, None), (5, 7, "user", "So."), (5, 9, "bot", "Yes."),
        (None, None, "user", "Who?"), (None, None, "assistant", "Me."),
    ])
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 0, 1, 1, "KR"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 1, 1, 1, 6, "DDKDK"),
        5: (1, 1, 0, 0, 2, 3, "DKR"),
        None: (0, 0, 0, 0, 0, 2, "RR"),
    }
    assert texts[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert texts[2] == [("user", "Well?"), ("assistant", "Yes.")]
    assert 3 not in texts
    assert texts[4] == [("user", "Fine."), ("assistant", "Good.")]
    assert texts[5] == [("user", "So."), ("assistant", "Yes.")]
    assert texts[None] == [("user", "Me."), ("assistant", "Who?")]


def plain(signature: str) -> tuple[int, str]:
    """The cheapest edits by trying all, with up to three insertions in a row."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    layers = {("", ""): 0}

    def insert(layer):
        for _ in range(3):
            for (state, done), cost in list(layer.items()):
                key = (follow[state], done + "I")
                layer[key] = min(layer.get(key, 99999), cost + 5)
        return layer

    for turn in signature:
        after: dict = {}
        for (state, done), cost in insert(layers).items():
            role, extra = turn.lower(), 5 * turn.isupper()
            options = [(state, "D", 2)]
            if turn != "x":
                options.append((follow[state], "R", 1 + extra))
                if role == follow[state] or role == "s" and not state:
                    options.append((role, "K", extra))
            for to, edit, more in options:
                after[to, done + edit] = min(after.get((to, done + edit), 99999), cost + more)
        lowest = min(after.values())
        layers = {key: cost for key, cost in after.items() if cost <= lowest + 15}
    return min((cost, done) for (state, done), cost in insert(layers).items() if state in ("", "a"))


def test_every_short_signature_gets_the_cheapest_edits():
    for length in range(4):
        for signature in map("".join, itertools.product("xsuaoSUA", repeat=length)):
            nodes, total = [END], 0
            for turn in reversed(signature):
                node, cost = before(nodes[-1], turn)
                nodes.append(node)
                total += cost
            got = "".join(e["edit"] for e in edits(signature, nodes))
            assert (total + nodes[-1][0][0], got) == plain(signature), signature


def test_nodes_are_shared_however_long_the_conversations(spark):
    before.cache_clear()
    rows = spark.createDataFrame([("ua" * 3000,), ("sua" + "uA" * 2000,), ("",)], "signature string")
    got = {row.signature: (row.cost, len(row.edits)) for row in cheapest(rows).collect()}
    assert got == {"ua" * 3000: (0, 6000), "sua" + "uA" * 2000: (5000, 4003), "": (0, 0)}
    node = END
    for turn in "ua" * 3000:
        node, _ = before(node, turn)
    assert before.cache_info().currsize < 20


def test_long_conversation_and_empty_table(spark):
    facts, texts = mended(spark, [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)])
    assert facts[1] == (0, 0, 0, 0, 0, 0, "K" * 3000) and len(texts[1]) == 3000
    assert mended(spark, []) == ({}, {})
