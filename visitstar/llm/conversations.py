"""Repairing the structure of conversations at the least cost.

A well-formed conversation may open with a system turn, after which user and
assistant turns alternate and the assistant has the last word.  Each turn is
reduced to one letter for its role and fault, so that a conversation becomes a
short signature.  How best to repair a signature from some turn on depends only
on the turns that follow.  So signatures are sorted from their ends, and those
with a common ending share the nodes of an automaton (a suffix-shared DAWG):
the cheapest repair from a node on is computed once for each state of the
grammar, whatever number of conversations pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitstar.llm.tables import saved

WHITE = r"\x20\x09-\x0D"
#: Costs of giving a turn another role, deleting it, inserting one, and of leaving a truncated text.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States of the grammar: at the start, after the system turn, after a user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that each state needs next, and the state after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: Cost and first edit of the cheapest repair from a node on, for each state. The lowest cost is 0, so that nodes
#: from which all goes on alike are the same.
Node = tuple[tuple[int, str], ...]


def node(best: list[tuple[int, str]]) -> tuple[Node, int]:
    """The node with these repairs or cheaper ones that begin with an insertion, and the cost taken off."""
    for _ in range(3):
        for state, (_, after) in NEXT.items():
            best[state] = min(best[state], (best[after][0] + INSERT, "I"))
    low = min(best)[0]
    return tuple((cost - low, edit) for cost, edit in best), low


#: After the last turn a conversation may be empty, or end with the assistant.
END, _ = node([(0, ""), (1 << 30, ""), (1 << 30, ""), (0, "")])


@cache
def before(after: Node, turn: str) -> tuple[Node, int]:
    """The node that leads to ``after`` by a turn, and the cost taken off. ``x`` must be deleted; other letters are roles, upper case where the text is truncated."""
    best, extra = [], TRUNCATED if turn.isupper() else 0
    for state, (needed, then) in NEXT.items():
        edits = [(after[state][0] + DELETE, "D")]
        if turn != "x":
            edits.append((after[then][0] + extra + REROLE, "R"))
            if turn.lower() == needed:
                edits.append((after[then][0] + extra, "K"))
            elif turn.lower() == "s" and state == START:
                edits.append((after[SYSTEM][0] + extra, "K"))
        best.append(min(edits))
    return node(best)


def edits(signature: str, nodes: list[Node]) -> list[dict]:
    """The cheapest edits with each one's turn (from 0) and role afterwards; ``nodes`` are those of the signature from its end."""
    state, at, out = START, 0, []
    while edit := nodes[len(signature) - at][state][1]:
        role, then = NEXT[state]
        if edit == "D":
            role, then = None, state
        elif edit == "K" and signature[at].lower() == "s":
            role, then = "s", SYSTEM
        out.append({"edit": edit, "role": role, "turn": None if edit == "I" else at})
        state, at = then, at + (edit != "I")
    return out


def cheapest(signatures: DataFrame) -> DataFrame:
    """``signature, cost, edits`` for distinct signatures. A task holds one path of the automaton at a time."""
    kind = pa.list_(pa.struct({"edit": pa.string(), "role": pa.string(), "turn": pa.int32()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes, costs = "", [END], [0]
        for batch in batches:
            found = []
            for signature in batch.column("signature").to_pylist():
                ending = signature[::-1]
                shared = len(commonprefix([ending, last]))
                del nodes[shared + 1 :], costs[shared + 1 :]
                for turn in ending[shared:]:
                    earlier, cost = before(nodes[-1], turn)
                    nodes.append(earlier)
                    costs.append(costs[-1] + cost)
                last = ending
                found.append((costs[-1] + nodes[-1][START][0], edits(signature, nodes)))
            yield pa.record_batch([batch.column("signature"), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found], kind)], ["signature", "cost", "edits"])

    dealt = signatures.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return dealt.mapInArrow(run, "signature string, cost long, edits array<struct<edit: string, role: string, turn: int>>")


def ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, fault``, saved: ``place`` rises with the turns of a conversation, null turns first, then by role and text.

    A text's first fault counts: ``blank`` without anything but white space, ``duplicate`` if the conversation has had
    the same role and text, ``truncated`` if it doesn't end with a full stop, question or exclamation mark.
    A long conversation is spread over tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "turns")
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    truncated = ~F.col("text").rlike(rf"[.!?][{WHITE}]*\z")
    seen = Window.partitionBy("conv_id", "digest").orderBy("place")
    marks = rows.select("conv_id", "place", F.sha2(F.concat_ws(":", "role", "text"), 256).alias("digest"), blank.alias("blank"), truncated.alias("truncated"))
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(seen) > 1, "duplicate").when(F.col("truncated"), "truncated")
    faults = marks.select("place", fault.alias("fault")).where("fault is not null")
    return saved(rows.join(faults, "place", "left").select("conv_id", "place", "turn", "role", "text", "fault"), "faults")


def findings(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair, from ``ordered`` turns.

    ``gaps`` are turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated`` count
    faults; ``illegal`` counts neighbours whose roles may not follow one another. ``cost`` and ``audit`` are those of
    the cheapest edits (K keep, R change the role, D delete, I insert), the first in ASCII order where several are
    equally cheap; ``edits`` says which turn each one concerns (its ``place``) and the role it leaves. Roles count by
    their first letter. A conversation's edits are one row, its texts aren't.
    """
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(F.when(F.col("role").rlike("^[sua]"), F.left("role", F.lit(1))).otherwise("o"))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    each = F.struct("place", F.left("role", F.lit(1)).alias("initial"), letter.alias("letter"))
    count = lambda fault: F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault)
    whole = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.array_sort(F.collect_list(each)).alias("each"))
    pairs = F.expr("zip_with(slice(each.initial, 1, size(each) - 1), slice(each.initial, 2, size(each) - 1), (a, b) -> a || b)")
    illegal = F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    whole = whole.withColumns({"illegal": illegal, "signature": F.array_join("each.letter", ""), "places": F.col("each.place")})
    whole = saved(whole.drop("each"), "conversations")
    repairs = saved(cheapest(whole.select("signature").distinct()), "repairs")
    placed = F.transform("edits", lambda e: F.struct(e["edit"].alias("edit"), e["role"].alias("role"), F.get("places", e["turn"]).alias("place")))
    return whole.join(repairs, "signature").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                                   F.array_join("edits.edit", "").alias("audit"), placed.alias("edits"))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that the edits in ``found`` leave: ``conv_id, position`` (rising), ``edit, role, text``. Inserted turns have an empty text."""
    left = found.select("conv_id", F.posexplode("edits").alias("position", "e")).where("e.edit != 'D'")
    left = left.select("conv_id", "position", "e.edit", F.col("e.role").alias("initial"), "e.place")
    given = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(given)
    return left.join(turns.select("place", "role", "text"), "place", "left").select("conv_id", "position", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
