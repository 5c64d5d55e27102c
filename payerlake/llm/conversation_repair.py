"""Repair of conversations whose turns are missing, doubled, cut or in the wrong order.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. Each conversation is parsed for the cheapest edits that make it
sound: keep a turn, give it another role, delete it, or insert an empty one. The
parser follows all possible parses at once on a graph-structured stack. Parses that
reach the same stack top merge, and the cheapest one stays, or among equally cheap
ones the one whose edits come first in the alphabet. It reads from the last turn to
the first: edits are then added in front, where they alone decide the order between
parses, so merging never drops the best one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.llm.streams import joined_sha256

ROLES = {"u": "user", "a": "assistant"}
# Stack tops by what has been read, from the end: nothing, a reply, a whole pair, a system turn.
# Each top names the role that may stand before it and the top that follows.
SHIFTS = [{"a": 1}, {"u": 2}, {"a": 1, "s": 3}, {}]
SOUND = (0, 2, 3)
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = r"\x20\x09-\x0D"
OUTPUT = "conv_id bigint, place int, turn bigint, new_turn boolean, edit string, fault string, illegal boolean, role string, text string"


def merge(steps: list[tuple]) -> tuple[tuple, tuple, int]:
    """The best (cost, audit) of every stack top, inserted turns included.

    Steps are (cost, audit, top, edit, top before, role). An audit is the new edit and
    the rank of the edits after it, which orders audits as their letters would. Returns
    cost and rank of each top, its step, and the cost taken off all of them.
    """
    best = {}
    while steps:
        step = min(steps)
        cost, audit, top = step[:3]
        best[top] = step
        steps += [(cost + INSERT, ("I", audit), after, "I", top, r) for r, after in SHIFTS[top].items() if r != "s"]
        steps = [s for s in steps if s[2] not in best]
    order, least = sorted({s[1] for s in best.values()}), min(s[0] for s in best.values())
    tops = tuple((best[t][0] - least, order.index(best[t][1])) if t in best else None for t in range(len(SHIFTS)))
    return tops, tuple(best[t][3:] if t in best else None for t in range(len(SHIFTS))), least


@lru_cache(maxsize=1 << 16)
def read_turn(tops: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple, int]:
    """All tops after reading one more turn. Few combinations occur, so most answers come from the cache."""
    steps = []
    for top, found in enumerate(tops):
        if found:
            cost, rank = found
            steps.append((cost + DELETE, ("D", rank), top, "D", top, ""))
            if fault not in (BLANK, DUPLICATE):
                cost += CUT if fault == TRUNCATED else 0
                steps += [
                    (cost, ("K", rank), after, "K", top, r) if r == initial else (cost + REROLE, ("R", rank), after, "R", top, r)
                    for r, after in SHIFTS[top].items()
                    if r == initial or r != "s"
                ]
    return merge(steps)


END = merge([(0, (), 0, "", 0, "")])


def parse(turns: list[tuple[str, str | None]]) -> Iterator[tuple[str, str]]:
    """The cheapest edits and the initials of the roles they leave, in order, for (role initial, fault) of every turn."""
    tops, steps, _ = END
    taken = [steps]
    for initial, fault in reversed(turns):
        tops, steps, _ = read_turn(tops, initial, fault)
        taken.append(steps)
    # Costs are relative to the least one, so only tops that make a sound conversation are compared.
    top = min((tops[t], t) for t in SOUND if tops[t])[1]
    while taken:
        edit, before, role = taken[-1][top]
        if edit:
            yield edit, role
        if edit != "I":
            taken.pop()
        top = before


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of OUTPUT. Each conversation comes twice: first without texts, to be parsed, then whole, to be written."""
    names = [c.split()[0] for c in OUTPUT.split(", ")]
    kinds = [{"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}[c.split()[1]] for c in OUTPUT.split(", ")]
    current, turns, seen, edits, out = None, [], set(), None, []
    place = at = 0
    previous = None

    def inserted(conversation: int) -> tuple[str, str] | None:
        """Write inserted turns up to the next edit of a turn that was there, and return that edit."""
        nonlocal place
        for edit, role in edits:
            if edit != "I":
                return edit, role
            out.append((conversation, place, None, False, "I", None, False, ROLES[role], ""))
            place += 1
        return None

    for batch in batches:
        for conversation, whole, turn, role, digest, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != current:
                if edits:
                    inserted(current)
                current, turns, seen, edits = conversation, [], set(), None
            if not whole:
                fault = fault if fault == BLANK else DUPLICATE if (role, digest) in seen else fault
                seen.add((role, digest))
                turns.append((role[:1], fault))
                continue
            if edits is None:
                edits, place, at, previous, seen = parse(turns), 0, 0, None, set()
            edit, new = inserted(conversation)
            initial, fault = turns[at]
            kept = None if edit == "D" else role if edit == "K" else ROLES[new]
            illegal = at > 0 and turns[at - 1][0] + initial not in ("su", "ua", "au")
            out.append((conversation, place, turn, turn is not None and turn != previous, edit, fault, illegal, kept, None if edit == "D" else text))
            place, at, previous = place + 1, at + 1, turn
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
            out.clear()
    if edits:
        inserted(current)
    if out:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) and every inserted one, with its ``edit``.

    ``place`` numbers a conversation's rows; ``edit`` is K (keep), R (other role), D (delete)
    or I (insert). ``role`` and ``text`` are those after the repair, null for deleted turns.
    ``fault`` is the turn's first fault: blank (nothing visible), duplicate (role and text
    occurred before) or truncated (doesn't end in . ! or ?). ``illegal`` marks turns whose
    role cannot follow the one before, ``new_turn`` the first row of each turn number.

    Blank and duplicate turns are always deleted. Null turn numbers come first; turns of one
    number are ordered by role and text. Null roles and texts are empty ones. Texts pass
    through as they come and are never held; a conversation needs a few bytes a turn. Other
    columns are ignored, and an empty table gives an empty result.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    fault = F.when(~F.regexp_like(text, F.lit(f"[^{SPACE}]")), BLANK).when(~F.regexp_like(text, F.lit(rf"[.!?][{SPACE}]*+\z")), TRUNCATED)
    derived = {"role": role, "opening": F.left(text, F.lit(100)), "digest": F.unhex(F.md5(text)), "fault": fault, "text": text}
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *(column.alias(name) for name, column in derived.items()))
    twice = rows.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("whole"), F.col("text")))
    # The digest orders texts that start alike, so both copies of a conversation come in the same order.
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "whole", "turn", "role", "opening", "digest")
    return ordered.select("conv_id", "whole", "turn", "role", "digest", "fault", "text").mapInArrow(edited_turns, OUTPUT)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the edits with their cost, and a hash of what is left.

    ``gaps`` counts turn numbers missing between the first and the last one. The hash is that
    of ``role:text`` of all turns after the repair, joined by line breaks.
    """

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    original, edit = F.col("edit") != "I", F.col("edit")
    cut = (F.col("fault") == TRUNCATED) & (edit != "D")
    cost = F.when(edit == "R", REROLE).when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(0) + F.when(cut, CUT).otherwise(0)
    edits = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edit"))), lambda e: e["edit"]), "")
    summary = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).cast("bigint").alias("gaps"),
        *(count(original & (F.col("fault") == f)).alias(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
        count(F.col("illegal")).alias("illegal"),
        F.sum(cost).cast("bigint").alias("cost"),
        edits.alias("audit"),
    )
    left = repaired.where("edit != 'D'").select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    hashed = joined_sha256(left, "conv_id", ["place"], "line", "\n")
    return summary.join(hashed, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256")
