"""Finds structural faults in conversations and repairs them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each conversation is searched depth first, with an
explicit stack. Suffix lower bounds, the incumbent and a dominance table for every
(turn, role expected next) cut off prefixes that cannot lead to a better repair, so
the search ends with a proof that its answer is the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.llm.turns import conversations, in_order

DELETE, ROLE, INSERT, TRUNCATED = 2, 1, 5, 5  # costs of edits, and of keeping a truncated turn
START, SYSTEM, USER, ASSISTANT = range(4)  # the role of the last turn of the repaired conversation
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)  # after a turn that is inserted or gets another role
LEGAL_PAIRS = {"su", "ua", "au"}
BLANKS = " \t\n\v\f\r"

FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
SCHEMA = ", ".join(f"{name} long" for name in FAULTS) + \
    ", audit string, repaired array<struct<role: string, text: string>>"
BATCH = 1000


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up one turn, as (initial, cost, next state), in the order of their initials.

    ``turn`` is the initial of its role, in upper case if the text is truncated, or ``-`` if it must go.
    """
    yield "D", DELETE, state
    if turn != "-":
        extra = TRUNCATED if turn.isupper() else 0
        kept = STEPS.get((state, turn.lower()))
        if kept is not None:
            yield "K", extra, kept
        yield "R", ROLE + extra, NEXT[state]


def _lower_bounds(turns: str) -> list[list[int]]:
    """For each turn and state, what the rest costs at least: its price if a conversation might end anywhere."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        plain = [min(cost + after[then] for _, cost, then in _edits(turn, state)) for state in range(4)]
        once = [min(plain[s], INSERT + plain[NEXT[s]]) for s in range(4)]
        bounds.append([min(plain[s], INSERT + once[NEXT[s]]) for s in range(4)])
    return bounds[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, those first in ASCII order."""
    bounds = _lower_bounds(turns)
    # a repair that might end anywhere becomes a sound one by two inserted turns at most
    best, best_end = bounds[0][START] + 2 * INSERT + 1, None
    cheapest = [[best] * 4 for _ in range(len(turns) + 1)]
    trail: list[tuple[int, str]] = []
    stack = [(0, START, 0, -1, "")]
    while stack:  # prefixes are taken in ASCII order, so a later one must be cheaper to matter
        at, state, cost, before, edit = stack.pop()
        if cost >= cheapest[at][state] or cost + bounds[at][state] >= best:
            continue
        cheapest[at][state] = cost
        trail.append((before, edit))
        here = len(trail) - 1
        if at == len(turns) and state in (START, ASSISTANT):
            best, best_end = cost, here
            continue
        options = [] if at == len(turns) else [
            (at + 1, then, cost + price, here, name) for name, price, then in _edits(turns[at], state)]
        options.append((at, NEXT[state], cost + INSERT, here, "I"))
        stack.extend(sorted(options, key=lambda option: option[4], reverse=True))
    letters = []
    while best_end:
        best_end, edit = trail[best_end]
        letters.append(edit)
    return best, "".join(reversed(letters))


def _apply(rows: list[tuple], audit: str) -> list[dict]:
    """The repaired turns."""
    out, at, state = [], 0, START
    for edit in audit:
        role, text = (None, "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit == "D":
            continue
        state = STEPS[state, role[0]] if edit == "K" else NEXT[state]
        out.append({"role": role if edit == "K" else ("user" if state == USER else "assistant"), "text": text})
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation, given as (turn, role, text) in order."""
    faults, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        last = text.rstrip(BLANKS)[-1:]
        key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not last else "duplicate" if key in seen \
            else "truncated" if last not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        turns.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    cost, audit = cheapest_edits("".join(turns))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    return {**faults, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a[1][:1] + b[1][:1] not in LEGAL_PAIRS for a, b in zip(rows, rows[1:])),
            "cost": cost, "audit": audit, "repaired": _apply(rows, audit)}


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = conversations(batches)
    while done := [(conv_id, repair(rows)) for conv_id, rows in islice(groups, BATCH)]:
        arrays = [pa.array([found[name] for _, found in done], pa.int64()) for name in FAULTS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv_id for conv_id, _ in done], pa.int64()), *arrays,
             pa.array([found["audit"] for _, found in done], pa.string()),
             pa.array([found["repaired"] for _, found in done], REPAIRED)],
            names=["conv_id", *FAULTS, "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repaired turns.

    Turns are taken in the order of ``turn``, nulls first, then of role and text. A null role or text is
    one blank. ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (the text does not
    end in ``.``, ``!`` or ``?``) count turns by their first fault, ``gaps`` missing numbers, ``illegal``
    neighbours whose roles may not follow each other. ``audit`` lists the edits: Keep, Delete, Insert,
    Rerole. Blank and duplicate turns always go. Rows without ``conv_id`` are left out; an empty
    table gives no rows; more columns are ignored. One task holds one conversation at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return in_order(rows, "turn", "role", "text").mapInArrow(_repair_all, f"conv_id long, {SCHEMA}")
