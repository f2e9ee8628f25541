"""Repairing conversations whose turns are damaged or out of turn.

A well-formed conversation is empty, or an optional system turn and then user
and assistant in turn, ending with the assistant.  Written by first letters
that is one string of each feasible length: ua, sua, uaua, suaua and so on.
The turns of a conversation are aligned to these strings by Wagner and
Fischer's method: keep a turn, give it another role, delete it, or insert one
without text, at the least total cost.

The strings all end alike, so one table, filled from the last turn to the
first, holds the distance of the remaining turns to the remaining letters for
every length.  As in Ukkonen's method only a band of it is filled: what stands
before does not depend on how many letters remain, only on whose turn it is, so
a cell that costs more than the cheapest one with the same next letter (the
incumbent) is on no cheapest path.  The audits of all lengths that cost least
are then traced back and compared.

Only one letter for the role and one for the fault of each turn are gathered by
conversation, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vizframe.llm.tables import record_batches, rows_of, saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
GOOD_PAIRS = ["su", "ua", "au"]
# Faults of a turn, in the order in which they are looked for.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
WHITE_SPACE = r"\x20\x09-\x0D"

AUDITS = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                    ("sources", pa.list_(pa.int64())), ("roles", pa.list_(pa.string()))])
AUDITS_DDL = "conv_id long, cost long, audit string, sources array<long>, roles array<string>"

Band = dict[int, int]


def letter(remaining: int) -> str:
    """The letter of a well-formed string that has so many letters left, itself included."""
    return "a" if remaining % 2 else "u"


def match_cost(turn: str, wanted: str) -> tuple[int, str] | None:
    """Cost and name of the edit that makes a turn (role letter and fault) the wanted one; None if it must go."""
    if turn[1] in (BLANK, DUPLICATE):
        return None
    truncated = TRUNCATED_COST * (turn[1] == TRUNCATED)
    if turn[0] == wanted:
        return truncated, KEEP
    return (truncated + REROLE_COST, REROLE) if wanted in ROLES else None


def _within_band(cells: Band) -> Band:
    """Add insertions, then drop cells above the incumbent of those with the same next letter.

    No letters left is a case of its own: a system turn needs letters behind it.
    """
    for _ in range(2):
        for remaining, cost in list(cells.items()):
            cells[remaining + 1] = min(cells.get(remaining + 1, cost + INSERT_COST), cost + INSERT_COST)
    kind = lambda remaining: remaining and 2 - remaining % 2
    incumbent: dict[int, int] = {}
    for remaining, cost in cells.items():
        incumbent[kind(remaining)] = min(cost, incumbent.get(kind(remaining), cost))
    return {remaining: cost for remaining, cost in cells.items() if cost == incumbent[kind(remaining)]}


def distances(turns: list[str]) -> tuple[list[Band], list[Band]]:
    """Cost of aligning the turns from each on to so many letters; second: with a system turn first among them."""
    plain, headed = [_within_band({0: 0})], [{}]
    for turn in reversed(turns):
        below, with_system = plain[-1], {n: cost + DELETE_COST for n, cost in headed[-1].items()}
        cells = {n: cost + DELETE_COST for n, cost in below.items()}
        for n, cost in below.items():
            if edit := match_cost(turn, letter(n + 1)):
                cells[n + 1] = min(cells.get(n + 1, cost + edit[0]), cost + edit[0])
            if n and n % 2 == 0 and (edit := match_cost(turn, "s")):
                with_system[n + 1] = min(with_system.get(n + 1, cost + edit[0]), cost + edit[0])
        least = min(with_system.values(), default=0)
        plain.append(_within_band(cells))
        headed.append({n: cost for n, cost in with_system.items() if cost == least})
    return plain[::-1], headed[::-1]


def trace(turns: list[str], plain: list[Band], headed: list[Band], length: int) -> str:
    """The first audit in alphabetical order that makes a string of this length at its least cost."""
    audit, at, n, system = [], 0, length, length % 2 == 1
    while at < len(turns) or n:
        cost = (headed if system else plain)[at][n]
        below = (headed if system else plain)[at + 1].get(n) if at < len(turns) else None
        if below is not None and below + DELETE_COST == cost:
            audit.append(DELETE)
            at += 1
        elif not system and plain[at].get(n - 1, cost) + INSERT_COST == cost:
            audit.append(INSERT)
            n -= 1
        else:
            audit.append(match_cost(turns[at], "s" if system else letter(n))[1])
            at, n, system = at + 1, n - 1, False
    return "".join(audit)


@lru_cache(maxsize=1 << 14)
def repair(code: str) -> tuple[int, str]:
    """Least cost and audit for turns written as two letters each: role and fault."""
    turns = [code[i:i + 2] for i in range(0, len(code), 2)]
    plain, headed = distances(turns)
    ends = {n: cost for n, cost in plain[0].items() if n % 2 == 0} | headed[0]
    least = min(ends.values())
    return least, min(trace(turns, plain, headed, n) for n, cost in ends.items() if cost == least)


def edits(audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation: the turn it comes from, and its role if that is new."""
    length, sources, roles, at = len(audit) - audit.count(DELETE), [], [], 0
    for edit in audit:
        at += edit != INSERT
        if edit != DELETE:
            roles.append(None if edit == KEEP else ROLES[letter(length - len(roles))])
            sources.append(None if edit == INSERT else at)
    return sources, roles


def _last_sign(text: Column) -> Column:
    """The last character that is no white space, empty if there is none."""
    return F.right(F.regexp_replace(text, f"[{WHITE_SPACE}]+$", ""), F.lit(1))


def judged_turns(turns: DataFrame) -> DataFrame:
    """conv_id, at (its place in the conversation, from 1), turn, role, text, fault and new_turn (first with its number)."""
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    in_turn = Window.partitionBy("conv_id").orderBy(*order)
    last = _last_sign(F.col("text"))
    fault = (F.when(last == "", BLANK).when(said_before, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return plain.select("*", fault.alias("fault")).select(
        "conv_id", F.row_number().over(in_turn).cast("long").alias("at"), "turn", "role", "text", "fault",
        F.coalesce(F.col("turn") != F.lag("turn").over(in_turn), F.col("turn").isNotNull()).alias("new_turn"))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of conversations (conv_id, turn, role, text).

    Audits, a row per conversation: conv_id, gaps (turn numbers that are missing
    between the first and the last), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours that may not follow each other),
    cost, and audit: the edits K(eep), R(erole), D(elete) and I(nsert) in order,
    of all cheapest ones the first in alphabetical order.  Turns: conv_id, at
    (from 1), role and text.

    Turns follow their numbers, those without one first; turns that share a
    number, their roles and texts.  A missing role or text is an empty one.
    Roles count by their first letter.  Rows without a conv_id belong to no
    conversation and are left out.  Other columns are ignored.
    """
    judged = saved(judged_turns(turns), "judged-turns")
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    count = lambda fault: F.count_if(F.col("fault") == fault)
    coded = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.array_sort(F.collect_list(F.struct("at", initial.alias("role"), "fault"))).alias("turns"))
    pairs = F.zip_with(F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")),
                       lambda a, b: F.concat(a["role"], b["role"]))
    measured = saved(coded.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin(GOOD_PAIRS))).cast("long").alias("illegal"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], t["fault"])), "").alias("code")), "measured")

    def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, code in rows_of(batches):
            cost, audit = repair(code)
            yield conv_id, cost, audit, *edits(audit)

    audits = saved(measured.select("conv_id", "code").mapInArrow(
        lambda batches: record_batches(audited(batches), AUDITS, 1024), AUDITS_DDL), "audits")
    steps = audits.select("conv_id", F.posexplode(F.arrays_zip("sources", "roles")).alias("at", "edit")).select(
        "conv_id", (F.col("at") + 1).cast("long").alias("at"), F.col("edit.sources").alias("source"),
        F.col("edit.roles").alias("new_role"))
    kept = judged.select("conv_id", F.col("at").alias("source"), "role", "text")
    repaired = steps.join(kept, ["conv_id", "source"], "left").select(
        "conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return measured.drop("code").join(audits.select("conv_id", "cost", "audit"), "conv_id"), repaired
