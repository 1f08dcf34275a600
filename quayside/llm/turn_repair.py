"""Conversation repair: the cheapest edits that make turns alternate between user and assistant, after at most one
opening system turn. A rank-convergence parallel Viterbi search finds them.

Turns may be kept (0), given the other role (2), deleted (3) or inserted with an empty text (2); a kept turn whose text
breaks off costs 1 more. Blank turns and those that repeat an earlier role and text are always deleted. Of equally
cheap repairs the one with the smallest string of edit initials (D, I, K, R) is taken.

Conversations are cut into chunks of bounded length. A chunk is searched backwards from a speculative vector, the costs of finishing from
each state at its right end. For every other vector that can arrive there it is rerun only until its
costs differ from the speculative ones by a constant; from there on both agree on every choice. Chunks are then stitched by
handing vectors to the left and states to the right, which reads one short row for each chunk, and every chunk
traces its edits forward by the exact costs. One task streams all chunks of a conversation, and its turns where a
digest needs them in order, but holds one batch at a time.

Defined results: a null role or text counts as one space, and so does a null id in the sense that its turns are one
conversation; null turn numbers come first; turns with the same number are ordered by role, then by a hash of their text; repeated
rows are duplicates and deleted; a role is known by its first letter; long texts are read whole; extra columns are ignored; an
empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import stored

CHUNK_BITS = 12  # a chunk has at most 4,096 turns
KEEP, ROLE, DELETE, INSERT, BROKEN = 0, 2, 3, 2, 1

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn. A repair ends in 0 or 3.
NEXT_ROLE = "uuau"
AFTER = (2, 2, 3, 2)
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
MUST_GO = "-"  # stands for a turn that can only be deleted

Vector = tuple[int, int, int, int]


# ---------------------------------------------------------------- costs of finishing, from each state

def _with_inserts(costs: list[int]) -> Vector:
    for _ in AFTER:
        costs = [min(c, INSERT + costs[AFTER[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])


def _kept_state(state: int, turn: str) -> int | None:
    """The state after keeping ``turn``, if its role may stand there. A turn is its role's initial, a capital if its text breaks off."""
    if turn in "sS":
        return 1 if state == 0 else None
    return AFTER[state] if turn.lower() == NEXT_ROLE[state] else None


def _choices(state: int, turn: str, after: Vector) -> list[tuple[str, int, int]]:
    """(edit, cost with all that follows, next state) for what can be done with ``turn``, inserting apart."""
    broken, found = BROKEN * turn.isupper(), [("D", DELETE + after[state], state)]
    if turn == MUST_GO:
        return found
    if (kept := _kept_state(state, turn)) is not None:
        found.append(("K", KEEP + broken + after[kept], kept))
    return [*found, ("R", ROLE + broken + after[AFTER[state]], AFTER[state])]


@cache
def before(turn: str, after: Vector) -> tuple[Vector, int]:
    """The costs before ``turn`` from those after it, less their smallest, and that smallest."""
    costs = _with_inserts([min(cost for _, cost, _ in _choices(q, turn, after)) for q in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def edits(state: int, turn: str, after: Vector) -> tuple[str, str, int]:
    """The smallest string of cheapest edits up to and with ``turn``, the roles that they leave (``k`` for the turn's own; a
    small letter for an inserted turn, a capital for a changed one) and the next state."""
    costs, least = before(turn, after)
    done, left = "", ""
    while True:
        aim = costs[state] + least
        options = [*_choices(state, turn, after), ("I", INSERT + costs[AFTER[state]] + least, AFTER[state])]
        edit, _, to = min(option for option in options if option[1] == aim)
        done, left = done + edit, left + {"D": "", "K": "k", "I": NEXT_ROLE[state], "R": NEXT_ROLE[state].upper()}[edit]
        state = to
        if edit != "I":
            return done, left, state


@cache
def vectors() -> list[Vector]:
    """Every vector that can arrive at a turn; the first is the one that a conversation ends with."""
    found = [END]
    for vector in found:
        found += [v for v in dict.fromkeys(before(turn, vector)[0] for turn in "suaxSUAX") if v not in found]
    return found


# ---------------------------------------------------------------- one chunk

def search(turns: str, right: Vector) -> tuple[list[Vector], list[int]]:
    """The cost vectors at all borders of ``turns``, the last being ``right``, and the constants taken off them, summed from the right."""
    costs, taken = [right], [0]
    for turn in reversed(turns):
        vector, constant = before(turn, costs[-1])
        costs.append(vector)
        taken.append(taken[-1] + constant)
    return costs[::-1], taken[::-1]


def transfers(turns: str) -> list[tuple[int, int]]:
    """For every vector at the right end, its number on the left end and the constant between them."""
    known, (speculative, taken) = vectors(), search(turns, END)
    found = [(known.index(speculative[0]), taken[0])]
    for vector in known[1:]:
        at, constant = len(turns), 0
        while at and vector != speculative[at]:
            at -= 1
            vector, more = before(turns[at], vector)
            constant += more
        found.append((known.index(speculative[0] if at else vector), constant + taken[0] - taken[at]))
    return found


def trace(turns: str, right: Vector, state: int) -> tuple[list[str], list[str], int]:
    """The edits at each turn from ``state`` on, the roles that they leave, and the last state."""
    done, left, costs = [], [], search(turns, right)[0]
    for turn, after in zip(turns, costs[1:]):
        edit, roles, state = edits(state, turn, after)
        done.append(edit)
        left.append(roles)
    return done, left, state


# ---------------------------------------------------------------- all chunks

CHUNK = "conv string, chunk long, start long, turns string, initials string"


def _chunk_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [transfers(turns) for turns in batch["turns"]]
        yield batch.assign(to=[[t for t, _ in f] for f in found], constants=[[c for _, c in f] for f in found])


def _hand_left(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives each chunk the number of the vector at its right end, whether it is the last one, and what its conversation costs from there on. Chunks come last first."""
    conv, at, cost = None, 0, 0
    for batch in batches:
        rights, lasts, costs = [], [], []
        for name, to, constants in zip(batch["conv"], batch["to"], batch["constants"]):
            lasts.append(name != conv)
            if name != conv:
                conv, at, cost = name, 0, 0
            rights.append(at)
            cost, at = cost + int(constants[at]), int(to[at])
            costs.append(cost + vectors()[at][0])
        yield batch.drop(columns=["to", "constants"]).assign(right=rights, last=lasts, cost=costs)


def _hand_right(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Traces each chunk from the state that the one before it ends in. Chunks come first to last, and the first has the whole cost."""
    conv, state, role = None, 0, ""
    for batch in batches:
        done, left, illegal, costs = [], [], [], []
        for name, turns, initials, right, last, cost in zip(*(batch[c] for c in ("conv", "turns", "initials", "right", "last", "cost"))):
            costs.append(cost if name != conv else 0)
            if name != conv:
                conv, state, role = name, 0, ""
            edit, roles, state = trace(turns, vectors()[right], state)
            if last and state == 2:  # the conversation must not end with a user turn
                edit[-1], roles[-1] = edit[-1] + "I", roles[-1] + "a"
            initials, role = role + initials, initials[-1]
            done.append("".join(edit))
            left.append(roles)
            illegal.append(sum(pair not in LEGAL for pair in zip(initials, initials[1:])))
        yield batch[["conv", "chunk", "start"]].assign(edits=done, roles=left, illegal=illegal, cost=costs)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their place ``pos``: rising within a conversation, without gaps within a task. Ranges of rows, not
    conversations, are dealt to tasks, so a long conversation is spread over several."""
    order = ["conv", "turn", "role", "hash", "spread"]
    rows = turns.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"), "conv_id", "turn",
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("spread", F.rand(0))
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("hash", "spread")
                  .withColumn("pos", F.monotonically_increasing_id()), "turns")


def _with_faults(ordered: DataFrame) -> DataFrame:
    """Each turn's first fault: ``blank``, ``duplicate``, ``truncated`` or none. First occurrences are found by counting
    and joined by place, so a text that is repeated very often puts no load on one task."""
    said = F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text").cast("binary"), 256)).alias("said")
    firsts = ordered.groupBy("conv", said).agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    return ordered.join(firsts, "pos", "left").select("conv", "conv_id", "turn", "pos", fault.alias("fault"), initial.alias("initial"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report and the repaired turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The report has for each ``conv_id`` the numbers missing between its first and last turn (``gaps``), ``blank``, ``duplicate``
    and ``truncated`` turns, neighbours whose roles don't follow each other (``illegal``), the ``cost`` of the repair and its
    edits (``audit``). Repaired turns are ``conv_id``, ``place``, by which they are ordered, ``role`` and ``text``."""
    ordered = _in_order(turns)
    marked = stored(_with_faults(ordered), "turn-faults")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault").isNotNull(), F.upper("initial")).otherwise(F.col("initial"))
    chunks = (marked.groupBy("conv", F.shiftright("pos", CHUNK_BITS).alias("chunk"))
              .agg(F.min("pos").alias("start"), F.sort_array(F.collect_list(F.struct("pos", mark.alias("mark"), "initial"))).alias("all"))
              .select("conv", "chunk", "start", F.array_join("all.mark", "").alias("turns"), F.array_join("all.initial", "").alias("initials")))
    traced = stored(chunks.mapInPandas(_chunk_costs, f"{CHUNK}, to array<int>, constants array<long>")
                    .repartition("conv").sortWithinPartitions("conv", F.desc("chunk"))
                    .mapInPandas(_hand_left, f"{CHUNK}, right int, last boolean, cost long")
                    .sortWithinPartitions("conv", "chunk")
                    .mapInPandas(_hand_right, "conv string, chunk long, start long, edits string, roles array<string>, illegal long, cost long"), "turn-edits")

    audits = traced.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "edits")))["edits"], "").alias("audit"))
    count = {fault: F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")}
    numbers = marked.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (marked.groupBy("conv").agg(F.first("conv_id").alias("conv_id"), *count.values()).join(numbers, "conv").join(audits, "conv")
              .select("conv_id", "gaps", *count, "illegal", "cost", "audit"))

    kept = traced.select("start", F.posexplode("roles").alias("nth", "roles")).where("roles != ''").select((F.col("start") + F.col("nth")).alias("pos"), "roles")
    each = F.posexplode(F.array_remove(F.split("roles", ""), "")).alias("nth", "kind")
    role = F.when(F.lower("kind") == "u", "user").when(F.lower("kind") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("kind").isin("u", "a"), "").otherwise(F.col("text"))
    repaired = (ordered.join(kept, "pos").select("*", each)
                .select("conv_id", F.struct("pos", "nth").alias("place"), role.alias("role"), text.alias("text")))
    return report, repaired


def text_digests(repaired: DataFrame) -> DataFrame:
    """(``conv_id``, ``sha256``) of each conversation's turns as ``role:text``, joined by line breaks. One digest reads its
    turns one after another, so they pass through one task, which keeps none of them."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv = state = None
        for batch in batches:
            ended = []
            for name, line in zip(batch["conv"], batch["line"]):
                if name != conv:
                    ended += [(conv, state.hexdigest())] if state else []
                    conv, state, line = name, hashlib.sha256(), line[1:]
                state.update(line.encode())
            yield pd.DataFrame(ended, columns=["conv", "sha256"])
        if state:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv", "sha256"])

    kind = repaired.schema["conv_id"].dataType
    lines = repaired.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"), "place",
                            F.concat(F.lit("\n"), "role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
            .mapInPandas(digest, "conv string, sha256 string")
            .select(F.when(F.col("conv") != "", F.substr("conv", F.lit(2))).cast(kind).alias("conv_id"), "sha256"))
