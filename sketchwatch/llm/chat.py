"""Repair the roles of conversations at least cost and render them for training.

A legal conversation may begin with one system turn and then alternates between
user and assistant, user first. Dynamic programming over the automaton of legal
turns chooses for every turn whether to keep its role, relabel it, merge it into the
turn before or insert an empty turn ahead of it, so that the summed cost is least.

Turns are sorted by conversation over range partitions, so a conversation of any
length is spread over tasks. Each task sums up the part of a conversation that
begins or ends outside it as a small matrix of costs from state to state; chaining
those matrices tells every task in which states its parts begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.plans.workspace import checkpoint_reliably

#: States: nothing read yet, or the role of the turn written last.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
#: What may follow a state without repair.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
KEEP, RELABEL, MERGE, INSERT, BOTH = "keep", "relabel", "merge", "insert", "insert and relabel"
COST = {KEEP: 0.0, MERGE: 1.0, INSERT: 1.5, RELABEL: 2.0, BOTH: 3.5}
UNKNOWN_ROLE_COST = 0.1


def _steps(role: int) -> np.ndarray:
    """Cost of reading a turn of a role (0: none known) from each state to each state."""
    cost = np.full((4, 4), np.inf)
    for state, follows in LEGAL.items():
        for to in (SYSTEM, USER, ASSISTANT):
            relabel = UNKNOWN_ROLE_COST if role == 0 else COST[RELABEL]
            if to in follows:
                cost[state, to] = COST[KEEP] if to == role else relabel
            elif to == state:
                cost[state, to] = COST[MERGE] if to == role else COST[MERGE] + relabel
            elif any(to in LEGAL[between] for between in follows):
                cost[state, to] = COST[INSERT] if to == role else COST[INSERT] + relabel
    return cost


STEPS = np.stack([_steps(role) for role in range(4)])


def action(state: int, role: int, to: int) -> tuple[str, int]:
    """What a step does, and the role of the empty turn that it inserts (or 0)."""
    if to in LEGAL[state]:
        return (KEEP if to == role else RELABEL), 0
    if to == state:
        return MERGE, 0
    between = next(s for s in LEGAL[state] if to in LEGAL[s])
    return (INSERT if to == role else BOTH), between


def chain(roles: np.ndarray) -> np.ndarray:
    """Least cost from each state to each state over a run of turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEPS[role][None]).min(axis=1)
    return total


def decode(roles: np.ndarray, begin: int = START, end: int | None = None) -> list[int]:
    """States after each turn on the cheapest way from ``begin`` (to ``end``, if given)."""
    cost = np.full(4, np.inf)
    cost[begin] = 0.0
    back = []
    for role in roles:
        ways = cost[:, None] + STEPS[role]
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    states = [int(cost.argmin()) if end is None else end]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _codes(roles: pd.Series) -> np.ndarray:
    known = roles.fillna("").str.strip().str.lower().map({name: i for i, name in enumerate(NAMES)})
    return known.fillna(0).to_numpy(dtype=np.int64)


def _runs(batches: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
    """All rows of a partition and the bounds of its conversations."""
    rows = pd.concat(list(batches), ignore_index=True)
    key = rows["conv_key"]
    cuts = np.flatnonzero((key != key.shift()).to_numpy()).tolist()
    return rows, list(zip(cuts, [*cuts[1:], len(rows)]))


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost matrices of a partition's first and last conversation, which others may share."""
    first = next(batches, None)
    if first is None:
        return
    rows, runs = _runs(iter([first, *batches]))
    codes = _codes(rows["role"])
    out = [(int(rows["part"].iloc[0]), rows["conv_key"].iloc[a], k > 0, chain(codes[a:b]).ravel().tolist())
           for k, (a, b) in enumerate(runs) if k in (0, len(runs) - 1)]
    yield pd.DataFrame(out, columns=["part", "conv_key", "later", "cost"])


def _links(parts: list) -> dict[tuple[int, str], tuple[int, int]]:
    """States in which conversations that span partitions enter and leave each of them."""
    spans: dict[str, list] = {}
    for row in sorted(parts, key=lambda r: (r.part, r.later)):
        spans.setdefault(row.conv_key, []).append((row.part, np.array(row.cost).reshape(4, 4)))
    links = {}
    for key, own in spans.items():
        if len(own) < 2:
            continue
        cost, back = np.array([0.0, np.inf, np.inf, np.inf]), []
        for _, matrix in own:
            ways = cost[:, None] + matrix
            back.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        state = int(cost.argmin())
        for (part, _), step in zip(reversed(own), reversed(back)):
            links[part, key] = (int(step[state]), state)
            state = int(step[state])
    return links


def repair(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role_was``, ``role``, ``action``, ``text``, ``rendered``.

    Joining ``rendered`` in the order of ``turn`` gives the training text. Turns are
    ordered by number (null first), then role and text. Null or unknown roles are
    relabelled at little cost; null texts count as empty; repeated turns are merged
    like any two turns of one role; turns with a null id form one conversation. Other
    columns are ignored.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_key"), F.xxhash64("text").alias("tie"))
    order = ["conv_key", "turn", "role", "tie"]
    # Written once: both passes below must see the same partitions.
    laid = checkpoint_reliably(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", "conv_key")).withColumn("part", F.spark_partition_id())
    # Two rows at most for each partition, however many turns there are.
    links = _links(laid.select("conv_key", "role", "part").mapInPandas(
        _ends, "part int, conv_key string, later boolean, cost array<double>").collect())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        rows, runs = _runs(iter([first, *batches]))
        codes, part = _codes(rows["role"]), int(rows["part"].iloc[0])
        roles, actions, rendered = [], [], []
        texts = rows["text"].fillna("").tolist()
        for a, b in runs:
            state, end = links.get((part, rows["conv_key"].iloc[a]), (START, None))
            for i, to in zip(range(a, b), decode(codes[a:b], state, end)):
                what, between = action(state, int(codes[i]), to)
                roles.append(NAMES[to])
                actions.append(what)
                gap = f"<|{NAMES[between]}|>\n\n" if between else ""
                rendered.append(f"{texts[i]}\n" if what == MERGE else f"{gap}<|{NAMES[to]}|>\n{texts[i]}\n")
                state = to
        yield pd.DataFrame({"conv_id": rows["conv_id"], "turn": rows["turn"], "role_was": rows["role"], "role": roles,
                            "action": actions, "text": texts, "rendered": rendered})

    return laid.mapInPandas(write, "conv_id long, turn long, role_was string, role string, action string, "
                                   "text string, rendered string")


def repaired_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of the conversations with its repaired role and rendered text."""
    return repair(spark.read.parquet(f"{folder}/conversations.parquet"))
