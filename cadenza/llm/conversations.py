"""Finding and repairing faults in the structure of conversations."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole conversation is an optional system turn and then pairs of a user and
# an assistant turn, or nothing. The states say which turn came last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
STEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The state after a turn whose role may be chosen freely: user, unless a user spoke last.
FREE = (USER, USER, ASSISTANT, USER)
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
ENDS = ".!?"
SPACE = " \t\n\v\f\r"


def _edits(turns: str, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """The edits possible at a node of the lattice, in order of their letters:
    letter, cost and next node. A node is the number of turns read and a state."""
    at, state = node
    turn = turns[at] if at < len(turns) else None
    if turn:
        yield "D", DELETE, (at + 1, state)
    yield "I", INSERT, (at, FREE[state])
    if turn and turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        if state in STEPS.get(turn.lower(), {}):
            yield "K", extra, (at + 1, STEPS[turn.lower()][state])
        yield "R", REROLE + extra, (at + 1, FREE[state])


def _edits_into(turns: str, node: tuple[int, int]) -> Iterator[tuple[int, tuple[int, int]]]:
    """Cost and origin of the edits that lead to a node."""
    at, _ = node
    for origin in [(at, s) for s in range(4)] + [(at - 1, s) for s in range(4) if at]:
        for _, cost, end in _edits(turns, origin):
            if end == node:
                yield cost, origin


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of making a conversation whole, and the edits' letters.

    ``turns`` has one letter per turn: the initial of its role (``s``, ``u``,
    ``a``, or ``o`` for any other), in upper case if the turn is truncated,
    or ``x`` for a turn that must go. Of all cheapest ways the one whose
    letters come first in ASCII order is returned.

    Dijkstra's search runs from both ends of the edit lattice. It stops once
    no path through unvisited nodes could be as cheap as the best crossing,
    so every cheapest path crosses from one search's nodes to the other's.
    """
    goals = [(len(turns), state) for state in COMPLETE]
    costs = [{(0, NOTHING): 0}, dict.fromkeys(goals, 0)]
    heaps = [[(0, (0, NOTHING))], [(0, g) for g in goals]]
    done: list[set[tuple[int, int]]] = [set(), set()]
    best = 0 if not turns else float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        near = ((c, n) for _, c, n in _edits(turns, node)) if side == 0 else _edits_into(turns, node)
        for step, other in near:
            if cost + step < costs[side].get(other, float("inf")):
                costs[side][other] = cost + step
                heapq.heappush(heaps[side], (cost + step, other))
            best = min(best, cost + step + costs[1 - side].get(other, float("inf")))

    ahead, back = costs
    # Nodes of the forward search from which a cheapest path goes on.
    crossing = [n for n in done[0] if ((n in done[1] or n in goals) and ahead[n] + back[n] == best)
                or any(m in done[1] and ahead[n] + c + back[m] == best for _, c, m in _edits(turns, n))]
    useful = set(crossing)
    while crossing:
        node = crossing.pop()
        for cost, origin in _edits_into(turns, node):
            if origin in done[0] and origin not in useful and ahead[origin] + cost == ahead[node]:
                useful.add(origin)
                crossing.append(origin)

    node, spent, audit = (0, NOTHING), 0, []
    while spent < best or node not in goals:
        letter, cost, node = next((letter, c, n) for letter, c, n in _edits(turns, node)
                                  if (n in useful and ahead[n] == spent + c) or (n in done[1] and spent + c + back[n] == best))
        spent += cost
        audit.append(letter)
    return best, "".join(audit)


def _repaired(turns: list[dict], audit: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    kept, state, rows = [], NOTHING, iter(turns)
    for letter in audit:
        row = next(rows) if letter != "I" else {"text": ""}
        if letter == "D":
            continue
        state = STEPS[row["role"][0]][state] if letter == "K" else FREE[state]
        kept.append((row["role"] if letter == "K" else "user" if state == USER else "assistant", row["text"]))
    return kept


def examine(turns: list[dict]) -> dict:
    """Faults and repair of one conversation, its turns given in order."""
    seen, letters = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        said, key = turn["text"].rstrip(SPACE), (turn["role"], turn["text"])
        fault = ("blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ENDS else None)
        seen.add(key)
        initial = turn["role"][:1] if turn["role"][:1] in STEPS else "o"
        if fault:
            counts[fault] += 1
        letters.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [turn["role"][:1] for turn in turns]
    numbers = {turn["turn"] for turn in turns} - {None}
    cost, audit = cheapest_edits("".join(letters))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in _repaired(turns, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Make each conversation an optional system turn and user-assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; the order is
    by turn (NULL first), then role and text. Returns one row per ``conv_id``:

    - ``gaps``: numbers missing between the least and the greatest turn;
    - ``blank``, ``duplicate``, ``truncated``: turns without text, with a role
      and text seen earlier, or not ending in ``.``, ``!`` or ``?``; each turn
      counts for the first of these that it has;
    - ``illegal``: neighbouring turns whose roles cannot follow each other;
    - ``cost`` and ``audit``: the cheapest edits, one letter each: Keep (free),
      Insert an empty turn (3), Rerole to user or assistant (3), Delete (4).
      Blank and duplicate turns must go; keeping a truncated one costs 3;
    - ``repaired``: the turns (``role``, ``text``) after these edits.

    A NULL role or text counts as one space. Repeated rows are duplicates.
    An empty table gives an empty result; other columns are ignored. Turns
    meet once per conversation, in one task each, as its repair needs them.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(turn))])
    arrow = {**dict.fromkeys(counts, pa.int64()), "audit": pa.string(),
             "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [examine(t) for t in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), *[pa.array([r[c] for r in rows], kind) for c, kind in arrow.items()]], ["conv_id", *arrow])

    return whole.mapInArrow(examined, schema)
