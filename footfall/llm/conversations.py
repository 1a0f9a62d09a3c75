"""Repair of the structure of conversations.

A sound conversation is empty, or an optional system turn followed by exchanges of a
user and an assistant turn.  The cheapest edits that make one sound follow from how
cheaply the rest of it can be repaired from each of four states: nothing said yet, or
the last turn was the system's, the user's or the assistant's.  These four costs, less
the smallest, take few values, so what a whole block of turns does to them is computed
once for every possible block and looked up from then on.  Blocks are read from the end
of a conversation.  Costs within a block are then worked out backward from its end, and
the edits chosen forward, which settles ties between equally cheap repairs.

Conversations of any length are cut into chunks of a bounded size.  Each chunk tells
where it leads from every possible end, so the chunks of a long conversation are
repaired in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.llm.storage import in_parts, parts, stored
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import with_position

RETAG, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Turns that one lookup covers, and turns of one chunk.
BLOCK_TURNS = 4
CHUNK_TURNS = 4096
PART_CHARACTERS = 16_000_000
# States: nothing yet, after system, after user, after assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a user or assistant turn was put in, whichever may follow.
PUT_IN = np.array([USER, USER, ASSISTANT, USER])
# The state after a turn of role s, u, a or another; -1 where it may not follow.
FOLLOWS = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1, -1, -1, -1]])
# Turns missing at the end of a conversation, by state.
MISSING = np.array([0, 2, 1, 0])
# A turn is its role (0 to 3) and whether it is cut off, as role * 2 + cut_off; or must go.
MUST_GO, N_SYMBOLS = 8, 9
WHITE = " \t\n\x0b\x0c\r"


@dataclass
class Costs:
    """Everything that follows from the costs of repairing the rest.

    Vector 0 holds at the end.  ``before[v, s]`` is the vector before a turn ``s`` after
    which ``v`` holds, ``before_block`` the same for a block of turns.  For a turn read
    in state ``q``, ``[v, s, q]`` gives how many turns are put in first, the edit of the
    turn itself and the next state.
    """

    before: np.ndarray
    before_block: np.ndarray
    put_in: np.ndarray
    edit: np.ndarray
    state: np.ndarray


def _costs_before(after: tuple[int, ...], symbol: int) -> tuple[list[int], list[dict[str, tuple[int, int]]]]:
    """Per state, the cost of repairing a turn and the rest, and each edit's cost and next state."""
    role, cut_off = divmod(symbol, 2)
    edits = []
    for q in range(4):
        options = {"D": (DELETE + after[q], q)}
        if symbol != MUST_GO:
            extra = CUT_OFF * cut_off
            options["R"] = (RETAG + extra + after[PUT_IN[q]], int(PUT_IN[q]))
            if FOLLOWS[role, q] >= 0:
                options["K"] = (extra + after[FOLLOWS[role, q]], int(FOLLOWS[role, q]))
        edits.append(options)
    costs = [min(c for c, _ in options.values()) for options in edits]
    for _ in range(4):
        costs = [min(c, INSERT + costs[PUT_IN[q]]) for q, c in enumerate(costs)]
    return costs, edits


@cache
def repair_costs() -> Costs:
    vectors = [tuple(int(INSERT * n) for n in MISSING)]
    known, rows = {vectors[0]: 0}, []
    for after in vectors:
        for symbol in range(N_SYMBOLS):
            costs, edits = _costs_before(after, symbol)
            vector = tuple(c - min(costs) for c in costs)
            if vector not in known:
                known[vector] = len(vectors)
                vectors.append(vector)
            for start in range(4):
                q, n = start, 0
                while True:
                    letter = min([e for e, (c, _) in edits[q].items() if c == costs[q]]
                                 + ["I"] * (INSERT + costs[PUT_IN[q]] == costs[q]))
                    if letter != "I":
                        break
                    q, n = int(PUT_IN[q]), n + 1
                rows.append((known[vector], n, ord(letter), edits[q][letter][1]))
    table = np.array(rows).reshape(len(vectors), N_SYMBOLS, 4, 4)
    before = table[:, :, 0, 0]
    block = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK_TURNS):
        # Adds one turn in front; the last turn of a block is the lowest digit of its number.
        block = np.stack([before[block, s] for s in range(N_SYMBOLS)], axis=1).reshape(len(vectors), -1)
    return Costs(before, block, table[..., 1], table[..., 2], table[..., 3])


def vectors_after(symbols: np.ndarray, bounds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The vector that holds after each turn.  Chunk ``i`` has the turns from
    ``bounds[i]`` to ``bounds[i + 1]``, and ``ends[i]`` holds after its last."""
    costs = repair_costs()
    after = np.zeros(len(symbols), dtype=np.int64)
    n_blocks, rest = np.divmod(np.diff(bounds), BLOCK_TURNS)
    number = np.zeros(max(len(symbols) - BLOCK_TURNS + 1, 0), dtype=np.int64)
    for i in range(BLOCK_TURNS):
        number = number * N_SYMBOLS + symbols[i:i + len(number)]
    now, lasts = ends.copy(), []
    by_length = np.argsort(-n_blocks, kind="stable")
    for k in range(int(n_blocks.max(initial=0))):
        chunk = by_length[:np.searchsorted(-n_blocks[by_length], -k)]
        last = bounds[chunk + 1] - 1 - k * BLOCK_TURNS
        after[last] = now[chunk]
        now[chunk] = costs.before_block[now[chunk], number[last - BLOCK_TURNS + 1]]
        lasts.append(last)
    last = np.concatenate(lasts) if lasts else np.zeros(0, np.int64)
    for i in range(BLOCK_TURNS - 1):
        after[last - i - 1] = costs.before[after[last - i], symbols[last - i]]
    for i in range(BLOCK_TURNS - 1):
        chunk = np.flatnonzero(rest > i)
        turn = bounds[chunk] + rest[chunk] - 1 - i
        after[turn] = now[chunk]
        now[chunk] = costs.before[now[chunk], symbols[turn]]
    return after


def states_before(symbols: np.ndarray, after: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state in which each turn is read, and that at the end of each chunk."""
    costs, length = repair_costs(), np.diff(bounds)
    states, now = np.zeros(len(symbols), dtype=np.int64), starts.copy()
    by_length = np.argsort(-length, kind="stable")
    for k in range(int(length.max(initial=0))):
        chunk = by_length[:np.searchsorted(-length[by_length], -k)]
        turn = bounds[chunk] + k
        states[turn] = now[chunk]
        now[chunk] = costs.state[after[turn], symbols[turn], now[chunk]]
    return states, now


@dataclass
class Chunks:
    """Turns in order.  ``bounds`` cuts them into chunks, which start in the state
    ``starts`` and end with the vector ``ends``, or -1 where the conversation ends."""

    rows: pa.Table
    chunk: np.ndarray
    bounds: np.ndarray
    symbols: np.ndarray
    fault: np.ndarray
    illegal: np.ndarray
    new_turn: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _chunks(rows: pa.Table) -> Chunks:
    """Reads the turns (see ``_turns``) and the notes on earlier chunks among them."""
    rows = rows.take(pc.sort_indices(rows, null_placement="at_start", sort_keys=[
        (k, "ascending") for k in ("conv_id", "chunk", "pos", "turn", "role", "text")])).combine_chunks()

    def codes(column: str) -> np.ndarray:
        return np.array(rows[column].combine_chunks().dictionary_encode(null_encoding="encode").indices)

    key = np.stack([codes("conv_id"), np.array(rows["chunk"])], axis=1)
    chunk = np.cumsum(np.append(False, (key[1:] != key[:-1]).any(axis=1)))
    roles = rows["role"].combine_chunks().dictionary_encode(null_encoding="encode")
    kind = np.array(["sua".find(r[0]) % 4 if r else 3 if r == "" else -1 for r in roles.dictionary.to_pylist()])[np.array(roles.indices)]
    no_turn = np.array(rows["turn"].combine_chunks().is_null())
    turn = np.array(rows["turn"].combine_chunks().fill_null(0))
    first = np.zeros(len(key), dtype=bool)
    first[np.unique(np.stack([chunk, codes("digest")]), axis=1, return_index=True)[1]] = True
    joined = np.append(False, chunk[1:] == chunk[:-1])
    before = np.where(joined, np.roll(kind, 1), -1)
    sound = np.isin(before * 4 + kind, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
    new_turn = ~no_turn & ~(joined & ~np.roll(no_turn, 1) & (np.roll(turn, 1) == turn))
    pos = np.array(rows["pos"])
    starts = np.zeros(int(chunk[-1]) + 1, dtype=np.int64)
    ends = np.full(len(starts), -1)
    note = np.flatnonzero(pos == -1)
    starts[chunk[note]] = np.array(rows["start"].take(pa.array(note)))
    ends[chunk[note]] = np.array(rows["after"].take(pa.array(note)))
    real = np.flatnonzero(pos >= 0)
    ended, blank = np.array(rows["ended"].take(pa.array(real))), np.array(rows["blank"].take(pa.array(real)))
    fault = np.select([blank, ~first[real], ~ended], [1, 2, 3], 0)
    symbols = np.where((fault == 1) | (fault == 2), MUST_GO, kind[real] * 2 + (fault == 3))
    return Chunks(rows.take(pa.array(real)), chunk[real], np.searchsorted(chunk[real], np.arange(len(starts) + 1)), symbols,
                  fault, (before[real] >= 0) & ~sound[real], new_turn[real], starts, ends)


def _repaired(rows: pa.Table) -> pa.Table:
    c, costs = _chunks(rows), repair_costs()
    after = vectors_after(c.symbols, c.bounds, np.maximum(c.ends, 0))
    state, end_state = states_before(c.symbols, after, c.bounds, c.starts)
    put_in, edit = (t[after, c.symbols, state] for t in (costs.put_in, costs.edit))
    turns = np.arange(len(state))
    # Places leave room for the turns put in before each and after the last.
    place = (np.array(c.rows["chunk"]) << 32) + (turns - c.bounds[c.chunk]) * 8
    lasts = np.flatnonzero((c.ends < 0) & (np.diff(c.bounds) > 0))
    turn = np.concatenate([turns, c.bounds[lasts + 1] - 1])
    at = np.concatenate([place, place[turn[len(turns):]] + 4])
    n, q = np.concatenate([put_in, MISSING[end_state[lasts]]]), np.concatenate([state, end_state[lasts]])
    new, new_at, new_role = [], [], []
    for i in range(int(n.max(initial=0))):
        more = np.flatnonzero(n > i)
        new.append(turn[more])
        new_at.append(at[more] + i)
        q[more] = PUT_IN[q[more]]
        new_role.append(q[more])
    new, new_at, new_role = (np.concatenate(x) if x else turns[:0] for x in (new, new_at, new_role))
    # A turn that gets another role gets the one that could be put in.
    role = pa.array(np.array([None, None, "user", "assistant"], dtype=object)[
        np.where(edit == ord("R"), costs.state[after, c.symbols, state], 0)], pa.string())
    old = pa.table({
        "conv_id": c.rows["conv_id"], "at": place + put_in, "turn": c.rows["turn"], "role": pc.coalesce(role, c.rows["role"].combine_chunks()),
        "text": c.rows["text"], "edit": pa.array(list(map(chr, edit)), pa.string()),
        "fault": pa.array(np.array([None, "blank", "duplicate", "truncated"], dtype=object)[c.fault], pa.string()),
        "illegal": c.illegal, "new_turn": c.new_turn})
    added = pa.table({
        "conv_id": c.rows["conv_id"].take(pa.array(new)), "at": new_at, "turn": pa.nulls(len(new), c.rows["turn"].type),
        "role": pa.array(np.array([None, None, "user", "assistant"], dtype=object)[new_role], pa.string()),
        "text": pa.array([""] * len(new), pa.string()), "edit": pa.array(["I"] * len(new), pa.string()),
        "fault": pa.nulls(len(new), pa.string()), "illegal": np.zeros(len(new), bool), "new_turn": np.zeros(len(new), bool)})
    return pa.concat_tables([old, added.cast(old.schema)])


def _chunk_maps(rows: pa.Table) -> pa.Table:
    """For every chunk and every vector after it: the vector before it, and the state
    after it for each state before it."""
    c, n = _chunks(rows), len(repair_costs().before)
    before, states = [], []
    for a, b in zip(c.bounds, c.bounds[1:]):
        symbols, bounds = np.tile(c.symbols[a:b], n), np.arange(n + 1) * (b - a)
        after = vectors_after(symbols, bounds, np.arange(n))
        before.append(repair_costs().before[after[bounds[:-1]], symbols[bounds[:-1]]])
        states.append(np.stack([states_before(symbols, after, bounds, np.full(n, q))[1] for q in range(4)], axis=1).ravel())
    firsts = pa.array(c.bounds[:-1])
    return pa.table({"conv_id": c.rows["conv_id"].take(firsts), "chunk": c.rows["chunk"].take(firsts),
                     "before": pa.array(list(before), pa.list_(pa.int64())), "states": pa.array(list(states), pa.list_(pa.int64()))})


def _follow(chunks: pd.DataFrame) -> pd.DataFrame:
    """What holds after each chunk of one conversation, and the state it starts in."""
    chunks = chunks.sort_values("chunk")
    after, now = [-1], 0
    for before in chunks["before"].iloc[:0:-1]:
        now = int(before[now])
        after.append(now)
    after.reverse()
    start = [NOTHING]
    for states, vector in zip(chunks["states"].iloc[:-1], after):
        start.append(int(states[vector * 4 + start[-1]]))
    return chunks[["conv_id", "chunk"]].assign(after=after, start=start)


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with what their faults follow from."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = F.rtrim(text, F.lit(WHITE))
    return turns.select(
        "conv_id", F.lit(0).cast("long").alias("chunk"), F.lit(0).cast("long").alias("pos"), "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(role, F.lit(":"), text))).alias("digest"), (told == "").alias("blank"),
        F.right(told, F.lit(1)).isin(".", "!", "?").alias("ended"), F.lit(None).cast("int").alias("after"), F.lit(None).cast("int").alias("start"))


def _in_chunks(rows: DataFrame, chunk: int) -> DataFrame:
    """The turns of long conversations in chunks, with notes on what came before each:
    the last turn, and the turns that the chunk repeats."""
    # Turns that agree in all are the same to the result, so their own order may be any.
    order = F.struct("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("id"))
    rest = ["digest", "blank", "ended", "after", "start"]
    placed = with_position(rows.select(order.alias("order"), *rest), "order", "pos")
    placed = stored(placed.select("order.*", *rest, "pos", F.expr(f"pos div {chunk}").alias("chunk")).drop("id")
                    .select(*rows.columns), "long-conversations")
    first = F.min("chunk").over(Window.partitionBy("conv_id", "digest"))
    seen = placed.select("conv_id", "digest", "chunk").distinct().withColumn("first", first).filter("chunk > first").drop("first")
    last = placed.groupBy("conv_id", "chunk").agg(F.max_by(F.struct("turn", "role"), "pos").alias("last"))
    notes = last.select("conv_id", (F.col("chunk") + 1).alias("chunk"), F.col("last.turn").alias("turn"), F.col("last.role").alias("role")).join(
        last.select("conv_id", "chunk"), ["conv_id", "chunk"], "right")
    seen = seen.withColumn("pos", F.lit(-2).cast("long"))
    noted = placed.unionByName(seen, allowMissingColumns=True)
    keyed = notes.withColumn("pos", F.lit(-1).cast("long"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    n = parts(placed.agg(F.sum(F.length("text"))).first()[0] or 0, PART_CHARACTERS)
    maps = in_parts(noted, n, ["conv_id", "chunk"], _chunk_maps,
                    f"conv_id {kind}, chunk long, before array<long>, states array<long>")
    follow = maps.groupBy("conv_id").applyInPandas(_follow, f"conv_id {kind}, chunk long, after int, start int")
    return noted.unionByName(keyed.join(follow, ["conv_id", "chunk"]), allowMissingColumns=True)


def repaired_turns(turns: DataFrame, chunk: int = CHUNK_TURNS) -> DataFrame:
    """``(conv_id, at, turn, role, text, edit, fault, illegal, new_turn)``: the turns
    (conv_id, turn, role, text) after the cheapest edits that make each conversation
    sound, in the order of ``at``.

    ``edit`` is K for a turn that stays, R for one that gets the role user or assistant,
    D for one that goes and I for an empty one put in.  Of equally cheap repairs, the one
    whose edits come first in the alphabet is taken.  ``fault`` is blank, duplicate (role
    and text came before) or truncated (no closing mark); blank and duplicate turns go.
    ``illegal`` marks turns whose role may not follow the one before, ``new_turn`` the
    first of each turn number.

    Turns are read in order of turn (null first), role and text.  Null roles and texts
    count as empty.
    """
    rows = _turns(turns)
    long = stored(rows.groupBy("conv_id").count().filter(F.col("count") > chunk).select(F.col("conv_id").alias("of")), "long-conversations")
    if not long.isEmpty():
        same = F.col("conv_id").eqNullSafe(F.col("of"))
        rows = join_dimension(rows, long, same, "left_anti").unionByName(_in_chunks(join_dimension(rows, long, same, "left_semi"), chunk))
    n = parts(rows.agg(F.sum(F.length("text"))).first()[0] or 0, PART_CHARACTERS)
    kinds = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    return in_parts(rows, n, ["conv_id", "chunk"], _repaired,
                    f"conv_id {kinds[0]}, at long, turn {kinds[1]}, role string, text string, edit string, fault string, "
                    "illegal boolean, new_turn boolean")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; memory follows the edits, not the texts."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    price = {"K": 0, "R": RETAG, "D": DELETE, "I": INSERT}
    now, kind, done = None, None, []

    def report(of: dict) -> list:
        gaps = of["last"] - of["first"] + 1 - of["turns"] if of["turns"] else 0
        return [of["conv_id"], gaps, *(of[k] for k in names[2:7]), of["audit"].decode(), of["hash"].hexdigest()]

    def reported() -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, kind if k == "conv_id" else None) for k, v in zip(names, zip(*done))], names=names)

    for batch in batches:
        if done:
            yield reported()
            done = []
        kind = batch["conv_id"].type
        columns = [batch[k].to_pylist() for k in ("conv_id", "turn", "role", "text", "edit", "fault", "illegal", "new_turn")]
        for conv_id, turn, role, text, edit, fault, illegal, new_turn in zip(*columns):
            if now is None or now["conv_id"] != conv_id:
                if now is not None:
                    done.append(report(now))
                now = dict.fromkeys(names[1:7] + ["turns", "first"], 0) | {
                    "conv_id": conv_id, "audit": bytearray(), "hash": hashlib.sha256(), "kept": False}
            if turn is not None and edit != "I":
                now["first"], now["last"] = now["first"] if now["turns"] else turn, turn
            now["turns"] += new_turn
            now["illegal"] += illegal
            if fault:
                now[fault] += 1
            now["cost"] += price[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
            now["audit"] += edit.encode()
            if edit != "D":
                now["hash"].update(f"{chr(10) * now['kept']}{role}:{text}".encode())
                now["kept"] = True
    if now is not None:
        done.append(report(now))
        yield reported()


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, chunk: int = CHUNK_TURNS) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256)`` for each conversation, also those of ``conversations`` (conv_id)
    that have no turns.

    ``gaps`` counts the turn numbers missing between the first and the last, the next
    four the faults that ``repaired_turns`` marks; ``audit`` lists the edits, ``cost`` is
    their price, and the hash is that of the lines ``role:text`` of what remains.
    """
    repaired = repaired_turns(turns, chunk)
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    reports = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        _reports, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    if conversations is None:
        return reports
    every = conversations.select(F.col("conv_id").alias("of")).distinct()
    return every.join(reports, F.col("of").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("of").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
