"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Faulty ones are mended by edits with a cost each: Keep a
turn, Rerole it to user or assistant, Delete it, or Insert an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from surveyspark.llm.shared import row_key, saved

CHUNK = 4096  # turns that one step of the search runs over
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States of the grammar: nothing yet, after a system, a user and an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_END = (0, 2 * INSERT, INSERT, 0)  # cost of finishing from each state
_INSERTED = {state: ("assistant" if state == 2 else "user", 3 if state == 2 else 2) for state in range(4)}
_LAST_PLACE = 1 << 62
_SPACE = r"\x20\x09-\x0D"


# --- costs --------------------------------------------------------------------

@lru_cache(None)
def _costs(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to finish from each state, before a turn with this code; ``after``
    holds the costs behind it.

    A code is the initial of the turn's role, in upper case if its text is cut off."""
    extra, role = (CUT_OFF, code.lower()) if code.isupper() else (0, code)
    costs = [DELETE + after[state] for state in range(4)]
    for (state, initial), then in _NEXT.items():
        if initial == role:
            costs[state] = min(costs[state], extra + after[then])
        if initial in "ua":
            costs[state] = min(costs[state], RENAME + extra + after[then])
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[_INSERTED[state][1]]) for state in range(4)]
    return tuple(costs)


@lru_cache(None)
def _before(code: str, after: int) -> int:
    """The cost vector before a turn.  A vector is written as one number, four bits
    for each state, less the constant that its costs share."""
    costs = _costs(code, tuple(after >> 4 * state & 15 for state in range(4)))
    return _packed(costs)


def _packed(costs: tuple[int, ...]) -> int:
    return sum(cost - min(costs) << 4 * state for state, cost in enumerate(costs))


@lru_cache(None)
def _edits(state: int, code: str, after: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The cheapest edits at a turn, first in the alphabet among equals, each with
    the role it gives, and the state behind the turn."""
    rest = tuple(after >> 4 * s & 15 for s in range(4))
    costs, done = _costs(code, rest), []
    extra, role = (CUT_OFF, code.lower()) if code.isupper() else (0, code)
    while True:
        inserted, then = _INSERTED[state]
        if DELETE + rest[state] == costs[state]:
            return (*done, ("D", None)), state
        if INSERT + costs[then] == costs[state]:
            done.append(("I", inserted))
            state = then
        elif (state, role) in _NEXT and extra + rest[_NEXT[state, role]] == costs[state]:
            return (*done, ("K", None)), _NEXT[state, role]
        else:
            return (*done, ("R", inserted)), then


def _search_back(codes: str, trail: np.ndarray, right: int) -> int:
    """Run over a chunk from its right end and write each place's cost vector to
    ``trail``; returns the vector at its left end.

    Where a vector equals the one already there, all further ones differ from theirs
    by a constant only, so the run stops."""
    for at in range(len(codes) - 1, -1, -1):
        right = _before(codes[at], right)
        if trail[at] == right:
            return int(trail[0])
        trail[at] = right
    return right


def _follow(codes: str, trail: np.ndarray, right: int, state: int) -> tuple[list[tuple], int]:
    after = [*trail[1:].tolist(), right]
    found = []
    for code, then in zip(codes, after):
        edits, state = _edits(state, code, then)
        found.append(edits)
    return found, state


# --- tasks --------------------------------------------------------------------

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _task(run, schema: pa.Schema):
    """A task function for Arrow batches from ``run``, which maps rows to rows."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(run(_rows(batches)), 1024):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    return task


def _fix_up(rows: Iterator[dict]) -> Iterator[dict]:
    """Search each chunk back from the vector right of it, if that has changed.

    Chunks of a span come from right to left and hand their vectors on."""
    span, carried = None, 0
    for row in rows:
        trail = np.frombuffer(row["trail"], "<u2").copy() if row["trail"] else np.full(len(row["codes"]), 0xFFFF, "<u2")
        right = carried if (row["first"], row["span"]) == span else row["next"]
        if right != row["right"]:
            row["left"] = _search_back(row["codes"], trail, right)
        span, carried = (row["first"], row["span"]), row["left"]
        yield row | {"right": right, "trail": trail.tobytes()}


def _exits(rows: Iterator[dict]) -> Iterator[dict]:
    """For each chunk the state behind it, by the state before it."""
    for row in rows:
        trail = np.frombuffer(row["trail"], "<u2")
        yield row | {"ends": [_follow(row["codes"], trail, row["right"], state)[1] for state in range(4)]}


def _entries(rows: Iterator[dict]) -> Iterator[dict]:
    """The state before each chunk; chunks of a conversation come in order."""
    first, state = None, 0
    for row in rows:
        if row["first"] != first:
            first, state = row["first"], 0
        yield {"at": row["at"], "state": state}
        state = row["ends"][state]


def _trace(rows: Iterator[dict]) -> Iterator[dict]:
    """One row an edit, from the state before each chunk; behind the last chunk
    inserts finish the conversation."""
    for row in rows:
        found, state = _follow(row["codes"], np.frombuffer(row["trail"], "<u2"), row["right"], row["state"])
        for place, edits in zip(row["places"], found):
            for nth, (edit, role) in enumerate(edits):
                yield {"first": row["first"], "place": place, "nth": nth, "edit": edit, "new_role": role}
        for nth in range(_END[state] // INSERT if row["last"] else 0):
            role, state = _INSERTED[state]
            yield {"first": row["first"], "place": _LAST_PLACE, "nth": nth, "edit": "I", "new_role": role}


_CHUNK = [("first", pa.int64()), ("chunk", pa.int64()), ("at", pa.int64())]
_SEARCHED = pa.schema([*_CHUNK, ("codes", pa.string()), ("left", pa.int32()), ("right", pa.int32()), ("trail", pa.binary())])
_EXITS = pa.schema([*_CHUNK, ("ends", pa.list_(pa.int32()))])
_ENTRIES = pa.schema([("at", pa.int64()), ("state", pa.int32())])
_EDITS = pa.schema([("first", pa.int64()), ("place", pa.int64()), ("nth", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])


# --- the operator ---------------------------------------------------------------

def _mapped(df: DataFrame, run, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(_task(run, schema), from_arrow_schema(schema))


def _searched(chunks: DataFrame) -> DataFrame:
    """Cost vectors at every turn of every chunk.

    All chunks are first searched at once, as if each ended its conversation.  Fix-up
    passes then search chunks again from the vector that their right neighbour has
    now, until none changes.  A chunk mostly forgets what lies right of it within a
    few turns.  Where it does not, as with turns that are all cut off, vectors still
    travel twice as many chunks in each pass as in the one before."""
    end = F.lit(_packed(_END))
    work = chunks.select("first", "chunk", "at", "codes", F.lit(0).alias("left"), F.lit(-1).alias("right"), F.lit(None).cast("binary").alias("trail"), end.alias("next"), F.col("chunk").alias("span"))
    following = Window.partitionBy("first").orderBy("chunk")
    done = 0
    while True:
        work = saved(_mapped(work, _fix_up, _SEARCHED), "searched")
        links = work.select("at", "right", F.coalesce(F.lead("left").over(following), end).alias("next"))
        if links.where("right != next").isEmpty():
            return work
        done += 1
        span = F.shiftright("chunk", done)
        work = work.join(links.select("at", "next"), "at").withColumn("span", span)
        work = work.repartition("first", "span").sortWithinPartitions("first", "span", F.desc("chunk"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation sound.

    Turns are taken by number, nulls first, ties by role and text.  A turn has at
    most one ``fault``: ``blank`` (no text), ``duplicate`` (role and text came
    earlier in the conversation) or ``truncated`` (its text does not end in a full
    stop, exclamation or question mark).  Blank and duplicate turns are deleted; a
    truncated one costs ``CUT_OFF`` if it stays.  Of equally cheap repairs that with
    the first edits in the alphabet is chosen.  Roles count by their initial.

    One row an edit: the conversation's id, ``place`` and ``nth`` (their order),
    ``edit`` (K, R, D or I), ``role`` and ``text`` after it, and ``turn``, ``was``
    (the role before) and ``fault``, null for inserts.  Rows other than D, in order,
    are the repaired conversation.

    The search is a Viterbi search whose chunks run in parallel, see ``_searched``;
    its backward costs then lead the way forward.  Only codes of one character a
    turn take part, so one conversation may hold most of the table.  Null roles and
    texts are empty, rows without a conversation id form one conversation, and an
    empty table gives no edits.  A very long text is only read, never copied into
    the search.
    """
    text, role = F.coalesce(text_col, F.lit("")), F.coalesce(role_col, F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    ordered = rows.orderBy("conv", F.asc_nulls_first("turn"), "role", "text")
    rows = saved(ordered.select(
        "*", F.monotonically_increasing_id().alias("place"), row_key("role", "text").alias("said"),
        F.regexp_like("text", F.lit(f"[^{_SPACE}]")).alias("filled"), F.regexp_like("text", F.lit(f"[.!?][{_SPACE}]*\\z")).alias("finished"),
    ), "turns")

    starts = rows.groupBy("conv").agg(F.min("place").alias("first"))
    new = rows.groupBy("conv", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(~F.col("filled"), "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("finished"), "truncated")
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    coded = rows.select("conv", "place", "role", "filled", "finished").join(new, "place", "left").select("conv", "place", fault.alias("fault"), code.alias("code"))
    coded = saved(coded.withColumn("code", F.when(F.col("fault") == "truncated", F.upper("code")).otherwise(F.col("code"))), "codes")

    # number the turns that may stay within their conversation: inside blocks, then over them
    entry = F.struct("place", "code")
    blocks = coded.where("fault is null or fault = 'truncated'").groupBy("conv", F.floor(F.col("place") / CHUNK).alias("block")).agg(F.array_sort(F.collect_list(entry)).alias("turns"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = blocks.select("conv", F.coalesce(F.sum(F.size("turns")).over(earlier), F.lit(0)).alias("before"), F.posexplode("turns").alias("nth", "turn"))
    chunks = numbered.groupBy("conv", F.floor((F.col("before") + F.col("nth")) / CHUNK).alias("chunk")).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    first = starts.select(F.col("conv").alias("c"), "first")
    chunks = saved(chunks.join(first, F.col("conv").eqNullSafe(F.col("c"))).select(
        "first", "chunk", F.col("turns")[0]["place"].alias("at"), F.col("turns.place").alias("places"), F.array_join("turns.code", "").alias("codes")), "chunks")

    searched = _searched(chunks)
    ends = _mapped(searched, _exits, _EXITS)
    entries = _mapped(ends.repartition("first").sortWithinPartitions("first", "chunk"), _entries, _ENTRIES)
    last = chunks.groupBy("first").agg(F.max_by("at", "chunk").alias("at")).select("at", F.lit(True).alias("last"))
    led = searched.join(chunks.select("at", "places"), "at").join(entries, "at").join(last, "at", "left")
    edits = saved(_mapped(led, _trace, _EDITS), "edits")

    inserted = F.col("edit") == "I"
    changed = (
        rows.select("conv", "turn", "role", "text", "place").join(coded.select("place", "fault"), "place")
        .join(edits.drop("first"), "place", "left").withColumn("edit", F.coalesce("edit", F.lit("D")))
        .select("conv", "place", F.coalesce("nth", F.lit(0)).alias("nth"), "edit", F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
                F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, F.col("role")).alias("was"), F.when(~inserted, F.col("fault")).alias("fault"))
    )
    none = F.lit(None)
    closing = edits.where(F.col("place") == _LAST_PLACE).join(starts, "first").select(
        "conv", "place", "nth", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"), none.cast(rows.schema["turn"].dataType).alias("turn"), none.cast("string").alias("was"), none.cast("string").alias("fault"))
    return changed.unionByName(closing).withColumnRenamed("conv", conv_col)


# --- the report -------------------------------------------------------------------

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _report(conv_col: str):
    def report(rows: Iterator[dict]) -> Iterator[dict]:
        own = None  # the conversation being read

        def done() -> dict:
            gaps = 0 if own["high"] is None else own["high"] - own["low"] + 1 - own["turns"]
            return own | {"gaps": gaps, "audit": "".join(own["audit"]), "repaired_sha256": own["hash"].hexdigest()}

        for row in rows:
            if own is None or row[conv_col] != own[conv_col]:
                if own is not None:
                    yield done()
                own = {conv_col: row[conv_col], "audit": [], "hash": hashlib.sha256(), "low": None, "high": None, "turns": 0, "before": None, "join": ""}
                own |= dict.fromkeys(_COUNTS, 0)
            own["audit"].append(row["edit"])
            own["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[row["edit"]]
            if row["edit"] != "D":
                own["hash"].update(f"{own['join']}{row['role']}:{row['text']}".encode())
                own["join"] = "\n"
                own["cost"] += CUT_OFF * (row["fault"] == "truncated")
            if row["edit"] == "I":
                continue
            if row["fault"]:
                own[row["fault"]] += 1
            initial = row["was"][:1]
            own["illegal"] += own["before"] is not None and own["before"] + initial not in ("su", "ua", "au")
            own["before"] = initial
            if row["turn"] is not None:  # turns ascend
                own["turns"] += row["turn"] != own["high"]
                own["low"], own["high"] = row["turn"] if own["low"] is None else own["low"], row["turn"]
        if own is not None:
            yield done()

    return report


def repair_report(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What was wrong with each conversation and how it was mended.

    One row a conversation: ``gaps`` (missing turn numbers), turns with each fault,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    ``audit`` (its edits in order) and a digest of the repaired ``role:text`` lines.
    A digest needs the texts of a conversation in order, so one task reads them, row
    by row, and keeps only the audit."""
    ordered = edits.repartition(conv_col).sortWithinPartitions(conv_col, "place", "nth")
    conv_type = to_arrow_type(edits.schema[conv_col].dataType)
    return _mapped(ordered, _report(conv_col), pa.schema([(conv_col, conv_type), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]))
