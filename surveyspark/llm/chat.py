"""Formatting conversations as training windows with a loss mask."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The template: START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this or another common template gives a meaning.
CONTROL = [START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_HEADS = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)
BLOCK = 256  # turn numbers summed up in one step
TURN_TOKENS = 4  # for a turn's marks and role


def escape(text: Column) -> Column:
    """Double each backslash, and put one behind the first character of every
    control string, so that none is left."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _HEADS, r"$0\\")


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by rule: one for each started five letters of a word, each
    three digits and each other sign."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"))


def _running_totals(turns: DataFrame) -> DataFrame:
    """Add ``before`` (tokens of a conversation's earlier turns) and ``total``.

    Sums run inside blocks of turn numbers, then over the blocks, so a very long
    conversation is spread over many tasks."""
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 60))))
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv", "block").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("conv").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"), F.sum("tokens").over(Window.partitionBy("conv")).alias("total"))
    summed = turns.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return summed.join(blocks, F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).withColumn("before", F.col("before") + F.col("offset")).drop("block", "c", "b", "offset")


def format_conversations(
    turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """Cut conversations into windows of at most ``budget`` tokens at turn borders.

    Prefix sums of the turns' tokens place each turn on a scale with cells of
    equal size.  Turns inside one cell share a window, and a turn that crosses a
    border has its own, so windows need no pass from turn to turn.  A system turn
    that opens a conversation is repeated in every window; up to ``history``
    tokens of whole turns before the window are repeated after it, fewer where the
    budget has no room for them.  Only a single turn longer than what the system turn
    leaves of the budget, or a system turn that leaves nothing, makes a window longer.

    One row a window: the conversation's id, ``window`` (ascending, with gaps),
    ``text``, ``n_context`` (repeated turns at its start) and ``loss`` (start and
    length in characters of each text to train on).  Each turn is new in exactly
    one window, and only there a turn of ``trained_role`` is under the loss mask.

    Control strings in texts and roles are escaped, see ``unescape``.  A null text
    or role is empty.  Turns are taken by number, nulls first, and ties by role
    and text; repeated rows are turns of their own.  Rows without a conversation
    id form one conversation.
    """
    text, role = F.coalesce(text_col, F.lit("")), F.coalesce(role_col, F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), (estimated_tokens(text) + TURN_TOKENS).cast("long").alias("tokens"))
    rows = _running_totals(rows)
    opening = (F.col("before") == 0) & (F.col("role") == "system") & (F.col("total") > F.col("tokens"))
    systems = rows.where(opening).select(F.col("conv").alias("c"), F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    rows = rows.where(~opening).join(systems, F.col("conv").eqNullSafe(F.col("c")), "left").drop("c")
    rows = rows.withColumn("start", F.col("before") - F.coalesce("system_tokens", F.lit(0)))

    free = F.lit(budget) - F.coalesce("system_tokens", F.lit(0))
    quarter = F.lit(max(1, budget // 4))  # also where the system turn alone breaks the budget
    room = F.when(free > 0, F.greatest(F.least(quarter, free), free - history)).otherwise(quarter)
    # (cell of the first token, cell of the last) ascends, and so does its sum
    rows = rows.withColumn("window", F.floor(F.col("start") / room) + F.floor((F.col("start") + F.col("tokens") - 1) / room))

    entry = F.struct("start", "role", "text", F.lit(True).alias("new"))
    windows = rows.groupBy("conv", "window").agg(F.collect_list(entry).alias("turns"), F.min("start").alias("first"), F.first("system").alias("system"), F.least(F.lit(history), F.first(free) - F.sum("tokens")).alias("history"))
    cell = F.floor(F.col("first") / history)
    wanted = windows.where("first > 0 and history > 0").select(F.col("conv").alias("c"), "window", "first", "history", F.explode(F.array(cell, cell - 1)).alias("cell"))
    earlier = (
        rows.withColumn("cell", F.floor(F.col("start") / history)).drop("window")
        .join(wanted.withColumnRenamed("cell", "k"), F.col("conv").eqNullSafe(F.col("c")) & (F.col("cell") == F.col("k")))
        .where((F.col("start") < F.col("first")) & (F.col("start") >= F.col("first") - F.col("history")))
        .groupBy(F.col("conv").alias("c"), F.col("window").alias("w")).agg(F.collect_list(F.struct("start", "role", "text", F.lit(False).alias("new"))).alias("repeated"))
    )
    none = F.array().cast("array<struct<start:bigint,role:string,text:string,new:boolean>>")
    lead = F.when(F.col("system").isNotNull(), F.array(F.struct(F.lit(-1).cast("long").alias("start"), F.lit("system").alias("role"), F.col("system").alias("text"), (F.col("first") == 0).alias("new")))).otherwise(none)
    joined = windows.join(earlier, F.col("conv").eqNullSafe(F.col("c")) & (F.col("window") == F.col("w")), "left")
    ordered = joined.select("conv", "window", F.array_sort(F.concat(lead, F.coalesce("repeated", none), "turns")).alias("turns"))

    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("body"), (t["new"] & (t["role"] == trained_role)).alias("trained"), t["new"].alias("new")))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("loss"))
    masked = F.aggregate("parts", nothing, lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
        F.when(p["trained"], F.concat(done["loss"], F.array(F.struct((done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).cast("long").alias("length"))))).otherwise(done["loss"]).alias("loss")))
    return ordered.withColumn("parts", parts).select(
        F.col("conv").alias(conv_col), "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("parts", lambda p: ~p["new"])).alias("n_context"),
        masked["loss"].alias("loss"),
    )


def read_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digest each conversation from its formatted windows alone.

    ``n_turns`` and ``turns_sha256`` cover role and text of every turn (each with
    a line break behind), ``loss_chars`` and ``loss_sha256`` all text under the
    loss mask, ``formatted_chars`` the windows as they are.  A conversation's text
    meets in one row, as a digest over it needs."""
    turn = re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END)
    found = [F.regexp_extract_all("text", F.lit("(?s)" + turn), F.lit(i)) for i in (1, 2)]
    new = F.filter(F.arrays_zip(found[0].alias("role"), found[1].alias("text")), lambda _, at: at >= F.col("n_context"))
    read = windows.select(
        conv_col, "window", F.length("text").alias("chars"), new.alias("turns"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, s["length"].cast("int")))), "").alias("loss"),
    ).withColumn("said", F.array_join(F.transform("turns", lambda t: F.concat(unescape(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n"))), ""))
    whole = read.groupBy(conv_col).agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list(F.struct("window", "said", "loss"))).alias("windows"))
    loss = F.array_join("windows.loss", "")
    return whole.select(
        conv_col, "n_turns", F.sha2(F.array_join("windows.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
