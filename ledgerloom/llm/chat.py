"""Chat formatting: conversations become training windows of a limited number of tokens.

Each turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break.  Control strings inside a text get one more bar after ``<``, which reading takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import bind

START, END = "<|im_start|>", "<|im_end|>"
TURN_OVERHEAD = 4


def escape(text: Column) -> Column:
    """No control string is left: every ``<|`` becomes ``<||``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def token_count(text: Column) -> Column:
    """Words and single symbols, plus what the template adds to a turn."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + TURN_OVERHEAD


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of each conversation: ``conv_id``, ``window``, ``text`` and ``turns``.

    Prefix sums of the turns' tokens cut a conversation between turns, so that a window's own
    turns, its history and the system turn stay within ``budget``.  A single turn longer than
    half the room has a window of its own and is never cut; only if it and the system turn exceed
    the budget by themselves does a window.  Every window starts with the
    conversation's system turn, if its first turn is one, and repeats the last turns of the
    window before it, up to ``history`` tokens.

    ``turns`` tells for each turn in ``text`` its role, where its text starts and ends (code
    points, end exclusive), whether it repeats an earlier window's turn, and whether it is a
    target of the loss: the assistant's turns, where they are not repeated.

    Turns are ordered by ``turn``, then role and text; null turn numbers come first.  A null role
    or text counts as empty.  Repeated rows are separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", token_count(F.col("text")))
        .withColumn("number", F.row_number().over(order))
        .withColumn("system", (F.col("number") == 1) & (F.col("role") == "system"))
        .withColumn("system_tokens", F.first(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(order))
        .withColumn("body_tokens", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
        .withColumn("end_token", F.sum("body_tokens").over(order))
        .withColumn("start_token", F.col("end_token") - F.col("body_tokens"))
    )
    # Turns of at most half the room that start in the same half always fit together.  A long
    # system turn leaves less room, of which history takes at most a quarter.
    room = F.lit(budget) - F.col("system_tokens")
    half = F.greatest((room - F.least(F.lit(history), room / 4)) / 2, F.lit(1))
    alone = (F.col("body_tokens") > half).cast("long")
    own = (
        turns.withColumn("window", F.floor(F.col("start_token") / half) * 2 + alone)
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(F.struct("number", "role", "text", "system", "start_token", "end_token"))).alias("own"), F.first("system_tokens").alias("system_tokens"))
    )
    by_window = Window.partitionBy("conv_id").orderBy("window")
    before = F.lag("own").over(by_window)
    with_context = own.select(
        "conv_id",
        (F.row_number().over(by_window) - 1).alias("window"),
        "own",
        F.first(F.filter("own", lambda t: t["system"])).over(by_window).alias("system"),
        F.coalesce(before, F.slice("own", 1, 0)).alias("before"),
        (F.lit(budget) - F.col("system_tokens") - F.element_at("own", -1)["end_token"] + F.element_at("own", 1)["start_token"]).alias("spare"),
    )
    allowed = F.least(F.lit(history), "spare")
    recent = F.filter("before", lambda t: ~t["system"] & (F.element_at("before", -1)["end_token"] - t["start_token"] <= allowed))
    repeated = F.when(F.col("window") == 0, F.slice("own", 1, 0)).otherwise(F.concat("system", recent))

    def turn(is_repeated: bool):
        return lambda t: F.struct(
            t["role"].alias("role"),
            F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            F.lit(is_repeated).alias("repeated"),
        )

    parts = with_context.select("conv_id", "window", F.concat(F.transform(repeated, turn(True)), F.transform("own", turn(False))).alias("parts"))
    tail = f"{END}\n"
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "")
    lengths = F.transform("parts", lambda p: F.length(p["head"]) + F.length(p["body"]) + len(tail))

    def place(p: Column, i: Column, lengths: Column) -> Column:
        start = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda a, n: a + n) + F.length(p["head"])
        return F.struct(
            p["role"].alias("role"),
            start.alias("start"),
            (start + F.length(p["body"])).alias("end"),
            p["repeated"].alias("repeated"),
            (~p["repeated"] & (p["role"] == "assistant")).alias("target"),
        )

    turns = bind(lengths, lambda n: F.transform("parts", lambda p, i: place(p, i, n)))
    return parts.select("conv_id", "window", text.alias("text"), turns.alias("turns"))


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns that formatted windows hold, each once: ``conv_id``, ``window``, ``turns`` of role, text, target."""

    def read(t: Column) -> Column:
        text = unescape(F.substring(F.col("text"), t["start"] + 1, t["end"] - t["start"]))
        return F.struct(t["role"].alias("role"), text.alias("text"), t["target"].alias("target"))

    own = F.filter("turns", lambda t: ~t["repeated"])
    return windows.select("conv_id", "window", F.length("text").alias("n_chars"), F.transform(own, read).alias("turns"))
