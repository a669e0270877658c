"""Formats conversations as training windows of a limited number of tokens.

A long conversation becomes several windows, cut between turns. Prefix sums
of the turns' token counts say where: a window takes new turns until the
budget is spent. Every window starts with the system turn, and every later
one repeats some of the turns before it as context. The loss covers each
assistant turn once, in the window where it is new.

A turn is written ``<|role|>text<|end|>``. Control strings inside a text get
a backslash after their bracket, which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
# What may follow the opening bracket of a control string of common chat templates.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Break up control strings: one more backslash after the bracket."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"))


def _firsts(turns: Column, budget: int, history: int) -> Column:
    """Places (from 1) of the turns that begin a window, chosen by prefix sums of tokens.

    Every window but the first leaves room for the system turn and the history.
    """
    nothing = F.lit(0).cast("long")
    start = F.struct(nothing.alias("upto"), nothing.alias("base"), F.lit(0).alias("place"),
                     nothing.alias("system"), F.array().cast("array<int>").alias("firsts"))

    def take(state: Column, turn: Column) -> Column:
        upto, place, n = state["upto"] + turn["tokens"], state["place"] + 1, F.size(state["firsts"])
        room = budget - F.when(n > 1, state["system"] + history).otherwise(0)
        # The first window begins at once, a later one when its turn no longer fits.
        begins = (n == 0) | (upto - state["base"] > room)
        return F.struct(
            upto.alias("upto"), F.when(begins, state["upto"]).otherwise(state["base"]).alias("base"), place.alias("place"),
            F.when((place == 1) & (turn["role"] == "system"), turn["tokens"]).otherwise(state["system"]).alias("system"),
            F.when(begins, F.concat(state["firsts"], F.array(place))).otherwise(state["firsts"]).alias("firsts"))

    return F.aggregate(turns, start, take, lambda state: state["firsts"])


def _fitting(turns: Column, room: int) -> Column:
    """How many of the last ``turns`` have at most ``room`` tokens together."""
    start = F.struct(F.lit(room).cast("long").alias("room"), F.lit(0).alias("n"))

    def take(state: Column, turn: Column) -> Column:
        fits = state["room"] >= turn["tokens"]
        return F.struct(F.when(fits, state["room"] - turn["tokens"]).otherwise(-1).alias("room"),
                        F.when(fits, state["n"] + 1).otherwise(state["n"]).alias("n"))

    return F.aggregate(F.reverse(turns), start, take, lambda state: state["n"])


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: str | None = None) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text), one per row.

    Column ``tokens`` tells how many tokens a turn takes as it is written,
    marks included. Without it the turn's bytes count, which no byte-level
    tokenizer exceeds. Turns follow their number; null numbers come first and
    ties go by role and text, so repeated rows are repeated turns. Null roles
    and texts are empty. Only a turn that is longer than the budget, alone or
    with the system turn and the history, makes a window exceed it: turns are
    never cut. A conversation is assumed to fit in a row.

    Returns conv_id, window (from 0), formatted, n_context (how many turns at
    its start only repeat earlier ones) and loss_spans (start and length in
    code points of what the loss covers).
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    size = F.col(tokens) if tokens else F.octet_length(F.concat(_head(role), escape(text), F.lit(END)))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("text"),
                    F.greatest(size, F.lit(1)).cast("long").alias("tokens"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    cut = turns.withColumn("firsts", _firsts(F.col("turns"), budget, history))

    # Each window takes only its own turns along, and those that may be its history.
    has_system = F.element_at("turns", 1)["role"] == "system"

    def span(first: Column, window: Column) -> Column:
        end = F.coalesce(F.get("firsts", window + 1), F.size("turns") + 1)
        begin = F.greatest(first - history, F.when(has_system, 2).otherwise(1))
        return F.struct(
            window.alias("window"), F.slice("turns", first, end - first).alias("new"),
            F.slice("turns", begin, F.greatest(first - begin, F.lit(0))).alias("before"),
            F.slice("turns", 1, F.when(has_system & (first > 1), 1).otherwise(0)).alias("system"))

    each = cut.select("conv_id", F.explode(F.transform("firsts", span)).alias("w")).select("conv_id", "w.*")
    n_before = _fitting(F.col("before"), history)
    context = F.concat("system", F.slice("before", F.size("before") - F.col("n_before") + 1, F.col("n_before")))

    def write(done: Column, t: Column, learns: bool) -> Column:
        head, body = _head(t["role"]), escape(t["text"])
        span = F.struct((done["length"] + F.char_length(head)).cast("int").alias("start"),
                        F.char_length(body).cast("int").alias("length"))
        learnt = F.lit(learns) & (t["role"] == "assistant")
        return F.struct(
            F.concat(done["parts"], F.array(F.concat(head, body, F.lit(END)))).alias("parts"),
            (done["length"] + F.char_length(head) + F.char_length(body) + len(END)).cast("int").alias("length"),
            F.when(learnt, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("length"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (each.withColumn("n_before", n_before).withColumn("context", context)
            .withColumn("repeated", F.aggregate("context", nothing, lambda done, t: write(done, t, False)))
            .withColumn("written", F.aggregate("new", F.col("repeated"), lambda done, t: write(done, t, True)))
            .select("conv_id", "window", F.array_join("written.parts", "").alias("formatted"),
                    F.size("context").alias("n_context"), F.col("written.spans").alias("loss_spans")))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations taken back out of formatted windows.

    Returns conv_id, turns (array of role and text, each turn once), learnt
    (the texts under the loss, in order) and formatted_chars.
    """
    pieces = F.slice(F.split("formatted", r"<\|end\|>"), F.col("n_context") + 1,
                     F.greatest(F.regexp_count("formatted", F.lit(r"<\|end\|>")) - F.col("n_context"), F.lit(0)))
    turns = F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<\|.*?\|>", "")).alias("text")))
    learnt = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", turns.alias("turns"), learnt.alias("learnt"),
        F.char_length("formatted").cast("long").alias("chars")).alias("w"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learnt").alias("learnt"),
                        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))
