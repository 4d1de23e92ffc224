"""Chat transcripts as training windows with loss masks.

A conversation becomes windows of whole turns. Prefix sums of turn tokens
choose where each window ends; every later window first repeats the system
turn and the last few turns as context, as far as the budget holds them beside
the first new turn. Only assistant texts carry loss, and a
repeated one carries none, so each target is learnt once. Control strings
inside texts are escaped: nothing a participant writes can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>"  # a turn reads "### role: text </turn>"
TURN_MARKS, ROLE_MARKS = f"{OPEN}|{CLOSE}", f"{OPEN}|{CLOSE}|{SAYS}"


def escape(text: Column, marks: str = TURN_MARKS) -> Column:
    """A backslash before each mark; backslashes that already stood there are doubled."""
    return F.regexp_replace(text, rf"(\\*)({marks})", r"$1$1\\$2")


def unescape(text: Column, marks: str = TURN_MARKS) -> Column:
    return F.regexp_replace(text, rf"(\\*)\1\\({marks})", "$1$2")


# A role up to the mark that ends it: one without a backslash of its own before it.
ROLE = rf"(?s)^((?:[^\\:]|\\.|:(?! ))*+){SAYS}(.*)$"


def written_role(role: Column) -> Column:
    """The escaped role; backslashes at its end are doubled, so that they do not escape the mark behind it."""
    return F.regexp_replace(escape(role, ROLE_MARKS), r"(\\+)$", "$1$1")


def read_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(\\+)\1$", "$1"), ROLE_MARKS)


def measured_turns(rows: DataFrame) -> DataFrame:
    """Rows with their number ``n``, ``tokens``, ``upto`` (tokens up to their end) and ``system`` (tokens of the system turn)."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "tokens")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # About one token per four bytes, and three for the marks.
    sized = rows.withColumn("tokens", F.ceil(F.octet_length("text") / 4) + 3)
    return (sized.withColumn("n", F.row_number().over(order) - 1)
            .withColumn("upto", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("system", F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(before)))


def with_context(measured: DataFrame, budget: int, history: int) -> DataFrame:
    """``context``: what a window that starts at this turn repeats.

    That is the turns since number ``since``, and the system turn if ``lead``; ``tokens`` is their sum.
    The system turn comes before recent ones, and what does not fit beside the turn is not repeated.
    """
    before = F.col("upto") - F.col("tokens")
    order = Window.partitionBy("conv_id").orderBy("n")

    def repeat(recent: int) -> Column:
        lead = (F.col("n") > recent) & (F.coalesce("system", F.lit(0)) > 0)
        tokens = before - F.lag(before, recent).over(order) + F.when(lead, F.col("system")).otherwise(0)
        return F.when(tokens + F.col("tokens") <= budget, F.struct(
            (F.col("n") - recent).cast("int").alias("since"), lead.alias("lead"), tokens.cast("long").alias("tokens")))

    nothing = F.struct(F.col("n").cast("int").alias("since"), F.lit(False).alias("lead"), F.lit(0).cast("long").alias("tokens"))
    return measured.withColumn("context", F.coalesce(*[repeat(k) for k in range(history, -1, -1)], nothing))


def training_windows(rows: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Windows of every conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``window`` (from 0), ``formatted``, ``repeated``
    (turns at its start that an earlier window held) and ``loss``: (start, end)
    of each new assistant text in code points of ``formatted``, end exclusive.
    Up to ``history`` recent turns are repeated. Turns are never cut, so one
    that alone exceeds the budget makes a longer window, without others. Null roles and texts count as empty, a null turn comes first, and
    rows with equal turn numbers all stay, by role and text.
    """
    plain = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ready = with_context(measured_turns(plain), budget, history)
    conv = ready.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("n").cast("int").alias("n"), "role", "text", F.col("tokens").cast("long").alias("tokens"),
        F.col("upto").cast("long").alias("upto"), "context"))).alias("turns"))

    # ``room`` is the prefix sum up to which new turns fit into the current window.
    def choose(state, t):
        fits = (t["upto"] <= state["room"]) | (t["n"] == 0)
        return F.when(fits, state).otherwise(F.struct(
            F.concat(state["starts"], F.array(t["n"])).alias("starts"),
            (t["upto"] - t["tokens"] + budget - t["context"]["tokens"]).alias("room")))

    first = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(budget).cast("long").alias("room"))
    starts = conv.withColumn("starts", F.aggregate("turns", first, choose, lambda s: s["starts"]))

    def window(begin, k):
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        context = F.get("turns", begin)["context"]
        shown = F.slice("turns", context["since"] + 1, end - context["since"])
        return F.struct(k.alias("window"), begin.alias("begin"), F.when(
            context["lead"], F.concat(F.slice("turns", 1, 1), shown)).otherwise(shown).alias("shown"))

    windows = starts.select("conv_id", F.explode(F.transform("starts", window)).alias("w")).select("conv_id", "w.*")
    parts = windows.withColumn("parts", F.transform("shown", lambda t: F.struct(
        F.concat(F.lit(OPEN), written_role(t["role"]), F.lit(SAYS)).alias("head"), escape(t["text"]).alias("body"),
        ((t["n"] >= F.col("begin")) & (t["role"] == "assistant")).alias("target"))))
    tail = f" {CLOSE}\n"

    def lay(state, p):
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        return F.struct((end + len(tail)).alias("at"), F.when(p["target"], F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return parts.select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "").alias("formatted"),
        F.size(F.filter("shown", lambda t: t["n"] < F.col("begin"))).alias("repeated"),
        F.aggregate("parts", none, lay, lambda s: s["spans"]).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows: ``turns`` (role, text), ``targets`` (texts that carry loss)
    and ``formatted_chars``, all windows together."""
    pieces = F.split("formatted", rf"(?<!\\){CLOSE}\n")
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn(piece):
        said = F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece))
        body = F.regexp_extract(said, ROLE, 2)
        return F.struct(read_role(F.regexp_extract(said, ROLE, 1)).alias("role"),
                        unescape(F.substring(body, F.lit(1), F.length(body) - 1)).alias("text"))

    targets = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", F.struct(F.col("window"), F.transform(new, turn).alias("turns"), targets.alias("targets")).alias("w"),
                          F.length("formatted").cast("long").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"), "formatted_chars")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Per conversation: what its training windows hold, read back from them, as counts and digests."""
    back = read_windows(training_windows(rows))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("targets", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
