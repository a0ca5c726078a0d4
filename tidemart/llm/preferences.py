"""Format pairs of conversations, one preferred and one rejected, for preference training.

The longest run of opening turns that both share is rendered once, as the prompt.  What follows is rendered for
each side, with the character spans that the loss may count: assistant turns only.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def _turns(side: str) -> Column:
    """The distinct turns of one side in order; ties by role and text."""
    return F.array_distinct(F.array_sort(F.collect_list(
        F.when(F.col("side") == side, F.struct("turn", "role", "text")))))


def _rendered(turns: Column) -> Column:
    """Each turn as marked text.  An opening mark inside a text is parted, so that no text can pose as a turn."""
    def one(t: Column) -> Column:
        return F.concat(F.lit(OPEN), F.coalesce(t["role"], F.lit("")), F.lit(CLOSE + "\n"),
                        F.replace(F.coalesce(t["text"], F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(END + "\n"))
    return F.transform(turns, one)


def _trained(turns: Column, texts: Column, trained_role: str) -> Column:
    """Spans (start, end) of the trained role's turns in the joined texts: their text and end mark."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    head = len(OPEN + CLOSE + "\n") + len(trained_role)

    def step(s: Column, x: Column) -> Column:
        after = s["at"] + F.length(x["text"])
        span = F.struct((s["at"] + head).alias("start"), (after - 1).alias("end"))
        return F.struct(after.alias("at"), F.when(x["role"] == trained_role, F.concat(s["spans"], F.array(span)))
                        .otherwise(s["spans"]).alias("spans"))

    pairs = F.zip_with(turns, texts, lambda t, x: F.struct(t["role"].alias("role"), x.alias("text")))
    return F.aggregate(pairs, state, step, lambda s: s["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id",
                       trained_role: str = "assistant") -> DataFrame:
    """One row per conversation id of two turn tables (id, turn, role, text).

    Columns: the id, ``prompt``, ``prompt_turns`` (how many turns both share at the start), ``chosen`` and
    ``rejected`` (the rendered rest) and ``chosen_spans``, ``rejected_spans`` (characters that the loss counts).
    Turns are equal if role and text are.  Equal conversations leave empty completions.  A conversation that one
    table lacks shares no turn, and its missing completion and spans are null.  A turn repeated word for word counts
    once; null roles and texts render as empty; other columns are ignored.  A conversation is one row of output, so
    it has to fit one.
    """
    def rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.lit(side).alias("side"), "turn", "role", "text")

    paired = (rows(chosen, "chosen").unionByName(rows(rejected, "rejected"))
              .groupBy("id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r")))
    differs = F.array_position(F.zip_with(
        "c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
        & a["turn"].isNotNull().eqNullSafe(b["turn"].isNotNull())), False)
    shorter = F.least(F.size("c"), F.size("r"))
    shared = F.when(differs > 0, F.least(differs.cast("int") - 1, shorter)).otherwise(shorter)
    parted = paired.withColumn("n", shared).select(
        "id", "n", F.slice("c", 1, F.col("n")).alias("p"),
        *[F.when(F.size(s) > 0, F.slice(s, F.col("n") + 1, F.size(s))).alias(s) for s in ("c", "r")])
    texts = parted.withColumns({f"{s}t": _rendered(F.col(s)) for s in ("p", "c", "r")})
    return texts.select(
        F.col("id").alias(key), F.array_join("pt", "").alias("prompt"), F.col("n").alias("prompt_turns"),
        F.array_join("ct", "").alias("chosen"), _trained(F.col("c"), F.col("ct"), trained_role).alias("chosen_spans"),
        F.array_join("rt", "").alias("rejected"),
        _trained(F.col("r"), F.col("rt"), trained_role).alias("rejected_spans"))
