"""Chat rendering from the point of view of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns of one conversation that are rendered into one row.
PART_TURNS = 256
SPANS = "array<struct<start:bigint,end:bigint>>"


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once per participant, who speaks as the assistant.

    Input columns: conv_id, turn, role (the speaker), text. All others become users who carry
    their name, and ``system`` turns stay system turns. Columns returned: conv_id, assistant
    (the participant), part, n_turns, text, loss_spans (character ranges of ``text`` that the
    participant wrote, end marker included: what a model is trained to produce).

    A row renders the turns numbered from ``part * part_turns`` up to the next part, so that a
    conversation of any length spreads over many rows and tasks; parts joined in order give
    the whole dialogue. A missing turn number counts as 0, a missing text as empty and a
    missing role as a speaker named ``unknown``. Rows of one turn number follow each other by
    role and text, repeated rows included. Turns without a conv_id belong to no dialogue, and a
    conversation of system turns alone has no participant: neither gives rows. Markers that a
    text or name itself contains are broken up, so no message can forge a turn.
    """
    plain = lambda c, missing: F.replace(F.coalesce(c, F.lit(missing)), F.lit("<|im_"), F.lit("<| im_"))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"),
        plain("role", "unknown").alias("speaker"), plain("text", "").alias("text"))
    parts = (said.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    participants = (said.where(F.col("speaker") != "system")
                    .select("conv_id", F.col("speaker").alias("assistant")).distinct())

    def rendered(t):
        head = (F.when(t["speaker"] == F.col("assistant"), F.lit("assistant"))
                .when(t["speaker"] == "system", F.lit("system"))
                .otherwise(F.concat(F.lit("user name="), t["speaker"])))
        return F.struct(F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
                        F.concat(t["text"], F.lit("<|im_end|>\n")).alias("body"),
                        (t["speaker"] == F.col("assistant")).alias("own"))

    def advance(seen, t):
        start = seen["length"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("length"),
                        F.when(t["own"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("length"), F.array().cast(SPANS).alias("spans"))
    return (parts.join(participants, "conv_id")
            .withColumn("lines", F.transform("turns", rendered))
            .select("conv_id", "assistant", "part", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("lines", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
                    F.aggregate("lines", nothing, advance, lambda s: s["spans"]).alias("loss_spans")))
