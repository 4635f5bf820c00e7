"""Chat transcripts for training, from logs that hold every stage of a conversation.

Services often log a conversation anew after each turn, so most logged conversations are the
beginning of a longer one. Only the longest are kept and rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def render_chats(
    turns: DataFrame, before_role: str = "<|im_start|>", before_text: str = "\n", after_text: str = "<|im_end|>\n"
) -> DataFrame:
    """Drop conversations that others continue, and render the rest as text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row per conversation
    that no longer one begins with: ``conv_id``, ``n_turns``, ``n_copies`` (conversations with the
    same turns, of which the smallest id stays) and ``chat``.

    Turns are compared by role and text in order of ``turn``, nulls last, then of role and text.
    Repeated rows count once. Rows without an id or text are left out; a null role is "unknown".
    An empty table gives an empty one.
    """
    turns = (
        turns.where("conv_id is not null and text is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), "text")
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = turns.withColumn("place", F.row_number().over(order))
    # The hash of the first turns is that of one turn fewer, changed by the next turn in its place.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = ["place", "first_hash", "second_hash"]
    prefixes = turns.select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("first_hash"),
        F.bit_xor(F.xxhash64("text", "role", "place")).over(so_far).alias("second_hash"),
        F.lead("place").over(order).isNull().alias("ends"),
    )
    whole = prefixes.where("ends").groupBy(prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("not ends").select(prefix).distinct()
    kept = whole.join(continued, prefix, "left_anti").select("conv_id", "n_copies")

    parts = F.transform(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))),
        lambda x: F.concat(F.lit(before_role), x.role, F.lit(before_text), x.text, F.lit(after_text)),
    )
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.first("n_copies").alias("n_copies"), F.array_join(parts, "").alias("chat"))
    )
