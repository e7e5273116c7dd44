"""Convert conversations into training examples, one per reply, with all prior turns as context.

A turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and text are escaped by
inserting a backslash between ``<`` and ``|``, so content cannot inject special tokens and turns
round-trip exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from ratebook.llm.columns import null_to_empty
from ratebook.operators.joins import Lookup, salted_join
from ratebook.operators.sizing import get_shuffle_partition_count
from ratebook.sinks.scratch import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
_NO_TURN_BLOCK = (1 << 63) - 1
# In the salted join, one task copies this many turns of a conversation to this many later blocks.
_SLICE_ROWS = 200


def escape(text: Column) -> Column:
    """Escape any sequence that looks like the start of a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into one ``role``/``text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, ROLE_END, 1), TURN_START, -1)
        text = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def expand_replies(
    turns_df: DataFrame, target_role: str = "assistant", block_turns: int = 32
) -> DataFrame:
    """Build one example per ``target_role`` turn (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has a ``conv_id``, the formatted ``text``, and a turn count ``n_turns``. The loss
    mask spans code points ``loss_start`` up to ``loss_end`` and covers only the last reply's text.
    ``is_complete`` flags the example containing the whole conversation. If the conversation does
    not end with a reply, that example is still emitted so that no turn is lost, but it has an empty
    mask and is not ``trainable``.

    Turn numbers are bucketed into blocks of ``block_turns``, and each block is expanded
    independently. This distributes a long conversation across many tasks, and each task collects
    only the turns needed for the example it is writing.

    Null roles and text become empty strings, and long text is not truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows count as separate turns. Rows with a
    null ``conv_id`` form one conversation. Empty input yields no examples. Other input columns are
    ignored.
    """
    role = null_to_empty("role")
    block = call_function("div", col("turn").cast("long"), lit(block_turns))
    entry = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    entries_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        coalesce(block, lit(_NO_TURN_BLOCK)).alias("block"),
        entry.alias("entry"),
    )
    blocks_df = _collect_blocks(entries_df)

    entries = col("entries")
    n_turns = col("n_turns")
    is_complete = ~col("has_sequel") & (n_turns == size(entries))
    last_turn = entries[n_turns - 1]
    trainable = last_turn["role"] == target_role
    mask_chars = when(trainable, length(escape(last_turn["text"]))).otherwise(0)
    mask_end = length("text") - len(TURN_END)
    return (
        blocks_df.withColumn("formatted", transform(entries, _format_turn))
        .withColumn("n_turns", explode(sequence(col("n_earlier") + 1, size(entries))))
        .filter(trainable | is_complete)
        .withColumn("text", concat_ws("", F.slice("formatted", 1, n_turns)))
        .select(
            "conversation.conv_id",
            "n_turns",
            "text",
            (mask_end - mask_chars).alias("loss_start"),
            mask_end.alias("loss_end"),
            trainable.alias("trainable"),
            is_complete.alias("is_complete"),
        )
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples for reconciliation with the source.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text within all loss masks, in order.
    ``formatted_chars`` is the total length of the conversation's examples.
    """
    start = col("loss_start")
    end = col("loss_end")
    turns = when(col("is_complete"), parse_turns(col("text")))
    newline = lit("\n")
    lines = transform(turns, lambda t: concat(t["role"], newline, t["text"], newline))
    reply = unescape(substring("text", start + 1, end - start))
    loss_text = concat_ws("", sort_array(collect_list("masked"))["reply"])
    return (
        examples_df.select(
            "conv_id",
            array_size(turns).cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("digest"),
            struct("n_turns", reply.alias("reply")).alias("masked"),
            length("text").alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
        )
    )


def _format_turn(entry: Column) -> Column:
    role = escape(entry["role"])
    text = escape(entry["text"])
    return concat(lit(TURN_START), role, lit(ROLE_END), text, lit(TURN_END))


def _collect_blocks(entries_df: DataFrame) -> DataFrame:
    """Collect each block's sorted ``entries``, including ``n_earlier`` from preceding blocks."""
    blocks_df = materialize(entries_df.select("conversation", "block").distinct())
    multi_block_lookup = Lookup(
        blocks_df.groupBy("conversation")
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
        .filter(col("first") < col("last"))
    )
    block_flags_df = materialize(
        multi_block_lookup.attach(
            blocks_df, ["conversation"], spread_by=["block"]
        ).select(
            "conversation", "block", (col("block") < col("last")).alias("has_sequel")
        )
    )
    non_final_df = entries_df.join(
        block_flags_df.filter("has_sequel"), ["conversation", "block"], "left_semi"
    )
    prior_turns_df = materialize(non_final_df.withColumnRenamed("block", "home"))
    pairs_df = salted_join(
        prior_turns_df, block_flags_df.drop("has_sequel"), ["conversation"], _SLICE_ROWS
    )
    context_df = pairs_df.filter(col("home") < col("block"))
    return (
        entries_df.unionByName(context_df, allowMissingColumns=True)
        .unionByName(block_flags_df, allowMissingColumns=True)
        # Blocks expand greatly after the shuffle, so fix the partition count to prevent coalescing.
        .repartition(get_shuffle_partition_count(entries_df), "conversation", "block")
        .groupBy("conversation", "block")
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            count("home").cast("int").alias("n_earlier"),
            (count_if("has_sequel") > 0).alias("has_sequel"),
        )
    )
