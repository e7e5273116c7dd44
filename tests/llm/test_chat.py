import pytest
from pyspark.sql.functions import col, lit

from ratebook.llm.chat import audit_examples, expand_replies, parse_turns
from tests.llm.brute_force import sha256
from tests.llm.corpus import TextGenerator, make_df

# All conversations in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_becomes_an_example_with_preceding_turns(spark):
    messages = [
        ("user", "hé𝄞"),
        ("assistant", "one"),
        ("assistant", "<|two"),
        ("user", "bye"),
    ]
    turns = make_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    rows = expand_replies(turns).orderBy("n_turns").collect()
    assert rows[0].text == (
        "<|im_start|>user<|im_sep|>hé𝄞<|im_end|><|im_start|>assistant<|im_sep|>one<|im_end|>"
    )
    assert [
        (r.n_turns, r.text[r.loss_start : r.loss_end], r.trainable, r.is_complete)
        for r in rows
    ] == [
        (2, "one", True, False),
        (3, "<\\|two", True, False),
        (4, "", False, True),
    ]


@pytest.mark.parametrize("block_turns", [3, 32])
def test_examples_round_trip_to_conversation_prefixes(spark, block_turns):
    rng = TextGenerator().random
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "Assistant", "<|im_sep|>\n", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=i % 7)))
            for i in range(length)
        ]
        for conv_id, length in enumerate([1, 2, 5, 8, 33, 250])
    }
    conversations[9] = [("user", "x" * 2_000_000), ("assistant", "<" + "\\" * 200_000)]
    rows = [
        (c, 2 * i - 5, *turn)
        for c, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    examples = expand_replies(
        make_df(spark, rows, TURNS_SCHEMA), block_turns=block_turns
    )

    parsed = examples.select("conv_id", parse_turns(col("text"))).collect()
    assert sorted((conv_id, list(map(tuple, turns))) for conv_id, turns in parsed) == [
        (conv_id, messages[:n])
        for conv_id, messages in conversations.items()
        for n in range(1, len(messages) + 1)
        if messages[n - 1][0] == "assistant" or n == len(messages)
    ]
    for row in audit_examples(examples).collect():
        messages = conversations[row.conv_id]
        replies = "".join(text for role, text in messages if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        assert tuple(row)[1:5] == (len(messages), digest, len(replies), sha256(replies))


@pytest.mark.parametrize("count", [0, 1])
def test_handles_nulls_ties_duplicates_empty_input_and_column_conflicts(spark, count):
    messages = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (0, None, None),
    ]
    rows = [(None, *turn) for turn in [*messages, (1, "user", "a")]] * count
    turns = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["block", "entry"], lit("x"))
    )
    parsed = expand_replies(turns).select(parse_turns(col("text"))["text"]).collect()
    assert [texts for (texts,) in parsed] == [["", "a", "a", "b", "last"]] * count
