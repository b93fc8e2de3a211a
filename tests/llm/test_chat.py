"""Conversations must come back from their formatted text unchanged. All turns here are made up for the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.llm.chat import END, HEADING, SAYS, format_conversations, masked_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


@pytest.fixture(scope="module")
def back(spark):
    def run(rows):
        found = format_conversations(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))
        text = F.col("formatted")
        return {r.conv_id: r for r in found.select("*", read_turns(text).alias("turns"), masked_text(text, F.col("loss_mask")).alias("loss")).collect()}
    return run


def test_adjacent_turns_of_a_role_share_a_heading(back):
    row = back([(1, 2, "assistant", "more"), (1, 0, "user", "hi"), (1, 1, "assistant", "hello")])[1]
    assert row.formatted == f"{HEADING}user{SAYS}hi{END}{HEADING}assistant{SAYS}hello{END}more{END}"
    assert [row.formatted[s.start:s.start + s.length] for s in row.loss_mask] == ["hello", "more"]
    assert row.loss == "hellomore"


def test_control_strings_in_texts_come_back(back):
    texts = [HEADING, SAYS, END, "\\", "\\\\", "<", "|end|>", "<\\|end|>", "a\\<|", "", " \n", "😀<|end|>é", "\\### Assistant: </turn> ok"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", END)]
    row = back([(1, i, *turn) for i, turn in enumerate(turns)])[1]
    assert [tuple(t) for t in row.turns] == turns
    assert row.loss == "".join(texts)


def test_random_turns_come_back(back):
    @given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|"]), st.text("<|\\>end", max_size=12)), min_size=20, max_size=40))
    def check(found):
        cases.append(found)

    cases = []
    check()
    rows = back([(c, i, *turn) for c, turns in enumerate(cases) for i, turn in enumerate(turns)])
    for c, turns in enumerate(cases):
        assert [tuple(t) for t in rows[c].turns] == turns
        assert rows[c].loss == "".join(text for role, text in turns if role == "assistant")


def test_nulls_ties_and_repeated_rows(back):
    rows = back([(None, 0, "user", "a"), (2, None, None, None), (2, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "assistant", "c")])
    assert [tuple(t) for t in rows[None].turns] == [("user", "a")]
    assert [tuple(t) for t in rows[2].turns] == [("", ""), ("assistant", "c"), ("user", "b"), ("user", "b")]


def test_an_empty_table_and_a_long_conversation(spark, back):
    assert back([]) == {}
    turns = [("user" if i % 3 else "assistant", str(i) * 50) for i in range(3000)]
    row = back([(1, i, *turn) for i, turn in enumerate(turns)])[1]
    assert [tuple(t) for t in row.turns] == turns
    assert row.loss == "".join(text for role, text in turns if role == "assistant")


def test_a_very_long_text(back):
    text = "<|end|> word\\ " * 300_000
    row = back([(1, 0, "assistant", text)])[1]
    assert row.loss == text
