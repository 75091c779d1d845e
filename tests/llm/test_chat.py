"""Formatted conversations can be read back exactly. All turns are made up for the tests."""

from dataclasses import astuple

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm.chat import ChatFormat, SpecialTokens, unescape
from tagtide.llm.encoders import ByteLevelEncoder
from tagtide.llm.queries import tokenizer_file
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"
BEGIN, ROLE_START, ROLE_END, TURN_END = range(50_257, 50_261)


@pytest.fixture
def vocabulary() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@given(
    st.lists(
        st.sampled_from(
            [*astuple(SpecialTokens()), "\\", "<", "[", "s>", "/", "\n", "aa"]
        )
    ).map("".join)
)
@pytest.mark.parametrize(
    "markers", [SpecialTokens(), SpecialTokens("aa", "<<", "[[", "/\n")]
)
def test_escape_removes_special_tokens_and_round_trips(markers, text):
    (escaped,) = markers.escape([text])
    assert not any(marker in escaped for marker in astuple(markers))
    assert unescape(escaped) == text


def test_splitting_on_spaces_preserves_token_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    assert ByteLevelEncoder.suits(tokenizer)
    assert not ByteLevelEncoder.suits(
        Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    )
    encoder = ByteLevelEncoder(tokenizer, TURN_END)
    whitespace = st.sampled_from(
        [char for char in map(chr, range(0x3001)) if char.isspace()]
    )
    fragments = st.sampled_from(
        ["a", "the", "'s", "'", "12", "!?", "é", "я", "語", "…", "\0", "<|endoftext|>"]
    )
    text_strategy = st.lists(
        st.sampled_from([" ", "  ", "\n", "\xa0"])
        | whitespace
        | fragments
        | st.text(max_size=2)
    ).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.none() | text_strategy))
    def assert_matches_tokenizer(texts: list[str | None]) -> None:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode_bare(pa.array(["cut off ", *texts])[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


@pytest.mark.parametrize("learn_turn_end", [False, True])
def test_format_matches_hand_computed_example(spark, vocabulary, learn_turn_end):
    tokenizer = Tokenizer.from_file(vocabulary)
    user_ids, hi_ids, assistant_ids, yes_ids = (
        tokenizer.encode(text).ids for text in ("user", "Hi", "assistant", "Yes")
    )
    turns_df = make_df(
        spark, [(1, 1, "assistant", "Yes"), (1, 0, "user", "Hi")], TURN_SCHEMA
    )
    row = ChatFormat(vocabulary, learn_turn_end=learn_turn_end).format(turns_df).first()
    assert row.input_ids[:6] == [
        BEGIN,
        ROLE_START,
        *user_ids,
        ROLE_END,
        *hi_ids,
        TURN_END,
    ]
    assert row.input_ids[6:] == [
        ROLE_START,
        *assistant_ids,
        ROLE_END,
        *yes_ids,
        TURN_END,
    ]
    assert row.loss_mask == [False] * 10 + [True, learn_turn_end]
    assert row.formatted == "<s>[INST]user[/INST]Hi</s>[INST]assistant[/INST]Yes</s>"


def test_edge_case_and_adversarial_turns_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|endoftext|> <\\/s> ends in \\",
    ]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    template = ChatFormat(vocabulary)
    formatted_df = template.format(make_df(spark, rows, TURN_SCHEMA))
    expected_texts = [text or "" for text in texts]
    expected = [
        (conv_id, [(text, text), ("assistant", text)], text)
        for conv_id, text in enumerate(expected_texts)
    ]
    assert_same_rows(
        template.read_back(formatted_df).select("conv_id", "turns", "loss_text"),
        expected,
    )
    assert {
        (row.formatted.count("</s>"), 50_256 in row.input_ids)
        for row in formatted_df.collect()
    } == {(2, False)}


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, vocabulary):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "x"),
        (None, 1, "a", "y"),
        (None, 1, "a", "y"),
    ]
    turns_df = make_df(
        spark, [(*row, 0, 0) for row in rows], f"{TURN_SCHEMA}, part int, size int"
    )
    template = ChatFormat(vocabulary)
    result_df = template.read_back(template.format(turns_df)).select(
        "conv_id", "turns", "loss_text"
    )
    assert_same_rows(
        result_df, [(None, [("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")], "")]
    )
    assert template.format(turns_df.limit(0)).isEmpty()


def test_split_conversation_parts_concatenate_to_unsplit_output(
    spark, vocabulary, either_join
):
    rows = [
        (None, turn, ["user", "assistant"][turn % 2], f"line {turn}")
        for turn in range(300)
    ]
    turns_df = make_df(spark, [*rows, (2, 0, "user", "short")], TURN_SCHEMA)
    template = ChatFormat(vocabulary)
    unsplit_row = template.format(turns_df).filter("conv_id IS NULL").first()
    *parts, short_row = (
        template.format(turns_df, part_chars=500).orderBy("conv_id", "part").collect()
    )
    assert (
        len(parts) >= 9
        and all(part.is_split for part in parts)
        and not short_row.is_split
    )
    for column in ("input_ids", "loss_mask", "formatted"):
        assert [value for part in parts for value in part[column]] == list(
            unsplit_row[column]
        )
