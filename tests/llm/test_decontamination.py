"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from tagtide.llm import queries
from tagtide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, make_df, get_dataset_dir

ITEM_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], containment: float
) -> list[tuple]:
    def is_match(window: list[bytes], candidate: list[bytes]) -> bool:
        offsets = range(max(len(window) - 2, 1))
        return sum(
            window[i : i + 3] == candidate[i : i + 3] for i in offsets
        ) >= containment * len(offsets)

    tokenized_items = [(item_id, split(text)) for item_id, text in items if split(text)]
    windows = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in tokenized_items
        for i in range(max(len(tokens) - 9, 1))
    ]
    rows = []
    for doc_id, tokens in enumerate(map(split, texts)):
        matches = [
            (item_id, range(start, start + len(window)))
            for item_id, window in windows
            for start in range(len(tokens) - len(window) + 1)
            if is_match(window, tokens[start : start + len(window)])
        ]
        positions = {pos for _, span in matches for pos in span}
        item_ids = {str(item_id) for item_id, _ in matches if item_id is not None}
        rows.append(
            (doc_id, len(tokens), sorted(positions), sorted(item_ids), bool(positions))
        )
    return rows


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [(1.0, 10**6), (1.0, 150), (0.5, 10**6), (0.5, 150)]
)
def test_contamination_matches_brute_force(
    spark, small_pieces, containment, block_bytes
):
    rng = random.Random(4)
    long_text = generate_text(rng, 30)
    short_text = generate_text(rng, 10)
    items = [
        (2, long_text),
        (10, long_text),
        (10, short_text),
        (10, short_text),
        (None, "and fro"),
        (3, "One!"),
        (4, None),
        (5, "..."),
    ]
    tokens = long_text.split()
    texts = [
        f"{generate_text(rng, n)} {apply_random_edits(rng, long_text, n % 4)} {generate_text(rng, n % 3)}"
        for n in range(20)
    ]
    texts += [
        " ".join(tokens[:9]),
        " ".join(tokens[9:18]),
        ",\n".join(tokens[5:15]).title(),
        f"{short_text} {short_text}",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items, ITEM_SCHEMA),
        10,
        containment,
        3,
        block_bytes,
    )
    assert_same_rows(
        result_df.drop("text"), brute_force_contamination(texts, items, containment)
    )


def test_large_benchmark_is_joined_without_collecting(spark, no_broadcast, monkeypatch):
    rng = random.Random(5)
    items = [(item_id, generate_text(rng, 2 + item_id)) for item_id in range(15)]
    texts = [
        f"{generate_text(rng, 3)} {apply_random_edits(rng, text, item_id % 2)}"
        for item_id, text in items
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark_df),
            "toArrow",
            lambda df: pytest.fail(f"collected {df.columns}"),
        )
        result_df = find_contamination(docs_df, benchmark_df, block_bytes=100)
    assert_same_rows(
        result_df.drop("text"), brute_force_contamination(texts, items, 1.0)
    )


def test_large_benchmark_without_words_drops_nothing(spark):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS),
        make_df(spark, [(1, "." * 200)], ITEM_SCHEMA),
        block_bytes=100,
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)


def test_empty_benchmark_drops_nothing(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, [], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)


def test_query_matches_reference_sql(spark):
    result_df = queries.decontamination(spark, get_dataset_dir("sf0.001"))
    assert_same_rows(result_df, run_sql("sf0.001", queries.DECONTAMINATION_SQL))
