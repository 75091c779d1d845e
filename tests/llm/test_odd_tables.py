"""Test that all operators handle nulls, duplicate rows, empty tables and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm.decontamination import drop_contaminated, find_contamination
from tagtide.llm.fingerprints import IMatch
from tagtide.llm.jaccard_join import near_duplicates
from tagtide.llm.language_model import LanguageModel
from tagtide.llm.mixing import capped_weights, schedule_documents
from tagtide.llm.quality import QualityModel
from tagtide.llm.substring_dedup import remove_repeats
from tagtide.llm.toxicity import ToxicityModel
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df

INTERNAL_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "count",
    "label",
    "term",
    "offset",
    "start",
    "_salt",
    "_source",
    "a.b",
]


def make_labels(docs):
    return docs.select(
        "doc_id", *((col("doc_id") % 2).alias(name) for name in ("quality", "toxic"))
    )


def make_benchmark_items(docs):
    return docs.select(
        col("doc_id").alias("item_id"), lit("words in no document").alias("text")
    )


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "n_removed": remove_repeats,
    "fingerprint": lambda docs: IMatch(docs).fingerprint(docs),
    "contaminated": lambda docs: find_contamination(
        drop_contaminated(docs, make_benchmark_items(docs)), make_benchmark_items(docs)
    ),
    "score": lambda docs: ToxicityModel.fit(docs, make_labels(docs)).score(docs),
    "SCORE": lambda docs: QualityModel.fit(docs, make_labels(docs)).score(docs),
    "base_score": lambda docs: LanguageModel.train(docs).score(docs),
    "n_known": lambda docs: LanguageModel.train(docs).score(docs, broadcast_bytes=-1),
    "n_shingles": near_duplicates,
    "in_mix": lambda docs: schedule_documents(docs, capped_weights(docs)),
}


@pytest.fixture
def odd(spark):
    rows = [
        (i % 4 or None, text, [None, "web"][i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ]
    docs = make_df(spark, rows * 2, "doc_id bigint, text string, source string")
    return docs.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_input_rows_and_columns_and_adds_non_null_result(odd, result):
    actual = OPERATORS[result](odd.withColumn(result, lit(None).cast("date"))).toArrow()
    assert_same_rows(actual.select(odd.columns), odd)
    assert actual[result.lower()].null_count == 0


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, odd, work_dir, result):
    odd.limit(0).write.parquet(work_dir)
    assert OPERATORS[result](spark.read.parquet(work_dir)).collect() == []
