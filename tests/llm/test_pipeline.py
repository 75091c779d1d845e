"""Test that each stage of the corpus pipeline processes the output of the previous stage."""

import random
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits
from tests.support import make_df, get_dataset_dir, collect_rows, read_table_rows


def test_injected_documents_are_filtered_and_token_files_follow_mix_order(
    spark, tmp_path, work_dir
):
    data_dir = get_dataset_dir("sf0.01")
    rows = [
        row | {"source": "hot" if row["doc_id"] % 3 else row["source"]}
        for row in read_table_rows(data_dir, "documents")
    ]
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    first, second, *_ = (
        row
        for row in rows
        if quality_labels.get(row["doc_id"]) == 1 and row["n_chars"] > 4000
    )
    # Synthetic documents: spam, an exact duplicate, a near duplicate and a page that quotes a benchmark item.
    injected = {
        9000: "BUY!! NOW!! " * 80,
        9001: first["text"],
        9002: first["text"]
        + apply_random_edits(random.Random(1), "\nthree more words", 0),
        9003: second["text"][:1500]
        + " "
        + read_table_rows(data_dir, "benchmark")[0]["text"],
    }
    rows += [
        first | {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)

    result = corpus_pipeline.run(spark, str(tmp_path), work_dir)
    *stage_outputs, _ = (
        pq.read_table(f"{work_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(table.column_names == list(first) for table in stage_outputs)
    filtered, deduped, decontaminated, mixed = (
        table["doc_id"].to_pylist() for table in stage_outputs
    )
    assert [
        sorted(injected.keys() & ids) for ids in (filtered, deduped, decontaminated)
    ] == [[9001, 9002, 9003], [9003], []]
    assert set(filtered) > set(deduped) > set(decontaminated) > set(mixed) and len(
        decontaminated
    ) > 0.7 * len(rows)
    assert Counter(stage_outputs[-1]["source"].to_pylist())["hot"] < 0.3 * len(mixed)
    assert [row.doc_id for row in result.orderBy("start").collect()] == mixed
    assert sorted(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path), work_dir))
    ) == sorted(collect_rows(result))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("n_copies", [0, 2])
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage, n_copies):
    rows = [
        (i % 4 or None, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * n_copies
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    docs = docs.withColumns(
        dict.fromkeys(["key", "score", "contaminated", "in_mix", "place"], lit("mine"))
    )
    result = stage(spark, docs, get_dataset_dir("sf0.001"))
    if name == "token_files":
        assert result.count() == len(rows)
    else:
        assert result.columns == docs.columns and Counter(
            collect_rows(result)
        ) <= Counter(collect_rows(docs))
