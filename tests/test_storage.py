"""Tests for stored tables and the batch jobs that write them: idempotency, failure recovery and rejected records."""

import json
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tagtide.plans import annotation, search, storage, streams, subscriptions
from tagtide.sources.files import posts_from_pandas
from tagtide.sources.folders import Folder
from tagtide.sources.stores import AppendTable, MergeTable
from tests import brute_force
from tests.arrivals import fail_before_write
from tests.brute_force import POST_COLUMNS, nulls_first_key, number, select_columns
from tests.odd_rows import NOON, make_post
from tests.support import assert_same_rows, make_df, collect_rows, write_tables

COUNTS_SCHEMA = "key int, n bigint"


def totals(spark, path: str) -> MergeTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(Folder(spark, path), COUNTS_SCHEMA, sum_by_key)


def test_batch_append_is_idempotent(spark, work_dir):
    table = AppendTable(Folder(spark, work_dir), COUNTS_SCHEMA, col("key"))
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(make_df(spark, [(1, 1), (2, 1)], COUNTS_SCHEMA), batch=0)
        appended_df = table.append_new(
            make_df(spark, [(2, 9), (3, 9)], COUNTS_SCHEMA), ["key"], batch=1
        )
        assert_same_rows(appended_df, [(3, 9)])
    assert_same_rows(table.read(), [(1, 1), (2, 1), (3, 9)])


def test_merge_writes_only_changed_rows_and_skips_replayed_batches(spark, work_dir):
    table = totals(spark, work_dir)
    table.merge(spark.range(1000).selectExpr("id AS key", "1 AS n"), 0)
    for batch_id in (1, 2, 2):
        table.merge(make_df(spark, [(2, 4), (2, 6)], COUNTS_SCHEMA), batch_id)
    assert_same_rows(table.read().where("n > 1"), [(2, 21)])
    assert_same_rows(table.read(before=2).where("n > 1"), [(2, 11)])
    assert spark.read.parquet(work_dir).count() == 1002


def test_snapshot_deletes_current_run_batches_and_lists_earlier_ones_as_superseded(
    spark, work_dir
):
    totals(spark, work_dir).merge(make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    table = totals(spark, work_dir)
    for _ in range(8):
        table.merge(make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    assert sorted(table.folder.names()) == ["batch=0", "batch=8", "before=8"]
    (superseded_dir,) = table.superseded()
    superseded_dir.delete()
    assert_same_rows(table.read().union(table.read(before=8)), [(1, 9), (1, 8)])


def test_failed_merge_leaves_table_unchanged(spark, work_dir):
    def fail_on_key_two(df):
        return df.where(assert_true(col("key") != 2).isNull())

    table = MergeTable(Folder(spark, work_dir), COUNTS_SCHEMA, fail_on_key_two)
    table.merge(make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    with pytest.raises(PySparkException):
        table.merge(spark.range(4, numPartitions=4).selectExpr("id AS key", "id AS n"))
    assert_same_rows(table.read(), [(1, 1)])


def test_ingest_accepts_or_rejects_every_line(spark, sample, rows, work_dir):
    accepted = [
        select_columns(row, *POST_COLUMNS)
        for row in brute_force.get_accepted_lines(rows)
    ]
    for _ in range(2):
        assert_same_rows(storage.ingest_posts(spark, sample, work_dir), accepted)
    rejects = collect_rows(spark.read.parquet(f"{work_dir}/rejects"))
    assert len(rejects) + len(accepted) == len(rows["scrape_lines"])
    assert {line for line, _ in rejects} <= {
        line["raw_line"] for line in rows["scrape_lines"]
    }
    assert {"not_a_json_object", "missing_nlikes"} <= {reason for _, reason in rejects}


def test_ingest_reads_a_folder_of_dump_files(spark, empty, tmp_path):
    row = make_post("oi")
    (tmp_path / "dump.json").write_text(
        json.dumps(row, default=str) + "\r\nconnection lost\n"
    )
    assert_same_rows(
        storage.ingest_posts(spark, empty, dump_dir=str(tmp_path)),
        [select_columns(row, *POST_COLUMNS)],
    )


def test_upsert_keeps_latest_record_and_recovers_from_failure(
    spark, sample, rows, work_dir
):
    def get_latest_records(records: list[dict]) -> dict[int, tuple]:
        typed_rows = [
            row | {name: number(row[name]) for name in ("id", "nlikes", "nretweets")}
            for row in records
        ]
        typed_rows.sort(
            key=lambda row: nulls_first_key(
                *select_columns(
                    row, "polled_at", "nlikes", "nretweets", "tweet", "username"
                )
            )
        )
        columns = ("tweet", "username", "nlikes", "nretweets", "polled_at")
        return {
            row["id"]: select_columns(row, *columns)
            for row in typed_rows
            if row["id"] is not None
        }

    dump_rows = brute_force.get_accepted_lines(rows)
    before = get_latest_records(rows["posts"])
    after = get_latest_records(rows["posts"] + dump_rows)
    outcomes = {
        key: "kept" if row == before[key] else "updated"
        for key, row in after.items()
        if key in before
    }
    with fail_before_write("posts"), pytest.raises(RuntimeError):
        storage.upsert_posts(spark, sample, work_dir)
    merged_df = storage.upsert_posts(spark, sample, work_dir)
    assert_same_rows(
        merged_df,
        [(key, *row, outcomes.get(key, "inserted")) for key, row in after.items()],
    )
    assert_same_rows(
        storage.upsert_posts(spark, sample, work_dir),
        [(key, *row, "kept") for key, row in after.items()],
    )
    n_valid = sum(number(row["id"]) is not None for row in rows["posts"] + dump_rows)
    assert (
        spark.read.parquet(f"{work_dir}/rejects").count()
        == len(rows["posts"] + rows["scrape_lines"]) - n_valid
    )


def test_reprocessing_a_day_overwrites_only_its_partition(spark, tmp_path, work_dir):
    def write_posts(text: str) -> str:
        return write_tables(
            tmp_path / text,
            posts=[
                make_post(text),
                make_post(text, 86_400),
                make_post(text, date="yesterday"),
            ],
        )

    storage.store_typed_posts(spark, write_posts("old"), work_dir)
    stored_df = storage.store_typed_posts(
        spark, write_posts("new"), work_dir, day="2021-06-27"
    )
    assert_same_rows(
        stored_df.select("posted_at", "tweet"),
        [(NOON, "old"), (NOON + timedelta(days=1), "new")],
    )
    assert_same_rows(
        spark.read.parquet(f"{work_dir}/rejects").drop("polled_on"),
        [make_post("old", date="yesterday")],
    )


def test_export_overwrites_previous_export_with_standard_csv(
    spark, sample, tmp_path, work_dir
):
    row = make_post(' a|b "c"\nd ')
    storage.write_csv_pipe(spark, sample, work_dir)
    storage.write_csv_pipe(
        spark, write_tables(tmp_path / "data", posts=[row]), work_dir
    )
    (file,) = Path(work_dir).glob("*.csv")
    assert pd.read_csv(file, sep="|", dtype=str).to_dict("records") == [
        {name: row[name] for name in POST_COLUMNS}
    ]


def test_export_does_not_overwrite_unrelated_files(spark, sample, tmp_path):
    notes_path = tmp_path / "notes.csv"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            storage.write_csv(spark, sample, str(path))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("job", [storage.write_text_lines, streams.stream_text_lines])
def test_first_line_preserves_leading_bom_character(spark, tmp_path, job):
    assert_same_rows(
        job(spark, write_tables(tmp_path, posts=[make_post("\ufeffoi")] * 2)),
        [("\ufeffoi",)] * 2,
    )


def test_annotation_reuses_stored_tag_lexicon(spark, tmp_path, work_dir):
    annotation.learn_tag_lexicon(
        spark,
        write_tables(tmp_path / "corpus", tagged_words=[(1, 1, "Run", "VB")]),
        work_dir,
    )
    data_dir = write_tables(tmp_path / "posts", posts=[make_post("run home")])
    assert annotation.annotate_text(
        spark, data_dir, lexicon_dir=work_dir
    ).first().finished_pos == ["VB", "NN"]


def test_replayed_batch_does_not_advance_cursors(spark, tmp_path, work_dir):
    data_dir = write_tables(
        tmp_path / "data", posts=[make_post("#a", 5)], keyword_cursors=[("#a", NOON)]
    )
    new_cursor = NOON + timedelta(seconds=6)
    assert_same_rows(
        subscriptions.advance_cursors(spark, data_dir, work_dir),
        [("#a", NOON, new_cursor, 1)],
    )
    assert_same_rows(
        subscriptions.advance_cursors(spark, data_dir, work_dir),
        [("#a", new_cursor, new_cursor, 0)],
    )


def test_search_results_are_stored_as_json_lines(spark, tmp_path, work_dir):
    posts = [
        make_post("vai #TAG!", 1, id="9"),
        make_post("#tag", 1, id="10"),
        make_post("#tag", 0),
        make_post("#tags tag", 2),
    ]
    results_df = search.search_posts(
        spark,
        write_tables(tmp_path / "data", posts=posts),
        work_dir,
        keyword="#Tag",
        limit=2,
    )
    (file,) = Path(work_dir).glob("results/version=1/*.json")
    assert [json.loads(line)["id"] for line in file.read_text().splitlines()] == [
        "10",
        "9",
    ]
    assert [row.id for row in results_df.collect()] == ["10", "9"]


def test_pandas_columns_are_resolved_by_name(spark):
    pandas_df = pd.DataFrame(
        [
            dict(
                reversed(
                    make_post(None, id=5_200_000_000_000_000_001, nlikes=6).items()
                )
            )
        ]
    )
    expected = select_columns(
        make_post(None, id="5200000000000000001", nlikes="6"), *POST_COLUMNS
    )
    assert_same_rows(posts_from_pandas(spark, pandas_df), [expected])


def test_merge_registry_is_idempotent(spark, sample, rows, work_dir):
    registered = {
        keyword
        for keyword in brute_force.get_registered_keywords(rows)
        if not brute_force.is_blank(keyword)
    }
    request_times = brute_force.get_first_request_times(rows)
    expected = [
        (keyword, keyword not in registered, request_times.get(keyword))
        for keyword in registered | request_times.keys()
    ]
    for _ in range(2):
        assert_same_rows(
            subscriptions.merge_registry(spark, sample, work_dir), expected
        )


def test_backfill_publishes_exactly_once_after_failure(spark, sample, rows, work_dir):
    expected = [
        (keyword, requested_at, *select_columns(row, "id", "date", "tweet"))
        for keyword, requested_at in brute_force.new_keywords(rows).items()
        for row in brute_force.get_candidate_posts(keyword, rows["posts"])
        if row["polled_at"] <= requested_at
    ]
    with fail_before_write("post_topic"), pytest.raises(RuntimeError):
        subscriptions.backfill_new_keywords(spark, sample, work_dir)
    for _ in range(2):
        assert_same_rows(
            subscriptions.backfill_new_keywords(spark, sample, work_dir), expected
        )
