"""Test the scalability of the jobs' physical plans, the shared checkpoint directory and the CLI."""

import re
from pathlib import Path
from unittest import mock

import pytest

from tagtide.__main__ import main
from tagtide.catalog import jobs
from tagtide.session import CHECKPOINT_DIR_KEY, ensure_checkpoint_dir
from tests.odd_rows import make_post
from tests.support import collect_rows, settings, write_tables


@pytest.fixture
def plan_of(spark, sample, capsys):
    """Return a function that captures a job's physical plan when its input has more splits than there are cores."""

    def explain(job_name: str) -> str:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
            result = jobs()[job_name](spark, sample)
            capsys.readouterr()
            result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["clean_text", "clean_text_column", "annotate_text"])
def test_text_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Exchange|Python", plan)
    assert (
        "ReadSchema: struct<id:string,tweet:string>" in plan
        or "ReadSchema: struct<tweet:string>" in plan
    )


def test_search_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of("search_time_range"))
    for predicate in (
        "EqualTo(lang,pt)",
        "GreaterThanOrEqual(date,2021-06-26",
        "LessThan(date,2021-06-27",
    ):
        assert predicate in pushed_filters


def test_small_registry_is_joined_without_shuffling_posts(plan_of):
    assert set(
        re.findall(r"\w*(?:Exchange|Join)\b", plan_of("match_subscriptions"))
    ) <= {
        "BroadcastExchange",
        "BroadcastHashJoin",
        "Join",
    }


def test_large_registry_is_not_broadcast(plan_of, no_broadcast):
    assert not re.search("Broadcast|Cartesian", plan_of("match_subscriptions"))


def test_latest_posts_per_keyword_applies_group_limit_before_shuffle(plan_of):
    assert "row_number(), 100, Partial" in plan_of("latest_posts_per_keyword")


def mock_cluster_session(conf: dict) -> mock.Mock:
    return mock.Mock(
        conf=conf,
        sparkContext=mock.Mock(
            master="yarn", **{"getCheckpointDir.return_value": None}
        ),
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(mock_cluster_session({}))


def test_cli_runs_job_with_options(spark, tmp_path):
    data_dir, output = write_tables(
        tmp_path, posts=[make_post("#a", 1), make_post("#a", 2), make_post("#b")]
    ), str(tmp_path / "out")
    main(
        [
            "search_posts",
            data_dir,
            "--keyword",
            "#a",
            "--limit",
            "1",
            "--output",
            output,
        ]
    )
    assert collect_rows(spark.read.parquet(output).select("date")) == [
        ("2021-06-26 12:00:02",)
    ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
