"""Test that every prefix of a mix is within one block of the target weights."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tagtide.llm import deadlines, queries
from tagtide.llm.mixing import OTHER_SOURCES, capped_weights, mix, schedule_documents
from tests.support import (
    assert_same_rows,
    make_df,
    get_dataset_dir,
    collect_rows,
    settings,
)

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def make_single_block_documents(spark, **counts: int):
    sources = [source for source, n in counts.items() for _ in range(n)]
    return make_df(
        spark,
        [(doc_id, source, "nine long") for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def assert_fair(schedule: list, weights: dict) -> None:
    counts = Counter()
    for n_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(n_slots * w, sum(weights.values()))) < 1
            for name, w in weights.items()
        )


def schedule_earliest_deadline_first(jobs: list[tuple]) -> list[tuple]:
    """Return each ``(deadline, lane, release)`` job with its earliest-deadline-first slot appended."""
    pending = sorted(jobs, key=lambda job: -job[2])
    ready = set()
    scheduled = []
    slot = -1
    while pending or ready:
        slot = slot + 1 if ready else max(slot + 1, pending[-1][2])
        while pending and pending[-1][2] <= slot:
            ready.add(pending.pop())
        ready.remove(job := min(ready))
        scheduled.append((*job, slot))
    return scheduled


def test_slot_assignment_is_fair_for_arbitrary_weights(spark):
    rng, jobs, spacing = random.Random(7), [], 1000
    cases = [
        [rng.randint(1, 60) for _ in range(rng.randint(1, 8))] for _ in range(100)
    ] + [[60] + [1] * 7]
    for case, weights in enumerate(cases):
        for lane, weight in enumerate(weights):
            times = [
                case * spacing + Fraction(block * sum(weights), weight)
                for block in range(2 * weight + 1)
            ]
            jobs += [
                (math.ceil(deadline), lane, math.floor(release))
                for release, deadline in zip(times, times[1:])
            ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(
            deadlines.assign_slots(
                make_df(spark, jobs, "deadline bigint, lane int, release bigint"),
                ["lane"],
            )
        )
    actual.sort(key=lambda job: job[-1])
    assert len(
        jobs
    ) > 4 << deadlines._TASK_BITS and actual == schedule_earliest_deadline_first(jobs)
    for case, weights in enumerate(cases):
        assert_fair(
            [lane for _, lane, _, slot in actual if slot // spacing == case],
            dict(enumerate(weights)),
        )


def test_slots_stay_within_windows_and_mix_ends_when_a_source_is_exhausted(
    spark, either_join
):
    docs = make_single_block_documents(
        spark, web=400, books=31, code=90, news=50, spam=5
    )
    scheduled = schedule_documents(
        docs, {"web": 0.7, "books": 0.1, "code": 0.1, "news": 0.1}, block_chars=10
    ).collect()
    mixed = sorted((row for row in scheduled if row.in_mix), key=lambda row: row.slot)
    assert [row.slot for row in mixed] == list(range(len(mixed)))
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    assert_fair(
        [row.source for row in mixed], {"web": 7, "books": 1, "code": 1, "news": 1}
    )
    assert sum(row.source == "books" for row in mixed) == 31
    assert {row[3:] for row in scheduled if row.source == "spam"} == {
        (*[None] * 6, False)
    }


def test_mix_is_weighted_by_characters_and_independent_of_partitioning(spark):
    rng = random.Random(8)
    rows = [(doc_id, "long", "x" * rng.randint(50, 150)) for doc_id in range(200)]
    rows += [
        (doc_id, None, rng.choice([None, "", "x" * 29])) for doc_id in range(200, 900)
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    weights = {"long": 1, "": 1}
    mixed = collect_rows(mix(docs, weights, block_chars=200))
    assert mixed == collect_rows(mix(docs.repartition(7), weights, block_chars=200))
    char_imbalance = 0
    for _, source, text in mixed:
        char_imbalance += (len(text or "") + 1) * (1 if source else -1)
        assert abs(char_imbalance) <= 200 + 151
    assert sum(source is None for _, source, _ in mixed) == 700


def test_source_below_one_basis_point_is_included_without_truncating_mix(spark):
    rows = [
        (doc_id, f"big {doc_id % 7}", "x" * (3000 + doc_id)) for doc_id in range(400)
    ] + [(400, None, "rare")]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    assert_same_rows(mix(docs, capped_weights(docs)), rows)


def test_explicit_weights_are_not_rounded(spark):
    weights = {"a": 1 / 3, "b": 1e-6 / 7}
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    for row in schedule_documents(
        make_single_block_documents(spark, a=5, b=3), weights, 10
    ).collect():
        weight = exact_weights[row.source] / sum(exact_weights.values())
        assert row.target_weight == pytest.approx(float(weight), rel=1e-12)
        assert math.floor(row.block / weight) == row.release <= row.slot < row.deadline
        assert row.deadline == math.ceil((row.block + 1) / weight)


def test_dominant_source_is_capped_and_small_source_weights_are_preserved(spark):
    rows = [
        (0, "hot", "x" * 899_999),
        (1, "a", "x" * 49_949),
        (2, "b", "x" * 49_949),
        (3, "c", "x" * 49),
    ]
    weights = capped_weights(
        make_df(spark, [*rows, (4, None, "x" * 49)], DOCUMENT_SCHEMA)
    )
    assert dict(collect_rows(weights)) == {
        "hot": 400_000,
        "a": 49_950,
        "b": 49_950,
        "c": 50,
        "": 50,
    }


def test_many_sources_are_all_scheduled_and_dominant_source_is_downsampled(spark):
    small_sources = {f"small {n}": 2 for n in range(1600)}
    docs = make_single_block_documents(spark, hot=1600, **small_sources)
    block_counts = small_sources | {"hot": 6}
    mixed = (
        schedule_documents(docs, capped_weights(docs), 10)
        .where("in_mix")
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in mixed] == list(range(3207))
    assert Counter(row.source for row in mixed[:3206]) == block_counts
    for row in mixed:
        weight = Fraction(block_counts[row.source], 3206)
        assert row.target_weight == float(weight)
        assert (
            math.floor(row.block / weight)
            <= row.slot
            < math.ceil((row.block + 1) / weight)
        )


def test_unlisted_sources_share_a_weight_and_missing_source_ends_mix(spark):
    docs = make_single_block_documents(spark, a=6, b=2, c=2)
    assert Counter(
        row[1] for row in collect_rows(mix(docs, {"a": 1, OTHER_SOURCES: 1}, 10))
    ) == {"a": 5, "b": 2, "c": 2}
    assert_same_rows(mix(docs, {"a": 1, "missing": 1}, 10).select("source"), [("a",)])


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_documents(make_single_block_documents(spark, a=1), weights)


def test_query_schedules_every_document_without_python_udfs(spark, capsys):
    scheduled_df = queries.source_mix(spark, get_dataset_dir("sf0.001"))
    scheduled_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert scheduled_df.select("mix_position").dropna().distinct().count() == 200
