"""Streaming jobs match single-pass batch results regardless of micro-batch boundaries and restarts."""

import math
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
import regex
from pyspark.sql.functions import lit

from tagtide.operators.messages import encode_requests
from tagtide.operators.search import Subscriptions
from tagtide.plans import messaging, streams
from tagtide.plans.cleaning import CLEAN_TEXT_SQL
from tagtide.plans.storage import WRITE_TEXT_LINES_SQL
from tagtide.sources.folders import Folder
from tagtide.sources.topics import open_topic
from tagtide.streaming.feeds import KeywordFeed
from tests import brute_force
from tests.arrivals import Arrivals
from tests.brute_force import (
    PUBLISHED_COLUMNS,
    START_TIMESTAMP,
    matches,
    number,
    select_columns,
    time_of,
)
from tests.odd_rows import NOON, make_post, make_request
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, write_tables

DAY = timedelta(days=1)


@pytest.fixture
def arrivals(spark, rows, tmp_path) -> Arrivals:
    return Arrivals(spark, rows, tmp_path)


def whole_feed(tables: dict) -> list[tuple]:
    start_times = dict.fromkeys(
        brute_force.get_registered_keywords(tables), datetime.min
    ) | brute_force.new_keywords(tables)
    feeds = (
        brute_force.simulate_poller(keyword, tables["posts"], started=start)
        for keyword, start in start_times.items()
    )
    return [row for feed in feeds for row in feed]


def test_keyword_feed_processes_full_backlog(spark, sample, rows):
    assert_same_rows(streams.keyword_feed(spark, sample), whole_feed(rows))


def test_keyword_feed_recovers_after_restart(arrivals, rows):
    result = arrivals.run(
        streams.keyword_feed, "request_messages", "posts", stop_before="cursors"
    )
    assert_same_rows(result, whole_feed(rows))
    registry = dict.fromkeys(
        brute_force.get_registered_keywords(rows)
    ) | brute_force.new_keywords(rows)
    assert_same_rows(arrivals.stored("registry"), list(registry.items()))


@pytest.mark.parametrize("ahead", ["request_messages", "posts"])
def test_keyword_feed_is_independent_of_source_arrival_order(spark, tmp_path, ahead):
    posts = [
        make_post("#a", 20, 100, id="1"),
        make_post("#a", 10, 200, id="2"),
        make_post("#a", 20, 300, id="late"),
    ]
    sources = {
        "posts": [*posts, make_post("#a", 21, 300, id="3")],
        "request_messages": [make_request(9, 250, "#a")],
    }
    harness = Arrivals(spark, {}, tmp_path)
    harness.expect(*sources)
    for name in sorted(sources, key=lambda name: name != ahead):
        harness.add(name, sources[name])
        delivered_df = harness.resume(streams.keyword_feed).select("id", "delivered_at")
    expected = {"1": 250, "2": 250, "3": 300}
    assert_same_rows(
        delivered_df,
        [
            (post_id, NOON + timedelta(seconds=offset))
            for post_id, offset in expected.items()
        ],
    )


def polled_feed(tables: dict) -> list[tuple]:
    expected = []
    for keyword in brute_force.get_registered_keywords(tables):
        cursor = max(
            (
                row["since"]
                for row in tables["keyword_cursors"]
                if row["keyword"] == keyword
            ),
            default=START_TIMESTAMP,
        )
        expected += brute_force.simulate_poller(keyword, tables["posts"], cursor)
    return expected


def late_tolerant_feed(tables: dict) -> list[tuple]:
    poll_times = defaultdict(list)
    for keyword in brute_force.get_registered_keywords(tables):
        for row in brute_force.get_candidate_posts(keyword, tables["posts"]):
            if (
                number(row["id"]) is not None
                and row["polled_at"] - time_of(row["date"]) <= DAY
            ):
                poll_times[keyword, number(row["id"])].append(row["polled_at"])
    return [(*key, min(timestamps)) for key, timestamps in poll_times.items()]


@pytest.mark.parametrize(
    ("job", "one_pass"),
    [
        (streams.keyword_feed, whole_feed),
        (streams.poll_keywords, polled_feed),
        (streams.stream_late_tolerant_feed, late_tolerant_feed),
    ],
)
def test_interleaved_files_in_small_batches_match_single_pass_result(
    arrivals, rows, job, one_pass
):
    arrivals.expect("request_messages", "posts")
    for name in ("request_messages", "posts"):
        for offset in (1, 0):
            arrivals.add(name, rows[name][offset::2])
    assert_same_rows(
        arrivals.resume(job, files_per_batch=1, rows_per_batch=200), one_pass(rows)
    )
    assert len(list(Path(arrivals.work_dir, "done").iterdir())) > 1


def test_newly_registered_keyword_is_backfilled_from_stored_terms(
    spark, tmp_path, capsys
):
    harness = Arrivals(spark, {}, tmp_path)
    harness.expect("keyword_registry", "posts")
    posts = [
        make_post("#a #b", 20, 100),
        make_post("#b", 10, 200),
        make_post("#b", 30, 300),
    ]
    harness.add("posts", posts)
    for keyword in ("#a", "#b"):
        harness.add("keyword_registry", [(keyword,)])
        delivered_df = harness.resume(streams.keyword_feed)
    assert_same_rows(
        delivered_df,
        brute_force.simulate_poller("#a", posts)
        + brute_force.simulate_poller("#b", posts),
    )
    assert_same_rows(harness.stored("cursors/batch=1").select("keyword"), [("#b",)])

    feed = KeywordFeed(
        Folder(spark, harness.work_dir), open_topic(spark, str(tmp_path / "unused"))
    )
    feed.history_of(
        Subscriptions(make_df(spark, [("#a",)], "keyword string")), lit(True)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "regexp_extract_all" not in plan and regex.search(
        r"PushedFilters: .*\(row_no,", plan
    )


def test_post_arriving_after_its_poll_is_recorded_as_late(spark, tmp_path):
    harness = Arrivals(spark, {"keyword_registry": [("#a",)]}, tmp_path)
    harness.expect("posts")
    for posts in (
        [make_post("#a", 50, 600, id="1")],
        [make_post("#a", 10, 300, id="2"), make_post("#a", 40, 600, id="3")],
    ):
        harness.add("posts", posts)
        delivered_df = harness.resume(streams.poll_keywords)
    assert_same_rows(delivered_df.select("id"), [("1",), ("2",), ("3",)])
    assert_same_rows(harness.stored("late").select("id"), [("2",)])


def test_jobs_can_be_chained_by_topic_address(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        posts=[make_post("#a one"), make_post("#b two"), make_post("#c three")],
    )
    request_topic = str(tmp_path / "requests")
    post_topic = str(tmp_path / "found")
    messaging.publish_requests(
        spark, data_dir, keywords=("#a", "#c"), request_topic=request_topic
    )
    streams.keyword_feed(
        spark, data_dir, request_topic=request_topic, post_topic=post_topic
    )
    received_df = streams.consume_posts(spark, data_dir, post_topic=post_topic)
    assert_same_rows(received_df.select("tweet"), [("#a one",), ("#c three",)])
    kafka_options = open_topic(spark, "kafka://one:9092,two:9092/posts").read_options()
    assert (kafka_options["kafka.bootstrap.servers"], kafka_options["subscribe"]) == (
        "one:9092,two:9092",
        "posts",
    )


def test_request_round_trip(arrivals, rows):
    expected = [
        row
        for keyword in ("#Varulo21", "#Varulo")
        for row in brute_force.simulate_poller(keyword, rows["posts"])
    ]
    received_df = arrivals.run(
        streams.request_round_trip, "posts", stop_before="cursors"
    )
    assert_same_rows(
        received_df.select("id", "date", "tweet"), [row[1:4] for row in expected]
    )
    assert set(collect_rows(received_df)) <= {
        select_columns(row, *PUBLISHED_COLUMNS) for row in rows["posts"]
    }


def test_resumed_consumer_reads_file_backdated_by_a_month(arrivals, rows):
    arrivals.expect("post_messages")
    for days_ago in (0, 30):
        arrivals.add("post_messages", rows["post_messages"], days_ago)
        received_df = arrivals.resume(streams.consume_posts, show_rows=0)
    assert received_df.count() == 2 * len(brute_force.get_published_posts(rows))


def test_poll_keywords(arrivals, rows):
    assert_same_rows(
        arrivals.run(streams.poll_keywords, "posts", stop_before="cursors"),
        polled_feed(rows),
    )


def test_dispatch_requests(arrivals, rows):
    result = arrivals.run(streams.dispatch_requests, "request_messages")
    assert_same_rows(result, [(keyword,) for keyword in brute_force.new_keywords(rows)])
    rejects = brute_force.rejects(
        map(brute_force.decode_request, rows["request_messages"])
    )
    assert_same_rows(arrivals.stored("rejects"), rejects)


def test_missing_registry_is_treated_as_empty(spark, tmp_path):
    requests = [
        make_request(1, 0, "#Tag21"),
        make_request(2, 1, "#Tag"),
        make_request(3, 2, "#Tag"),
    ]
    data_dir = write_tables(tmp_path, request_messages=requests, keyword_registry=None)
    assert_same_rows(
        streams.dispatch_requests(spark, data_dir), [("#Tag21",), ("#Tag",)]
    )


def test_late_tolerant_feed(arrivals, rows):
    assert_same_rows(
        arrivals.run(streams.stream_late_tolerant_feed, "posts"),
        late_tolerant_feed(rows),
    )


def test_consume_posts(arrivals, rows, capsys):
    expected = [
        select_columns(row, "msg_id", "sent_at", *PUBLISHED_COLUMNS)
        for row in brute_force.get_published_posts(rows)
    ]
    assert_same_rows(
        arrivals.run(streams.consume_posts, "post_messages", stop_before="posts"),
        expected,
    )
    assert "user_id_str" in capsys.readouterr().out
    rejects = brute_force.rejects(map(brute_force.decode_post, rows["post_messages"]))
    assert_same_rows(arrivals.stored("client/rejects"), rejects)
    assert_same_rows(arrivals.resume(streams.consume_posts, reader="another"), expected)


def test_stream_paced_limits_batch_size_and_pauses_between_batches(arrivals, rows):
    start_time = time.monotonic()
    output_rows = collect_rows(
        arrivals.run(
            streams.stream_paced, "post_messages", batch_size=90, pause_seconds=0.5
        )
    )
    assert_same_rows([row[:-1] for row in output_rows], rows["post_messages"])
    batch_sizes = Counter(row[-1] for row in output_rows)
    assert max(batch_sizes.values()) <= 90
    assert time.monotonic() - start_time >= 0.5 * (len(batch_sizes) - 3)


def test_default_batch_size_is_one_third_of_backlog(spark, sample, rows):
    batch_sizes = Counter(
        row[-1] for row in collect_rows(streams.stream_paced(spark, sample))
    )
    assert batch_sizes.total() == len(rows["post_messages"])
    assert max(batch_sizes.values()) <= math.ceil(batch_sizes.total() / 3)


def test_stream_text_lines(arrivals, rows, sample):
    arrivals.expect("posts")
    for posts in (rows["posts"][:300], rows["posts"][300:]):
        arrivals.add("posts", posts)
        lines_df = arrivals.resume(streams.stream_text_lines)
    assert_same_rows(lines_df, run_sql(sample, WRITE_TEXT_LINES_SQL))


def test_stream_clean_messages(arrivals, rows, tmp_path):
    published = {
        str(row["msg_id"]): row
        for row in brute_force.get_published_posts(rows)
        if row["tweet"] is not None
    }
    data_dir = write_tables(
        tmp_path / "texts",
        posts=[make_post(row["tweet"], id=key) for key, row in published.items()],
    )
    expected = [
        (int(key), published[key]["id"], text)
        for key, text in collect_rows(run_sql(data_dir, CLEAN_TEXT_SQL))
    ]
    assert_same_rows(
        arrivals.run(streams.stream_clean_messages, "post_messages"), expected
    )


def test_stream_upsert_posts(arrivals, rows):
    sorted_posts = sorted(
        brute_force.get_published_posts(rows),
        key=lambda row: select_columns(row, "sent_at", "msg_id"),
    )
    latest_by_id = {number(row["id"]): row for row in sorted_posts}
    passthrough_columns = ("msg_id", "sent_at", "date", "tweet", "username")
    expected = [
        (
            post_id,
            *select_columns(row, *passthrough_columns),
            number(row["nlikes"]),
            number(row["nretweets"]),
        )
        for post_id, row in latest_by_id.items()
        if post_id is not None
    ]
    assert_same_rows(
        arrivals.run(streams.stream_upsert_posts, "post_messages", shuffled=True),
        expected,
    )
    n_merged = sum(number(row["id"]) is not None for row in sorted_posts)
    assert arrivals.stored("rejects").count() == len(rows["post_messages"]) - n_merged


def test_stream_keyword_sentiment(arrivals, rows):
    counts = Counter(
        (
            keyword,
            time_of(date).replace(minute=0, second=0),
            brute_force.classify_sentiment(tweet, rows["polarity_terms"]),
        )
        for _, date, tweet in {
            select_columns(row, "id", "date", "tweet")
            for row in brute_force.get_published_posts(rows)
        }
        for keyword in brute_force.get_registered_keywords(rows)
        if time_of(date) and matches(keyword, tweet)
    )
    result = arrivals.run(
        streams.stream_keyword_sentiment,
        "post_messages",
        shuffled=True,
        stop_before="counts",
    )
    assert_same_rows(result, [(*key, count) for key, count in counts.items()])


def test_stream_time_slices(arrivals, rows):
    slices = defaultdict(list)
    first_slice_end = START_TIMESTAMP + timedelta(minutes=5)
    for keyword in brute_force.get_registered_keywords(rows):
        for posted_at in (
            time_of(row["date"])
            for row in brute_force.get_candidate_posts(keyword, rows["posts"])
        ):
            minute = posted_at.replace(second=0)
            bounds = (
                (START_TIMESTAMP, first_slice_end)
                if posted_at < first_slice_end
                else (minute, minute + timedelta(minutes=1))
            )
            slices[keyword, *bounds].append(posted_at)
    result = arrivals.run(streams.stream_time_slices, "posts", shuffled=True)
    assert_same_rows(
        result,
        [
            (*key, len(timestamps), max(timestamps))
            for key, timestamps in slices.items()
        ],
    )


def test_stream_hashtag_windows(arrivals, rows):
    counts = Counter(
        (
            hashtag,
            posted_at.replace(minute=posted_at.minute // 15 * 15, second=0)
            - timedelta(minutes=window_offset),
        )
        for row in rows["posts"]
        if (posted_at := time_of(row["date"])) and row["polled_at"] - posted_at <= DAY
        for hashtag in set(
            regex.findall(r"#[\p{L}\p{N}_]+", (row["tweet"] or "").lower())
        )
        for window_offset in (0, 15, 30, 45)
    )
    result = arrivals.run(streams.stream_hashtag_windows, "posts")
    assert_same_rows(result, [(*key, count) for key, count in counts.items()])


def test_stream_term_statistics(arrivals, rows):
    documents = brute_force.lemmatize_posts(
        rows, [row for row in rows["posts"] if row["tweet"] is not None]
    )
    term_freq = Counter(word for words in documents for word in words)
    doc_freq = Counter(word for words in documents for word in set(words))
    terms = term_freq.keys() - {
        row["word"] for row in rows["stop_words"] if row["lang"] == "en"
    }
    expected = [
        (
            term,
            term_freq[term],
            doc_freq[term],
            math.log((len(documents) + 1) / (doc_freq[term] + 1)),
        )
        for term in terms
    ]
    result = arrivals.run(
        streams.stream_term_statistics, "posts", shuffled=True, stop_before="terms"
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job",
    [
        streams.keyword_feed,
        streams.stream_paced,
        streams.stream_upsert_posts,
        streams.stream_topic_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_sources_produce_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
