"""Tests for message decoding, publishing and auditing, using standard library parsers as the reference."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagtide.functions.records import parse_simple_record
from tagtide.operators.messages import decode_posts
from tagtide.plans import messaging
from tagtide.sources import schemas
from tagtide.sources.folders import Folder
from tagtide.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests import brute_force
from tests.brute_force import PUBLISHED_COLUMNS, matches, number, select_columns
from tests.odd_rows import NOON, encode_envelope, make_message
from tests.support import assert_same_rows, evaluate, make_df, collect_rows


def test_decode_requests_assigns_status_to_every_request(spark, sample, rows):
    decoded = list(map(brute_force.decode_request, rows["request_messages"]))
    assert {row["status"] for row in decoded} == {
        "ok",
        "bad_envelope",
        "bad_record",
        "no_keyword",
        "blank",
    }
    expected = [
        select_columns(row, "msg_id", "sent_at", "status", "keyword") for row in decoded
    ]
    assert_same_rows(messaging.decode_requests(spark, sample), expected)


def test_every_post_message_is_decoded(spark, sample, rows):
    decoded = map(brute_force.decode_post, rows["post_messages"])
    expected = [
        select_columns(row, "msg_id", "sent_at", "status", *PUBLISHED_COLUMNS)
        for row in decoded
    ]
    assert_same_rows(messaging.decode_messages(spark, sample), expected)


def test_decoding_matches_python_for_generated_and_corrupted_records(spark):
    texts = st.text("ab'\"\\,:{}[] \n\xa0é😀", max_size=6)
    scalars = st.none() | st.booleans() | st.integers() | st.floats() | texts
    values = st.recursive(
        scalars,
        lambda inner: st.lists(inner) | st.dictionaries(texts, inner),
        max_leaves=4,
    )
    serialized = []

    @settings(
        max_examples=400,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.dictionaries(st.sampled_from(["id", "tweet", "Tweet", "geo"]), values),
        st.integers(0, 80),
        texts,
    )
    def generate_records(record, position, noise):
        for text in (
            repr(record),
            json.dumps(record),
            json.dumps(record, ensure_ascii=False, separators=(",", ":")),
        ):
            offset = position % len(text)
            serialized.extend(
                [
                    text,
                    text[:offset] + text[offset + 1 :],
                    text[:offset] + noise + text[offset:],
                ]
            )

    generate_records()
    messages = [
        make_message(n, 0, encode_envelope("line", text))
        for n, text in enumerate(serialized)
        if "\\ud" not in text
    ]
    columns = ["msg_id", "status", "id", "tweet"]
    decoded_df = decode_posts(make_df(spark, messages, schemas.MESSAGE_SCHEMA)).select(
        *columns
    )
    assert_same_rows(
        decoded_df,
        [select_columns(brute_force.decode_post(row), *columns) for row in messages],
    )


def test_simple_records_are_parsed_without_python_udf(spark):
    records = [
        "{'id': 7, 'geo': None, 'reply_to': [{'id': '1'}]}",
        '{"id":"7","retweet":false}',
    ]
    assert evaluate(
        spark,
        parse_simple_record(col("x"), ["id"], literals=True, integers=True),
        records,
    ) == [["7"], ["7"]]


def test_malicious_messages_are_rejected_without_executing_or_crashing(spark, tmp_path):
    # Synthetic records: one would create a file if executed, and two are designed to exhaust the parser's stack.
    marker = tmp_path / "marker"
    records = [
        f"{{'id': open({str(marker)!r}, 'w')}}",
        '{"id": ' + "[" * 100_000,
        "{'id': " + "-" * 100_000 + "1}",
    ]
    messages = [
        make_message(n, 0, encode_envelope("line", record))
        for n, record in enumerate(records)
    ]
    assert (
        collect_rows(
            decode_posts(make_df(spark, messages, schemas.MESSAGE_SCHEMA)).select(
                "status"
            )
        )
        == [("bad_record",)] * 3
    )
    assert not marker.exists()


@pytest.mark.parametrize("spelling", [repr, json.dumps])
def test_long_text_is_decoded_without_truncation(spark, spelling):
    tweet = "é\"'\\\n" * 100_000
    messages_df = make_df(
        spark,
        [make_message(1, 0, encode_envelope("line", spelling({"tweet": tweet})))],
        schemas.MESSAGE_SCHEMA,
    )
    assert decode_posts(messages_df).first().tweet == tweet


def test_message_rejects_preserves_payloads_and_is_idempotent(
    spark, sample, rows, work_dir
):
    expected = brute_force.rejects(map(brute_force.decode_post, rows["post_messages"]))
    for _ in range(2):
        assert_same_rows(messaging.message_rejects(spark, sample, work_dir), expected)


def test_requests_are_appended_to_the_topic(spark, sample, rows, work_dir):
    messaging.publish_requests(spark, sample, work_dir)
    published = collect_rows(messaging.publish_requests(spark, sample, work_dir))
    assert sorted(keyword for keyword, _ in published) == sorted(
        row["keyword"] for row in rows["keyword_registry"] * 2
    )
    for keyword, payload in published:
        ((envelope_key, record),) = json.loads(payload).items()
        assert (envelope_key, json.loads(record)) == (
            "content",
            {"search_str": keyword},
        )


def test_topic_message_ids_increase_across_batches_and_runs(spark, work_dir):
    for batch_id in (0, 1, 1, 2):
        topic = FolderTopic(Folder(spark, work_dir))
        topic.publish(
            make_df(spark, [(bytes([batch_id]),)] * 10, "payload binary").repartition(
                3
            ),
            batch_id,
        )
    payloads = dict(sorted(collect_rows(topic.read().select("msg_id", "payload"))))
    assert list(payloads.values()) == [
        bytes([batch_id]) for batch_id in range(3) for _ in range(10)
    ]


def test_published_posts_round_trip(spark, sample, rows):
    published = collect_rows(messaging.publish_posts(spark, sample))
    assert_same_rows(
        [row[:-1] for row in published],
        [select_columns(post, *PUBLISHED_COLUMNS) for post in rows["posts"]],
    )
    for *values, payload in published:
        assert (
            list(map(json.loads(json.loads(payload)["line"]).get, PUBLISHED_COLUMNS))
            == values
        )


def test_delivery_reconciliation(spark, sample, rows):
    collected = Counter(number(post["id"]) for post in rows["posts"])
    published = Counter(
        number(post["id"]) for post in brute_force.get_published_posts(rows)
    )

    def get_status(key: int) -> str:
        if not collected[key] or not published[key]:
            return "unpublished" if collected[key] else "unknown"
        return "extra" if published[key] > collected[key] else "published"

    expected = [
        (key, collected[key], published[key], get_status(key))
        for key in collected | published
        if key is not None
    ]
    assert_same_rows(messaging.delivery_reconciliation(spark, sample), expected)


def test_request_demand(spark, sample, rows):
    requests = brute_force.get_valid_requests(rows)
    expected = []
    for keyword in {row["keyword"] for row in requests}:
        request_times = [
            row["sent_at"] for row in requests if row["keyword"] == keyword
        ]
        n_matches = sum(matches(keyword, post["tweet"]) for post in rows["posts"])
        expected.append(
            (
                keyword,
                len(request_times),
                min(request_times),
                max(request_times),
                n_matches,
            )
        )
    assert_same_rows(messaging.request_demand(spark, sample), expected)


def test_request_first_delivery(spark, sample, rows):
    posts = brute_force.get_published_posts(rows)
    expected = []
    for request in brute_force.get_valid_requests(rows):
        msg_id, keyword, requested_at = select_columns(
            request, "msg_id", "keyword", "sent_at"
        )
        delivery_times = [
            post["sent_at"]
            for post in posts
            if post["sent_at"] >= requested_at and matches(keyword, post["tweet"])
        ]
        delivered_at = min(delivery_times, default=None)
        expected.append(
            (
                msg_id,
                keyword,
                requested_at,
                delivered_at,
                delivered_at and (delivered_at - requested_at).total_seconds(),
            )
        )
    assert_same_rows(messaging.request_first_delivery(spark, sample), expected)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    records = [
        (partition, offset, NOON, b"x")
        for partition in (0, 1)
        for offset in (0, 1, 2**40)
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = from_kafka_records(make_df(spark, records, schema))
    assert messages_df.dtypes == make_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    assert len(set(collect_rows(messages_df))) == len(records)


def test_kafka_readers_start_at_earliest_offset(spark):
    options = KafkaTopic(
        spark, "broker.example:9092", "posts", messages_per_batch=10
    ).read_options()
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "10",
    )
