"""Publishing, decoding and auditing messages on the request and post topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit, when

from tagtide.functions.values import MICROS_PER_SECOND, micros_between
from tagtide.operators import messages
from tagtide.operators.joins import next_event_join
from tagtide.operators.search import Subscriptions
from tagtide.operators.sightings import parse_bigint_columns
from tagtide.sources import schemas
from tagtide.sources.folders import resolve_job_folder
from tagtide.sources.stores import AppendTable
from tagtide.sources.tables import TableReader
from tagtide.sources.topics import open_topic
from tagtide.staging import materialize


def publish_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    keywords: tuple[str, ...] = (),
    request_topic: str | None = None,
) -> DataFrame:
    """Publish a search request per given keyword (default: per registry row) and return the topic's messages."""
    topic = open_topic(
        spark,
        request_topic
        or (
            resolve_job_folder(spark, "publish_requests", work_dir) / "request_topic"
        ).path,
    )
    if keywords:
        requested_keywords = spark.range(1).select(
            explode(lit(list(keywords))).alias("keyword")
        )
    else:
        requested_keywords = TableReader(spark, data_dir).read("keyword_registry")
    topic.publish(messages.encode_requests(requested_keywords))
    published = messages.read_back(
        topic.read(), messages.REQUEST_FIELD, f"{messages.KEYWORD_FIELD} string"
    )
    return published.withColumnRenamed(messages.KEYWORD_FIELD, "keyword")


def publish_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    post_topic: str | None = None,
) -> DataFrame:
    """Publish one message per collected post and return the topic's decoded messages."""
    topic = open_topic(
        spark,
        post_topic
        or (resolve_job_folder(spark, "publish_posts", work_dir) / "post_topic").path,
    )
    topic.publish(encode_messages(spark, data_dir))
    return messages.read_back(
        topic.read(), messages.POST_FIELD, schemas.PUBLISHED_POST_SCHEMA
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each post as a transport-independent message payload."""
    return messages.encode_posts(
        TableReader(spark, data_dir).spread("posts").select(*schemas.PUBLISHED_COLUMNS)
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the entire post topic in one batch, returning each message's status and post columns."""
    return messages.decode_posts(
        TableReader(spark, data_dir).spread("post_messages")
    ).drop("payload")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every request message, reporting the failure reason for invalid ones."""
    return messages.decode_requests(
        TableReader(spark, data_dir).read("request_messages")
    ).drop("payload")


def message_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine undecodable post messages with their failure reason and raw payload; reruns append only new ones."""
    rejects_table = AppendTable(
        resolve_job_folder(spark, "message_rejects", work_dir) / "rejects",
        schemas.REJECTED_MESSAGE_SCHEMA,
    )
    decoded = messages.decode_posts(
        TableReader(spark, data_dir).spread("post_messages"), ["id"]
    )
    rejects_table.append_new(messages.filter_rejected(decoded), ["msg_id"])
    return rejects_table.read()


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile collected posts with the post topic to find unpublished, over-published and unknown ids."""
    tables = TableReader(spark, data_dir)
    collected = tables.read("posts").select("id", lit(False).alias("is_message"))
    decoded = messages.decode_posts(tables.spread("post_messages"), ["id"])
    published = decoded.select("id", lit(True).alias("is_message"))
    n_collected = count_if(~col("is_message"))
    n_published = count_if("is_message")
    status = (
        when(n_collected == 0, "unknown")
        .when(n_published == 0, "unpublished")
        .when(n_published > n_collected, "extra")
        .otherwise("published")
    )
    return (
        parse_bigint_columns(collected.unionByName(published), "id")
        .filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            n_collected.alias("n_collected"),
            n_published.alias("n_published"),
            status.alias("status"),
        )
    )


def request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword's request count with its number of matching posts."""
    request_stats = materialize(
        messages.filter_accepted(decode_requests(spark, data_dir))
        .groupBy("keyword")
        .agg(
            count("*").alias("n_requests"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )
    matches = Subscriptions(request_stats.select("keyword")).match(
        TableReader(spark, data_dir).documents()
    )
    match_counts = matches.groupBy("keyword").agg(count("*").alias("n_matches"))
    return request_stats.join(match_counts, "keyword", "left").fillna({"n_matches": 0})


def request_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each request to the next matching post on the post topic."""
    valid_requests = messages.filter_accepted(decode_requests(spark, data_dir))
    requests = materialize(valid_requests.withColumnRenamed("sent_at", "requested_at"))
    published = messages.decode_posts(
        TableReader(spark, data_dir).spread("post_messages"), ["tweet"]
    )
    deliveries = Subscriptions(requests.select("keyword").distinct()).match(
        published.select("tweet", col("sent_at").alias("delivered_at"))
    )
    wait_seconds = (
        micros_between(col("requested_at"), col("delivered_at")) / MICROS_PER_SECOND
    )
    first_deliveries = next_event_join(
        requests, deliveries, "keyword", "requested_at", "delivered_at"
    )
    return first_deliveries.select(
        "msg_id",
        "keyword",
        "requested_at",
        "delivered_at",
        wait_seconds.alias("wait_seconds"),
    )
