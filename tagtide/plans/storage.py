"""Jobs that ingest, store and export the post table. Each job returns its output, read back from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tagtide.functions.cleaning import collapse_whitespace
from tagtide.functions.values import day_of, parse_time, parse_unsigned_bigint
from tagtide.operators.sightings import (
    RECENCY_COLUMNS,
    latest_per_id,
    parse_dump,
    parse_bigint_columns,
)
from tagtide.plans import sql
from tagtide.sources import files, schemas
from tagtide.sources.folders import Folder, resolve_job_folder
from tagtide.sources.stores import AppendTable, MergeTable
from tagtide.sources.tables import TableReader
from tagtide.staging import cached, spread


def ingest_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dump_dir: str | None = None,
) -> DataFrame:
    """Load the collector's wide JSON lines into the nine-column post table, quarantining invalid lines.

    The lines are read from the files in ``dump_dir``. If it is omitted, the dump archived in the table
    ``scrape_lines`` is extracted first. A rerun overwrites the post table and the rejects.
    """
    if dump_dir is None:
        staging_folder = resolve_job_folder(spark, "dump")
        try:
            files.write_lines(
                TableReader(spark, data_dir).read("scrape_lines"),
                col("raw_line"),
                staging_folder.path,
            )
            return ingest_posts(spark, data_dir, work_dir, staging_folder.path)
        finally:
            staging_folder.delete()
    folder = resolve_job_folder(spark, "ingest_posts", work_dir)
    posts_folder = folder / "posts"
    is_valid = isnull("reason")
    with cached(
        parse_dump(spread(files.read_lines(spark, dump_dir, "raw_line")))
    ) as lines:
        lines.filter(~is_valid).select("raw_line", "reason").write.parquet(
            (folder / "rejects").path, mode="overwrite"
        )
        lines.filter(is_valid).select(*schemas.POST_COLUMNS).write.parquet(
            posts_folder.path, mode="overwrite"
        )
    return spark.read.schema(schemas.POST_SCHEMA).parquet(posts_folder.path)


def _overwrite_day_partitions(df: DataFrame, day_col: str, folder: Folder) -> None:
    # Rebalancing coalesces a small day partition into one file and splits a large one across many tasks.
    writer = df.hint("rebalance", day_col).write.partitionBy(day_col)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        folder.path, mode="overwrite"
    )


def store_typed_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write the posts with typed columns, partitioned by day, quarantining rows without a valid timestamp.

    A run overwrites only the partitions that it has rows for. With ``day`` (``yyyy-MM-dd``) it reprocesses
    only that partition and leaves the rejects, which have no valid post date, unchanged.
    """
    folder = resolve_job_folder(spark, "store_typed_posts", work_dir)
    posts = TableReader(spark, data_dir).read("posts")
    posted_at = parse_time(col("date"))
    if day is None:
        undated_posts = posts.filter(posted_at.isNull()).withColumn(
            "polled_on", day_of(col("polled_at"))
        )
        _overwrite_day_partitions(undated_posts, "polled_on", folder / "rejects")
    else:
        posts = posts.filter(col("date").startswith(f"{day} "))
    typed_posts = parse_bigint_columns(
        posts.filter(posted_at.isNotNull()), "id", "user_id", "nlikes", "nretweets"
    ).select(
        "id",
        "created_at",
        posted_at.alias("posted_at"),
        day_of(posted_at).alias("day"),
        *("tweet", "user_id", "user_id_str", "username", "nlikes", "nretweets", "lang"),
    )
    _overwrite_day_partitions(typed_posts, "day", folder / "posts")
    return (
        spark.read.schema(typed_posts.schema)
        .parquet((folder / "posts").path)
        .select(*typed_posts.columns)
    )


STORE_TYPED_POSTS_SQL = f"""
WITH {sql.DOCS_CTE}
SELECT {sql.parse_bigint("id")} AS id, created_at, posted_at, posted_at::DATE AS day, tweet,
       {sql.parse_bigint("user_id")} AS user_id, user_id_str, username,
       {sql.parse_bigint("nlikes")} AS nlikes, {sql.parse_bigint("nretweets")} AS nretweets, lang
FROM docs WHERE posted_at IS NOT NULL"""


def upsert_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a collector dump into the stored posts, keeping the latest record for each post ID.

    ``outcome`` indicates whether the merge ``inserted``, ``updated`` or ``kept`` a post.
    """
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "upsert_posts", work_dir)
    schema = "id bigint, tweet string, username string, nlikes bigint, nretweets bigint, polled_at timestamp"
    target = MergeTable(
        folder / "posts", schema, lambda df: latest_per_id(df, *RECENCY_COLUMNS)
    )
    rejects = AppendTable(
        folder / "rejects",
        "source string, reason string, polled_at timestamp, raw_line string",
    )
    invalid_id_reason = when(parse_unsigned_bigint(col("id")).isNull(), "no_numeric_id")

    def upsert_batch(df: DataFrame, source: str) -> int:
        batch_id = target.next_batch()
        invalid_rows = df.filter(isnotnull("reason")).withColumn("source", lit(source))
        rejects.append_new(invalid_rows, ["source", "polled_at", "raw_line"], batch_id)
        return target.merge(
            parse_bigint_columns(
                df.filter(isnull("reason")), "id", "nlikes", "nretweets"
            ),
            batch_id,
        )

    if not target.batches():
        raw_line = to_json(struct(*schemas.PUBLISHED_COLUMNS))
        upsert_batch(
            tables.read("posts").withColumns(
                {"raw_line": raw_line, "reason": invalid_id_reason}
            ),
            "posts",
        )
    with cached(parse_dump(tables.spread("scrape_lines"))) as dump:
        dump_batch_id = upsert_batch(
            dump.withColumn("reason", coalesce("reason", invalid_id_reason)),
            "scrape_lines",
        )

    values = struct(*RECENCY_COLUMNS)
    previous_posts = target.read(before=dump_batch_id).select(
        "id", values.alias("before")
    )
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") != values, "updated")
        .otherwise("kept")
    )
    return (
        target.read()
        .join(previous_posts, "id", "left")
        .select(*target.schema.names, outcome.alias("outcome"))
    )


def write_csv(
    spark: SparkSession, data_dir: str, path: str | None = None, sep: str = ","
) -> DataFrame:
    """Export the posts as CSV files with headers, overwriting any export at ``path``.

    ``path`` may be any URI that Spark can write to, such as ``file:///exports/posts``.
    """
    output_folder = resolve_job_folder(spark, "write_csv", path)
    files.write_csv(
        TableReader(spark, data_dir).read("posts").select(*schemas.POST_COLUMNS),
        output_folder.path,
        sep,
    )
    return files.read_csv(spark, output_folder.path, schemas.POST_SCHEMA, sep)


WRITE_CSV_SQL = f"SELECT {sql.POST_COLUMNS} FROM posts"


def write_csv_pipe(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the posts as pipe-delimited files; a ``path`` without a scheme uses the default file system."""
    return write_csv(spark, data_dir, path, sep="|")


WRITE_CSV_PIPE_SQL = WRITE_CSV_SQL


def write_json(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the collected posts as JSON lines to a new directory and read them back losslessly."""
    output_folder = resolve_job_folder(spark, "write_json", path)
    files.write_json(TableReader(spark, data_dir).read("posts"), output_folder.path)
    return files.read_json(spark, output_folder.path, schemas.POLLED_POST_SCHEMA)


WRITE_JSON_SQL = f"SELECT {sql.POST_COLUMNS}, lang, polled_at FROM posts"


def write_text_lines(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export each post's text as one line of plain text for line-based consumers."""
    output_folder = resolve_job_folder(spark, "write_text_lines", path)
    posts_with_text = (
        TableReader(spark, data_dir).read("posts").filter(isnotnull("tweet"))
    )
    files.write_lines(
        posts_with_text, collapse_whitespace(col("tweet")), output_folder.path
    )
    return files.read_lines(spark, output_folder.path)


WRITE_TEXT_LINES_SQL = f"""
SELECT {sql.replace("tweet", f"[{sql.WHITESPACE_CHARS}]+", " ")} AS line FROM posts WHERE tweet IS NOT NULL"""
