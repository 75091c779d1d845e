"""Queries that run each operator on a directory of Parquet tables and return a compact report.

``documents`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``; and ``benchmark``
has ``item_id, text``. The ``_SQL`` constants are the equivalent DuckDB queries.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from tagtide.llm.decontamination import find_contamination
from tagtide.llm.jaccard_join import near_duplicates
from tagtide.llm.language_model import LanguageModel
from tagtide.llm.mixing import capped_weights, schedule_documents
from tagtide.llm.quality import QualityModel
from tagtide.llm.substring_dedup import remove_repeats
from tagtide.llm.token_files import TokenFiles
from tagtide.llm.toxicity import ToxicityModel
from tagtide.sources.folders import resolve_job_folder
from tagtide.staging import spread

MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use every core, even from a single small file."""
    return spread(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 20-word windows and hash the remaining text."""
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 20 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match 10-word benchmark windows, and which items they match."""
    annotated = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM split, (SELECT DISTINCT len(passage) AS n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word
          FROM runs JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    return _to_predictions(
        ToxicityModel.fit(docs, training_labels(spark, data_dir)).score(docs),
        MIN_TOXIC_SCORE,
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    return _to_predictions(
        QualityModel.fit(docs, training_labels(spark, data_dir)).score(docs),
        MIN_QUALITY_SCORE,
    )


def token_checksums(files: TokenFiles) -> DataFrame:
    """Return each stored document's start offset, token count and the CRC-32 of its ids as 32-bit integers."""

    def compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        input_ids = batch["input_ids"]
        checksums = pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in input_ids],
            pa.int64(),
        )
        columns = [
            batch["doc_id"],
            batch["start"],
            input_ids.value_lengths().cast(pa.int64()),
            checksums,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.map_documents(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files in ``doc_id`` order and return per-document checksums of their contents."""
    files = TokenFiles(resolve_job_folder(spark, "token_files", work_dir))
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return token_checksums(
        files.write(docs, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with one of seven folds held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out(7, 2))
    model = LanguageModel.train(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose 5-word shingle sets have Jaccard similarity >= 0.8."""
    return near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that caps sources at twice the mean characters per source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return schedule_documents(docs, capped_weights(docs)).drop("text")
