"""Documents that are made up for the tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, get_dataset_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    consonant + vowel + suffix
    for consonant in "bdgklmnprst"
    for vowel in "aeiouä"
    for suffix in ("", "n", "rte")
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Ärger ärger\xa0no break\x1cunit nul\x00inside 😀",
    "tab\tline\nvertical\x0bfeed\x0creturn\r  end ",
    "x" * 5000,
    "same " * 3000,
    "to and fro " * 200,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, using each text's index as its ID."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def run_sql(scale: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{get_dataset_dir(scale)}/{name}.parquet"
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()
