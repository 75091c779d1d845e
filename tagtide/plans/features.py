"""Term count and TF-IDF features for posts, computed over the corpus vocabulary.

A post's terms are its lemmas without English stop words, followed by all its 1- to 3-grams.
"""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.annotation import Annotator
from tagtide.operators.features import VOCABULARY_SIZE, Vocabulary
from tagtide.plans import sql
from tagtide.sources.tables import TableReader

_WEIGHTS = f"""{sql.DOCS_CTE}, {sql.TERMS_CTE},
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, term,
           count(*) AS tf, count(DISTINCT doc) AS df, ln((SELECT count(tweet) + 1 FROM posts) / (df + 1)) AS idf
    FROM terms GROUP BY term QUALIFY term_index < 262144),
weights AS (
    SELECT doc, term_index, term, count(*)::INT AS n, count(*) * idf AS weight
    FROM terms JOIN vocabulary USING (term) GROUP BY doc, term_index, term, idf)"""


def _corpus(
    spark: SparkSession, data_dir: str, size: int
) -> tuple[DataFrame, Vocabulary]:
    tables = TableReader(spark, data_dir)
    documents = Annotator.from_tables(tables).stored_terms(
        tables.documents(), keep=["id"]
    )
    return documents, Vocabulary.fit(documents, size=size)


def _vocabulary(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return Vocabulary.fit(
        Annotator.from_tables(tables).with_terms(tables.documents()), size=size
    ).table


def build_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Rank the corpus terms by frequency and assign each a stable index."""
    return _vocabulary(spark, data_dir, size).select("term_index", "term", "tf", "df")


BUILD_VOCABULARY_SQL = (
    f"WITH {_WEIGHTS} SELECT term_index, term, tf, df FROM vocabulary"
)


def inverse_doc_frequency(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each vocabulary term."""
    return _vocabulary(spark, data_dir, size).select("term_index", "term", "df", "idf")


INVERSE_DOC_FREQUENCY_SQL = (
    f"WITH {_WEIGHTS} SELECT term_index, term, df, idf FROM vocabulary"
)


def term_frequencies(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Encode each post as a sparse vector of term counts."""
    documents, vocabulary = _corpus(spark, data_dir, size)
    return vocabulary.with_counts(documents).select("id", "term_indices", "counts")


TERM_FREQUENCIES_SQL = f"""
WITH {_WEIGHTS}
SELECT id, {sql.collect_ordered_list("term_index", "weights", "term_index")} AS term_indices,
       {sql.collect_ordered_list("n", "weights", "term_index")} AS counts
FROM docs WHERE tweet IS NOT NULL"""


def indices_to_terms(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Map each post's vector indices back to terms, to inspect the features a model receives."""
    documents, vocabulary = _corpus(spark, data_dir, size)
    vectors = vocabulary.with_counts(documents).select("id", "term_indices")
    return vocabulary.with_words(vectors, "term_indices", "terms")


INDICES_TO_TERMS_SQL = f"""
WITH {_WEIGHTS}
SELECT id, {sql.collect_ordered_list("term_index", "weights", "term_index")} AS term_indices,
       {sql.collect_ordered_list("term", "weights", "term_index")} AS terms
FROM docs WHERE tweet IS NOT NULL"""


def tf_idf(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute the TF-IDF weight (term count times IDF) of each vocabulary term in each post."""
    documents, vocabulary = _corpus(spark, data_dir, size)
    return vocabulary.weights(documents)


TF_IDF_SQL = f"WITH {_WEIGHTS} SELECT id, term_index, term, n AS tf, weight FROM weights JOIN docs USING (doc)"


def post_key_terms(
    spark: SparkSession, data_dir: str, k: int = 5, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each post's top ``k`` terms by TF-IDF weight, along with their indices."""
    documents, vocabulary = _corpus(spark, data_dir, size)
    top_term_indices = vocabulary.with_key_indices(documents, k).select(
        "id", "term_indices"
    )
    return vocabulary.with_words(top_term_indices, "term_indices", "terms")


POST_KEY_TERMS_SQL = f"""
WITH {_WEIGHTS},
heaviest AS (
    SELECT *, row_number() OVER (PARTITION BY doc ORDER BY round(weight, 6) DESC, term_index) AS pos
    FROM weights QUALIFY pos <= 5)
SELECT id, {sql.collect_ordered_list("term_index", "heaviest")} AS term_indices, {sql.collect_ordered_list("term", "heaviest")} AS terms
FROM docs WHERE tweet IS NOT NULL"""
