"""Term statistics, vocabulary fitting, and TF and TF-IDF vectorization.

A *document* is a row with an array of terms.
"""

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    unwrap_udt,
    when,
    zeroifnull,
)

from tagtide.kernels.terms import (
    batch_statistics,
    count_vectors,
    top_k_indices,
    indices_to_terms,
    weighted_vectors,
)
from tagtide.operators.dictionary import Dictionary
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordering import number_rows
from tagtide.sources.folders import Folder
from tagtide.staging import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    with_udf_argument,
)

VOCABULARY_SIZE = 262_144
_COUNT_THRESHOLDS = (2, 8, 64)


def term_statistics(documents: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Compute the total term frequency ``tf`` and document frequency ``df`` of each ``term``.

    Every document also contributes one null term, so the null row holds the document count. Each batch
    contains whole documents, so aggregating across batches needs no document key.
    """
    term_type = (
        documents.select(terms_col).schema[0].dataType.elementType.simpleString()
    )

    @arrow_udf(f"array<struct<term {term_type}, tf bigint, df bigint>>")
    def count_terms(terms: pa.Array) -> pa.Array:
        return batch_statistics(terms)

    # A row's result depends on its batch, so Spark must not re-evaluate the UDF in a filter.
    partial_counts = count_terms.asNondeterministic()("_held").alias("part")
    counts_df = with_udf_argument(documents, "_held", terms_col).select(partial_counts)
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("tf", "df"))
    return counts_df.select(inline("part")).groupBy("term").agg(*sums)


def document_count() -> Column:
    """Return an aggregate expression that extracts the document count from :func:`term_statistics`."""
    return zeroifnull(F.max(when(isnull("term"), col("df"))))


def with_idf(statistics: DataFrame, n_documents: int) -> DataFrame:
    """Drop the null term from :func:`term_statistics` and add ``idf``, MLlib's smoothed ``ln((N + 1) / (df + 1))``."""
    return statistics.where(isnotnull("term")).withColumn(
        "idf", log(lit(n_documents + 1) / (col("df") + 1))
    )


def _vocabulary_cutoff_count(statistics: DataFrame, size: int) -> int:
    """Return the ``tf`` of the term at rank ``size``, using a histogram of at most ``size`` frequencies."""
    histogram = (
        statistics.groupBy("tf").count().orderBy(desc("tf")).limit(size).toPandas()
    )
    return int(
        histogram["tf"][histogram["count"].cumsum() >= size].to_numpy().max(initial=0)
    )


def _count_vectorizer(terms: DataFrame) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel`` from a single-column table of terms, indexed in row order."""
    # CountVectorizerModel.from_vocabulary makes one JVM call per term, so collect the terms in the JVM instead.
    spark_package = terms.sparkSession._jvm.org.apache.spark
    java_terms = getattr(terms._jdf, "as")(
        spark_package.sql.Encoders.STRING()
    ).collect()
    return CountVectorizerModel(
        spark_package.ml.feature.CountVectorizerModel(java_terms)
    )


class Vocabulary:
    """The most frequent terms in a corpus, each with its index and inverse document frequency.

    Unlike ``CountVectorizer``, it breaks ties by term, so indices do not depend on how the
    corpus was partitioned, and it computes both TF and IDF in one pass.
    """

    SCHEMA = "term_index int, term string, tf bigint, df bigint, idf double"

    def __init__(self, table: DataFrame):
        self._measured = materialize_with_size(table)
        self.table = self._measured.rows
        self.size = self._measured.n_rows

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        terms_col: str = "terms",
        size: int = VOCABULARY_SIZE,
        min_df: int = 1,
    ) -> "Vocabulary":
        """Fit a vocabulary of the ``size`` most frequent terms that appear in at least ``min_df`` documents."""
        is_eligible = isnotnull("term") & (col("df") >= min_df)
        threshold_counts = {
            f"n_from_{min_tf}": count_if(is_eligible & (col("tf") >= min_tf))
            for min_tf in _COUNT_THRESHOLDS
        }
        statistics, metrics = materialize_with_metrics(
            term_statistics(documents, terms_col),
            n_terms=count("term"),
            n_documents=document_count(),
            **threshold_counts,
        )
        candidates = statistics.where(is_eligible)
        # Most terms are rare. If the frequent terms fill the vocabulary, the ranking passes can skip the rare ones.
        if viable_thresholds := [
            min_tf
            for min_tf in _COUNT_THRESHOLDS
            if metrics[f"n_from_{min_tf}"] >= size
        ]:
            candidates = materialize(
                candidates.where(col("tf") >= max(viable_thresholds))
            )
        if metrics["n_terms"] > size:
            candidates = candidates.where(
                col("tf") >= _vocabulary_cutoff_count(candidates, size)
            )
        index = col("term_index")
        top_terms = number_rows(
            candidates, [desc("tf"), "term"], "term_index", start=0
        ).where(index < size)
        return cls(
            with_idf(
                top_terms.withColumn("term_index", index.cast("int")),
                metrics["n_documents"],
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> "Vocabulary":
        return cls(folder.spark.read.schema(cls.SCHEMA).parquet(folder.path))

    def save(self, folder: Folder) -> None:
        self.table.write.parquet(folder.path)

    @property
    def _counts_terms(self) -> bool:
        """Whether the terms can be broadcast and counted directly. MLlib rejects an empty vocabulary."""
        return self._measured.fits_broadcast and self.size > 0

    def _by_index(self, col_name: str) -> pa.Array:
        return (
            self.table.select("term_index", col_name)
            .toArrow()
            .sort_by("term_index")[col_name]
            .combine_chunks()
        )

    @cached_property
    def _shared_terms(self) -> Broadcast | None:
        return (
            self.table.sparkSession.sparkContext.broadcast(self._by_index("term"))
            if self._counts_terms
            else None
        )

    def _counted(
        self, documents: DataFrame, terms_col: str
    ) -> tuple[DataFrame, Column]:
        """Return the documents with a temporary column, and an expression deriving ``indices`` and ``counts`` from it."""
        broadcast_terms = self._shared_terms

        @arrow_udf("indices array<int>, counts array<int>")
        def count_terms(keys: pa.Array) -> pa.Array:
            return count_vectors(
                keys, broadcast_terms.value if broadcast_terms else None
            )

        if not broadcast_terms:
            term_to_index = Dictionary(self.table.select("term", "term_index"))
            documents = term_to_index.translate(documents, col(terms_col), "_indices")
            terms_col = "_indices"
        return with_udf_argument(documents, "_held", terms_col), count_terms("_held")

    @cached_property
    def _times_idf(self) -> Callable[[Column], Column]:
        broadcast_idf = self.table.sparkSession.sparkContext.broadcast(
            self._by_index("idf").to_numpy()
        )

        @arrow_udf("indices array<int>, values array<double>")
        def apply_idf(vectors: pa.Array) -> pa.Array:
            return weighted_vectors(vectors, broadcast_idf.value)

        return apply_idf

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        if self._counts_terms:
            feature_names = (
                self.table.orderBy("term_index").limit(self.size).select("term")
            )
        else:
            feature_names = self.table.sparkSession.range(max(self.size, 1)).select(
                col("id").cast("string")
            )
        return (
            _count_vectorizer(feature_names).setInputCol("_names").setOutputCol("_tf")
        )

    @cached_property
    def _idf_scaler(self) -> ElementwiseProduct:
        idf = self._by_index("idf").to_numpy()
        return ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tf_idf"
        )

    def _with_tf(self, documents: DataFrame, terms_col: str) -> DataFrame:
        """Add the ``_tf`` vector. If MLlib cannot count the terms directly, look up their indices and count those."""
        if self._counts_terms:
            input_df = documents.withColumn("_names", col(terms_col))
        else:
            term_to_index = Dictionary(
                self.table.select("term", col("term_index").cast("string"))
            )
            input_df = term_to_index.translate(
                documents, col(terms_col), "_names", default=lambda _: lit("")
            )
        return self._vectorizer.transform(
            input_df.withColumn("_names", coalesce("_names", array()))
        )

    def with_counts(self, documents: DataFrame, terms_col: str = "terms") -> DataFrame:
        """Add each document's ``term_indices``, in ascending order, and their ``counts``."""
        input_df, vector = self._counted(documents, terms_col)
        array_cols = vector["indices"].alias("term_indices"), vector["counts"].alias(
            "counts"
        )
        return input_df.select(*documents.columns, *array_cols)

    def with_vectors(
        self, documents: DataFrame, terms_col: str = "terms", weighted: bool = False
    ) -> DataFrame:
        """Add ``features`` (an MLlib vector of counts or TF-IDF weights) and ``n_terms`` (its number of stored entries)."""
        vectors = self._with_tf(documents, terms_col)
        features = col("_tf")
        if weighted and self.size:
            vectors = self._idf_scaler.transform(vectors)
            features = col("_tf_idf")
        n_terms = array_size(unwrap_udt("_tf")["indices"])
        return vectors.select(
            *documents.columns, n_terms.alias("n_terms"), features.alias("features")
        )

    def entries(
        self, documents: DataFrame, terms_col: str = "terms", weighted: bool = False
    ) -> DataFrame:
        """Return each document's count or TF-IDF vector as plain ``indices`` and ``values`` arrays."""
        input_df, vector = self._counted(documents.select(terms_col), terms_col)
        vector = self._times_idf(vector) if weighted else vector
        values = (
            vector["values"] if weighted else vector["counts"].cast("array<double>")
        )
        return input_df.select(
            vector["indices"].alias("indices"), values.alias("values")
        )

    def weights(self, documents: DataFrame, terms_col: str = "terms") -> DataFrame:
        """Return one row per document and distinct vocabulary term, with ``term_index, term, tf, weight``."""
        passthrough_cols = [name for name in documents.columns if name != terms_col]
        input_df, vector = self._counted(documents, terms_col)
        entries = inline(arrays_zip(vector["indices"], vector["counts"])).alias(
            "term_index", "_count"
        )
        return lookup_join(
            input_df.select(*passthrough_cols, entries), self._measured, ["term_index"]
        ).select(
            *passthrough_cols,
            "term_index",
            "term",
            col("_count").alias("tf"),
            (col("_count") * col("idf")).alias("weight"),
        )

    def with_key_indices(
        self, documents: DataFrame, k: int, terms_col: str = "terms"
    ) -> DataFrame:
        """Add the ``term_indices`` of each document's top ``k`` terms, in descending TF-IDF order.

        Weights are compared to six decimal places, and ties are broken by the lower index.
        """
        if k < 0:
            raise ValueError(f"k must not be negative: {k}")

        @arrow_udf("array<int>")
        def select_top_k(vectors: pa.Array) -> pa.Array:
            return top_k_indices(vectors, k)

        input_df, vector = self._counted(documents, terms_col)
        return input_df.select(
            *documents.columns,
            select_top_k(self._times_idf(vector)).alias("term_indices"),
        )

    def with_words(self, df: DataFrame, indices_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the term for each index in ``indices_col``, preserving order."""
        broadcast_terms = self._shared_terms
        if not broadcast_terms:
            index_to_term = Dictionary(
                self.table.select(col("term_index").cast("string"), "term")
            )
            return index_to_term.translate(
                df, col(indices_col).cast("array<string>"), output_col
            )

        @arrow_udf("array<string>")
        def decode_indices(indices: pa.Array) -> pa.Array:
            return indices_to_terms(indices, broadcast_terms.value)

        input_df = with_udf_argument(df, "_indices", indices_col)
        return input_df.withColumn(output_col, decode_indices("_indices")).drop(
            "_indices"
        )
