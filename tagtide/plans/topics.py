"""Topic modelling jobs for posts, using latent Dirichlet allocation (LDA)."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tagtide.functions.cleaning import tidy_text
from tagtide.functions.values import day_of
from tagtide.models.grouped_topics import Corpora, GroupedTopics
from tagtide.models.topics import (
    ITERATIONS,
    N_TOPICS,
    SEED,
    TOP_WORDS,
    Corpus,
    TopicModel,
)
from tagtide.operators.annotation import Annotator, PolarityScorer
from tagtide.operators.features import VOCABULARY_SIZE, Vocabulary
from tagtide.operators.joins import lookup_join
from tagtide.operators.search import Subscriptions, filter_posts
from tagtide.sources.folders import resolve_job_folder
from tagtide.sources.tables import TableReader
from tagtide.staging import materialize, materialize_with_metrics

COUNT_ITERATIONS = 20


def fit_weighted_topics(
    posts: DataFrame,
    annotator: Annotator,
    text_col: str = "tweet",
    k: int = N_TOPICS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    clean: bool = False,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_df: int = 1,
) -> TopicModel:
    """Fit a topic model on the TF-IDF weights of the words and n-grams in any DataFrame's text column.

    ``clean`` first removes links, mentions and punctuation. The vocabulary contains the
    ``vocabulary_size`` most frequent terms that appear in at least ``min_df`` posts.
    """
    documents = annotator.stored_terms(_prepare_texts(posts, text_col, clean), text_col)
    return TopicModel.fit(
        documents, "terms", k, iterations, seed, True, vocabulary_size, min_df
    )


def _prepare_texts(posts: DataFrame, text_col: str, clean: bool) -> DataFrame:
    posts_with_text = posts.filter(isnotnull(text_col))
    return (
        posts_with_text.withColumn(text_col, tidy_text(col(text_col)))
        if clean
        else posts_with_text
    )


def topic_report(
    spark: SparkSession,
    data_dir: str,
    text_col: str = "tweet",
    k: int = N_TOPICS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    top_words: int = TOP_WORDS,
    stop_lang: str = "en",
    clean: bool = False,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_df: int = 1,
) -> DataFrame:
    """Run the topic pipeline on raw text: extract terms, compute TF-IDF, fit topics and return their top words."""
    tables = TableReader(spark, data_dir)
    posts = tables.spread("posts")
    annotator = Annotator.from_tables(tables, stop_lang)
    model = fit_weighted_topics(
        posts, annotator, text_col, k, iterations, seed, clean, vocabulary_size, min_df
    )
    return model.describe(top_words)


def topic_coherence(
    spark: SparkSession,
    data_dir: str,
    languages: tuple[str, ...] = (),
    clean: bool = True,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_df: int = 5,
    k: int = N_TOPICS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model per language and compute the coherence of each topic's top words.

    ``languages`` defaults to those that have stop words. Each gets its own vocabulary, weights and topics,
    fitted on its posts' lemmas after stop word removal. Languages with fewer than ``TOP_WORDS`` terms are omitted.
    """
    tables = TableReader(spark, data_dir)
    metrics_schema = "n_docs bigint, n_terms bigint, topicWords array<string>, termWeights array<double>, coherence double"
    report = spark.createDataFrame([], f"lang string, topic int, {metrics_schema}")
    for lang in sorted(
        set(languages or tables.read("stop_words").agg(collect_set("lang")).first()[0])
    ):
        texts = _prepare_texts(
            tables.spread("posts").filter(col("lang") == lang), "tweet", clean
        )
        words = (
            Annotator.from_tables(tables, lang)
            .with_content_words(texts)
            .select("words")
        )
        documents, metrics = materialize_with_metrics(words, n_docs=count("*"))
        model = TopicModel.fit(
            documents, "words", k, ITERATIONS, seed, True, vocabulary_size, min_df
        )
        if model.vocabulary.size >= TOP_WORDS:
            metadata = {
                "lang": lit(lang),
                "n_docs": lit(metrics["n_docs"]),
                "n_terms": lit(model.vocabulary.size),
            }
            report = report.union(
                model.coherence(documents, "words")
                .withColumns(metadata)
                .select(report.columns)
            )
    return report


def _read_posts_with_content_words(tables: TableReader) -> DataFrame:
    return Annotator.from_tables(tables, stop_lang=None).with_content_words(
        tables.spread("posts")
    )


def _fit_topics_on_counts(
    posts: DataFrame, k: int, iterations: int = COUNT_ITERATIONS, seed: int = SEED
) -> TopicModel:
    return TopicModel.fit(
        materialize(posts.filter(isnotnull("tweet")).select("words")),
        "words",
        k,
        iterations,
        seed,
    )


def fit_topics_on_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = N_TOPICS,
    iterations: int = COUNT_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit an interpretable topic model on content word counts, save it and return each topic's top words."""
    model = _fit_topics_on_counts(
        _read_posts_with_content_words(TableReader(spark, data_dir)),
        k,
        iterations,
        seed,
    )
    model.save(resolve_job_folder(spark, "fit_topics_on_counts", work_dir) / "model")
    return model.top_terms().drop("term_index")


def post_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = N_TOPICS
) -> DataFrame:
    """Infer each post's topic distribution and dominant topic using a saved model.

    Loads the model that an earlier run or :func:`fit_topics_on_counts` saved in ``work_dir``.
    If there is none, a model with ``k`` topics is fitted and saved first.
    """
    posts = _read_posts_with_content_words(TableReader(spark, data_dir))
    model_folder = resolve_job_folder(spark, "post_topics", work_dir) / "model"
    if not model_folder.versions():
        _fit_topics_on_counts(posts, k).save(model_folder)
    return (
        TopicModel.load(model_folder)
        .transform(posts.select("id", "tweet", "words"), "words")
        .drop("words")
    )


def topic_sentiment_daily(
    spark: SparkSession, data_dir: str, k: int = N_TOPICS
) -> DataFrame:
    """Count posts by day, dominant topic and sentiment label, with each group's share of the daily total."""
    tables = TableReader(spark, data_dir)
    documents = _read_posts_with_content_words(tables)
    model = _fit_topics_on_counts(documents, k)
    scored = PolarityScorer(tables.read("polarity_terms")).transform(
        filter_posts(documents)
    )
    with_topics = model.transform(
        scored.select(day_of(col("posted_at")).alias("day"), "label", "words"), "words"
    )
    # Filter on the count rather than the topic so that Spark does not run the model twice.
    topic = col("main_topic")
    counts = with_topics.groupBy("day", topic.alias("topic"), "label").agg(
        count(topic).alias("n_rows")
    )
    day_share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("day"))
    return counts.filter(col("n_rows") > 0).withColumn("day_share", day_share)


def topics_per_keyword(
    spark: SparkSession,
    data_dir: str,
    min_docs: int = 100,
    k: int = N_TOPICS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a separate topic model for each keyword with at least ``min_docs`` documents and return its top words."""
    tables = TableReader(spark, data_dir)
    matches = Subscriptions(tables.read("keyword_registry")).match(
        _read_posts_with_content_words(tables)
    )
    corpora = Corpora(matches.withColumnRenamed("keyword", "corpus"), min_docs)
    estimator = GroupedTopics(k, iterations, seed)
    top_words = estimator.top_words(estimator.fit(corpora)).filter(
        col("n_terms") >= TOP_WORDS
    )
    return lookup_join(top_words, corpora.sizes, ["corpus"]).select(
        col("corpus").alias("keyword"), "topic", "place", "n_docs", "term", "weight"
    )


def choose_topic_count(
    spark: SparkSession,
    data_dir: str,
    counts: tuple[int, ...] = (2, 3, 5, 8),
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit models with several topic counts and compare their perplexity on a held-out 20% of the posts.

    Identical texts are assigned to the same split. Perplexity is null if either split has no documents.
    """
    posts = _read_posts_with_content_words(TableReader(spark, data_dir)).filter(
        isnotnull("tweet")
    )
    documents = materialize(
        posts.select((pmod(xxhash64("tweet"), lit(5)) == 0).alias("held_out"), "words")
    )
    train_docs = documents.filter(~col("held_out"))
    held_out_docs = documents.filter("held_out")
    train_corpus = Corpus(Vocabulary.fit(train_docs, "words"), train_docs, "words")
    scores = {
        k: train_corpus.fit(k, iterations, seed).perplexity(held_out_docs, "words")
        for k in counts
    }
    best_k = min(
        (k for k in counts if scores[k] is not None), key=scores.get, default=None
    )
    sizes = {
        "n_training_docs": train_corpus.n_documents,
        "n_held_out_docs": held_out_docs.count(),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {
                    "n_topics": k,
                    **sizes,
                    "perplexity": scores[k],
                    "is_best": k == best_k,
                }
                for k in counts
            ]
        ),
        "n_topics int, n_training_docs bigint, n_held_out_docs bigint, perplexity double, is_best boolean",
    )
