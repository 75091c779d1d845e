"""Jobs that compute lemmas, n-grams and part-of-speech tags for posts, plus derived models and statistics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    size,
)

from tagtide.functions import words
from tagtide.models.tagger import (
    ContextTagger,
    explode_with_context,
    with_sentence_context,
)
from tagtide.operators import annotation
from tagtide.operators.annotation import (
    DEFAULT_TAG,
    Annotator,
    Lemmatizer,
    LexiconTagger,
    StopWords,
)
from tagtide.operators.dictionary import Dictionary
from tagtide.operators.features import term_statistics
from tagtide.operators.joins import lookup_join
from tagtide.plans import sql
from tagtide.sources.folders import Folder, resolve_job_folder
from tagtide.sources.tables import TableReader
from tagtide.staging import materialize, materialize_with_metrics, spread

log = logging.getLogger(__name__)

_LEXICON = f"""lexicon AS (
    SELECT word, first(tag ORDER BY n DESC, tag) AS tag, max(n) AS n_tag, sum(n)::BIGINT AS n_word
    FROM (SELECT {sql.lower("word")} AS word, tag, count(*) AS n FROM tagged_words WHERE tag IS NOT NULL GROUP BY 1, 2)
    GROUP BY word)"""
_TAGGED = f"""{_LEXICON},
tagged AS (SELECT doc, pos, word, coalesce(tag, 'NN') AS tag FROM words LEFT JOIN lexicon USING (word))"""


def _load_lexicon_tagger(tables: TableReader, lexicon_dir: str | None) -> LexiconTagger:
    if lexicon_dir is None:
        return LexiconTagger(annotation.learn_tag_lexicon(tables.read("tagged_words")))
    latest_version = Folder(tables.spark, lexicon_dir).latest_version()
    return LexiconTagger(
        tables.spark.read.schema("word string, tag string").parquet(latest_version.path)
    )


def _lemmatize_posts(tables: TableReader) -> DataFrame:
    return Lemmatizer(tables.read("lemmas")).transform(tables.spread("posts"))


def annotate_text(
    spark: SparkSession,
    data_dir: str,
    text_col: str = "tweet",
    stop_lang: str = "en",
    lexicon_dir: str | None = None,
) -> DataFrame:
    """Annotate each post with lemmas (minus stop words), 1- to 3-grams, part-of-speech tags and a combined term list.

    Tags come from the lexicon that :func:`learn_tag_lexicon` saved in ``lexicon_dir``, or a newly learned one.
    """
    tables = TableReader(spark, data_dir)
    tagger = _load_lexicon_tagger(tables, lexicon_dir)
    annotated = Annotator.from_tables(tables, stop_lang).annotate(
        tables.spread("posts"), tagger, text_col
    )
    return annotated.select(
        "id", "finished_unigrams", "finished_ngrams", "finished_pos", "final"
    )


ANNOTATE_TEXT_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.TERMS_CTE}, {_TAGGED}
SELECT id, {sql.collect_ordered_list("word", "unigrams")} AS finished_unigrams,
       {sql.collect_ordered_list("term", "grams", "n, pos")} AS finished_ngrams,
       {sql.collect_ordered_list("tag", "tagged")} AS finished_pos,
       {sql.collect_ordered_list("term", "terms", "n, pos")} AS final
FROM docs"""


def tokenize(spark: SparkSession, data_dir: str, pattern: str = r"\S+") -> DataFrame:
    """Split each post into the raw tokens that match ``pattern``."""
    posts = TableReader(spark, data_dir).read("posts")
    return posts.select("id", words.tokenize(col("tweet"), pattern).alias("tokenized"))


TOKENIZE_SQL = (
    r"SELECT id, regexp_extract_all(tweet, '[^\s\x0B]+') AS tokenized FROM posts"
)


def normalize_tokens(
    spark: SparkSession, data_dir: str, pattern: str = r"\S+"
) -> DataFrame:
    """Lowercase each post's raw tokens and strip non-letter characters."""
    return tokenize(spark, data_dir, pattern).select(
        "id", words.normalize(col("tokenized")).alias("normalized")
    )


NORMALIZE_TOKENS_SQL = f"SELECT id, {sql.tokens('tweet')} AS normalized FROM posts"


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemmas of each post."""
    return _lemmatize_posts(TableReader(spark, data_dir)).select("id", "lemmas")


LEMMATIZE_SQL = f"WITH {sql.DOCS_CTE}, {sql.WORDS_CTE} SELECT id, {sql.collect_ordered_list('word', 'words')} AS lemmas FROM docs"


def remove_stop_words(
    spark: SparkSession, data_dir: str, stop_lang: str = "en"
) -> DataFrame:
    """Remove the ``stop_lang`` stop words from each post's lemmas and count the remaining lemmas."""
    tables = TableReader(spark, data_dir)
    posts = Annotator.from_tables(tables, stop_lang).with_content_words(
        tables.spread("posts")
    )
    return posts.select(
        "id", col("words").alias("unigrams"), array_size("words").alias("text_length")
    )


REMOVE_STOP_WORDS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE}, {sql.UNIGRAMS_CTE}
SELECT *, len(unigrams)::INT AS text_length FROM (SELECT id, {sql.collect_ordered_list("word", "unigrams")} AS unigrams FROM docs)"""


def remove_stop_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each post's lemmas, using the post's own language."""
    tables = TableReader(spark, data_dir)
    posts = StopWords(tables.read("stop_words")).remove(
        _lemmatize_posts(tables), "lemmas", "unigrams", lang_col="lang"
    )
    n_removed = array_size("lemmas") - array_size("unigrams")
    return posts.select("id", "lang", "unigrams", n_removed.alias("n_removed"))


REMOVE_STOP_WORDS_BY_LANGUAGE_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE},
kept AS (SELECT doc, pos, word FROM words JOIN docs USING (doc) ANTI JOIN stop_words USING (word, lang))
SELECT id, lang, unigrams, (len({sql.tokens("tweet")}) - len(unigrams))::INT AS n_removed
FROM (SELECT *, {sql.collect_ordered_list("word", "kept")} AS unigrams FROM docs)"""


def cumulative_ngrams(
    spark: SparkSession, data_dir: str, min_n: int = 1, max_n: int = 3
) -> DataFrame:
    """Return each post's lemma n-grams of length ``min_n`` to ``max_n``, ordered by length and then position."""
    ngrams = words.cumulative_ngrams(col("lemmas"), max_n, min_n)
    return _lemmatize_posts(TableReader(spark, data_dir)).select(
        "id", ngrams.alias("ngrams")
    )


CUMULATIVE_NGRAMS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE}, {sql.NGRAMS_CTE} SELECT id, {sql.collect_ordered_list("term", "grams", "n, pos")} AS ngrams FROM docs"""


def learn_tag_lexicon(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Learn each word's most frequent part-of-speech tag and save the lexicon for the annotation jobs."""
    lexicon = annotation.learn_tag_lexicon(
        TableReader(spark, data_dir).read("tagged_words")
    )
    folder = resolve_job_folder(spark, "learn_tag_lexicon", work_dir)
    saved_version = folder.add_version(
        lambda version: lexicon.write.parquet(version.path)
    )
    return spark.read.schema(lexicon.schema).parquet(saved_version.path)


LEARN_TAG_LEXICON_SQL = f"WITH {_LEXICON} SELECT * FROM lexicon"


def tag_pos(
    spark: SparkSession, data_dir: str, lexicon_dir: str | None = None
) -> DataFrame:
    """Tag each lemma of every post with its most frequent part-of-speech tag."""
    tables = TableReader(spark, data_dir)
    return (
        _load_lexicon_tagger(tables, lexicon_dir)
        .transform(_lemmatize_posts(tables))
        .select("id", "lemmas", "tags")
    )


TAG_POS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE}, {_TAGGED}
SELECT id, {sql.collect_ordered_list("word", "words")} AS lemmas, {sql.collect_ordered_list("tag", "tagged")} AS tags FROM docs"""


def train_pos_tagger(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a tagger that handles unseen and ambiguous words, holding out every fifth sentence.

    Logs and saves the held-out accuracy of both the tagger and the most-frequent-tag baseline.
    """
    folder = resolve_job_folder(spark, "train_pos_tagger", work_dir)
    corpus = (
        TableReader(spark, data_dir)
        .read("tagged_words")
        .withColumn("held_out", col("sentence_id") % 5 == 0)
    )
    contexts = spread(materialize(with_sentence_context(corpus)))
    tagger = ContextTagger.fit(contexts.filter(~col("held_out")))
    tagger.save(folder / "model")
    tagged = materialize(
        tagger.transform(contexts).select(*corpus.columns, "predicted")
    )

    lexicon = annotation.learn_tag_lexicon(corpus.filter(~col("held_out"))).select(
        "word", col("tag").alias("usual")
    )
    held_out = lookup_join(
        tagged.filter("held_out").withColumn("word", lower("word")),
        lexicon,
        ["word"],
        "left",
    )
    predictions = {
        "accuracy": col("predicted"),
        "baseline_accuracy": coalesce("usual", lit(DEFAULT_TAG)),
    }
    scores = held_out.agg(
        *(
            avg((pred == col("tag")).cast("int")).alias(name)
            for name, pred in predictions.items()
        )
    )
    evaluation = scores.first().asDict()
    (folder / "evaluation").write_settings(evaluation)
    log.info("held-out tagging: %s", evaluation)
    return tagged


def tag_post_words(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Tag each post's words in context, using the tagger saved in ``model_dir`` or a newly trained one."""
    tables = TableReader(spark, data_dir)
    if model_dir is None:
        tagger = ContextTagger.fit(
            materialize(with_sentence_context(tables.read("tagged_words")))
        )
    else:
        tagger = ContextTagger.load(Folder(spark, model_dir))
    contexts = explode_with_context(
        tables.documents(), words.tokenize(col("tweet"), words.WORD_PATTERN)
    )
    return tagger.transform(contexts).select(
        "id", "word_no", "word", col("predicted").alias("tag")
    )


def noun_phrases(
    spark: SparkSession,
    data_dir: str,
    min_docs: int = 2,
    lexicon_dir: str | None = None,
) -> DataFrame:
    """Extract and count two- and three-word noun phrases using part-of-speech tags."""
    phrases = words.noun_phrases(col("lemmas"), col("tags"))
    counts = term_statistics(
        tag_pos(spark, data_dir, lexicon_dir).select(phrases.alias("terms"))
    )
    return counts.filter(isnotnull("term") & (col("df") >= min_docs)).toDF(
        "phrase", "n_uses", "n_docs"
    )


NOUN_PHRASES_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE}, {sql.NGRAMS_CTE}, {_TAGGED},
phrases AS (
    SELECT doc, term
    FROM (SELECT doc, term, n, pos AS start, unnest(range(pos, pos + n)) AS pos FROM grams WHERE n > 1)
    JOIN tagged USING (doc, pos)
    GROUP BY doc, term, n, start
    HAVING bool_and(tag LIKE 'NN%' OR (tag LIKE 'JJ%' AND pos < start + n - 1)))
SELECT term AS phrase, count(*) AS n_uses, count(DISTINCT doc) AS n_docs
FROM phrases GROUP BY term HAVING n_docs >= 2"""


def collocations(spark: SparkSession, data_dir: str, min_uses: int = 5) -> DataFrame:
    """Compute the lift (observed over expected frequency) of bigrams to detect names and fixed expressions."""
    bigrams, metrics = materialize_with_metrics(
        _lemmatize_posts(TableReader(spark, data_dir))
        .select("lemmas", posexplode_outer("lemmas").alias("position", "first_word"))
        .select("first_word", get("lemmas", col("position") + 1).alias("second_word"))
        .groupBy("first_word", "second_word")
        .agg(count("second_word").alias("n_uses")),
        n_pairs=F.sum("n_uses"),
    )
    # second_word is null for a text's last word. Filtering it out any earlier makes Spark lemmatize twice.
    frequent = bigrams.filter(isnotnull("second_word") & (col("n_uses") >= min_uses))
    for word_col in ("first_word", "second_word"):
        word_counts = bigrams.groupBy(word_col).agg(
            F.sum("n_uses").cast("double").alias(f"n_{word_col}")
        )
        frequent = lookup_join(frequent, word_counts, [word_col])
    lift = (
        col("n_uses")
        * float(metrics["n_pairs"] or 0)
        / (col("n_first_word") * col("n_second_word"))
    )
    return frequent.select(*bigrams.columns, lift.alias("lift"))


COLLOCATIONS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.WORDS_CTE},
pairs AS (
    SELECT this.word AS first_word, next.word AS second_word, count(*) AS n_uses
    FROM words AS this JOIN words AS next ON next.doc = this.doc AND next.pos = this.pos + 1 GROUP BY ALL)
SELECT *, n_uses * sum(n_uses) OVER ()
          / (sum(n_uses) OVER (PARTITION BY first_word) * sum(n_uses) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY n_uses >= 5"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the token coverage of the lemma, stop-word and polarity lexicons per language."""
    tables = TableReader(spark, data_dir)
    forms = Dictionary.of_keys(tables.read("lemmas").select("form"))
    polar_terms = Dictionary.of_keys(
        tables.read("polarity_terms").filter(col("polarity") != 0).select("term")
    )
    posts = (
        tables.documents()
        .fillna({"lang": "und"})
        .select("lang", words.tokens(col("tweet")).alias("tokens"))
    )
    posts = forms.unknown(posts, col("tokens"), "no_lemma")
    posts = polar_terms.unknown(posts, col("tokens"), "not_polar")
    posts = StopWords(tables.read("stop_words")).remove(
        posts, "tokens", "not_stop", lang_col="lang"
    )
    n_tokens = size("tokens")
    return posts.groupBy("lang").agg(
        count("*").alias("n_docs"),
        F.sum(n_tokens).alias("n_tokens"),
        F.sum(n_tokens - size("no_lemma")).alias("n_in_lemmas"),
        F.sum(n_tokens - size("not_stop")).alias("n_stop"),
        F.sum(n_tokens - size("not_polar")).alias("n_polar"),
        count_if(n_tokens == size("not_polar")).alias("n_unscored"),
    )


LEXICON_COVERAGE_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.TOKENS_CTE},
uses AS (
    SELECT doc, coalesce(lang, 'und') AS language, token,
           token IN (SELECT term FROM polarity_terms WHERE polarity <> 0) AS is_polar
    FROM docs LEFT JOIN tokens USING (doc) WHERE tweet IS NOT NULL)
SELECT language AS lang, count(DISTINCT doc) AS n_docs, count(token) AS n_tokens,
       count(*) FILTER (token IN (SELECT form FROM lemmas)) AS n_in_lemmas,
       count(*) FILTER (EXISTS (FROM stop_words WHERE word = token AND stop_words.lang = language)) AS n_stop,
       count(*) FILTER (is_polar) AS n_polar,
       count(DISTINCT doc) - count(DISTINCT doc) FILTER (is_polar) AS n_unscored
FROM uses GROUP BY language"""
