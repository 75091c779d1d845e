"""A part-of-speech tagger trained on spelling features and neighbouring words."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    explode,
    get,
    lag,
    lead,
    lit,
    lower,
    posexplode_outer,
    right,
    sequence,
)

from tagtide.functions.arrays import constant_array
from tagtide.functions.values import floor_div
from tagtide.sources.folders import Folder

MAX_TAGS = 500
_N_FEATURES = 2**16
_WORDS_PER_CHUNK = 10_000


def with_sentence_context(words: DataFrame) -> DataFrame:
    """Add the ``previous`` and ``following`` word to rows of ``sentence_id, word_no, word``.

    Sentences are split into chunks so that a very long one cannot overload a single task. Words at
    a chunk boundary are replicated into the adjacent chunk as context.
    """
    word_chunk, prev_word_chunk, next_word_chunk = (
        floor_div(col("word_no").cast("bigint") + offset, _WORDS_PER_CHUNK)
        for offset in (0, -1, 1)
    )
    chunk_window = Window.partitionBy("sentence_id", "_stretch").orderBy("word_no")
    return (
        words.withColumn(
            "_stretch", explode(sequence(prev_word_chunk, next_word_chunk))
        )
        .withColumns(
            {
                "previous": lag("word").over(chunk_window),
                "following": lead("word").over(chunk_window),
            }
        )
        .filter(col("_stretch") == word_chunk)
        .drop("_stretch")
    )


def explode_with_context(df: DataFrame, words: Column) -> DataFrame:
    """Explode a word array into one row per word, adding ``word_no, word, previous, following``."""
    position = col("_position")
    return (
        df.withColumn("_words", words)
        .select("*", posexplode_outer("_words").alias("_position", "word"))
        .filter(position.isNotNull())
        .select(
            *df.columns,
            (position + 1).alias("word_no"),
            "word",
            get("_words", position - 1).alias("previous"),
            get("_words", position + 1).alias("following"),
        )
    )


def _with_features(contexts: DataFrame) -> DataFrame:
    raw_word = col("word")
    word, previous, following = (
        lower(name) for name in ("word", "previous", "following")
    )
    features = {
        "word": word,
        **{f"ending{length}": right(word, lit(length)) for length in (1, 2, 3, 4)},
        "shape": concat_ws(
            ",",
            *(
                raw_word.rlike(pattern).cast("string")
                for pattern in (r"^\p{Lu}", r"\p{Ll}", r"\d")
            ),
        ),
        "previous": previous,
        "following": following,
        "previous_ending": right(previous, lit(2)),
        "following_ending": right(following, lit(2)),
        "previous_and_ending": concat_ws(" ", previous, right(word, lit(1))),
    }
    feature_strings = array(
        *(concat_ws("=", lit(name), feature) for name, feature in features.items())
    )
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, inputCol="_clues", outputCol="features"
    )
    return hashing_tf.transform(contexts.withColumn("_clues", feature_strings))


@dataclass(frozen=True)
class ContextTagger:
    """A naive Bayes tagger over hashed features. Training takes one pass, and model size is independent of corpus size."""

    tags: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, contexts: DataFrame) -> "ContextTagger":
        """Train on the ``previous, word, following`` rows that have a non-null ``tag``."""
        tagged = contexts.filter(col("tag").isNotNull())
        tags = sorted(
            row.tag for row in tagged.select("tag").distinct().take(MAX_TAGS + 1)
        )
        if len(tags) > MAX_TAGS:
            raise ValueError(
                f"found more than {MAX_TAGS} different tags; this is no part-of-speech column"
            )
        if len(tags) < 2:
            return cls(tags, None)
        label_index = (
            array_position(constant_array(tags, "array<string>"), col("tag")) - 1
        )
        return cls(
            tags,
            NaiveBayes(smoothing=0.1).fit(
                _with_features(tagged).withColumn("label", label_index)
            ),
        )

    @classmethod
    def load(cls, folder: Folder) -> "ContextTagger":
        version = folder.latest_version()
        tags = version.read_settings()["tags"]
        return cls(
            tags,
            (
                NaiveBayesModel.load((version / "classifier").path)
                if len(tags) > 1
                else None
            ),
        )

    def save(self, folder: Folder) -> None:
        def write(version: Folder) -> None:
            version.write_settings({"tags": self.tags})
            if self.classifier is not None:
                self.classifier.save((version / "classifier").path)

        folder.add_version(write)

    def transform(self, contexts: DataFrame) -> DataFrame:
        """Add the ``predicted`` tag, which is null only if the training data had no tags."""
        if self.classifier is None:
            scored = contexts.withColumn("prediction", lit(0))
        else:
            scored = self.classifier.transform(_with_features(contexts))
        predicted = get(
            constant_array(self.tags, "array<string>"), col("prediction").cast("int")
        )
        return scored.select(*contexts.columns, predicted.alias("predicted"))
