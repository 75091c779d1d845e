"""Pipeline that converts raw documents into token files for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. All stages except the last return rows of ``docs`` with the schema unchanged. Null text is treated
as empty, rows with null or duplicate IDs are separate documents, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.decontamination import drop_contaminated
from tagtide.llm.jaccard_join import drop_near_duplicates
from tagtide.llm.mixing import capped_weights, mix
from tagtide.llm.quality import QualityModel
from tagtide.llm.token_files import TokenFiles, stored_order
from tagtide.sources.folders import resolve_job_folder
from tagtide.staging import spread


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop low-scoring ones, including all with no words."""
    docs = spread(docs)
    model = QualityModel.fit(docs, queries.training_labels(spark, sf_dir))
    return docs.filter(model.probability_of("text") >= queries.MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the first document of each group."""
    return drop_near_duplicates(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        spread(docs), queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and interleave the remaining rows evenly. Null counts as a separate source."""
    return mix(docs, capped_weights(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs in stored document order (set by the mixing stage) and read them back.

    Files are written to ``folder``, or to a new directory under the shared folder. Returns ``doc_id,
    start, n_tokens, ids_crc32`` for each document, plus the output path in the ``folder`` column.
    """
    files = TokenFiles(resolve_job_folder(spark, "token_files", folder))
    tokenizer = queries.tokenizer_file(queries.WORD_TOKENIZER)
    files.write(
        docs, tokenizer, queries.EOS_TOKEN_ID, order=stored_order(), by_word=True
    )
    return queries.token_checksums(files).withColumn("folder", lit(files.folder.path))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet.

    Pass the ``work_dir`` of an interrupted run to resume after the last completed stage.
    """
    folder = resolve_job_folder(spark, "corpus_pipeline", work_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            folder.write_once(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet((folder / name).path)
    return docs
