"""Read a training corpus stored as a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from faunaflow.session import DEFAULT_SETTINGS, apply_defaults, tune_shuffle_partitions

# Each batch of text or token ids is copied several times between the JVM and Python, all
# off-heap. Spark's default of 64 MB would add up to hundreds of MB per task.
CORPUS_SETTINGS = DEFAULT_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB"
}


def apply_corpus_defaults(spark: SparkSession) -> None:
    """Apply the default settings for corpus jobs without overriding user or cluster config."""
    apply_defaults(spark, CORPUS_SETTINGS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the corpus defaults to the session and read ``<data_dir>/<name>.parquet``.

    The session's shuffle partition count scales up with the table size unless the user has set it.

    The jobs use ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
    ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations``
    (conv_id, turn, role, text).
    """
    apply_corpus_defaults(spark)
    return tune_shuffle_partitions(spark.read.parquet(f"{data_dir}/{name}.parquet"))
