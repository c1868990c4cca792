"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the corpus tables. All but
the last are filters that return a subset of their input rows unchanged.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import language_id
from faunaflow.llm.corpus import apply_corpus_defaults, read_table
from faunaflow.llm.decontamination import drop_contaminated
from faunaflow.llm.near_duplicates import drop_near_duplicates
from faunaflow.llm.packing import assemble_sequences, pack_documents
from faunaflow.llm.tokenizing import Vocabulary
from faunaflow.session import build_session
from faunaflow.storage.folder import Folder
from faunaflow.storage.scratch import materialize, materialized, scratch_scope

EOS_TOKEN_ID = 0


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep texts with a dominant language.

    Null texts and texts with no letters are always dropped. If no documents are labelled, all
    other texts are kept.
    """
    apply_corpus_defaults(spark)
    return language_id.drop_unidentified(docs, language_id.train(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id from each cluster.

    The threshold is 80% similarity over five-word shingles. Texts with no words never match and
    are kept; rows with a null id are dropped.
    """
    apply_corpus_defaults(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2048-token sequence.

    A null or empty text yields only the EOS token. Duplicate rows are each packed separately.
    """
    apply_corpus_defaults(spark)
    packed = pack_documents(docs, Vocabulary.load(), EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, outputs: Folder
) -> DataFrame:
    """Run the pipeline, checkpointing each stage's output under its name in ``outputs``.

    Stages that already have a checkpoint are skipped, so an interrupted run can resume. The
    folder is therefore valid for only one corpus; use a new one when the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (outputs / name).exists():
            draft = outputs.new_draft()
            with scratch_scope():
                draft.write_parquet(stage(spark, docs, sf_dir))
            draft.publish_as(outputs / name)
        docs = spark.read.parquet((outputs / name).path)
    return docs


@scratch_scope()
def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline and write its sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--stages", help="a folder for each stage's output, to resume from"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session()
    if options.stages:
        pieces = run_with_checkpoints(
            spark, options.corpus, Folder(spark, options.stages)
        )
    else:
        pieces = run(spark, options.corpus)
    assemble_sequences(pieces).write.parquet(options.output)


if __name__ == "__main__":
    main()
