"""Jobs that each run a corpus operator over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import language_id, packing, warc
from faunaflow.llm.chat import format_chats
from faunaflow.llm.corpus import read_table
from faunaflow.llm.decontamination import find_contamination
from faunaflow.llm.embedding_duplicates import embedding_duplicates
from faunaflow.llm.licenses import scan_licenses
from faunaflow.llm.minhash import MinHash
from faunaflow.llm.near_duplicates import near_duplicates
from faunaflow.llm.token_store import TokenStore
from faunaflow.llm.tokenizing import Vocabulary, ids_crc32
from faunaflow.storage.scratch import new_workspace


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity of their word bigrams."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids with EOS id 2, then read them back and summarize them."""
    documents = read_table(spark, data_dir, "documents")
    store = TokenStore(new_workspace(spark)).write(
        documents, Vocabulary.load(), end_id=2
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    model = language_id.train(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and cluster at a cosine similarity threshold of 0.95."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the four most common ones."""
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(detections, found -> found.base)"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start_word) AS first_word",
            "array_max(base.start_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", F.to_json("trained_spans"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with large duplicates as revisits, and list the records read back."""
    folder = new_workspace(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), folder)
    return warc.list_pages(warc.read_archives(folder)).drop("url")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents with EOS id 0 into 2048-token sequences and return each piece's position."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.split_documents(documents, Vocabulary.load(), end_id=0)
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, packing.compute_num_shards(documents))
