"""One job per task over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm import (line_dedup, mixing, near_duplicates, nearest, perplexity, token_alignment, token_counts,
                         token_files, toxicity, trie_bpe, warc)
from glimmer.workspace import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = nearest.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), 20, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by runs of four words."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4)
    return found.withColumnRenamed("id", "doc_id")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the lower-casing word vocabulary."""
    found = token_counts.token_counts(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return found.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text they decode to."""
    found = trie_bpe.encode_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    found = mixing.mix(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by each document and a digest of what remains."""
    found = line_dedup.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document and whether rules and perplexity bands keep it."""
    return perplexity.quality(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is held out from training."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels"))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader finds in WARC archives written from ``pages``."""
    records = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Places, sizes and checksums of all documents in Parquet files of token ids, each ended by id 1."""
    files = fresh_folder(spark, "llm/token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), files, end_id=1)
    found = token_files.with_checksums(token_files.read_token_files(spark, files))
    return found.withColumnsRenamed({"id": "doc_id", "crc32": "ids_crc32"})


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens of each document line up with those of the piece vocabulary."""
    aligned = token_alignment.align_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"),
                                              _vocabulary("piece_bpe_32k.model"))
    return token_alignment.link_statistics(aligned).withColumnRenamed("id", "doc_id")
