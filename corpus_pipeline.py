"""Preparing a text corpus for training: five stages, each over all that the one before has kept.

``STAGES`` lists (name, function); a function takes (spark, documents, table folder)
and returns the documents that go on. Rows may repeat an id or have none, columns of any name are kept
as they are, and an empty table stays empty. ``run`` applies them all, writing each result
to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm import line_dedup, mixing, near_duplicates, toxicity, trie_bpe
from glimmer.llm.tasks import unused, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst window scores under one half; null and empty texts score 0 and stay."""
    score = unused(docs, "score")
    network = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, network, score_column=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share; those that lose all they had go, null and empty texts stay."""
    counts = unused(docs, "n_lines"), unused(docs, "n_dropped")
    cleaned = line_dedup.drop_common_lines(docs, count_columns=counts)
    emptied = (F.col(counts[1]) > 0) & (F.trim(F.translate("text", "\t\n\v\f\r", "     ")) == "")
    return cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, and every null or empty text."""
    row = unused(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_rows")
    dropped = near_duplicates.near_duplicates(rows, id_column=row).where("not kept").select(F.col("id").alias(row))
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix by source weights takes it; null and empty texts are never taken."""
    row, copy = unused(docs, "row"), unused(docs, "copy")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "mixed_rows")
    copies = mixing.mix(rows, row_column=row).where("copies > 0").select(
        F.col("row").alias(row), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias(copy))
    return rows.join(copies, row).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, text_sha256) of each document: its token ids, and the digest of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = trie_bpe.encode_documents(docs.select("doc_id", "text"), vocabulary)
    return found.select(F.col("id").alias("doc_id"), "tokens", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
