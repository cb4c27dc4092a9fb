"""The corpus operators applied to the tables of a folder.

Each function reads ``<folder>/<table>.parquet`` whole and returns one row for each document, page, dialogue side
or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import boilerplate, contamination, jaccard, mixing, near_vectors, perspectives, product_codes
from encore.llm import quality_model, quality_rules, secrets, sharding, token_counts, whitening
from encore.llm.text_statistics import word_count
from encore.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a factorisation machine, with the held-out quarter marked."""
    labels = _table(spark, folder, "labels").where(~_held_out("doc_id"))
    scores = quality_model.score_quality(_table(spark, folder, "documents"), labels)
    return scores.select(
        F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items quoted in documents."""
    found = contamination.find_leaks(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), question_column="text", answer_column=None
    )
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the side of each participant, with training masks."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations")).withColumnRenamed("id", "conv_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with no source above three epochs."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"), word_count(F.col("text")), epochs=3)
    return plan.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of learned rules."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(documents, _table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(documents, rules).select("row.doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept", "rule")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"), work_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *(number(rule.kind) for rule in secrets.RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return boilerplate.drop_site_boilerplate(_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal bytes over all documents."""
    return sharding.shards(_table(spark, folder, "documents"), count=16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_components(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a vocabulary file, by default one in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components; a deviation too large for a long is NULL."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), count=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with its error and that of all vectors of its label."""
    coded, codebooks = product_codes.product_codes(_table(spark, folder, "embeddings"))
    return product_codes.with_label_error(coded).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(product_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose directions nearly agree; the one with the least id of each is kept."""
    found = near_vectors.near_components(_table(spark, folder, "embeddings"), threshold=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
