"""Jobs that apply the operators of this package to whole tables.

Each takes the session and the folder of the tables; tokenizer files come from
``tokenizers``, which defaults to the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import (
    bpe_text,
    chat_format,
    exact_dedup,
    html_extract,
    language_id,
    ngram_join,
    packing,
    pivot_clustering,
    quality_model,
    quality_rules,
    source_divergence,
    toxicity,
    vector_search,
)
from flowsift.llm.labelled import fold
from flowsift.session import ship_package, stored_once


# Text goes to Python in batches of about so many bytes.  Spark's own limit counts rows,
# and ten thousand long texts take more memory than an executor has to spare.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the deployment's tables.

    Also readies the session for this package: executors get its code, and batches of
    text are limited by size, unless the session has a limit of its own.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, its ids as a CRC-32."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th embedding the five others of highest inner product."""
    vectors = vector_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of 85 % similarity over four-word shingles connect."""
    return ngram_join.similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def digest_conversations(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format all conversations for training and sum up what reads back from the result."""
    ship_package(turns.sparkSession)
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizers)
    return chat_format.conversation_digests(chat_format.format_conversations(turns, tokenizer), tokenizer)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract_pages(read_table(spark, tables_dir, "pages"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules learned from the quality labels."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.judge_documents(read_table(spark, tables_dir, "documents"), labels)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    known = documents.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    return language_id.identify_languages(documents, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_model.score_quality(read_table(spark, tables_dir, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; ids and decoded text as SHA-256."""
    coded = bpe_text.encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all clusters."""
    found, centroids = pivot_clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    assigned = stored_once(found, "clustered-vectors")
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, components string")
    # One row for each centroid.
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38, 0)")).alias("inertia")).join(names, "cluster")
    total = assigned.agg(F.sum(F.col("distance").cast("decimal(38, 0)"))).first()[0]
    per_cluster = inertia.select("cluster", F.col("inertia").cast("long").alias("cluster_inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    # Only Spark's own functions run here, so the package's code stays with the caller.
    return exact_dedup.exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), hash_all=True)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the telling words of each."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
