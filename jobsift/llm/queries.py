"""The corpus operators applied to a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import centroids, licences, near_duplicates, neighbours, packing, piece_dropout, quality_rules, repeated_passages, token_files, tokens, toxicity, url_filters
from jobsift.sources.tables import shared_dir, use_utc


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    rows = quality_rules.judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return rows.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", *quality_rules.RULES)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids, read the files back and sum up each document."""
    folder = shared_dir(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"), 2, folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 word-level token ids; one row per piece."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


# The labels name two kinds of unwanted text. Junk comes first in the chain, since it bears on how far a text can be read as an insult.
TOXICITY_CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it is rejected as toxic."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, read(spark, tables_dir, "labels"), TOXICITY_CATEGORIES)
    return toxicity.scored(docs, chain).select("doc.doc_id", "scores.*", toxicity.rejected(chain).alias("rejected"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notice of every document."""
    return licences.find_licences(read(spark, tables_dir, "documents"))


def document_piece_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with merge dropout and decoded again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        rows = piece_dropout.encode_with_dropout(read(spark, tables_dir, "documents"), f.read())
    return rows.select("doc_id", "variant", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"), "lossless")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its one of eight clusters."""
    return centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url.

    A page is labelled by its own text: good if it passes the base quality rules and is mostly words.
    """
    text = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>", " "), "<[^>]*+>", " ")
    pages = quality_rules.measured(read(spark, tables_dir, "pages").select("page_id", "url", text.alias("text")))
    good = ~quality_rules.base_failed() & (F.col("measures.symbols") < 20) & (F.col("measures.capitals") < 50)
    return url_filters.judge_urls(pages.select("doc.page_id", "doc.url", F.when(F.col("doc.text").isNotNull(), good.cast("int")).alias("good")), URL_RULES)


def repeated_passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that earlier documents hold are gone."""
    rows = repeated_passages.cut_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
