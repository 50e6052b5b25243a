"""The operators with production parameters, each over its whole table.

Every function takes a session and a folder that holds Parquet tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text). Tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names. Where a model is learned, texts are held out by the
CRC-32 of their ids, so that its accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import (
    bpe, contamination, exact_dups, language, language_model, lengths, licenses, near_dups, packing, toxicity, vector_dups)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the part of the ids that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by profiles of the labelled ones: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, folder)
    profiles = language.learn_profiles(docs.where(~held_out(5, 0)))
    found = language.identify_language(docs.select("doc_id", "text"), profiles, drop=("text",))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    encoded = bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"),
                               decoded=True, drop=("text",))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, and where."""
    return licenses.scan_licenses(documents(spark, folder).select("doc_id", "text"), drop=("text",))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by a language model of all but a seventh of the documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = language_model.learn_language_model(docs.where(~held_out(7, 2)))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.93."""
    return vector_dups.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens that follow the mixture of sources."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by at least 85 in 100."""
    return near_dups.near_duplicates(documents(spark, folder), percent=85)


def token_counts_by_limit(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens every context limit holds and cuts."""
    docs = documents(spark, folder).select("text")
    return lengths.length_histogram(
        lengths.encoded_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken"), drop=("text",)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document by a network trained on labelled ones: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(4, 2))
    scorer = toxicity.learn_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, scorer, drop=("text",))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    return exact_dups.exact_duplicates(documents(spark, folder), keep="largest")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and of which items."""
    found = contamination.benchmark_passages(documents(spark, folder).select("doc_id", "text"),
                                             spark.read.parquet(f"{folder}/benchmark.parquet"), drop=("text",))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
