"""The operators applied to whole tables of a folder of Parquet files.

Every function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels``, and returns one row per
row of its table. Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import attention_model, byte_bpe, decontamination, jaccard_join, lattice, lexical_search, pseudonyms, quality, secrets, token_counts, toxicity
from tradewind.tables import load_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they pass a context of 2,048 tokens."""
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), limit=2048)


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token identifiers and of the text they decode to."""
    return byte_bpe.round_trip(load_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = decontamination.find_passages(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, by known forms and by entropy."""
    return secrets.find_secrets(load_table(spark, data_dir, "documents"))


def pseudonym_key() -> str:
    """The key in PSEUDONYM_KEY; without one a random key, so that nobody can undo that run, nor link its pseudonyms with another's."""
    return os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal(docs, pseudonym_key(), count_into="n_replaced")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.ngram_groups(load_table(spark, data_dir, "documents"), width=4, percent=85)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label, linked at a cosine of 0.98."""
    return lattice.vector_groups(load_table(spark, data_dir, "embeddings"), least=0.98)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of all documents; a tenth of them, by a checksum of the id, is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    return attention_model.score_texts(load_table(spark, data_dir, "documents"), held_out, vocabulary("byte_bpe_multi_50k.tiktoken"))


def held_out_of_learning(doc_id: Column) -> Column:
    """Whether a document's labels are kept out of learning: a quarter, by a checksum of the id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    score = toxicity.score_toxicity(docs, labels.where(~held_out_of_learning(F.col("doc_id"))))
    return docs.select("doc_id", held_out_of_learning(F.col("doc_id")).alias("held_out"), score.alias("_score")).select("doc_id", "held_out", "_score.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    score = quality.score_quality(docs, labels.where(~held_out_of_learning(F.col("doc_id"))), metadata=("n_chars",))
    return docs.select("doc_id", held_out_of_learning(F.col("doc_id")).alias("held_out"), score.alias("_score")).select("doc_id", "held_out", "_score.*")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_texts(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"), top=10)
