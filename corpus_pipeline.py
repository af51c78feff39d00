"""Prepares the documents of a folder for language-model training, in five stages.

Each stage takes what its predecessor kept, as a table of documents, and is
written as Parquet before the next one reads it. ``run`` applies them all:

    python corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.byte_bpe import encode_texts
from tradewind.llm.decontamination import find_passages
from tradewind.llm.jaccard_join import ngram_groups
from tradewind.llm.pseudonyms import replace_personal
from tradewind.llm.queries import held_out_of_learning, pseudonym_key, vocabulary
from tradewind.llm.toxicity import score_toxicity
from tradewind.session import Scratch, build_session
from tradewind.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity machine doesn't reject."""
    labels = load_table(spark, data_dir, "labels").where(~held_out_of_learning(F.col("doc_id")))
    return docs.where(score_toxicity(docs, labels)["predicted"] == 0)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles."""
    copies = ngram_groups(docs, width=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    found = find_passages(docs, load_table(spark, data_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced, by the key in PSEUDONYM_KEY or a random one."""
    replaced = replace_personal(docs, pseudonym_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else replaced


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token identifiers of each document, packed as 32-bit integers, and their number."""
    encoded = encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.drop("text", "n_chars").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("PII", with_pseudonyms),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the tokens of the documents that stay.

    Only the last stage's table is left behind.
    """
    docs, scratch = load_table(spark, data_dir, "documents"), Scratch(spark)
    for _, stage in STAGES:
        path = scratch.folder("corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        scratch.remove_earlier()
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).groupBy().agg(F.count("*"), F.sum("n_tokens")).show()
