"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes the documents that its predecessor kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.bpe import bpe_round_trip
from folio.llm.credentials import masked
from folio.llm.decontaminate import decontaminated
from folio.llm.quality import good_documents
from folio.llm.simhash import near_duplicates
from folio.sources.tables import read_table
from folio.sources.workdir import run_dir, stored


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from the
    labelled ones among them, rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"), run_dir(spark, "keep_good"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    found = near_duplicates(docs, run_dir(spark, "keep_one_of_each"))
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly
    consist of them."""
    return _measured(decontaminated(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _measured(masked(docs, run_dir(spark, "mask_secrets")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text as the ids decode to it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe_round_trip(docs, path)
    return encoded.withColumn("text", F.col("decoded").cast("string")).withColumn("n_tokens", F.size("ids")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scans", mask_secrets),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result
    before the next reads it."""
    docs, work = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{n}")
    return docs
