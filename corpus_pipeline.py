"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last keep the columns of ``docs``. :func:`run` stores what a stage returns
and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.llm.decontaminate import find_benchmark
from orbis.llm.near_duplicates import drop_near_duplicates
from orbis.llm.packing import pack
from orbis.llm.secret_scan import redact_secrets
from orbis.llm.text import shared_columns, stored, table, tokenizer_file
from orbis.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not, as learned from ``labels``."""
    scored = train_toxicity(docs, table(spark, tables_dir, "labels")).score(docs)
    return shared_columns(scored.where("_toxicity < 0.5"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return shared_columns(drop_near_duplicates(docs), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage near to a benchmark item."""
    found = stored(find_benchmark(docs, table(spark, tables_dir, "benchmark")).select("doc_id"), "contaminated")
    return shared_columns(docs.join(found, "doc_id", "left_anti"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in each text; every document stays."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the stored documents through all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
