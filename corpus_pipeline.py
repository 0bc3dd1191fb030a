"""Turns a table of raw documents into packed training sequences, one stage after another.

Every stage takes (spark, docs, folder) and returns the documents that it keeps, with the
columns of ``docs``; the last one returns packed token sequences. ``run`` writes each stage's result to the shared
folder and goes on from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import keep_one_of_each_group
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import mask_personal_data
from quarry.llm.quality import keep_good_documents
from quarry.llm.tokenizer_files import tokenizer_file
from quarry.llm.toxicity import drop_toxic_documents, train_toxicity
from quarry.session import saved, table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length column, where there is one, set anew after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, repetitive or mostly bad lines."""
    return _measured(keep_good_documents(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents by a model that learns from the table ``labels``."""
    return drop_toxic_documents(docs, train_toxicity(docs, spark.read.parquet(table_path(folder, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each_group(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return _measured(mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
