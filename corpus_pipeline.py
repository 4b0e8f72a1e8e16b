"""Clean a document table and tokenize what is left.

``run(spark, tables_dir)`` sends ``documents`` through the stages below. Each
stage's result is written as Parquet and read again, so a lost executor never
costs an earlier stage. With a ``folder`` of its own, a run that was stopped goes on
after its last finished stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayline.llm import quality
from stayline.llm.bpe import encode_and_decode
from stayline.llm.decontamination import without_items
from stayline.llm.exact_dedup import keep_one_of_each
from stayline.llm.labelled import sample_labelled
from stayline.llm.near_duplicates import keep_one_of_each_class
from stayline.llm.queries import TOKENIZER
from stayline.llm.storage import new_path
from stayline.sources.sinks import path_exists

KEEP_SCORE = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``KEEP_SCORE``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit_quality_model(sample_labelled(docs, labels, "quality", quality.SAMPLE_ROWS))
    return quality.keep_good(docs, model, KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer).select("doc_id", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``.

    Stages that an earlier run finished in ``folder`` are read from there, so give
    each state of the documents its own. Without it, every run starts anew.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        label = name.replace(" ", "-")
        path = f"{folder}/{label}" if folder else new_path(spark, label)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
