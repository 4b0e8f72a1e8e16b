"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents whose id hashes to ``fold`` of ``folds``."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(F.pmod(digest, F.lit(folds)) == fold, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Whole texts of about ``rows`` documents that ``labels`` marks, as
    ``(doc_id, text, label)``.

    Documents are drawn by a hash of their id, so the same rows give the same
    sample. Rows with a null id or label are left out; of contradicting labels
    the larger one counts. The drawn labels, whose number ``rows`` bounds, are
    broadcast, so texts are not shuffled.
    """
    marked = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = min(1.0, rows / max(1, marked.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(marked.filter(draw < share)), "doc_id"))
