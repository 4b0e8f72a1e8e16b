"""Corpus jobs over the tables of a folder: ``(spark, tables_dir)`` to a result.

Each job applies one operator of this package to a whole table and returns one
row per document, conversation or match. Labels and languages are learned from
part of the rows, chosen by a hash of their id; ``held_out`` marks the others.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import quality, toxicity
from stayline.llm.bpe import encode_and_decode
from stayline.llm.chat_format import expand_replies, read_loss, read_turns
from stayline.llm.class_lm import fit_class_model, score_texts
from stayline.llm.decontamination import find_items
from stayline.llm.exact_dedup import deduplicate
from stayline.llm.labelled import in_fold, sample_labelled
from stayline.llm.language_id import fit_language_model, predict_language
from stayline.llm.license_rules import Rule, standard_rules
from stayline.llm.license_scan import scan_licenses
from stayline.llm.near_duplicates import join_similar
from stayline.llm.personal_data import KINDS, find_personal_data, fit_tagger
from stayline.llm.personal_examples import labelled_lines
from stayline.llm.token_alignment import align_tokens, count_links
from stayline.llm.vector_codes import compress_vectors, with_error_by

#: Phrases that are counted wherever they stand, besides the standard notices.
LICENSE_PHRASES = (
    Rule("mit", "under the mit license", "mit", 9, 0.9, phrase=True),
    Rule("apache-2", "apache license version 2", "apache", 9, 0.9, phrase=True),
    Rule("cc-by-nc", "cc by nc", "cc", 9, 0.9, phrase=True),
)
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and its calibrated probability for every document."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang", "text")
    model = fit_language_model(docs.filter("NOT held_out"))
    return predict_language(docs.drop("lang"), model)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where the known phrases stand."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs, [*LICENSE_PHRASES, *standard_rules()])
    phrases = F.filter("findings", lambda f: f["phrase"])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    starts = F.transform(phrases, lambda f: f["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["confidence"])), F.lit(0.0)).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a class bigram model."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", in_fold("doc_id", 5, 1).alias("held_out"), "text")
    model = fit_class_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).withColumnRenamed("unigram_score", "base_score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and similarity."""
    return find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "text")
    sample = sample_labelled(docs.filter("NOT held_out"), _table(spark, tables_dir, "labels"), "toxic",
                             toxicity.SAMPLE_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(sample))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, and which of them stays."""
    return deduplicate(_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "text")
    sample = sample_labelled(docs.filter("NOT held_out"), _table(spark, tables_dir, "labels"), "quality",
                             quality.SAMPLE_ROWS)
    scored = quality.score_quality(docs, quality.fit_quality_model(sample))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and the decoded text, per document.

    The tokenizer file lies in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                os.path.join(folder, TOKENIZER))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as training examples and read them back.

    Per conversation: its turns, and what the examples train on, as digests.
    """
    examples = read_loss(expand_replies(turns))
    loss = F.when(F.col("loss_end") > 0, F.struct("example", "loss_text"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(loss)), lambda x: x["loss_text"]), "").alias("loss"))
    said = read.withColumn("turns", read_turns(F.col("whole")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document under 5-word Jaccard 0.8."""
    return join_similar(_table(spark, tables_dir, "documents"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers group and link in every document.

    Both tokenizer files lie in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           *(os.path.join(folder, name) for name in ALIGNED_TOKENIZERS))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, what it loses, and what its label loses in all."""
    coded, books = compress_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    entries = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return with_error_by(coded, "label").select(
        "vec_id", code.alias("code"), "error", F.col("group_error").alias("label_error"),
        F.lit(entries).alias("codebooks_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where e-mail addresses, IP addresses, card and phone numbers stand in every document."""
    tagger = fit_tagger(spark.createDataFrame([(line,) for line in labelled_lines()], "text string"))
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), tagger)
    plain = F.filter("findings", lambda f: f["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))
