"""Language identification with sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters). Document frequencies are counted over all labelled rows. The
weights are learned with follow-the-regularised-leader steps under an elastic
net penalty, from a bounded sample of labelled rows, and a temperature fitted on
sampled rows the learner has not seen calibrates the probabilities.

Null texts and texts without a letter have no language: they get ``und`` and a
score of 0. Rows without a label are not learned from. Without any labelled row
every text gets ``und``. Repeated rows are scored alike; equal probabilities go
to the label that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.text_blocks import TextBlock, carried, map_blocks, text_blocks

GRAM_BITS = 14
SAMPLE_ROWS = 6_000
UNDETERMINED = "und"
_ROWS_AT_ONCE = 128


def gram_counts(block: TextBlock) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first row, rows, row, gram bucket, count)`` for runs of texts."""
    data = block.raw
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint64)
    size = np.diff(np.append(starts, len(data)))
    code = padded[starts]
    for k in (1, 2, 3):
        code = np.where(size > k, code << np.uint64(8) | padded[starts + k], code)
    letter = (code >= 128) | ((code | np.uint64(32)) >= 97) & ((code | np.uint64(32)) <= 122)
    code = np.where(letter, code, np.uint64(32))
    edges = np.searchsorted(starts, block.offsets)
    for first in range(0, block.rows, _ROWS_AT_ONCE):
        rows = min(_ROWS_AT_ONCE, block.rows - first)
        cut = edges[first:first + rows + 1]
        chars = code[cut[0]:cut[-1]]
        ends = cut[1:] - cut[0]
        row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(cut)) << GRAM_BITS
        keys, gram = [], np.zeros(len(chars), dtype=np.uint64)
        for n in (1, 2, 3):
            if len(chars) < n:
                break
            gram = gram[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:]
            whole = np.ones(len(gram), dtype=bool)
            for back in range(1, n):  # no gram spans two texts
                last = ends - back
                whole[last[(last >= 0) & (last < len(gram))]] = False
            bucket = (gram * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) >> np.uint64(64 - GRAM_BITS)
            keys.append((row[:len(gram)] | bucket.astype(np.int64))[whole])
        keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        if len(keys) * 4 < rows << GRAM_BITS:
            found, count = np.unique(keys, return_counts=True)
        else:
            dense = np.bincount(keys, minlength=rows << GRAM_BITS)
            found = np.flatnonzero(dense)
            count = dense[found]
        yield first, rows, found >> GRAM_BITS, found & ((1 << GRAM_BITS) - 1), count


def _weigh(row, bucket, count, idf, rows):
    value = (1 + np.log(count)) * idf[bucket]
    norm = np.sqrt(np.bincount(row, value * value, minlength=rows))
    return value / np.maximum(norm, 1e-12)[row]


@dataclass
class LanguageModel:
    """``weights`` has a row per label and a column per gram bucket."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each gram bucket occurs."""
    def count(batches):
        total, rows = np.zeros(1 << GRAM_BITS, dtype=np.int64), 0
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                rows += block.rows
                for _, _, _, bucket, _ in gram_counts(block):
                    total += np.bincount(bucket, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.append(found, -1)),
                                          "n": pa.array(np.append(total[found], rows))})

    table = (texts.select(F.lower("text").alias("text"))
             .mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(1 << GRAM_BITS)
    grams = table[table.bucket >= 0]
    frequency[grams.bucket.to_numpy()] = grams.n.to_numpy()
    return int(table[table.bucket < 0].n.sum()), frequency


def _sampled_vectors(labelled: DataFrame, sample_rows: int):
    """Labels and gram counts of about ``sample_rows`` rows, spread over labels."""
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("lang") == label, min(1.0, sample_rows / len(sizes) / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)

    def grams(block: TextBlock) -> dict:
        buckets, counts, ends = [], [], [0]
        for _, rows, row, bucket, count in gram_counts(block):
            buckets.append(bucket)
            counts.append(count)
            ends.extend(ends[-1] + np.cumsum(np.bincount(row, minlength=rows)))
        ends = pa.array(np.array(ends, dtype=np.int32))
        return {name: pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).astype(np.int32)))
                for name, parts in (("buckets", buckets), ("counts", counts))}

    sampled = (labelled.filter(draw < share)
               .select("doc_id", "lang", F.lower("text").alias("text")))
    return sorted(sizes), map_blocks(sampled, "text", grams,
                                     "doc_id bigint, lang string, buckets array<int>, counts array<int>")


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = 3,
                       alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
                       seed: int = 7) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``.

    Document frequencies cover every row. The driver receives the gram counts of
    about ``sample_rows`` rows, whatever the size of the input.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labels, vectors = _sampled_vectors(labelled, sample_rows)
    rows, frequency = document_frequencies(labelled)
    idf = np.log((1 + rows) / (1 + frequency)) + 1
    table = vectors.toArrow().sort_by("doc_id")
    size, width = len(labels), 1 << GRAM_BITS
    z, n = np.zeros((size, width)), np.zeros((size, width))
    bias = np.zeros(size)
    target = np.array([labels.index(x) for x in table["lang"].to_pylist()], dtype=int)
    examples = []
    for buckets, counts in zip(table["buckets"], table["counts"]):
        b = buckets.values.to_numpy()
        c = counts.values.to_numpy()
        examples.append((b, _weigh(np.zeros(len(b), int), b, c, idf, 1)))

    def weights(at):
        scale = (beta + np.sqrt(n[:, at])) / alpha + l2
        return np.where(np.abs(z[:, at]) <= l1, 0.0, -(z[:, at] - np.sign(z[:, at]) * l1) / scale)

    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    held, learn = order[:len(order) // 5], order[len(order) // 5:]
    for _ in range(epochs):
        for i in random.permutation(learn):
            b, x = examples[i]
            w = weights(b)
            logit = w @ x + bias
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[target[i]] -= 1
            g = p[:, None] * x
            step = (np.sqrt(n[:, b] + g * g) - np.sqrt(n[:, b])) / alpha
            z[:, b] += g - step * w
            n[:, b] += g * g
            bias -= 0.05 * p
    final = weights(slice(None)) if size else z
    temperature = 1.0
    if len(held):
        logits = np.array([final[:, examples[i][0]] @ examples[i][1] + bias for i in held])

        def loss(t):
            s = logits / t
            s -= s.max(axis=1, keepdims=True)
            return np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(held)), target[held]])

        temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return LanguageModel(labels, idf, final.astype(np.float32), bias, temperature)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs(doc_id, text, ...)``.

    Only the text decides. The other columns pass through, ``text`` does not.
    """
    kept, fields = carried(docs, "lang_pred", "score")
    names = np.array([*model.labels, UNDETERMINED], dtype=object)

    def predict(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                best = np.full(block.rows, len(names) - 1)
                score = np.zeros(block.rows)
                for start, rows, row, bucket, count in gram_counts(block) if model.labels else ():
                    x = _weigh(row, bucket, count, model.idf, rows)
                    logit = np.stack([np.bincount(row, x * w[bucket], minlength=rows)
                                      for w in model.weights], axis=1) + model.bias
                    logit /= model.temperature
                    p = np.exp(logit - logit.max(axis=1, keepdims=True))
                    p /= p.sum(axis=1, keepdims=True)
                    best[start:start + rows] = p.argmax(axis=1)
                    score[start:start + rows] = p.max(axis=1)
                seen = batch.column("has_letter").slice(first, block.rows).to_numpy(zero_copy_only=False)
                best[~seen] = len(names) - 1
                score[~seen] = 0.0
                yield pa.RecordBatch.from_pydict({
                    "carried": batch.column("carried").slice(first, block.rows),
                    "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)})

    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.struct(*kept).alias("carried"), F.lower(text).alias("text"),
                        text.rlike(r"\p{L}").alias("has_letter"))
            .mapInArrow(predict, f"carried struct<{fields.rstrip(', ')}>, lang_pred string, score double")
            .select("carried.*", "lang_pred", "score"))
