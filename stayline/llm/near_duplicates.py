"""Join documents whose five-word shingles reach a Jaccard similarity.

Documents with the same set of shingles are collapsed first. Their MinHash
signatures, cut into bands, propose pairs: in each band, every text is paired
with one leader of its bucket, a different one per band, so the number of pairs
grows with the documents and not with the square of a bucket. A pair's signature
values are then compared a few at a time, and the pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below the
tolerance. The remaining pairs form clusters, and inside a cluster all texts are
compared exactly, with their whole sets of shingles.

Texts of one to four words have one shingle of all their words. Texts without
words, and null texts, resemble nothing: each forms a class of its own. Exact
copies are similar by definition. Clusters of many different texts are compared
in blocks, so no task holds more than two blocks; their links are counted, not
listed.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.components import connected_components
from stayline.llm.storage import stored
from stayline.llm.text_blocks import ALPHANUMERIC, TextBlock, map_blocks, mix, shingle_hashes, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
HASHES = 128
BANDS = 32
TOLERANCE = 1e-6
STEP = 16
TEXTS_PER_BLOCK = 1_000
_SHINGLE_BITS = 44
_SEEDS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and where each text's begin."""
    words = block.words(ALPHANUMERIC)
    shingles, of = shingle_hashes(words, words.hashes(), SHINGLE)
    keys = np.unique(of.astype(np.uint64) << np.uint64(_SHINGLE_BITS) | shingles >> np.uint64(64 - _SHINGLE_BITS))
    rows = (keys >> np.uint64(_SHINGLE_BITS)).astype(np.int64)
    return keys & np.uint64((1 << _SHINGLE_BITS) - 1), np.searchsorted(rows, np.arange(block.rows + 1))


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit key per set of shingles; null for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return pa.array(keys.view(np.int64), mask=np.diff(bounds) == 0)


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, shingles, signature)``: the key of a document's set of shingles
    and 128 MinHash values of two bytes."""
    def sign(block: TextBlock) -> dict:
        shingles, bounds = _shingle_sets(block)
        some = np.flatnonzero(np.diff(bounds))
        values = np.zeros((block.rows, HASHES), dtype=np.uint16)
        if len(some):
            low = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
            for k, seed in enumerate(_SEEDS):
                values[some, k] = np.minimum.reduceat(low * seed, bounds[some]) & np.uint32(0xFFFF)
        size = 2 * HASHES
        packed = pa.Array.from_buffers(pa.binary(), block.rows, [
            None, pa.py_buffer(np.arange(0, (block.rows + 1) * size, size, dtype=np.int32)), pa.py_buffer(values)])
        return {"shingles": _set_keys(shingles, bounds), "signature": packed}

    return map_blocks(docs.select("doc_id", "text"), "text", sign,
                      "doc_id bigint, shingles bigint, signature binary")


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values, how many must match for a pair to stay.

    With a uniform prior, the probability that the similarity is at least ``t``
    after ``m`` of ``n`` matches is that of at most ``m`` successes in ``n + 1``
    trials with chance ``t``.
    """
    needed = {}
    for n in range(STEP, HASHES + 1, STEP):
        posterior, m = 0.0, -1
        while posterior < tolerance:
            m += 1
            posterior += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` from the band buckets of ``sets(shingles, signature)``."""
    width = 2 * HASHES // BANDS
    bands = F.array(*(F.substring("signature", 1 + width * k, width) for k in range(BANDS)))
    buckets = sets.select("shingles", F.posexplode(bands).alias("band", "value"))
    leaders = (buckets.groupBy("band", "value")
               .agg(F.min(F.struct(F.xxhash64("shingles", "band"), "shingles")).alias("leader"), F.count("*").alias("n"))
               .filter("n > 1").select("band", "value", F.col("leader.shingles").alias("leader")))
    return (buckets.join(leaders, ["band", "value"]).filter("shingles <> leader")
            .select(F.greatest("shingles", "leader").alias("a"), F.least("shingles", "leader").alias("b")).distinct())


def likely_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Drop pairs whose signatures make the wanted similarity improbable."""
    needed = least_matches(similarity)

    def compare(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
                           for c in ("of_a", "of_b"))
            alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
            for n, least in needed.items():
                part = slice(n - STEP, n)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_pydict({c: batch.column(c).take(pa.array(alive)) for c in ("a", "b")})

    def signed(name: str) -> DataFrame:
        return sets.select(F.col("shingles").alias(name), F.col("signature").alias(f"of_{name}"))

    return pairs.join(signed("a"), "a").join(signed("b"), "b").mapInArrow(compare, "a bigint, b bigint")


def _compare_block(keys, copies, sides, sets, similarity):
    """Exact comparison inside a block: links per text and its smallest partner."""
    size = len(keys)
    lengths = np.array([len(s) for s in sets])
    every, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(size), lengths)
    shared = np.bincount(number, minlength=len(every)) > 1
    column = np.cumsum(shared) - 1
    owner, number = owner[shared[number]], column[number[shared[number]]]
    common = np.zeros((size, size), dtype=np.float32)
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    for start in range(0, int(shared.sum()), 2_048):
        part = slice(*np.searchsorted(number, [start, start + 2_048]))
        present = np.zeros((size, 2_048), dtype=np.float32)
        present[owner[part], number[part] - start] = 1
        common += present @ present.T
    linked = common >= similarity * (lengths[:, None] + lengths[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if sides.any() and not sides.all():  # texts of the same side meet in their own block
        linked &= sides[:, None] != sides[None, :]
    lowest = np.where(linked, np.arange(size)[None, :], size).min(axis=1)
    # follow the smallest partners to one text per connected part of the block
    root = np.minimum(np.arange(size), lowest)
    while True:
        reach = np.where(linked, root[None, :], size).min(axis=1)
        new = np.minimum(root, reach)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return linked @ copies, keys[root]


def verify_clusters(texts: DataFrame, similarity: float) -> DataFrame:
    """Compare ``texts(cluster, left, right, side, shingles, copies, text)``.

    Returns ``(shingles, root, links)`` per text and block. Rows of a block must
    reach one task, so they are dealt by block and sorted.
    """
    block_key = ["cluster", "left", "right"]

    def compare(batches):
        held, current = [], None

        def finish():
            keys, copies, sides = (np.array([row[i] for row in held]) for i in range(3))
            links, roots = _compare_block(keys, copies, sides, [row[3] for row in held], similarity)
            return pa.RecordBatch.from_pydict({"shingles": pa.array(keys), "root": pa.array(roots),
                                               "links": pa.array(links.astype(np.int64))})

        for batch in batches:
            columns = list(zip(*(batch.column(c).to_pylist() for c in (*block_key, "shingles", "copies", "side"))))
            for first, block in text_blocks(batch.column("text")):
                found, bounds = _shingle_sets(block)
                names = _set_keys(found, bounds).to_pylist()
                for row, name in enumerate(names):
                    *key, shingles, copies, side = columns[first + row]
                    if name != shingles:  # another text under a repeated id
                        continue
                    if key != current:
                        if held:
                            yield finish()
                        held, current = [], key
                    if not held or held[-1][0] != shingles:
                        held.append((shingles, copies, side, found[bounds[row]:bounds[row + 1]].copy()))
        if held:
            yield finish()

    return (texts.repartition(*block_key).sortWithinPartitions(*block_key, "shingles")
            .mapInArrow(compare, "shingles bigint, root bigint, links bigint"))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of similar documents among ``docs(doc_id, text)``.

    Returns a row per document: ``doc_id``, ``class_id`` (the smallest id among
    all documents it is linked to directly or through others), ``class_size``,
    and ``n_links``, the number of other documents at least that similar.
    """
    signed = stored(signatures(docs), "signatures")
    sets = stored(signed.filter("shingles IS NOT NULL").groupBy("shingles").agg(
        F.first("signature").alias("signature"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "sets")
    likely = likely_pairs(candidate_pairs(sets), sets, similarity)
    clusters = connected_components(likely)

    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / TEXTS_PER_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    other = F.col("other")
    placed = (clusters.join(blocks, "root").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("root").alias("cluster"), F.col("node").alias("shingles"),
                      F.least("own", other).alias("left"), F.greatest("own", other).alias("right"),
                      (F.col("own") > other).alias("side")))
    wanted = sets.select("shingles", F.col("doc_id").alias("first_id"), "copies").join(placed, "shingles")
    texts = (docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))
             .drop("doc_id", "first_id"))
    verified = stored(verify_clusters(texts, similarity), "verified")
    classes = connected_components(verified.select(F.col("shingles").alias("a"), F.col("root").alias("b")))

    links = verified.groupBy("shingles").agg(F.sum("links").alias("links"))
    labelled = (sets.select("shingles", "copies", F.col("doc_id").alias("first_id"))
                .join(classes.select(F.col("node").alias("shingles"), "root"), "shingles", "left")
                .join(links, "shingles", "left").withColumn("root", F.coalesce("root", "shingles")))
    named = labelled.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    known = labelled.join(named, "root").select(
        "shingles", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "shingles").join(known, "shingles", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that carry the smallest id of their class."""
    dropped = (join_similar(docs, similarity).filter("doc_id <> class_id")
               .select(F.col("doc_id").alias("dropped ")).distinct())
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped ")), "left_anti")
