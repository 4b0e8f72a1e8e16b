"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where a token of either side ends at
the same byte, the text can be cut: the tokens between two neighbouring cuts form
a group that no smaller one explains. The cuts are found by divide and conquer. In an
interval between two known cuts, an end near the middle is looked up among the
other side's ends by bisection; if both share it, the interval falls into two
halves, and one that has no inner cut is a group. All intervals of a block
of texts take a step at once, so the depth is that of the longest text.

Tokens whose bytes overlap are linked. How often two token ids are linked in the
whole corpus tells which token of one vocabulary stands for which of the other.

The first tokenizer is a byte-level BPE file (JSON), the second a SentencePiece
model that writes a space before the text; the first therefore gets one too. Names
of special tokens inside a text are plain text. Null and empty texts, and texts that a
tokenizer changes (so that its tokens no longer spell them), have no tokens: all
their counts are 0 and their groups are ``''``. Rows may repeat; each is
aligned. Input columns with the name of an added one are replaced.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayline.llm.bpe import byte_characters
from stayline.llm.storage import stored
from stayline.llm.text_blocks import TextBlock, carried, map_blocks

#: Linked id pairs that are sent to the documents at once.
PAIRS_AT_ONCE = 2_000_000

_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANK = re.compile(r"\s{20000}")
_NEAR = (0, 1, -1, 2, -2, 3, -3, 4)
_ADDED = ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs")


class BytePairTokens:
    """Ids and byte lengths by a byte-level BPE file."""

    def __init__(self, specification: str):
        self.specification = specification
        model = json.loads(specification)["model"]
        value = {character: byte for byte, character in enumerate(byte_characters())}
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        tokens = [*value, *merges]  # in the order in which they are merged
        self.ids = np.array([model["vocab"][token] for token in tokens], dtype=np.int64)
        spelled = [bytes(map(value.__getitem__, token)) for token in tokens]
        self.encoding = tiktoken.Encoding("file", pat_str=_PIECES, special_tokens={},
                                          mergeable_ranks={token: rank for rank, token in enumerate(spelled)})
        self.lengths = np.zeros(self.ids.max() + 1, dtype=np.int64)
        self.lengths[self.ids] = [len(token) for token in spelled]

    @lru_cache(maxsize=1)
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.specification)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 20_000 and _LONG_BLANK.search(text):  # too deep for the faster encoder's pattern
            return np.array(self.library().encode(text, add_special_tokens=False).ids, dtype=np.int64)
        return self.ids[self.encoding.encode_ordinary(text)]


class PieceTokens:
    """Ids and byte lengths by a SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.processor.get_piece_size())
        self.pieces = [bytes([int(self.processor.id_to_piece(i)[3:-1], 16)]) if self.processor.is_byte(i)
                       else self.processor.id_to_piece(i).replace("▁", " ").encode() for i in every]
        self.lengths = np.array([len(piece) for piece in self.pieces], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), dtype=np.int64)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray):
    """For both sides, which tokens end where a token of the other side does.

    ``ends`` are the ascending byte positions at which the tokens end, and the
    tokens of text ``i`` are ``texts[i]:texts[i + 1]``. A text without tokens on one
    side has none on the other.
    """
    cut_a, cut_b = np.zeros(len(ends_a), dtype=bool), np.zeros(len(ends_b), dtype=bool)
    some = np.diff(texts_a) > 0
    low, high, low_b, high_b = texts_a[:-1][some], texts_a[1:][some], texts_b[:-1][some], texts_b[1:][some]
    cut_a[high - 1] = cut_b[high_b - 1] = True
    while True:
        # an inner cut needs two tokens on both sides
        open_ = np.flatnonzero((high - low > 1) & (high_b - low_b > 1))
        if not len(open_):
            return cut_a, cut_b
        low, high, low_b, high_b = low[open_], high[open_], low_b[open_], high_b[open_]
        middle = (low + high) // 2 - 1
        at, partner = np.full(len(low), -1), np.zeros(len(low), dtype=np.int64)
        search = np.arange(len(low))
        for step in _NEAR:  # from the middle outwards
            tried = middle[search] + step
            inside = (tried >= low[search]) & (tried < high[search] - 1)
            here, tried = search[inside], tried[inside]
            found = np.searchsorted(ends_b, ends_a[tried])
            same = ends_b[found] == ends_a[tried]
            at[here[same]], partner[here[same]] = tried[same], found[same]
            search = search[at[search] < 0]
        for i in search[(high - low)[search] > len(_NEAR)]:  # few: all inner ends at once
            tried = np.arange(low[i], high[i] - 1)
            found = np.searchsorted(ends_b, ends_a[tried])
            same = np.flatnonzero(ends_b[found] == ends_a[tried])
            if len(same):
                nearest = same[np.abs(tried[same] - middle[i]).argmin()]
                at[i], partner[i] = tried[nearest], found[nearest]
        halved = at >= 0
        at, partner = at[halved], partner[halved]
        cut_a[at] = cut_b[partner] = True
        low, high = (np.stack(x, 1).ravel() for x in ((low[halved], at + 1), (at + 1, high[halved])))
        low_b, high_b = (np.stack(x, 1).ravel() for x in ((low_b[halved], partner + 1), (partner + 1, high_b[halved])))


def linked_tokens(ends_a, ends_b, cut_a) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens whose bytes overlap."""
    last = np.searchsorted(ends_b, ends_a)  # the token that holds the last byte
    first = np.zeros_like(last)
    first[1:] = last[:-1] + cut_a[:-1]
    count = last - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, first[a] + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)


@lru_cache(maxsize=2)
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each number below ``size``, and which are used."""
    width = len(str(size))
    text = np.array([str(i) for i in range(size)], dtype=f"S{width}").view(np.uint8).reshape(size, width)
    return text, text != 0


def written_groups(ids_a, ids_b, cut_a, cut_b, texts_a, texts_b, size: int) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    place = np.concatenate([np.arange(len(ids_a)) + np.repeat(ends_b - sizes_b, sizes_a),
                            np.arange(len(ids_b)) + np.repeat(ends_a, sizes_b)])
    ids, marks = np.empty(len(place), dtype=np.int64), np.empty(len(place), dtype=np.uint8)
    ids[place] = np.concatenate([ids_a, ids_b])
    marks[place] = np.concatenate([np.where(cut_a, ord("|"), ord(",")), np.where(cut_b, ord(";"), ord(","))])
    digits, used = _digits(size)
    written = np.concatenate([digits[ids], marks[:, None]], axis=1)
    used = np.concatenate([used[ids], np.ones((len(ids), 1), dtype=bool)], axis=1)
    texts = texts_a + texts_b
    used[texts[1:][np.diff(texts) > 0] - 1, -1] = False  # no mark after a text's last group
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[texts]
    return pa.Array.from_buffers(pa.large_string(), len(texts) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(written[used])]).cast(pa.string())


@lru_cache(maxsize=1)
def _tokenizers(specification: str, model: bytes) -> tuple[BytePairTokens, PieceTokens]:
    return BytePairTokens(specification), PieceTokens(model)


def align_tokens(docs: DataFrame, byte_pair_file: str, piece_file: str) -> DataFrame:
    """Replace the text of ``docs(text, ...)`` by its aligned tokens.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``, ids of the first tokenizer
    before those of the second. ``pairs`` counts the links of each pair of ids,
    ``a`` and ``b``. The driver reads both files and sends their content along.
    """
    with open(byte_pair_file, encoding="utf-8") as source:
        specification = source.read()
    with open(piece_file, "rb") as source:
        model = source.read()
    kept, fields = carried(docs, *_ADDED)

    def align(block: TextBlock) -> dict:
        sides = _tokenizers(specification, model)
        raw, cut = block.raw.tobytes(), block.offsets.tolist()
        none = np.zeros(0, dtype=np.int64)
        ids: tuple[list, list] = ([], [])
        for start, end in zip(cut, cut[1:]):
            text = raw[start:end].decode("utf-8", "replace")
            made = [sides[0].encode(" " + text), sides[1].encode(text)] if text else [none, none]
            if text and sides[1].spell(made[1]) != b" " + raw[start:end]:  # byte pairs always spell the text
                made = [none, none]
            for side, m in zip(ids, made):
                side.append(m)
        texts_a, texts_b = (np.concatenate([[0], np.cumsum([len(m) for m in side])]).astype(np.int64) for side in ids)
        ids_a, ids_b = (np.concatenate(side) for side in ids)
        ends_a, ends_b = (np.cumsum(side.lengths[i]) for side, i in zip(sides, (ids_a, ids_b)))
        cut_a, cut_b = shared_cuts(ends_a, ends_b, texts_a, texts_b)
        a, b = linked_tokens(ends_a, ends_b, cut_a)
        row = np.repeat(np.arange(block.rows), np.diff(texts_a))
        size_a, size_b = (len(side.lengths) for side in sides)
        links, counts = np.unique((row[a] * size_a + ids_a[a]) * size_b + ids_b[b], return_counts=True)
        of, pair = np.divmod(links, size_a * size_b)
        bounds = np.searchsorted(of, np.arange(block.rows + 1))
        pairs = pa.StructArray.from_arrays([pa.array((pair // size_b).astype(np.int32)), pa.array((pair % size_b).astype(np.int32)),
                                            pa.array(counts)], ["a", "b", "n"])
        per_text = lambda values, texts: np.diff(np.concatenate([[0], np.cumsum(values)])[texts])
        return {"n_a": np.diff(texts_a), "n_b": np.diff(texts_b), "n_groups": per_text(cut_a, texts_a),
                "n_links": np.bincount(row[a], minlength=block.rows),
                "groups": written_groups(ids_a, ids_b, cut_a, cut_b, texts_a, texts_b, max(size_a, size_b)),
                "pairs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)}

    return map_blocks(docs.select(*kept, "text"), "text", align, fields +
                      "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                      "pairs array<struct<a: int, b: int, n: bigint>>")


def count_links(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Replace ``pairs`` by what the whole corpus says about a document's links.

    The count of a pair of ids is the number of links that hold it in all rows.
    ``count_sum`` adds it up over a document's links, and ``n_best`` counts the links
    to the first-side id, or one of those, that their second-side id is linked to
    most. Pairs number at most the product of two vocabularies, however large the
    corpus; they are sent to the documents in blocks of ``pairs_at_once``, so no
    link is shuffled.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("pairs"))
    totals = links.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy(F.col("b").alias("_b")).agg(F.max("total").alias("highest"))
    counts = stored(totals.join(highest, F.col("b") == F.col("_b"))
                    .select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best")), "pairs")
    blocks = max(1, math.ceil(counts.count() / pairs_at_once))
    part = F.pmod(F.xxhash64("a", "b"), F.lit(blocks))
    found = None
    for number in range(blocks):
        known = links.join(F.broadcast(counts.where(part == number)), ["a", "b"]).groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("total")).alias("count_sum"))
        found = known if found is None else found.unionByName(known)
    scores = found.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "n_best", "count_sum").join(scores, "_row", "left").drop("_row").na.fill(
        0, ["n_best", "count_sum"])
