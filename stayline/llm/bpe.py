"""Byte-pair encoding and decoding with a trie of distinct words.

The encoding of a word prefix is fixed by its last token: it is that token after
the encoding of what precedes it, and two tokens may stand side by side only if
merging their characters from scratch keeps them apart. So the distinct words of
a block of texts go into a trie, and a depth-first walk derives the last token
of each node from the nodes above it. Prefixes that many words share are encoded once.

Tokenizer files in the JSON format of the ``tokenizers`` library are read, for
models with an end-of-word mark: texts are split at added tokens, normalised
(NFC, white space, lower case), cut into words by the file's pattern and mapped
to byte characters. Null texts read as empty and have no tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stayline.llm.text_blocks import TextBlock, carried, map_blocks

_BLOCK_BYTES = 1 << 20
_CACHED_WORDS = 300_000


def byte_characters() -> list[str]:
    """The visible character that stands for each byte: Latin-1 letters and
    signs for themselves, the rest in order from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words and decodes ids by the tables of one tokenizer file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: token for token, i in self.ids.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = self.ids
        self.merged = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(pairs)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # white space by the Unicode property: Python's \\s has more characters
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: content for content, i in self.added.items()}
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.characters = byte_characters()
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges that build both tokens never join across them.

        Walks the merges next to the boundary back in time. A pair that met
        there would have merged if its rank came before the merges that took its
        members away; of equal ranks the left one goes first.
        """
        key = (left, right)
        if key not in self.apart:
            base = (-1, -1, -1)
            left_gone = right_gone = len(self.merged)
            while True:
                rank = self.merged.get((left, right))
                if rank is not None and rank < left_gone and rank <= right_gone:
                    self.apart[key] = False
                    break
                made_left, made_right = self.made.get(left, base), self.made.get(right, base)
                if made_left[0] == made_right[0] == -1:
                    self.apart[key] = True
                    break
                if made_left[0] > made_right[0]:
                    left_gone, _, left = made_left
                else:
                    right_gone, right, _ = made_right
        return self.apart[key]

    def learn(self, words: set[str]) -> None:
        """Encode the distinct ``words`` in one walk over their trie.

        Sorted words are the leaves of the trie in depth-first order: what a word
        shares with the one before it is the path already walked, whose states in
        ``last`` (the last token) and ``begin`` (where it begins) still hold.
        """
        ids, cached, check = self.ids.get, self.apart.get, self.stay_apart
        last, begin, before = [-1], [0], ""
        for path, word in sorted((self.visible(word), word) for word in words):
            size, shared = len(path), 0
            while shared < min(len(last) - 1, size - 1) and path[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], begin[shared + 1:]
            for stop in range(shared + 1, size + 1):
                start, mark = stop, self.end if stop == size else ""
                while True:  # exactly one token can end here
                    start -= 1
                    token = ids(path[start:stop] + mark)
                    if token is not None:
                        if not start:
                            break
                        fits = cached((last[start], token))
                        if fits or fits is None and check(last[start], token):
                            break
                if stop < size:
                    last.append(token)
                    begin.append(start)
            tokens = [token]
            while start:
                tokens.append(last[start])
                start = begin[start]
            self.known[word] = tuple(reversed(tokens))
            before = path

    def visible(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.characters.__getitem__, word.encode()))

    def words(self, text: str) -> list[str]:
        # lower case works on single characters: no special form at a word's end
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        parts = []  # of each text: lists of words, and ids of added tokens between them
        for text in texts:
            cut, at = [], 0
            for match in self.special.finditer(text):
                cut += [self.words(text[at:match.start()]), self.added[match[0]]]
                at = match.end()
            parts.append([*cut, self.words(text[at:] if at else text)])
        words = {w for text in parts for part in text if isinstance(part, list) for w in part}
        self.learn(words - self.known.keys())
        known = self.known.__getitem__
        return [list(chain.from_iterable(chain.from_iterable(map(known, part)) if isinstance(part, list) else (part,)
                                         for part in text)) for text in parts]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(specification: str) -> WordEncoder:
    return WordEncoder(specification)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` to ``docs(doc_id, text, ...)``; drops the text.

    The driver reads ``tokenizer_file`` and sends its content with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        specification = source.read()
    kept, fields = carried(docs, "ids", "decoded")

    def encode(block: TextBlock) -> dict:
        encoder, raw, cut = _encoder(specification), block.raw.tobytes(), block.offsets.tolist()
        ids = encoder.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])])
        return {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(map(encoder.decode, ids), pa.string())}

    return map_blocks(docs.select(*kept, "text"), "text", encode, fields + "ids array<int>, decoded string",
                      _BLOCK_BYTES)
