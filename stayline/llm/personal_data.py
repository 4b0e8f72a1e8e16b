"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Entries in their usual form are found by patterns. A linear-chain conditional
random field finds those written in other ways: a phone number without its country, card
digits parted by dots, an address with ``(at)``. It sees the shapes of words, not the
words: which characters they consist of, and how many digits stand together. It is
trained on a small table of marked lines, and its best labelling (Viterbi) is computed
for many stretches of words at once. What it adds must still be plausible (check digit,
number ranges) and not overlap a plain entry.

Whole texts are searched. Only words with a digit, an ``@`` or an ``(at)`` can begin
an entry, so the field reads these and their neighbours. Positions count
Unicode characters. Null and empty texts have no findings, and repeated rows get
the same ones. Other columns pass through, but for one named ``findings``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm.text_blocks import NOT_SPACE, TextBlock, carried, map_blocks

KINDS = ("email", "ip", "card", "phone")
#: Labels: outside, then the first and the further words of each kind.
LABELS = 1 + 2 * len(KINDS)
REACH = 2
SAMPLE_ROWS = 10_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
_MARK = re.compile(r"<(/?)(" + "|".join(KINDS) + ")>")


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _valid_card(text: str) -> bool:
    """12 to 19 digits whose last one is the check digit."""
    digits = list(map(int, _digits(text)))
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _valid_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def plain_entries(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the entries in their usual form."""
    found = []
    free = 0  # an address begins after the one before it
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[free:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        free = at + 1
        if name:
            found.append((at - name, 0, match.end()))
            free = match.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _valid_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _valid_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def word_shape(word: str) -> str:
    """``x`` for letters, ``9`` for each digit, other marks as they are.

    Marks that only follow or quote the word are left out.
    """
    word = word[:80].rstrip(".,;:!?\"'%*#&$").lstrip("\"'")
    at = word.lower() in {"(at)", "[at]", "(dot)", "[dot]"}
    return word.lower() if at else "".join("9" * len(run) if run[0] in "0123456789" else "x" if run[0].isalpha() else run
                                           for run in _RUNS.findall(word))


def _features(shapes: list[str]) -> list[list[str]]:
    """The features of each word of a stretch: its shape, with and without the number
    of digits, its marks, and its neighbours' shapes."""
    out = []
    around = ["", *shapes, ""]
    for i, shape in enumerate(shapes, 1):
        marks = "".join(sorted(set(shape) - {"9"}))
        out.append(["always", f"shape {shape}", f"form {re.sub('9+', '9', shape)}", f"marks {marks} {shape.count('9')}", f"marks {marks}",
                    f"before {around[i - 1]}", f"after {around[i + 1]}", f"both {around[i - 1]} {shape}",
                    f"next {shape} {around[i + 1]}"])
    return out


@dataclass
class Tagger:
    """Weights per feature and label, and per label and following label.

    The last row of ``weights``, for unknown features, is zero.
    """

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, stretches: list[list[str]]) -> np.ndarray:
        """Score of each label for each word; all stretches have one length."""
        unknown = len(self.features)
        known = np.array([[[self.features.get(f, unknown) for f in word] for word in _features(shapes)]
                          for shapes in stretches])
        return sum(self.weights[known[:, :, k]] for k in range(known.shape[2]))

    def label(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each stretch of word shapes, found for all of one length at once."""
        labels: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(stretches)
        lengths = np.array([len(s) for s in stretches])
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            best = viterbi(self.scores([stretches[i] for i in same]), self.steps)
            for i, row in zip(same, best):
                labels[i] = row
        return labels


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best label sequence for each row of ``scores[row, word, label]``."""
    rows, length, _ = scores.shape
    best, came = scores[:, 0].copy(), []
    for t in range(1, length):
        ways = best[:, :, None] + steps
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[:, t]
    labels = np.zeros((rows, length), dtype=np.int64)
    labels[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        labels[:, t - 1] = came[t - 1][np.arange(rows), labels[:, t]]
    return labels


def _allowed() -> np.ndarray:
    """A further word of a kind follows only a word of that kind."""
    steps = np.zeros((LABELS, LABELS))
    for kind in range(len(KINDS)):
        inside = 2 + 2 * kind
        steps[:, inside] = -1e4
        steps[[inside - 1, inside], inside] = 0
    return steps


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _read_marks(line: str) -> tuple[list[str], list[int]]:
    """The word shapes of a marked line and their labels."""
    text, spans, opened = "", [], 0
    at = 0
    for mark in _MARK.finditer(line):
        text += line[at:mark.start()]
        at = mark.end()
        if mark[1]:
            spans.append((opened, len(text), KINDS.index(mark[2])))
        else:
            opened = len(text)
    text += line[at:]
    shapes, labels = [], []
    for word in re.finditer(r"[^\x20\x09-\x0D]+", text):
        kind = next((k for a, b, k in spans if word.start() < b and word.end() > a), None)
        first = kind is not None and not any(a < word.start() and k == kind for a, b, k in spans if word.start() < b)
        shapes.append(word_shape(word[0]))
        labels.append(0 if kind is None else 1 + 2 * kind + (not first))
    return shapes, labels


def fit_tagger(examples: DataFrame, rounds: int = 150, rate: float = 0.5, penalty: float = 0.1) -> Tagger:
    """Fit the field to ``examples(text)``, lines with entries marked ``<phone>...</phone>``.

    At most ``SAMPLE_ROWS`` lines are read, in order of their text. Null and blank lines teach nothing. The
    likelihood is raised by gradient steps of a size that adapts to each weight.
    """
    lines = [row["text"] for row in examples.select("text").where("text IS NOT NULL").orderBy("text")
             .limit(SAMPLE_ROWS).collect()]
    read = [pair for pair in map(_read_marks, lines) if pair[0]]
    features: dict[str, int] = {}
    for shapes, _ in read:
        for word in _features(shapes):
            for feature in word:
                features.setdefault(feature, len(features))
    groups = []  # lines of one length form one array
    for length in sorted({len(shapes) for shapes, _ in read}):
        same = [pair for pair in read if len(pair[0]) == length]
        groups.append((np.array([[[features[f] for f in word] for word in _features(shapes)] for shapes, _ in same]),
                       np.array([labels for _, labels in same])))
    weights, fixed = np.zeros((len(features) + 1, LABELS)), _allowed()
    steps = np.zeros((LABELS, LABELS))
    seen = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        slopes = [-penalty * weights, -penalty * steps]
        for known, labels in groups:
            scores, moves = weights[known].sum(axis=2), steps + fixed
            length = scores.shape[1]
            ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
            for t in range(1, length):
                ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            for t in range(length - 1, 0, -1):
                behind.insert(0, _log_sum(moves + (scores[:, t] + behind[0])[:, None, :], 2))
            whole = _log_sum(ahead[-1], 1)
            for t in range(length):
                gap = np.eye(LABELS)[labels[:, t]] - np.exp(ahead[t] + behind[t] - whole[:, None])
                for k in range(known.shape[2]):
                    np.add.at(slopes[0], known[:, t, k], gap)
                if t:
                    pair = np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :]
                                  - whole[:, None, None])
                    np.add.at(slopes[1], (labels[:, t - 1], labels[:, t]), 1)
                    slopes[1] -= pair.sum(axis=0)
        for value, slope, total in zip((weights, steps), slopes, seen):
            total += slope * slope
            value += rate * slope / np.sqrt(total)
    weights[-1] = 0
    return Tagger(features, weights, steps + fixed)


def _plausible(kind: int, text: str) -> bool:
    if "\n" in text:
        return False
    if kind == 0:
        return bool(re.search(r"[@]|[(\[]at[)\]]", text, re.IGNORECASE)) and bool(
            re.search(r"\w\.\w|[(\[]dot[)\]]", text, re.IGNORECASE))
    return (_valid_ip, _valid_card, lambda t: 7 <= len(_digits(t)) <= 15)[kind - 1](text)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the text of ``docs(text, ...)`` by ``findings``, ordered by start and kind.

    A finding has its kind, where it starts and ends (exclusive), and ``plain``,
    which tells entries in their usual form from those of the tagger.
    """
    kept, fields = carried(docs, "findings")
    trigger = np.zeros(256, dtype=bool)
    trigger[[*range(0x30, 0x3A), ord("@")]] = True

    def find(block: TextBlock) -> dict:
        data, rows = block.data, block.rows
        words = block.words(NOT_SPACE)
        marked = np.concatenate([[0], np.cumsum(trigger[data])])
        hit = marked[words.ends] > marked[words.starts]
        four = np.flatnonzero(words.ends - words.starts == 4)
        hit[four] |= np.isin(data[words.starts[four][:, None] + np.arange(4)].view("S4").ravel(), [b"(at)", b"[at]"])
        of = words.rows()
        findings: list[list] = [[] for _ in range(rows)]
        stretches, places = [], []
        letters = np.concatenate([[0], np.cumsum((block.raw & 0xC0) != 0x80)])  # characters before each byte
        at = np.flatnonzero(hit)
        texts = {int(r): block.raw[block.offsets[r]:block.offsets[r + 1]].tobytes().decode("utf-8", "replace")
                 for r in np.unique(of[at])}
        for row, text in texts.items():
            findings[row] = [(start, kind, end, True) for start, kind, end in plain_entries(text)]
        # words near a hit form a stretch; stretches of one text are further apart than that
        new = np.flatnonzero((np.diff(at, prepend=-9 * REACH) > 2 * REACH + 1) | (np.diff(of[at], prepend=-1) > 0))
        for first, last in zip(at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else []):
            row = of[first]
            low, high = max(first - REACH, words.bounds[row]), min(last + REACH + 1, words.bounds[row + 1])
            begin = letters[block.offsets[row]]
            spans = np.stack([letters[words.starts[low:high]], letters[words.ends[low:high]]], 1) - begin
            stretches.append([word_shape(texts[row][a:b]) for a, b in spans.tolist()])
            places.append((int(row), spans))
        for (row, spans), labels in zip(places, tagger.label(stretches)):
            for first in np.flatnonzero(labels % 2):
                last = first + 1
                while last < len(labels) and labels[last] == labels[first] + 1:
                    last += 1
                kind, text = int(labels[first] // 2), texts[row]
                start, end = int(spans[first, 0]), int(spans[last - 1, 1])
                while start < end and not (text[start].isalnum() or text[start] in "+("):
                    start += 1
                while end > start and not text[end - 1].isalnum() and not text[:end].lower().endswith(("(at)", "[at]")):
                    end -= 1
                if _plausible(kind, text[start:end]) and not any(start < b and end > a for a, _, b, _ in findings[row]):
                    findings[row].append((start, kind, end, False))
        flat = [f for row in findings for f in sorted(row)]
        start, kind, end, plain = zip(*flat) if flat else ((), (), (), ())
        items = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
             pa.array(plain, pa.bool_())], ["kind", "start", "end", "plain"])
        bounds = np.concatenate([[0], np.cumsum([len(row) for row in findings])])
        return {"findings": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)}

    return map_blocks(docs.select(*kept, "text"), "text", find, fields +
                      "findings array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>")
