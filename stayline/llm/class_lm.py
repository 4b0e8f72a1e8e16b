"""Language-model scores from class-based word bigrams.

Every word belongs to a class. A text's probability is the product, over its
words and the end of the text, of a class transition and a word emission:
``P(class | previous class) * P(word | class)``. Exchange clustering finds the
classes: it moves one unit at a time to the class that raises the likelihood of
the observed transitions most. Frequent words are units of their own; all other
words first join the unit of their ending. Then each of them moves to the class that
fits its neighbours best, unless it is too rare for them to outweigh its ending.

Word counts cover every training text. Words with at least a 2**-20 share of
all tokens, of which there can be no more than 2**20, are looked up inside the
scan. Counts and classes of the rarer words are joined on the word; as the previous
word, such a word stands for the class of its ending.

Tokens are words between ASCII white space with A-Z lower-cased, and one end
token per text. Null texts read as empty and consist of the end token. Repeated
rows are scored one by one. Without training texts every word is unseen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import stored
from stayline.llm.text_blocks import NOT_SPACE, TextBlock, carried, mix, text_blocks

CLASSES = 64
HEAD_SHARE = 2.0 ** -20
UNIT_SHARE = 2.0 ** -13
ENDINGS = 256
_END = mix(np.array([0x656E64], dtype=np.uint64))[0]
_BUFFERED = 2_000_000


def _tokens(block: TextBlock):
    """Words, their hashes and the group of their last two bytes."""
    words = block.words(NOT_SPACE)
    data, ends = block.data.astype(np.uint32), words.ends
    before = np.where(ends - words.starts > 1, data[ends - 2], 0) if len(ends) else ends
    group = ((data[ends - 1] * np.uint32(257) + before.astype(np.uint32)) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return words, words.hashes(), group.astype(np.int32)


def _merge(parts):
    words, groups, counts = (np.concatenate(x) for x in zip(*parts))
    found, first, inverse = np.unique(words, return_index=True, return_inverse=True)
    return found, groups[first], np.bincount(inverse, counts, len(found)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` for each distinct token; ``word`` is a 64-bit hash.

    Tasks merge their counts before the shuffle and hold a bounded number of
    distinct words at a time.
    """
    def count(batches):
        parts, held = [], 0

        def emit():
            word, ending, n = _merge(parts)
            return pa.RecordBatch.from_pydict({"word": pa.array(word.view(np.int64)),
                                               "ending": pa.array(ending), "n": pa.array(n)})

        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                _, hashes, group = _tokens(block)
                parts.append(_merge([(np.append(hashes, _END), np.append(group, np.int32(-1)),
                                      np.append(np.ones(len(hashes)), block.rows))]))
                held += len(parts[-1][0])
                if held > _BUFFERED:
                    parts = [_merge(parts)]
                    held = len(parts[0][0])
                    if held > _BUFFERED // 2:
                        yield emit()
                        parts, held = [], 0
        if parts:
            yield emit()

    return (texts.select("text").mapInArrow(count, "word bigint, ending int, n bigint")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Units:
    """Frequent words, sorted by hash, then one unit per ending and the end."""

    words: np.ndarray

    def __len__(self) -> int:
        return len(self.words) + ENDINGS + 1

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.words) + endings)

    def sequence(self, words, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Units of a block in order, an end before the first text and after each."""
        rows = words.block.rows
        out = np.full(len(hashes) + rows + 1, len(self) - 1)
        out[np.arange(len(hashes)) + words.rows() + 1] = self.of(hashes, endings)
        return out


def transitions(texts: DataFrame, units: Units, state: np.ndarray) -> np.ndarray:
    """How often each state of a unit follows each other state, over all of ``texts``."""
    size = int(state.max()) + 1

    def count(batches):
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                chain = state[units.sequence(*_tokens(block))]
                total += np.bincount(chain[:-1] * size + chain[1:], minlength=size * size)
        found = np.flatnonzero(total)
        for at in range(0, len(found), 1 << 16):
            part = found[at:at + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"pair": pa.array(part), "n": pa.array(total[part])})

    table = (texts.select("text").mapInArrow(count, "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.zeros(size * size)
    matrix[table["pair"].to_numpy()] = table["n"].to_numpy()
    return matrix.reshape(size, size)


def classes_by_neighbours(texts: DataFrame, units: Units, member: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``(word, n, class)`` for each word that is no unit of its own.

    ``joint`` counts the transitions between the classes ``member`` of the units.
    Leaving the class of its ending costs a word as much as naming another class.
    """
    width, core = len(joint), len(units.words)
    smooth = joint + 0.5
    before = np.log(smooth / smooth.sum(axis=1, keepdims=True)) - np.log(smooth.sum(axis=0))
    after = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T
    before[:, member[-1]] = -1e6  # the end keeps its class to itself

    def neighbours(batches):
        parts, held = [], 0

        def emit():
            word, other, pair = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(word, kind="stable")
            word, first = np.unique(word[order], return_index=True)
            ends = pa.array(np.append(first, len(order)).astype(np.int32))
            return pa.RecordBatch.from_pydict({
                "word": pa.array(word.view(np.int64)), "other": pa.array(other[order][first]),
                "pairs": pa.ListArray.from_arrays(ends, pa.array(pair[order]))})

        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                words, hashes, endings = _tokens(block)
                chain = units.sequence(words, hashes, endings)
                at = np.arange(len(hashes)) + words.rows() + 1
                rest = chain[at] >= core
                at, chain = at[rest], member[chain]
                parts.append((hashes[rest], chain[at].astype(np.int16),
                              (chain[at - 1] * width + chain[at + 1]).astype(np.int16)))
                held += len(at)
                if held > _BUFFERED:
                    yield emit()
                    parts, held = [], 0
        if held:
            yield emit()

    def choose(batches):
        kept = None  # the last word, which may go on in the next batch

        def result(word, other, n, gain):
            gain[np.arange(len(word)), other] += np.log(width)
            return pa.RecordBatch.from_pydict({"word": pa.array(word), "n": pa.array(n),
                                               "class": pa.array(gain.argmax(axis=1).astype(np.int32))})

        for batch in batches:
            if not batch.num_rows:
                continue
            word, other = batch.column("word").to_numpy(), batch.column("other").to_numpy()
            pairs = batch.column("pairs")
            n = pairs.value_lengths().to_numpy().astype(np.int64)
            new = np.append(True, word[1:] != word[:-1])
            of = np.repeat(np.cumsum(new) - 1, n)
            previous, following = np.divmod(pairs.flatten().to_numpy().astype(np.int64), width)
            words = int(new.sum())
            gain = sum(np.bincount(of * width + side, minlength=words * width).reshape(words, width) @ table
                       for side, table in ((previous, before), (following, after)))
            word, other, n = word[new], other[new], np.bincount(of, minlength=words)
            if kept is not None:
                if kept[0][0] == word[0]:
                    n[0] += kept[2][0]
                    gain[0] += kept[3][0]
                else:
                    yield result(*kept)
            if words > 1:
                yield result(word[:-1], other[:-1], n[:-1], gain[:-1])
            kept = word[-1:], other[-1:], n[-1:], gain[-1:]
        if kept is not None:
            yield result(*kept)

    return (texts.select("text").mapInArrow(neighbours, "word bigint, other smallint, pairs array<smallint>")
            .repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word bigint, n bigint, class int"))


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_classes(follows: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Assign each unit to a class; the last unit, the end, has one of its own.

    ``follows[i, j]`` counts unit ``j`` after unit ``i``. A pass visits the units
    by falling frequency; the search ends when a pass moves none.
    """
    size = len(follows)
    order = np.argsort(-follows.sum(axis=0), kind="stable")
    order = order[order != size - 1]
    free = max(1, classes - 1)
    member = np.zeros(size, dtype=np.int64)
    member[order] = np.arange(len(order)) % free
    member[-1] = free
    width = free + 1
    hot = np.eye(width)[member]
    joint = hot.T @ follows @ hot
    least = 1e-9 + 1e-12 * float(_entropy(follows.sum()))  # more than rounding can feign
    moved = 1
    while moved:
        moved = 0
        for u in order:
            after = np.bincount(member, follows[u], width)
            before = np.bincount(member, follows[:, u], width)
            own, now = follows[u, u], member[u]
            if not after.sum() + before.sum():
                continue
            after[now] -= own
            before[now] -= own
            joint[now] -= after
            joint[:, now] -= before
            joint[now, now] -= own
            diagonal = joint.diagonal()
            gain = (_entropy(joint + after).sum(axis=1) - _entropy(joint).sum(axis=1)
                    + _entropy(joint + before[:, None]).sum(axis=0) - _entropy(joint).sum(axis=0)
                    - _entropy(diagonal + after) - _entropy(diagonal + before) + _entropy(diagonal)
                    + _entropy(diagonal + after + before + own))
            for total, more in ((joint.sum(axis=1) + before, after.sum() + own),
                                (joint.sum(axis=0) + after, before.sum() + own)):
                gain -= _entropy(total + more) - _entropy(total)
            best = int(gain[:free].argmax())
            if gain[best] <= gain[now] + least:
                best = now
            member[u] = best
            moved += best != now
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += own
    return member


@dataclass
class ClassModel:
    """``counts`` holds all training words; the arrays describe the frequent ones.

    ``classes`` has the class of each unit: the frequent words, endings and the end.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    head: np.ndarray
    head_counts: np.ndarray
    units: Units
    classes: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def fit_class_model(texts: DataFrame, classes: int = CLASSES) -> ClassModel:
    """Learn from every row of ``texts(text)``."""
    counts = stored(word_counts(texts), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    core = counts.filter((F.col("n") >= size.tokens * UNIT_SHARE) & (F.col("ending") >= 0)).toArrow()
    units = Units(np.sort(core["word"].to_numpy().view(np.uint64)))
    follows = transitions(texts, units, np.arange(len(units)))
    member = exchange_classes(follows, classes)
    width = int(member.max()) + 1
    hot = np.eye(width)[member]
    others = classes_by_neighbours(texts, units, member, hot.T @ follows @ hot)
    own = texts.sparkSession.createDataFrame(pa.table({
        "word": pa.array(np.append(units.words, _END).view(np.int64)),
        "class": pa.array(np.append(member[:len(units.words)], member[-1]).astype(np.int32))}))
    counts = stored(others.unionByName(counts.join(F.broadcast(own), "word").select("word", "n", "class")), "word-classes")

    head = counts.filter((F.col("n") >= size.tokens * HEAD_SHARE) | (F.col("class") == int(member[-1]))).toArrow()
    hashes = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, n, of = hashes[order], head["n"].to_numpy()[order], head["class"].to_numpy()[order]
    endings = member[len(units.words):]
    units, member = Units(hashes), np.concatenate([of, endings])

    # rarer words are taken to follow the same classes as the frequent words of their class
    rare = np.arange(len(units)) >= len(hashes)
    rare[-1] = False
    joint = transitions(texts, units, np.append(member + width * rare, 2 * width - 1))
    joint = (joint[:width] + joint[width:])[:, :width]
    total = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = (np.bincount(total["class"], total[c].astype(float), width) for c in ("n", "words"))
    joint = (joint + 1e-3) * (tokens / (joint + 1e-3).sum(axis=0))
    transition = np.log10((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * width))
    emission = -np.log10(tokens + 0.5 * (words + 1))
    return ClassModel(counts, int(size.tokens), int(size.words), hashes, n, units, member, transition, emission)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Scores for every row of ``docs(doc_id, text, ...)``; the text is dropped.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``unigram_score`` (smoothed
    word counts alone) and ``score``, both as log10 probabilities.
    """
    kept, fields = carried(docs, "n_tokens", "n_known", "train_tokens", "unigram_score", "score")
    head, head_counts, units = model.head, model.head_counts, model.units
    member, step = model.classes, model.transition + model.emission
    width = len(step)
    end_count = int(head_counts[head == _END].sum())
    scale = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))

    def scan(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                words, hashes, endings = _tokens(block)
                rows, n = words.rows(), block.rows
                at = np.searchsorted(head, hashes)
                at[at == len(head)] = 0
                known = head[at] == hashes if len(head) else np.zeros(len(hashes), bool)
                chain = member[units.sequence(words, hashes, endings)]
                steps = step[chain[:-1], chain[1:]]
                place = np.arange(len(hashes)) + rows
                steps[place[~known]] = 0.0  # added once their classes are known
                edges = words.bounds + np.arange(n + 1)
                sums = np.concatenate([[0.0], np.cumsum(steps)])
                seen = np.log10(0.5 + end_count) + np.bincount(
                    rows[known], np.log10(head_counts[at[known]] + 0.5), minlength=n)
                rare = np.flatnonzero(~known)
                pair = chain[place[rare]] * width + chain[place[rare] + 1]
                order = np.lexsort((pair, hashes[rare], rows[rare]))
                of, word, pair = rows[rare][order], hashes[rare][order], pair[order]
                new = np.ones(len(of), dtype=bool)
                new[1:] = (of[1:] != of[:-1]) | (word[1:] != word[:-1]) | (pair[1:] != pair[:-1])
                start = np.flatnonzero(new)
                ends = pa.array(np.searchsorted(of[start], np.arange(n + 1)).astype(np.int32))
                tail = pa.StructArray.from_arrays(
                    [pa.array(word[start].view(np.int64)), pa.array(pair[start].astype(np.int32)),
                     pa.array(np.diff(np.append(start, len(of))))], ["word", "pair", "times"])
                yield pa.RecordBatch.from_pydict({
                    "carried": batch.column("carried").slice(first, n),
                    "row": batch.column("row").slice(first, n),
                    "n_tokens": pa.array(words.counts + 1),
                    "known": pa.array(np.bincount(rows[known], minlength=n) + (end_count > 0)),
                    "seen": pa.array(seen),
                    "steps": pa.array(np.diff(sums[edges])),
                    "tail": pa.ListArray.from_arrays(ends, tail)})

    schema = (f"carried struct<{fields.rstrip(', ')}>, row bigint, n_tokens bigint, known bigint, seen double, "
              "steps double, tail array<struct<word:bigint,pair:int,times:bigint>>")
    scanned = stored(docs.select(F.struct(*kept).alias("carried"), "text",
                                 F.monotonically_increasing_id().alias("row")).mapInArrow(scan, schema), "scan")
    times, pair = F.col("rare.times"), F.col("rare.pair")
    # unseen words have the class of their ending
    at = F.coalesce(pair - pair % width + F.col("class"), pair)
    rare = (scanned.select("row", F.explode("tail").alias("rare"))
            .join(model.counts, F.col("rare.word") == F.col("word"), "left")
            .groupBy("row").agg(F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_seen"),
                                F.sum(times * F.get(F.lit(step.ravel()), at)).alias("rare_steps"),
                                F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    return scanned.drop("tail").join(rare, "row", "left").select(
        "carried.*", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (seen - F.col("n_tokens") * scale).alias("unigram_score"),
        (seen + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"))
