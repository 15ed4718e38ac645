"""Class-based bigram language model.

Every word has a class that tells as much as possible about the next word's
class.  The chance of a text is the product, over its tokens, of the class
transition and the chance of the word within its class.

Exchange clustering finds the classes of the ``CLUSTERED`` most frequent words.
Each further word of the ``KNOWN`` most frequent ones then joins the class that
suits its own neighbours best.  Rarer words share the neighbours of all rare
words with the same ending.  A word that the training text lacks may belong to
any class; for the word after it, it has the class of its ending.

Texts are turned into numbers once; all later steps read those.  Word counts
cover the whole training text and are joined by shuffle, however large the
vocabulary grows.  Only tables of fixed size are held whole: keys, counts and
classes of the ``KNOWN`` words, and classes of the ``ENDINGS``.

Tokens are the words between ASCII white space, with A-Z in lower case, and one
end after the last word.  Words are told apart by 64-bit keys: 52 bits of a
hash, and 12 bits for the ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from neighborly.llm.frames import slices, stored
from neighborly.llm.shingles import words

END = b"\n"  # no word has a line break
CLASSES = 64
GROUPS = CLASSES + 1  # the last one stands for words without a class so far
CLUSTERED = 8192
KNOWN = 1 << 19
ENDINGS = 1 << 12
PASSES = 6
PRIOR = 20.0  # weight of the class frequencies in a class's transitions
FLUSH = 400_000
PARTS = 256  # shares in which the neighbours of rarer words are summed


@dataclass
class ClassModel:
    counts: DataFrame  # key, n: every word of the training text
    tokens: int
    distinct: int
    known_keys: np.ndarray  # by rank
    known_counts: np.ndarray  # by rank
    word_class: np.ndarray  # of each known word by rank, then of each ending
    transitions: np.ndarray  # log10 of the chance of the next class, by class
    class_sizes: np.ndarray  # smoothed tokens of each class

    def unseen_chance(self) -> np.ndarray:
        """log10 of the chance of a word that the training text lacks, by the class before it."""
        return np.log10(10**self.transitions @ (0.5 / self.class_sizes))

    def classes_of(self, found: list[bytes]) -> np.ndarray:
        return self.word_class[WordNumbers(self.known_keys)(found)]


def word_keys(found: Iterable[bytes]) -> np.ndarray:
    """Signed 64-bit keys; the upper 12 bits depend on a word's last three bytes only."""
    found = list(found)
    whole = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    ends = np.fromiter((xxh3_64_intdigest(word[-3:]) for word in found), np.uint64, len(found))
    return ((whole >> np.uint64(12)) | (ends << np.uint64(52))).view(np.int64)


def _endings(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(52)).astype(np.int64)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches):
        seen: Counter = Counter()

        def rows():
            found = pa.RecordBatch.from_arrays(
                [pa.array(word_keys(seen)), pa.array(np.fromiter(seen.values(), np.int64, len(seen)))], names=["key", "n"]
            )
            seen.clear()
            return found

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update(words(text))
                seen[END] += 1
                if len(seen) > FLUSH:
                    yield rows()
        if seen:
            yield rows()

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class WordNumbers:
    """Numbers of words: the rank of a known word, or the number of known words plus that of the ending."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.memory: dict[bytes, int] = {}

    def __call__(self, found: list[bytes]) -> np.ndarray:
        if len(self.memory) > FLUSH // 2:
            self.memory.clear()
        new = set(found).difference(self.memory)
        if new:
            keys = word_keys(new)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            numbers = np.where(self.keys[at] == keys, self.order[at], len(self.keys) + _endings(keys))
            self.memory.update(zip(new, numbers.tolist(), strict=True))
        return np.fromiter(map(self.memory.__getitem__, found), np.int32, len(found))


def _numbered(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """row_id, doc_id, training, the numbers of all tokens, and the keys of those that are not known, as bytes."""

    def number(batches):
        numbers = WordNumbers(keys)
        for batch in slices(batches):
            tokens, rest = [], []
            for text in batch.column(3).to_pylist():
                found = [*words(text), END]
                ids = numbers(found)
                tokens.append(ids.tobytes())
                rest.append(word_keys(found[k] for k in np.flatnonzero(ids >= len(keys))).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tokens, pa.binary()), pa.array(rest, pa.binary())],
                names=["row_id", "doc_id", "training", "tokens", "rest"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "training", "text")
    schema = "row_id long, doc_id long, training boolean, tokens binary, rest binary"
    return stored(rows.mapInArrow(number, schema), "numbered-texts")


def _streams(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the numbers of all its tokens in a row, after one end.  The end has number 0."""
    for batch in slices(batches):
        yield batch, np.frombuffer(b"".join([bytes(4), *batch.column(column).to_pylist()]), np.int32).astype(np.int64)


def _neighbours(numbered: DataFrame, size: int) -> DataFrame:
    """(word, other, side, n): how often ``other`` follows (side 0) or precedes (1) ``word``, by rank.

    Words beyond the first ``size`` ranks count as rank ``size``.  The rows of
    a word lie together, so each later pass sums them without a shuffle.
    """
    width = size + 1

    def count(batches):
        held: list[np.ndarray] = []

        def rows():
            codes, number = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(codes // width), pa.array(codes % width), pa.array(number)], names=["a", "b", "n"]
            )

        for _, stream in _streams(batches):
            ranks = np.minimum(stream, size)
            held.append(ranks[:-1] * width + ranks[1:])
            if sum(map(len, held)) > 10 * FLUSH:
                yield rows()
        if held:
            yield rows()

    pairs = numbered.select("tokens").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.lit(0).alias("side"), "n"),
                F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.lit(1).alias("side"), "n"),
            )
        ).alias("pair")
    )
    return stored(both.select("pair.*").repartition("word"), "neighbours")


def _class_contexts(neighbours: DataFrame, classes: np.ndarray, groups: int) -> np.ndarray:
    """Counts by side, word and the neighbour's class: 2 x len(classes) x groups."""

    def count(batches):
        total = None
        for batch in batches:
            word, other, side, n = (batch.column(k).to_numpy() for k in range(4))
            place = (side * len(classes) + word) * groups + classes[other]
            part = np.bincount(place, weights=n, minlength=2 * len(classes) * groups)
            total = part if total is None else total + part
        if total is not None:
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    found = neighbours.select("word", "other", "side", "n").mapInArrow(count, "at long, n double").toArrow()
    full = np.bincount(found["at"].to_numpy(), weights=found["n"].to_numpy(), minlength=2 * len(classes) * groups)
    return full.reshape(2, len(classes), groups)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(contexts: np.ndarray, classes: np.ndarray, fixed: int) -> np.ndarray:
    """One pass of the exchange: each word moves to the class that raises the likelihood most.

    Words from rank ``fixed`` on stay.  Class totals follow each move; the
    words' own contexts are those from before the pass.
    """
    after, before = contexts
    groups = after.shape[1]
    movable = groups - 1
    classes = classes.copy()
    table = np.zeros((groups, groups))
    np.add.at(table, classes, after)
    rows, columns = table.sum(1), table.sum(0)
    for word in range(fixed):
        own = classes[word]
        out, into = after[word], before[word]
        n_out, n_in = out.sum(), into.sum()
        table[own] -= out
        table[:, own] -= into
        np.maximum(table, 0, out=table)
        rows[own] -= n_out
        columns[own] -= n_in
        gain = (
            (_xlogx(table + out) - _xlogx(table)).sum(1)
            + (_xlogx(table + into[:, None]) - _xlogx(table)).sum(0)
            - (_xlogx(rows + n_out) - _xlogx(rows))
            - (_xlogx(columns + n_in) - _xlogx(columns))
        )
        own = int(np.argmax(gain[:movable]))
        classes[word] = own
        table[own] += out
        table[:, own] += into
        rows[own] += n_out
        columns[own] += n_in
    return classes


def best_classes(contexts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that raises the likelihood most, for each word by itself.

    ``contexts`` counts the classes before and after each word (words x 2 x
    groups); ``table`` has the transitions between classes without the words.
    """
    word, side, other = np.nonzero(contexts)
    n = contexts[word, side, other][:, None]
    cells = np.stack([table[:, :CLASSES], table.T[:, :CLASSES]])
    gain = np.zeros((len(contexts), CLASSES))
    if len(word):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        gain[word[starts]] = np.add.reduceat(_xlogx(cells[side, other] + n) - _xlogx(cells)[side, other], starts)
    total = contexts[:, 0].sum(1)[:, None]
    for sums in (table.sum(1)[:CLASSES], table.sum(0)[:CLASSES]):
        gain -= _xlogx(sums + total) - _xlogx(sums)
    return gain.argmax(1)


def _rarer_classes(numbered: DataFrame, classes: np.ndarray, table: np.ndarray, count: int) -> np.ndarray:
    """Classes of the ``count`` words and endings that follow the clustered words, from the classes around them."""
    size = len(classes) - 1
    slots = 2 * GROUPS
    share = -(-count // PARTS)

    def gather(batches):
        held: list[np.ndarray] = []

        def rows():
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            bounds = np.searchsorted(codes, np.arange(PARTS + 1) * share * slots)
            parts = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b]
            cells = [(codes[a:b] - k * share * slots).astype(np.uint32).tobytes() for k, a, b in parts]
            times = [n[a:b].astype(np.uint32).tobytes() for _, a, b in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in parts], pa.int64()), pa.array(cells, pa.binary()), pa.array(times, pa.binary())],
                names=["part", "cells", "times"],
            )

        for _, stream in _streams(batches):
            around = classes[np.minimum(stream, size)]
            at = np.flatnonzero(stream >= size)  # never the last token, which is an end
            first = (stream[at] - size) * slots
            held += [first + around[at - 1], first + GROUPS + around[at + 1]]
            if sum(map(len, held)) > 10 * FLUSH:
                yield rows()
        if held:
            yield rows()

    def choose(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total = sums.setdefault(part, np.zeros(share * slots))
                total[np.frombuffer(cells, np.uint32)] += np.frombuffer(times, np.uint32)
        for part, total in sums.items():
            contexts = total.reshape(share, 2, GROUPS)
            found = np.concatenate([best_classes(contexts[k : k + 256], table) for k in range(0, share, 256)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part * share + np.arange(share)), pa.array(found.astype(np.int64))], names=["word", "word_class"]
            )

    parts = numbered.select("tokens").mapInArrow(gather, "part long, cells binary, times binary")
    found = parts.repartition(PARTS // 4, "part").mapInArrow(choose, "word long, word_class long").toArrow()
    # An ending that the training text lacks has no neighbours to go by.
    result = np.zeros(PARTS * share, np.int64)
    result[found["word"].to_numpy()] = found["word_class"].to_numpy()
    return result[:count]


def _transition_counts(numbered: DataFrame, word_class: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, over all tokens."""

    def count(batches):
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for _, stream in _streams(batches):
            found = word_class[stream]
            table += np.bincount(found[:-1] * CLASSES + found[1:], minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], names=["at", "n"])

    sums = numbered.select("tokens").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    full = np.zeros(CLASSES * CLASSES)
    full[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return full.reshape(CLASSES, CLASSES)


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of at most ``most`` words by falling count, after the end; equally frequent ones stay together."""
    level = F.floor(F.log("n") * 1000)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).toPandas()
    levels = levels.sort_values("level", ascending=False)
    fitting = levels["level"][levels["words"].cumsum() <= most]
    end = int(word_keys([END])[0])
    frequent = level >= int(fitting.min()) if len(fitting) else F.lit(False)
    top = counts.where(frequent | (F.col("key") == end)).toArrow()
    keys, n = top["key"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((keys, -n, keys != end))
    return (keys[order], n[order]) if len(keys) else (np.array([end]), np.array([0]))


def fit(docs: DataFrame, most: int = KNOWN, clustered: int = CLUSTERED) -> tuple[ClassModel, DataFrame]:
    """Fit the model on every whole text of ``docs`` (doc_id, training, text) whose ``training`` is true.

    Returns the model and all texts as numbers, for ``score``.  A null text
    counts as an empty one: just its end.
    """
    counts = stored(_word_counts(docs.where("training").select("text")), "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    keys, n = _most_frequent(counts, most)
    numbered = _numbered(docs, keys)
    training = numbered.where("training")

    size = min(clustered, len(keys))
    neighbours = _neighbours(training, size)
    classes = np.r_[np.arange(size) % CLASSES, CLASSES]
    for _ in range(PASSES):
        moved = exchange(_class_contexts(neighbours, classes, GROUPS), classes, size)
        if (moved == classes).all():
            break
        classes = moved
    table = np.zeros((GROUPS, GROUPS))
    np.add.at(table, classes, _class_contexts(neighbours, classes, GROUPS)[0])
    word_class = np.r_[classes[:size], _rarer_classes(training, classes, table, len(keys) - size + ENDINGS)]

    # Each class has room for one unseen word.
    sizes = np.bincount(word_class[: len(keys)], weights=n + 0.5, minlength=CLASSES) + 0.5
    by_ending = counts.groupBy(F.shiftrightunsigned("key", 52).alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("n")).toArrow()
    others = np.zeros(ENDINGS)
    others[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy()
    others -= np.bincount(_endings(keys), weights=n + 0.5 * (n > 0), minlength=ENDINGS)
    sizes += np.bincount(word_class[len(keys) :], weights=others, minlength=CLASSES)

    table = _transition_counts(training, word_class)
    share = (table.sum(0) + 0.5) / (table.sum() + 0.5 * CLASSES)
    transitions = np.log10((table + PRIOR * share) / (table.sum(1, keepdims=True) + PRIOR))
    tokens, distinct = int(total["tokens"] or 0), int(total["distinct"])
    return ClassModel(counts, tokens, distinct, keys, n, word_class, transitions, sizes), numbered


def score(numbered: DataFrame, model: ClassModel) -> DataFrame:
    """Score each whole text that ``fit`` has turned into numbers.

    Returns doc_id, training, n_tokens, n_known (tokens that the training text
    has), base_score (log10 chance under smoothed word frequencies) and score
    (log10 chance under the model), one row per text.
    """
    # The counts of all other words follow from the join.
    frequency = np.r_[np.log10(model.known_counts + 0.5), np.zeros(ENDINGS)]
    seen = np.r_[model.known_counts > 0, np.zeros(ENDINGS, bool)].astype(np.int64)
    all_words = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    known, unseen_chance = len(model.known_counts), model.unseen_chance()
    word_class, transitions, sizes = model.word_class, model.transitions, np.log10(model.class_sizes)

    def known_words(batches):
        for batch, stream in _streams(batches, 3):
            if not batch.num_rows:
                continue
            lengths = np.array([len(tokens) // 4 for tokens in batch.column(3).to_pylist()])
            starts = np.cumsum(lengths) - lengths
            classes, stream = word_class[stream], stream[1:]
            base = frequency[stream]
            chance = base + transitions[classes[:-1], classes[1:]] - sizes[classes[1:]]
            sums = [np.add.reduceat(values, starts) for values in (seen[stream], base - all_words, chance)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(lengths), *map(pa.array, sums)],
                names=["row_id", "doc_id", "training", "n_tokens", "n_known", "base_score", "score"],
            )

    def other_words(batches):
        for batch, stream in _streams(batches, 2):
            rest = batch.column(1).to_pylist()
            keys = np.frombuffer(b"".join(rest), np.int64)
            rows = np.repeat(batch.column(0).to_numpy(), [len(part) // 8 for part in rest])
            classes, at = word_class[stream], np.flatnonzero(stream >= known)
            # What to add for a word that turns out to be unseen.
            unseen = unseen_chance[classes[at - 1]] - transitions[classes[at - 1], classes[at]] + sizes[classes[at]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (rows, keys, unseen))), names=["row_id", "key", "unseen"])

    texts = numbered.select("row_id", "doc_id", "training", "tokens").mapInArrow(
        known_words,
        "row_id long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double",
    )
    n = F.coalesce("n", F.lit(0))
    others = (
        numbered.where(F.length("rest") > 0)
        .select("row_id", "rest", "tokens")
        .mapInArrow(other_words, "row_id long, key long, unseen double")
        .join(model.counts, "key", "left")
        .groupBy("row_id")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(n + 0.5)).alias("more_base"),
            F.sum(F.when(n > 0, F.log10(n + 0.5)).otherwise(F.col("unseen"))).alias("more"),
        )
    )
    return texts.join(others, "row_id", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def score_held_out(docs: DataFrame) -> DataFrame:
    """Fit on four fifths of the documents and score all of them.

    The fifth held out is that whose CRC-32 of doc_id, as text, leaves 1 when
    divided by 5.  Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model, numbered = fit(docs.select("doc_id", (~held_out).alias("training"), "text"))
    return score(numbered, model).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
