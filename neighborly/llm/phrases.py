"""Phrase collocations mined with stripes.

A stripe belongs to a prefix of words and counts every word that follows it.
Tasks count the stripes of their own texts, and the stripes of one prefix are
then merged by adding them up element by element.  The empty prefix comes first:
its stripe holds the words themselves, and its total is the number of tokens.
Stripes of one word follow, then of two, up to one word less than the longest
phrase; the last two lengths share a pass.  So the entry "d" in the stripe of
"a b c" is the count of "a b c d", and the largest entry of a stripe tells
whether a longer phrase makes its prefix superfluous.

A phrase can only be frequent if its first and its last words are, so each pass
counts just those places whose prefix and whose following words were frequent in
the pass before.  A bit table of fixed size tells tasks which phrases were.  Two
phrases may share a bit; that costs some counting but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from neighborly.llm.frames import slices, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
BITS = 1 << 26  # size of the bit table: 8 MB
TOKENS = 1 << 20  # tokens that a task counts at a time
HOT_SHARE = 1000  # a prefix with more than one in so many tokens has its stripe split
PARTS = 256  # into so many parts, by the following word

# Bytes that end a piece become ".", and tabs become spaces.
_PLAIN = bytes.maketrans(b".,;:!?\n\v\f\r\t", b".......... ")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
# A stripe's words and counts travel as text with spaces between, which takes half the room of arrays.
STRIPES = "lang string, prefix string, part int, words string, counts string"
ENTRIES = "lang string, prefix string, word string, count long, code long"


class Numbers(dict):
    """Numbers words in the order in which they come; the end of a piece is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _codes(words) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _extended(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of phrases with one more word."""
    mixed = codes * _FACTORS[0] + words
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[1]
    return mixed ^ (mixed >> np.uint64(29))


def _marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def stripes_of(
    texts: list[tuple[str, bytes]], depths: Sequence[int], bits: np.ndarray | None, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Stripes of all prefixes of ``depths`` words that may be frequent, from some (lang, text) pairs.

    ``bits`` marks the frequent phrases of the least of ``depths`` words.
    """
    numbers, langs = Numbers(), sorted({lang for lang, _ in texts})
    tokens, starts = [], []
    for lang, code in zip(langs, _codes(langs), strict=True):
        joined = b".".join([text for name, text in texts if name == lang])
        # Only spaces are left as white space, so split() cuts exactly there.
        found = joined.lower().translate(_PLAIN).replace(b".", b" . ").split()
        tokens.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        tokens.append(np.zeros(1, np.int64))
        starts.append(np.full(len(found) + 1, code))
    owners, size = np.concatenate(starts), sum(map(len, starts))
    ids = np.concatenate([*tokens, np.zeros(max(depths) + 1, np.int64)])
    codes, words = _codes(numbers), pa.array(list(numbers), pa.binary()).cast(pa.string())
    names = dict(zip(_codes(langs).tolist(), langs, strict=True))
    prefix, frequent = owners, ids[:size] > 0
    for k in range(depths[0]):
        prefix = _extended(prefix, codes[ids[k : k + size]])
        frequent &= ids[k : k + size] > 0
    if depths[0]:
        frequent &= _marked(bits, prefix)
    widely = np.isin(prefix, hot) if depths[0] else np.ones(size, bool)
    for depth in depths:
        if depth:
            # The phrases one word further on must be frequent, too.
            frequent = frequent & np.append(frequent[1:], False)
        at = np.flatnonzero(frequent)
        if depth > depths[0]:
            prefix = _extended(prefix, codes[ids[depth - 1 : depth - 1 + size]])
        _, first, counts = np.unique(_extended(prefix[at], codes[ids[at + depth]]), return_index=True, return_counts=True)
        at = at[first]
        following = ids[at + depth]
        part = np.where(widely[at], codes[following] % np.uint64(PARTS), 0).astype(np.int32)
        order = np.lexsort((part, prefix[at]))
        at, following, counts, part = at[order], following[order], counts[order], part[order]
        new = np.ones(len(at), bool)
        new[1:] = (prefix[at][1:] != prefix[at][:-1]) | (part[1:] != part[:-1])
        heads = np.flatnonzero(new)
        ends = pa.array(np.append(heads, len(at)).astype(np.int32))
        spelled = [words.take(pa.array(ids[at[heads] + k])) for k in range(depth)]

        def joined(values: pa.Array) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(ends, values), " ")

        columns = {
            "lang": pa.array([names[code] for code in owners[at[heads]].tolist()], pa.string()),
            "prefix": pc.binary_join_element_wise(*spelled, " ") if depth else pa.array([""] * len(heads), pa.string()),
            "part": pa.array(part[heads]),
            "words": joined(words.take(pa.array(following))),
            "counts": joined(pa.array(counts).cast(pa.string())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _count(docs: DataFrame, depths: Sequence[int], bits, hot: list[int]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    split = np.array(hot, np.int64).astype(np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                held.append((lang, text))
                size += len(text)
                if size > 6 * TOKENS:  # bytes; a word and its space take about six
                    yield from stripes_of(held, depths, shared.value, split)
                    held, size = [], 0
        if held:
            yield from stripes_of(held, depths, shared.value, split)

    return docs.mapInArrow(counted, STRIPES)


def _merge(stripes: DataFrame, min_count: int) -> DataFrame:
    """Add up the stripes of each prefix; entries below ``min_count`` become one without a word."""
    keys = ["lang", "prefix", "word"]

    def entries(batch: pa.RecordBatch) -> pa.Table:
        words = pc.split_pattern(batch.column("words"), " ")
        owner = pc.list_parent_indices(words)
        return pa.table(
            {
                "lang": batch.column("lang").take(owner),
                "prefix": batch.column("prefix").take(owner),
                "word": words.flatten(),
                "count": pc.split_pattern(batch.column("counts"), " ").flatten().cast(pa.int64()),
            }
        )

    def finished(table: pa.Table) -> pa.RecordBatch:
        often = pc.greater_equal(table["count"], min_count)
        rest = table.filter(pc.invert(often)).group_by(keys[:2]).aggregate([("count", "sum")])
        table = table.filter(often)
        code = _codes(table["lang"].to_pylist())
        phrases = [(f"{a} {b}" if a else b).split(" ") for a, b in zip(*(table[k].to_pylist() for k in keys[1:]), strict=True)]
        lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
        for k in range(lengths.max(initial=0)):
            longer = np.flatnonzero(lengths > k)
            code[longer] = _extended(code[longer], _codes([phrases[at][k] for at in longer.tolist()]))
        columns = [*(table[k].combine_chunks() for k in keys), table["count"].combine_chunks(), pa.array(code.view(np.int64))]
        nothing = pa.nulls(len(rest))
        others = [rest["lang"], rest["prefix"], nothing.cast(pa.string()), rest["count_sum"], nothing.cast(pa.int64())]
        names = [*keys, "count", "code"]
        both = pa.concat_tables([pa.table(columns, names), pa.table(others, names)]).combine_chunks()
        return both.to_batches() if len(both) else []

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the stripe that the next batch may go on with
        for batch in slices(batches):
            table = entries(batch)
            table = pa.concat_tables([held, table]) if held is not None else table
            table = table.group_by(keys).aggregate([("count", "sum")]).rename_columns([*keys, "count"])
            last = batch.num_rows - 1
            goes_on = pc.and_(
                pc.equal(table["lang"], batch.column("lang")[last]), pc.equal(table["prefix"], batch.column("prefix")[last])
            )
            held = table.filter(goes_on)
            yield from finished(table.filter(pc.invert(goes_on)))
        if held is not None:
            yield from finished(held)

    dealt = stripes.repartition("lang", "prefix", "part").sortWithinPartitions("lang", "prefix", "part")
    return dealt.mapInArrow(merged, ENTRIES)


def _bit_table(entries: DataFrame) -> np.ndarray:
    """The bits of all phrases; its size doesn't depend on their number."""
    place = F.col("code").bitwiseAND(BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    rows = entries.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, text: str, lang: str, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases found at least ``min_count`` times, and the number of words in each lang.

    The first has lang, phrase, size (words) and count, the second lang and n.
    """
    docs = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    bits, hot, found, totals, limit = None, [], [], None, 0
    passes = [(depth,) for depth in range(max_words)]
    if max_words > 3:
        passes[-2:] = [(max_words - 2, max_words - 1)]
    for depths in passes:
        merged = stored(_merge(_count(docs, depths, bits, hot), min_count), f"stripes-{depths[0]}")
        if totals is None:
            totals = merged.groupBy("lang").agg(F.sum("count").alias("n"))
            limit = (totals.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
        entries = merged.where(F.col("word").isNotNull())
        phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
        found.append(entries.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), "count"))
        if depths is not passes[-1]:
            bits = _bit_table(entries)
            # At most HOT_SHARE phrases of one length can be this frequent.
            hot = [row.code for row in entries.where(F.col("count") > limit).select("code").collect()]
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


def _words(phrase: Column, start: int | Column, size: int | Column) -> Column:
    start, size = (x if isinstance(x, Column) else F.lit(x) for x in (start, size))
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def score_cuts(cuts: DataFrame) -> DataFrame:
    """Add score, floor(1000 * a * n / (l * r)), in 38-digit decimals."""
    a, n, left, right, thousand = (x.cast("decimal(38,0)") for x in (*map(F.col, "anlr"), F.lit(1000)))
    whole = cuts.withColumn("_over", thousand * a * n).withColumn("_under", left * right)
    return whole.withColumn("score", F.expr("_over div _under")).drop("_over", "_under")


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """The phrases of each lang whose words attract each other most.

    Texts are put in lower case (A-Z), cut at ``.,;:!?`` and line ends, and
    split at spaces and tabs.  A phrase of 2 to ``max_words`` words found ``a``
    times is cut in two where its parts, found ``l`` and ``r`` times, explain
    it best: score = floor(1000 * a * n / (l * r)) is smallest there, n being
    the number of words of the lang.  Phrases that always stand inside the same
    longer one are left out.

    Returns lang, rank, phrase, a, l, r, n and score, ranked by score, then by
    count, then by phrase.  A null text counts as empty and a null lang as
    ``und``; repeated rows count each time.  Without a frequent phrase there are
    no rows.  Texts of any length are read whole.
    """
    phrases, totals = count_phrases(docs, text, lang, min_count, max_words)
    longer = phrases.where(F.col("size") > 2)
    inner = longer.select("lang", _words(F.col("phrase"), 1, F.col("size") - 1).alias("phrase"), "count").unionByName(
        longer.select("lang", _words(F.col("phrase"), 2, F.col("size") - 1).alias("phrase"), "count")
    )
    # A longer phrase is never more frequent than one inside it, so the next longer ones decide.
    widest = inner.groupBy("lang", "phrase").agg(F.max("count").alias("widest"))
    candidates = (
        phrases.where(F.col("size") > 1)
        .join(widest, ["lang", "phrase"], "left")
        .where(F.col("widest").isNull() | (F.col("widest") < F.col("count")))
        .select("lang", "phrase", "size", F.col("count").alias("a"))
    )
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = phrases.select("lang", F.col("phrase").alias("start"), F.col("count").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    scored = (
        cuts.withColumn("start", _words(F.col("phrase"), 1, F.col("k")))
        .withColumn("rest", _words(F.col("phrase"), F.col("k") + 1, F.col("size")))
        .join(left, ["lang", "start"])
        .join(right, ["lang", "rest"])
        .join(totals, "lang")
    )
    best = score_cuts(scored).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))
    rows = best.select("lang", "phrase", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each of several parts keeps its own best ones first, so that no task ranks all phrases of a lang.
    part = F.pmod(F.hash("phrase"), F.lit(64))
    early = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    final = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = rows.withColumn("early", early).where(F.col("early") <= top).withColumn("rank", final.cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
