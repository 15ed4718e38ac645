"""Benchmark passages inside training documents.

Each benchmark item is compared with windows of its own size in words:

1. A window can only be similar to an item if they share a shingle, so windows
   are laid where a document has one of the item's shingles, aligned with it.
   All positions of every whole text are looked at.
2. Windows and items get SimHash fingerprints of their shingles, and only
   windows within ``RADIUS`` bits of the item that laid them go on.
3. These are compared exactly: the shingles that both share must make up
   ``SIMILARITY`` of all their shingles, each weighted by its length.

A shingle's vote in a fingerprint weighs the root of its length.  Then the angle
between two texts follows from their similarity: at 0.75 about 22 of 128 bits
differ, and up to 32 in texts of few shingles, with a standard deviation of 5.
Unrelated texts differ in 64.  So ``RADIUS`` keeps what is similar and drops most of
the rest.  Votes of words would not do: a few repeated words can turn half the
bits of a similar passage.  Their distance only tells how many words differ in
the passages found.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighborly.llm.frames import free_name

WIDTH = 5
SIMILARITY = 0.75
RADIUS = 54  # of the 128 bits in two 64-bit fingerprints


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingle_codes(words: Column) -> Column:
    """A hash for each run of five words, in order; short texts have one for all words."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WIDTH - 1)),
        lambda i: F.xxhash64(*(F.element_at(words, (i + k).cast("int")) for k in range(WIDTH))),
    )
    return F.when(F.size(words) >= WIDTH, runs).otherwise(
        F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    )


def shingle_texts(words: Column) -> Column:
    """The distinct shingles themselves."""
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (WIDTH - 1))),
        lambda i: F.concat_ws(" ", F.slice(words, i, WIDTH)),
    )
    return F.array_distinct(runs)


def _majority(codes: Column, votes: Column) -> Column:
    """64 bits, each the one that most of the ``votes`` have in their codes; a tie gives 0."""

    def bits(pair: Column) -> Column:
        def bit(at: Column) -> Column:
            balance = F.aggregate(
                F.arrays_zip(pair["codes"].alias("code"), pair["votes"].alias("vote")),
                F.expr("0L"),
                lambda total, x: total + F.when(F.getbit(x["code"], at) == 1, x["vote"]).otherwise(-x["vote"]),
            )
            return F.when(balance > 0, F.expr("1L")).otherwise(F.expr("0L"))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)), F.expr("0L"), lambda value, at: F.shiftleft(value, 1).bitwiseOR(bit(at))
        )

    # As an element of an array, the codes are computed once and not for each bit.
    return F.get(F.transform(F.array(F.struct(codes.alias("codes"), votes.alias("votes"))), bits), 0)


def simhash(words: Column) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit in the words' hashes."""
    return _majority(F.transform(words, lambda w: F.xxhash64(w)), F.transform(words, lambda w: F.expr("1L")))


def fingerprints(shingles: Column) -> Column:
    """Two 64-bit fingerprints of a set of shingles; a vote weighs the root of the shingle's length."""
    votes = F.transform(shingles, lambda text: F.round(F.sqrt(F.length(text)) * 1000).cast("bigint"))

    def codes(number: int) -> Column:
        return F.transform(shingles, lambda text: F.xxhash64(text, F.lit(number)))

    return F.array(_majority(codes(0), votes), _majority(codes(1), votes))


def differing_bits(ours: Column, theirs: Column) -> Column:
    return sum((F.bit_count(F.get(ours, k).bitwiseXOR(F.get(theirs, k))) for k in range(2)), F.lit(0))


def _letters(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, text: total + F.length(text))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Windows of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns doc_id, text_hash (of the whole text, to tell apart documents with
    one id), item_id, start (first word, from 0), n_words, distance (bits)
    and similarity: for each document and item the best window.  Copies of a
    row give one result.  Null, empty or blank texts and items match nothing.
    """
    items = (
        benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .withColumn("n_words", F.size("item_words"))
        .withColumn("item_hash", F.xxhash64("item_words"))
        .withColumn("item_fingerprint", fingerprints(shingle_texts(F.col("item_words"))))
    )
    anchors = items.select(
        "item_hash", "n_words", F.posexplode(shingle_codes(F.col("item_words"))).alias("offset", "code")
    ).distinct()
    positions = (
        docs.select("doc_id", F.col("text").alias("whole"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "whole", "words", F.posexplode(shingle_codes(F.col("words"))).alias("at", "code"))
    )
    start = F.greatest(F.lit(0), F.col("at") - F.col("offset"))
    windows = (
        positions.join(anchors, "code")
        .select(
            "doc_id",
            F.xxhash64("whole").alias("text_hash"),
            start.alias("start"),
            "item_hash",
            F.concat_ws(" ", F.slice("words", start + 1, F.col("n_words"))).alias("window"),
        )
        .distinct()
    )
    ours, theirs = shingle_texts(F.split("window", " ")), shingle_texts(F.col("item_words"))
    best = (
        windows.withColumn("fingerprint", fingerprints(ours))
        .join(items, "item_hash")
        .where(differing_bits(F.col("fingerprint"), F.col("item_fingerprint")) <= RADIUS)
        .withColumn("similarity", _letters(F.array_intersect(ours, theirs)) / _letters(F.array_union(ours, theirs)))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words", "window", "item_words")).alias("best"))
    )
    difference = simhash(F.split("best.window", " ")).bitwiseXOR(simhash(F.col("best.item_words")))
    return best.select(
        "doc_id",
        "text_hash",
        "item_id",
        (-F.col("best.col2")).alias("start"),
        "best.n_words",
        F.bit_count(difference).alias("distance"),
        "best.similarity",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; other rows stay as they are."""
    found = find_passages(docs, benchmark).select("doc_id", "text_hash").distinct()
    id_key, hash_key = free_name(docs, "leak_id"), free_name(docs, "leak_hash")
    found = found.select(F.col("doc_id").alias(id_key), F.col("text_hash").alias(hash_key))
    return docs.join(
        found, F.col("doc_id").eqNullSafe(F.col(id_key)) & (F.xxhash64("text") == F.col(hash_key)), "left_anti"
    )
