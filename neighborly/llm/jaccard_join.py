"""Exact n-gram Jaccard join by T-occurrence search.

Two texts link when their shingle sets overlap by at least 3/4 of their union.
Then each shares at least 3/4 of its own shingles with the other, so the search
is for documents that occur in enough of a text's inverted lists.

The work is cut down in exact steps, and the heavy part stays with few texts:

1. Equal sets are one node.
2. A text whose lowest hashes hardly occur in any other text has no partner.
   Only the lower half of each set is shuffled to find that out.
3. The others meet in cells: first those with an equal smallest hash, which
   brings near copies together, then those that share one of their rarest
   shingles and are not connected yet.  Two sets that link share at least one
   shingle among the rarest quarter of either, so no link is missed.
4. In a cell, DivideSkip search finds the links.  It reports only links that
   connect something new, never all pairs.

Cells with many texts are split, so no task gets an unbounded group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from neighborly.llm.frames import free_name, row_mapper, slices, stored
from neighborly.llm.shingles import shingle_hashes
from neighborly.operators.graph import connected_components

CELL = 512  # texts searched together
# Second order of the hashes for the first cells, so that one edit seldom
# parts two near copies in both.
ORDERS = (np.uint64(1), np.uint64(0x9E3779B97F4A7C15))


def required(n):
    """Shingles that a set of ``n`` shares with any set that it links to."""
    return (3 * n + 3) // 4


def divide_skip(sets: list[np.ndarray], groups: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect the sets, as pairs of positions.

    ``groups`` names the connected group that each set is in already.  A
    query's short inverted lists are merged into occurrence counts; its longest
    lists are only probed, by binary search, for documents that the short ones
    leave within reach of the threshold.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order], np.int64)
    owner = np.repeat(np.arange(len(order)), sizes)
    codes = np.concatenate([sets[k] for k in order]) if order else np.empty(0, np.uint64)
    by_code = np.argsort(codes, kind="stable")
    postings = owner[by_code]
    starts = np.flatnonzero(np.r_[True, np.diff(codes[by_code]) != 0]) if len(codes) else np.empty(0, np.int64)
    lengths = np.diff(np.r_[starts, len(codes)])
    lists = np.empty(len(codes), np.int64)  # of each element of each set, the inverted list
    lists[by_code] = np.repeat(np.arange(len(starts)), lengths)
    first = np.r_[0, np.cumsum(sizes)]
    group = np.array([groups[k] for k in order] if groups else range(len(order)))
    found: list[tuple[int, int]] = []
    for query in range(len(order)):
        if (group == group[query]).all():
            if (group == group[0]).all():
                break
            continue
        least = int(required(sizes[query]))
        own = lists[first[query] : first[query + 1]]
        own = own[lengths[own] > 1]
        if len(own) < least:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        longest = int(lengths[own[-1]])
        probed = min(least - 1, int(least / (0.01 * np.log2(longest + 1) * len(order) ** 0.5 + 1)))
        short, long = own[: len(own) - probed], own[len(own) - probed :]
        spread = np.repeat(starts[short] - np.r_[0, np.cumsum(lengths[short])[:-1]], lengths[short])
        counts = np.bincount(postings[spread + np.arange(len(spread))], minlength=len(order))
        near = np.flatnonzero(
            (counts >= least - probed) & (group != group[query]) & (np.arange(len(order)) > query)
        )
        shared = counts[near]
        for number in long:
            if not len(near):
                break
            one = postings[starts[number] : starts[number] + lengths[number]]
            at = np.minimum(np.searchsorted(one, near), len(one) - 1)
            shared = shared + (one[at] == near)
        linked = near[100 * shared >= 75 * (sizes[query] + sizes[near] - shared)]
        for other in linked:
            if group[other] != group[query]:
                group[group == group[other]] = group[query]
                found.append((order[query], order[int(other)]))
    return found


def _search(cells: DataFrame, sets: DataFrame, keys: list[str]) -> DataFrame:
    """Links (item_a, item_b) found in the cells; ``cells`` has node, label and the cell's keys."""

    def of_cell(table: pa.Table) -> pa.Table:
        nodes, labels = table["node"].to_pylist(), table["label"].to_pylist()
        numbers = {label: k for k, label in enumerate(dict.fromkeys(labels))}
        hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        links = divide_skip(hashes, [numbers[label] for label in labels])
        return pa.table(
            {
                "item_a": pa.array([nodes[a] for a, _ in links], pa.int64()),
                "item_b": pa.array([nodes[b] for _, b in links], pa.int64()),
            }
        )

    return cells.join(sets.select("node", "hashes"), "node").groupBy(*keys).applyInArrow(
        of_cell, "item_a long, item_b long"
    )


def _node_keys(docs: DataFrame) -> DataFrame:
    """Of each text: doc_id, text_hash, n_shingles, digest (of the shingle set) and set (its start)."""

    def make():
        def of_row(doc_id, text, text_hash):
            hashes = shingle_hashes(text)
            digest = xxh3_128_digest(hashes.tobytes())
            yield doc_id, text_hash, len(hashes), digest, int.from_bytes(digest[:8], "little", signed=True)

        return of_row

    longs = [(name, pa.int64()) for name in ("doc_id", "text_hash", "n_shingles")]
    schema = pa.schema([*longs, ("digest", pa.binary()), ("set", pa.int64())])
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        row_mapper(make, schema), "doc_id long, text_hash long, n_shingles long, digest binary, set long"
    )


def _low_hashes(batches):
    """(hash, set) for the lower half of each text's set."""
    for batch in slices(batches):
        sets, parts = [], []
        for text in batch.column(0).to_pylist():
            hashes = shingle_hashes(text)
            n = len(hashes)
            if n:
                part = hashes[: n - required(n) + max(1, n // 4)]
                start = int.from_bytes(xxh3_128_digest(hashes.tobytes())[:8], "little", signed=True)
                sets.append(np.full(len(part), start))
                parts.append(part.view(np.int64))
        if parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts)), pa.array(np.concatenate(sets))], names=["hash", "set"]
            )


def _count_shared(batches):
    """(set, shared) from rows in order of hash and set: the hashes that another set has too.

    Each change of set within one hash counts for the new set, and the first
    such change for the set before it as well.  Only one row is held between
    batches.
    """
    held: tuple[int, int, bool] | None = None  # the last hash and set; whether the hash is shared
    for batch in batches:
        hashes, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(hashes):
            continue
        if held:
            hashes, sets = np.r_[held[0], hashes], np.r_[held[1], sets]
        place = np.arange(len(hashes))
        begins = np.r_[True, hashes[1:] != hashes[:-1]]
        change = np.r_[False, sets[1:] != sets[:-1]] & ~begins
        changes = np.cumsum(change)
        if held and held[2]:
            changes[1:] += 1  # the held hash was shared before this batch
        begin = np.maximum.accumulate(np.where(begins, place, 0))
        earliest = change & (changes - changes[begin] == 1)
        out, number = np.unique(np.r_[sets[change], sets[np.flatnonzero(earliest) - 1]], return_counts=True)
        held = (int(hashes[-1]), int(sets[-1]), bool(changes[-1] > changes[begin[-1]]))
        if len(out):
            yield pa.RecordBatch.from_arrays([pa.array(out), pa.array(number)], names=["set", "shared"])


def _sets_with_partners(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """digest, node (a number), n and hashes of each distinct set that may link to another.

    Two linked sets share at least a quarter of the smaller one within their
    low hashes, so sets that share less drop out.
    """
    shared = (
        docs.select("text")
        .mapInArrow(_low_hashes, "hash long, set long")
        .repartition("hash")
        .sortWithinPartitions("hash", "set")
        .mapInArrow(_count_shared, "set long, shared long")
        .groupBy("set")
        .agg(F.sum("shared").alias("shared"))
    )
    nodes = keys.where("n_shingles > 0").groupBy("digest", "set").agg(
        F.coalesce(F.min("doc_id"), F.min("text_hash")).alias("row_key"), F.max("n_shingles").alias("n")
    )
    chosen = nodes.join(shared, "set").where("shared >= greatest(1, ((3 * n + 3) div 4) div 4)").select("row_key")

    def make():
        def of_row(text):
            hashes = shingle_hashes(text)
            yield xxh3_128_digest(hashes.tobytes()), len(hashes), hashes.tobytes()

        return of_row

    schema = pa.schema([("digest", pa.binary()), ("n", pa.int64()), ("hashes", pa.binary())])
    found = (
        docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("row_key"), "text")
        .join(chosen, "row_key", "left_semi")
        .select("text")
        .mapInArrow(row_mapper(make, schema, 2000), "digest binary, n long, hashes binary")
    )
    # The numbers hold once the table is written.
    found = found.where("n > 0").dropDuplicates(["digest"])
    return stored(found.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")


def _twin_cells(sets: DataFrame) -> DataFrame:
    """Cells of sets whose smallest hash is equal, in each of two orders.

    A large cell is split at random, and one of its sets goes to every part.
    """

    def smallest(batches):
        for batch in batches:
            nodes, packed = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            mins = [int((np.frombuffer(x, np.uint64) * order).min()) for order in ORDERS for x in packed]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(nodes * len(ORDERS), pa.int64()),
                    pa.array(np.repeat(np.arange(len(ORDERS)), len(nodes))),
                    pa.array(np.array(mins, np.uint64).view(np.int64)),
                ],
                names=["node", "round", "cell"],
            )

    cells = stored(sets.select("node", "hashes").mapInArrow(smallest, "node long, round long, cell long"), "cells")
    sizes = cells.groupBy("round", "cell").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("lead"))
    parts = F.ceil(F.col("size") / CELL)
    return (
        cells.join(sizes.where("size > 1"), ["round", "cell"])
        .withColumn(
            "part",
            F.explode(
                F.when(F.col("node") == F.col("lead"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(
                    F.array(F.pmod(F.xxhash64("node"), parts))
                )
            ),
        )
        .select("round", "cell", "part", "node", F.col("node").alias("label"))
    )


def _rare_cells(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells of sets that share one of their rarest shingles but no label yet.

    The rarest quarter of a set (and one more) meets that of every set it
    links to.  Labels that meet form blocks.  A block is split into parts of
    bounded size, and each pair of parts is searched once, except that the
    members of its largest label needn't be compared with each other.
    """

    def spread(batches):
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            packed = [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            if packed:
                sizes = [len(x) for x in packed]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(nodes, sizes)), pa.array(np.concatenate(packed))], names=["node", "hash"]
                )

    rows = sets.select("node", "hashes").mapInArrow(spread, "node long, hash long")
    whole = Window.partitionBy("node")
    least = "(3 * n + 3) div 4"
    rare = (
        rows.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("hash")))
        .withColumn("rank", F.row_number().over(whole.orderBy("size", "hash")))
        .withColumn("met", F.count(F.when(F.col("size") > 1, 1)).over(whole))
        .withColumn("n", F.count(F.lit(1)).over(whole))
        .where(f"met >= {least} AND rank <= n - {least} + 1 AND size > 1")
        .select("node", "hash")
        .join(labels, "node", "left")
        .select("node", "hash", F.coalesce("label", "node").alias("label"))
    )
    rare = stored(rare, "rare-shingles")
    # Labels that meet under a shared shingle form a block.
    meeting = rare.groupBy("hash").agg(F.min("label").alias("item_a")).join(rare, "hash")
    meeting = meeting.where("item_a != label").select("item_a", F.col("label").alias("item_b")).distinct()
    blocks = connected_components(meeting).select(F.col("item_id").alias("label"), F.col("component_id").alias("block"))
    members = stored(rare.select("node", "label").distinct().join(blocks, "label"), "block-members")
    sizes = members.groupBy("block", "label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("block").agg(
        F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("all")
    )
    half = CELL // 2
    main = main.select(
        "block",
        F.col("main.label").alias("main"),
        F.ceil(F.col("main.size") / half).alias("main_parts"),
        F.ceil((F.col("all") - F.col("main.size")) / half).alias("other_parts"),
    )
    spread_by = F.xxhash64("node")
    in_main = F.col("label") == F.col("main")
    own = F.when(in_main, F.pmod(spread_by, F.col("main_parts"))).otherwise(
        F.col("main_parts") + F.pmod(spread_by, F.greatest(F.lit(1), "other_parts"))
    )
    first = F.when(in_main, F.col("main_parts")).otherwise(F.lit(0).cast("long"))
    return (
        members.join(main, "block")
        .where("other_parts > 0")
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(first, F.col("main_parts") + F.col("other_parts") - 1)))
        .select("block", F.least("own", "with").alias("part_a"), F.greatest("own", "with").alias("part_b"), "node", "label")
    )


def _classes(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and label (of the connected class) of each text."""
    keys = stored(_node_keys(docs), "shingle-keys")
    sets = _sets_with_partners(docs, keys)
    twins = stored(_search(_twin_cells(sets), sets, ["round", "cell", "part"]), "links")
    labels = stored(_labels(twins), "labels")
    others = stored(_search(_rare_cells(sets, labels), sets, ["block", "part_a", "part_b"]), "links")
    if others.limit(1).count():
        labels = stored(_labels(twins.unionByName(others)), "labels")
    of_digest = sets.select("digest", "node").join(labels, "node").select("digest", "label")
    return keys.join(of_digest, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce(F.col("label").cast("string"), F.hex("digest")).alias("label")
    )


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("item_id").alias("node"), F.col("component_id").alias("label"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The connected class of each text under the 3/4 Jaccard link.

    Returns doc_id, n_shingles (distinct 5-word shingles) and component_id, the
    smallest doc_id that links lead to, one row per input row.  A null, empty
    or blank text has no shingles and is a class of its own; equal texts always
    share a class.  Rows without a doc_id take part like others, and their
    class is null only if no other member has an id.
    """
    texts = stored(_classes(docs), "classes")
    least = texts.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return texts.join(least, "label", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates.

    The one with the smallest doc_id stays, with all its columns.  Of texts
    without words one stays per doc_id.  Rows that repeat both doc_id and text
    are one document, so one of them stays.
    """
    texts = stored(_classes(docs), "classes")
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kept = (
        texts.where("n_shingles > 0").groupBy("label").agg(first)
        .unionByName(texts.where("n_shingles = 0").groupBy("doc_id", "label").agg(first).select("label", "first"))
        .select("first.*")
    )
    copies = texts.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    id_key, hash_key, many = (free_name(docs, name) for name in ("kept_id", "kept_hash", "kept_copies"))
    kept = stored(
        kept.alias("k")
        .join(copies.alias("c"), F.expr("k.doc_id <=> c.doc_id AND k.text_hash = c.text_hash"), "left")
        .select(F.col("k.doc_id").alias(id_key), F.col("k.text_hash").alias(hash_key), F.col("copies").alias(many)),
        "kept",
    )
    here = F.col("doc_id").eqNullSafe(F.col(id_key)) & (F.xxhash64("text") == F.col(hash_key))
    result = docs.join(kept.where(F.col(many).isNull()), here, "left_semi")
    repeated = kept.where(F.col(many).isNotNull())
    if repeated.limit(1).count():
        once = docs.join(repeated, here).dropDuplicates([id_key, hash_key]).select(*(f"`{c}`" for c in docs.columns))
        result = result.unionByName(once)
    return result
