"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles. Two small collections of
hash pieces are computed per document, each piece folding `rows` minhashes;
every pair of a left and a right piece is one table key. `pieces` ** 2 tables so
cost only 2 * `pieces` * `rows` minhashes. Documents that meet in a table are
candidates, and every link is confirmed on the full sets.

Equal sets are folded into one node first, so exact copies never form pairs.
In a table, members are first compared with one hub: the node that meets most
others, as the original of a group of edited copies does. Whatever shares a
table and is still apart after that is compared in full, block by block with a
bounded number of bytes in each, so that no link within a table is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import Texts, hash_words, mix, slices, windows
from chalkline.llm.tables import components, written
from chalkline.sources.tables import read_table

#: Minhashes in a piece, and pieces in each of the two collections. At a similarity of
#: 0.8 a pair shares a table with probability (1 - (1 - 0.8**4)**12)**2 = 0.9965.
ROWS, PIECES = 4, 12
#: Bytes of shingle sets in one block of the full comparison.
COMPARED_BYTES = 1 << 20

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, `left` array<long>, `right` array<long>"


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document.

    A text of fewer words than `width` has its whole sequence as one shingle; a text without words has none.
    """
    words = hash_words(texts)
    shingles, at = windows(words, width)
    cuts = np.searchsorted(words.doc[at], np.arange(len(texts) + 1))
    borders = np.searchsorted(words.doc, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        found = np.sort(shingles[cuts[i]: cuts[i + 1]])
        if len(found):
            yield found[np.append(True, found[1:] != found[:-1])]
        elif short := words.hashes[borders[i]: borders[i + 1]].tolist():
            yield np.array([sum(h * 3**k for k, h in enumerate(short, 1)) % (1 << 64)], np.uint64)
        else:
            yield shingles[:0]


def _signatures(width: int, rows: int, pieces: int):
    factors = np.random.default_rng(7).integers(1 << 32, 1 << 63, 2 * pieces * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    side = np.arange(1, 2 * pieces + 1, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets = list(shingle_sets(texts, width))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                every = np.concatenate(sets) if len(full) else np.zeros(0, np.uint64)
                starts = (np.cumsum(sizes) - sizes)[full]
                sums, keys = np.zeros((len(sets), 2), np.uint64), np.zeros((len(sets), 2 * pieces), np.uint64)
                if len(full):
                    sums[full, 0], sums[full, 1] = np.add.reduceat(every, starts), np.add.reduceat(mix(every + np.uint64(1)), starts)
                    for k, factor in enumerate(factors):
                        low = np.minimum.reduceat(every * factor, starts)
                        keys[full, k // rows] = mix(keys[full, k // rows] * np.uint64(31) + low + side[k // rows])
                ids = batch["doc_id"].slice(texts.first, len(texts))
                lists = [pa.ListArray.from_arrays(np.arange(0, len(sets) * pieces + 1, pieces, dtype=np.int32),
                                                  pa.array(np.ascontiguousarray(part).view(np.int64).ravel()))
                         for part in (keys[:, :pieces], keys[:, pieces:])]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes.astype(np.int64)), pa.array(sums[:, 0].copy().view(np.int64)),
                     pa.array(sums[:, 1].copy().view(np.int64)), *lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets = [pa.scalar(s.tobytes(), pa.binary()) for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, len(texts)),
                                                  pa.array([s.as_py() for s in sets], pa.binary())], names=["id", "items"])

    return run


def _confirm(percent: int):
    """Keeps the pairs with 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["items_a"], batch["items_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) < len(y):
                    x, y = y, x
                shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _tables(nodes: DataFrame) -> DataFrame:
    """`(key, id)`: the tables, keyed by a left and a right piece, in which a node meets another one.

    A piece that no other node has cannot take part in a shared key, so such pieces leave before pairs are formed.
    """
    pieces = written(nodes.select("id", F.explode(F.concat(
        F.transform("left", lambda x: F.struct(F.lit(True).alias("is_left"), x.alias("piece"))),
        F.transform("right", lambda x: F.struct(F.lit(False).alias("is_left"), x.alias("piece"))))).alias("p"))
        .select("id", "p.is_left", "p.piece"), "pieces")
    shared = pieces.groupBy("piece").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low <> high").select("piece")
    kept = pieces.join(shared, "piece").groupBy("id").agg(
        F.collect_list(F.when(F.col("is_left"), F.col("piece"))).alias("l"),
        F.collect_list(F.when(~F.col("is_left"), F.col("piece"))).alias("r"))
    keys = written(kept.select("id", F.explode("l").alias("x"), "r").select("id", "x", F.explode("r").alias("y"))
                   .select("id", F.xxhash64("x", "y").alias("key")), "keys")
    met = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low <> high").select("key")
    return written(keys.join(met, "key"), "tables")


def _compare_block(rows: list[tuple[int, int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links between nodes of different components; rows are (id, component, sorted set)."""
    ids, component, sizes = (np.array(x) for x in ([r[0] for r in rows], [r[1] for r in rows], [len(r[2]) for r in rows]))
    names, counts = np.unique(component, return_counts=True)
    every, starts = np.concatenate([r[2] for r in rows]), np.cumsum(sizes) - sizes
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    number = np.empty(len(every), np.int64)
    number[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
    present = np.zeros(len(every), bool)
    for x in np.flatnonzero(component != names[np.argmax(counts)]):
        own = number[starts[x]: starts[x] + sizes[x]]
        present[own] = True
        shared = np.add.reduceat(present[number], starts, dtype=np.int64)
        present[own] = False
        for y in np.flatnonzero((100 * shared >= percent * (sizes + sizes[x] - shared)) & (component != component[x])):
            yield int(ids[x]), int(ids[y])


def _compare(percent: int):
    """Compares the nodes of each block; a block's rows follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows):
            found = list(_compare_block(rows, percent)) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        current, rows = None, []
        for batch in batches:
            for block, node, component, items in zip(*(batch[c] for c in ("block", "id", "component", "items")), strict=True):
                if block.as_py() != current:
                    yield links(rows)
                    current, rows = block.as_py(), []
                rows.append((node.as_py(), component.as_py(), np.frombuffer(items.as_py(), np.uint64)))
        yield links(rows)

    return run


def _rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Links between nodes that share a table but are in different components so far."""
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first")) \
        .filter("low <> high").select("key", "first")
    touching = written(members.join(apart, "key").select("id", "component", "first").distinct(), "apart")
    if touching.isEmpty():
        return None
    cluster = components(touching.select(F.col("id").alias("a"), F.col("first").alias("b")).filter("a <> b").distinct())
    nodes = written(touching.select("id", "component").distinct().join(cluster.withColumnRenamed("component", "cluster"), "id")
                    .join(sets, "id"), "nodes")
    parts = nodes.groupBy("cluster").agg(F.ceil(F.sum(F.length("items")) / COMPARED_BYTES).alias("parts"))
    # every pair of parts is one block, so that any two nodes of a cluster meet in one
    blocks = nodes.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .select(F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id", "component", "items")
    return written(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(percent), "a long, b long"), "rest")


def _links(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """`(id, component)` of the nodes that are linked with others."""
    members = _tables(nodes)
    sets = written(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .mapInArrow(_sets(width), "id long, items binary").dropDuplicates(["id"]), "sets")
    met = members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = written(members.join(met, "id").select("key", "id", F.struct(F.col("n"), F.xxhash64("id"), "id").alias("rank")), "ranked")
    hubs = ranked.groupBy("key").agg(F.max("rank").alias("hub"))
    pairs = ranked.join(hubs, "key").select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")) \
        .filter("a <> b").distinct()
    found = written(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
        .filter(f"100 * least(length(items_a), length(items_b)) >= {percent} * greatest(length(items_a), length(items_b))")
        .mapInArrow(_confirm(percent), "a long, b long"), "found")
    labels = components(found)
    rest = _rest(members.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), sets, percent)
    return labels if rest is None else components(found.unionByName(rest))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = ROWS, pieces: int = PIECES) -> DataFrame:
    """One row per document: `doc_id, n_shingles, component_id, kept`.

    `docs` has `doc_id` and `text`; other columns are ignored. Documents are
    linked when their shingle sets have 100 * intersection >= `percent` * union;
    `component_id` is the smallest doc_id reachable over links, and that document is kept.

    A null or empty text, or one of white space only, has no shingles and is
    linked with nothing. Rows that repeat a doc_id each return a row; they are
    linked by their id. A row without doc_id is kept and linked with nothing.
    """
    signed = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_signatures(width, rows, pieces), SIGNATURE), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    first = written(named.groupBy(*same_set).agg(F.min("doc_id").alias("id")), "first")
    nodes = named.join(first.withColumnRenamed("id", "doc_id"), [*same_set, "doc_id"]) \
        .select(F.col("doc_id").alias("id"), "left", "right")
    labels = _links(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), nodes, width, percent)
    first = first.join(labels, "id", "left").select(*same_set, F.coalesce("component", "id").alias("id"))
    return signed.select("doc_id", *same_set).join(first, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest doc_id of each group, with all its columns.

    Of rows that repeat a doc_id one stays. Rows without doc_id all stay.
    """
    found = written(near_duplicates(docs, width, percent).filter("doc_id is not null").groupBy("doc_id")
                    .agg(F.min("component_id").alias("first"), F.count("*").alias("n")), "groups")
    ids = found.select(F.col("doc_id").alias("__id"), "first", "n")
    same_id = docs["doc_id"].cast("long") == F.col("__id")
    kept = docs.join(ids.filter("__id <> first or n > 1").select("__id"), same_id, "left_anti")
    repeated = ids.filter("__id = first and n > 1").select("__id")
    return kept if repeated.isEmpty() else kept.unionByName(docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on shingles of two words."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), width=2)
