"""Nearest neighbours of embeddings over pruned directed graphs.

The vectors are dealt into shards by a hash. In each shard, vectors are added to a
graph in growing batches: a greedy search from the middle of the shard proposes
neighbours, and pruning keeps a few of them that lie in different directions.
The distance test is relaxed, so that long edges stay and every vector can be
reached in few steps. Queries then walk the graph of every shard with a beam of
candidates, and the best of all shards are ranked by their exact distance.

Copies of a vector are one node, so no number of copies can fill the beam.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

#: Edges that leave a node, at most.
DEGREE = 32
#: Candidates kept while the graph is built, and while it is searched.
BUILD_BEAM, SEARCH_BEAM = 48, 96
#: A neighbour is dropped when another one is nearer to it by this factor than the node itself.
RELAXATION = 1.2
#: Vectors added, or queries answered, at a time; fewer in large graphs, so that their marks of visited nodes fit MARKS bytes.
BATCH, MARKS = 512, 1 << 26
#: Components of all queries that are sent to the tasks at once, and (about) of all vectors in a shard, at most.
QUERY_VALUES, SHARD_VALUES = 1 << 21, 1 << 26


def _batch(nodes: int) -> int:
    return max(1, min(BATCH, MARKS // max(1, nodes)))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the vectors of the last axis."""
    apart = a - b
    return np.einsum("...d,...d->...", apart, apart)


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that each query visits, and their squared distances; the nearest come first, -1 fills the rows.

    Each step visits the nearest candidate not visited yet and takes in its neighbours. A
    query ends when it has visited its `beam` nearest candidates.
    """
    n = len(queries)
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf)
    ids[:, 0], far[:, 0] = start, _squares(vectors[start], queries)
    open_ = far < np.inf
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, start] = True
    visits = []
    active = np.arange(n)
    while len(active):
        rows = np.arange(len(active))
        place = open_[active].argmax(1)
        node = ids[active, place]
        visit = np.full((2, n), -1.0)
        visit[:, active] = node, far[active, place]
        visits.append(visit)
        open_[active, place] = False
        around = links[node]
        new = (around >= 0) & ~seen[active[:, None], around]
        row, column = np.nonzero(new)
        seen[active[row], around[row, column]] = True
        reach = np.full(around.shape, np.inf)
        reach[row, column] = _squares(vectors[around[row, column]], queries[active[row]])
        all_far = np.concatenate([far[active], reach], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        far[active] = all_far[rows[:, None], order]
        ids[active] = np.concatenate([ids[active], around], 1)[rows[:, None], order]
        open_[active] = np.concatenate([open_[active], new], 1)[rows[:, None], order]
        active = active[open_[active].any(1)]
    nodes, far = np.array(visits).transpose(1, 2, 0)
    far = np.where(nodes < 0, np.inf, far)
    order = np.argsort(far, 1, kind="stable")
    return np.take_along_axis(nodes, order, 1).astype(np.int64), np.take_along_axis(far, order, 1)


def pruned(vectors: np.ndarray, candidates: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours for each row of candidates (-1 is none) at the squared distances `far`.

    The nearest candidate stays and drops all others that are much nearer to it than to the node; then the next.
    """
    order = np.argsort(far, 1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    near = vectors[candidates]
    lengths = np.einsum("ncd,ncd->nc", near, near)
    between = lengths[:, :, None] + lengths[:, None] - 2 * near @ near.transpose(0, 2, 1)
    rows = np.arange(len(far))
    alive = far < np.inf
    kept = np.full((len(far), DEGREE), -1)
    for k in range(DEGREE):
        first = alive.argmax(1)
        kept[:, k] = np.where(alive[rows, first], candidates[rows, first], -1)
        alive &= RELAXATION ** 2 * between[rows, first] > far
        alive[rows, first] = False
        if not alive.any():
            break
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The links of each node (-1 fills the rows) and the node from which searches start."""
    n = len(vectors)
    start = int(_squares(vectors, vectors.mean(0)).argmin())
    links = np.full((n, DEGREE), -1)
    order = np.random.default_rng(n).permutation(n)
    order = order[order != start]
    at = 0
    while at < len(order):
        new = order[at: at + min(at + 1, _batch(n))]
        at += len(new)
        links[new] = pruned(vectors, *beam_search(vectors, links, start, vectors[new], BUILD_BEAM))
        # Every link is offered to its target too, the nearest ones first.
        row, column = np.nonzero(links[new] >= 0)
        source, target = new[row], links[new][row, column]
        by = np.lexsort((_squares(vectors[source], vectors[target]), target))
        source, target = source[by], target[by]
        targets, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        offers = np.full((len(targets), DEGREE), -1)
        taken = place < DEGREE
        offers[np.repeat(np.arange(len(targets)), count)[taken], place[taken]] = source[taken]
        both = np.concatenate([links[targets], offers], 1)
        full = (both >= 0).sum(1) > DEGREE
        both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
        links[targets[~full]] = both[~full, :DEGREE]
        for some in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // BATCH) or 1):
            far = np.where(both[some] < 0, np.inf, _squares(vectors[both[some]], vectors[targets[some], None]))
            links[targets[some]] = pruned(vectors, both[some], far)
    return links, start


def _index(nodes: pa.Table) -> pa.Table:
    """One row for a whole shard: its nodes with their graph."""
    embeddings = nodes["embedding"].combine_chunks()
    links, start = build_graph(embeddings.flatten().to_numpy(zero_copy_only=False).reshape(len(nodes), -1))
    columns = {"ids": nodes["ids"].combine_chunks(), "vectors": embeddings.flatten(), "links": pa.array(links.ravel(), pa.int32())}
    return pa.table({"start": [start]} | {name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for name, c in columns.items()})


def _answer(queries: np.ndarray, query_ids: pa.Array, best: int):
    """The nodes nearest to each query in every shard, with their exact distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, start in enumerate(batch["start"].to_pylist()):
                vectors = batch["vectors"][k].values.to_numpy(zero_copy_only=False).reshape(-1, queries.shape[1])
                links, ids = batch["links"][k].values.to_numpy().reshape(len(vectors), -1), batch["ids"][k].values
                for at in range(0, len(queries), _batch(len(vectors))):
                    some = queries[at: at + _batch(len(vectors))]
                    nodes = beam_search(vectors, links, start, some.astype(vectors.dtype), max(SEARCH_BEAM, 2 * best))[0][:, : 2 * best]
                    row, column = np.nonzero(nodes >= 0)
                    found = nodes[row, column]
                    scores = np.sqrt(_squares(vectors[found].astype(float), some[row]))
                    row = pa.array((at + row).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([row, query_ids.take(row), ids.take(pa.array(found)), pa.array(scores)],
                                                     names=["query", "query_id", "ids", "score"])

    return run


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows with an id and a vector that has a direction and the common length, and that length."""
    limit = F.lit(1e150)  # squares of larger components would overflow
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter("vec_id is not null and embedding is not null") \
        .filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else 1
    return rows.filter(F.size("embedding") == length), length


def nearest_vectors(vectors: DataFrame, is_query: Column, best: int = 10) -> DataFrame:
    """The `best` nearest vectors found for each query: `query_id, rank, vec_id, score`.

    `vectors` has `vec_id` and `embedding`; other columns are ignored. `is_query` is a
    condition on `vec_id`; every row is a candidate for every query but for those with the
    query's own id. `score` is the Euclidean distance in double precision, ties go to the
    smaller id. The search is approximate: it may miss a neighbour, but never reports a
    wrong distance.

    Rows take no part if they have no id, or if their vector is null or empty, holds only
    zeros, or null, NaN or infinite components, or differs in length from most others. Rows
    that repeat an id are candidates and queries of their own.
    """
    rows, length = _usable(vectors)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = written(rows.withColumn("copy", copy).filter(F.col("copy") <= best + 1)
                    .groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")), "nodes")
    count = nodes.count()
    # A query visits every shard, so their number grows more slowly than the table until they are full.
    shards = math.ceil(max(math.sqrt(count) / 32, count * length / SHARD_VALUES, 1))
    vector = rows.schema["embedding"].dataType.simpleString()
    graphs = written(
        nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).repartitionByRange(shards, "shard")
        .groupBy("shard").applyInArrow(_index, f"start long, ids array<array<long>>, vectors {vector}, links array<int>"), "graphs")
    queries = rows.filter(is_query)
    blocks = -(-queries.count() * length // QUERY_VALUES) or 1
    found = []
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        points = asked["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        found.append(graphs.mapInArrow(_answer(points, asked["vec_id"].combine_chunks(), best), "query int, query_id long, ids array<long>, score double")
                     .withColumn("block", F.lit(block)))
    place = F.row_number().over(Window.partitionBy("block", "query").orderBy("score", "vec_id"))
    return reduce(DataFrame.unionByName, found).withColumn("vec_id", F.explode("ids")).filter("vec_id <> query_id") \
        .withColumn("rank", place).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the embeddings table."""
    return nearest_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
