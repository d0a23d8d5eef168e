"""Short codes for embeddings: product quantisation in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry of that part position's codebook. The codebooks are refined
over a few rounds, each of which gives every entry the mean of its parts.

The parts are sorted along a Hilbert curve once and stored in flat blocks of
neighbours, each with the box that encloses it and the sum of its parts. In a
round, the distances between box and entries leave a short list of entries that
can be nearest to any part of the block. With one entry left, the whole block
goes to it by its sum; otherwise only the listed entries are compared. All
results are exact, in every order of rows and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

#: Parts that share a box.
BLOCK_ROWS = 128
#: Scaled components stay below this, so that squared distances and their sums fit 64 bits.
COMPONENT_LIMIT = 1 << 26


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve through a grid, for rows of cell numbers below `2 ** bits`.

    Neighbours on the curve are neighbours in the grid. `bits` times the number of columns may be 63 at most.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    place = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | axis >> level & 1
    return place


def _flat(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have `width` values, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), kind))


def _split(parts: int, length: int, low: np.ndarray, high: np.ndarray):
    """Cuts vectors into parts with their places along the curve; `low` and `high` span the grid of each part."""
    width = low.shape[1]
    axes = min(width, 62)
    bits = min(62 // axes, 16)
    step = np.maximum(high - low, 1)[:, :axes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((len(batch), parts * width), np.int64)
            vectors[:, :length] = _flat(batch["vector"], length)
            for part in range(parts):
                own = vectors[:, part * width: (part + 1) * width]
                cells = np.clip((own[:, :axes] - low[part, :axes]) * (1 << bits) // step[part], 0, (1 << bits) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), part, np.int32)), pa.array(curve_positions(cells, bits)), batch["row"],
                     _lists(own, pa.int32())], names=["part", "place", "row", "vector"])

    return run


def _pack(width: int):
    """Puts neighbouring parts together in flat blocks with box and sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, vectors = batch["part"].to_numpy(), _flat(batch["vector"], width).astype(np.int64)
            if not len(part):
                continue
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            starts = np.concatenate([np.arange(a, b, BLOCK_ROWS) for a, b in zip(cuts, np.append(cuts[1:], len(part)))])
            ends = np.append(starts, len(part)).astype(np.int32)
            flat = pa.array(vectors.ravel(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]), pa.ListArray.from_arrays(ends, batch["row"]), pa.ListArray.from_arrays(ends * width, flat),
                 _lists(np.minimum.reduceat(vectors, starts), pa.int32()), _lists(np.maximum.reduceat(vectors, starts), pa.int32()),
                 _lists(np.add.reduceat(vectors, starts), pa.int64())], names=["part", "rows", "vectors", "low", "high", "total"])

    return run


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries, in order, that can be nearest to some point of a box: no other entry is nearer to all of the box."""
    near = np.maximum(np.maximum(low - entries, entries - high), 0)
    far = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((near * near).sum(1) <= (far * far).sum(1).min())


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry of each point, the lower on ties, and the squared distance.

    Doubles, which multiply fastest, hold the whole numbers exactly up to 2 ** 53; beyond that 64-bit integers are used.
    """
    largest = max(int(np.abs(points).max()), int(np.abs(entries).max()))
    if 4 * largest * largest * points.shape[1] < 1 << 53:
        points, entries = points.astype(float), entries.astype(float)
    # The squares of the points are the same for all entries, so they don't decide.
    rest = (entries * entries).sum(1) - 2 * (points @ entries.T)
    best = rest.argmin(1)
    return best, ((points * points).sum(1) + rest[np.arange(len(points)), best]).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """`(part, rows, vectors, total, listed)` of each block; `listed` are the entries that can be nearest to its parts."""
    width = codebooks.shape[2]
    for batch in batches:
        low, high, total = (_flat(batch[c], width).astype(np.int64) for c in ("low", "high", "total"))
        for k, part in enumerate(batch["part"].to_pylist()):
            yield (part, batch["rows"][k].values, _flat(batch["vectors"].slice(k, 1), width).astype(np.int64), total[k],
                   shortlist(low[k], high[k], codebooks[part]))


def _sums(codebooks: np.ndarray):
    """Counts and sums of the parts that each entry gets, one row per entry and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for part, rows, vectors, total, listed in _assigned(batches, codebooks):
            if len(listed) == 1:
                counts[part, listed[0]] += len(rows)
                sums[part, listed[0]] += total
            else:
                entries = listed[nearest(vectors, codebooks[part][listed])[0]]
                np.add.at(counts[part], entries, 1)
                np.add.at(sums[part], entries, vectors)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), _lists(sums[part, entry], pa.int64())],
            names=["part", "entry", "n", "total"])

    return run


def _codes(codebooks: np.ndarray):
    """The entry of every part and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, vectors, _, listed in _assigned(batches, codebooks):
            best, errors = nearest(vectors, codebooks[part][listed])
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.full(len(rows), part, np.int32)), pa.array(listed[best], pa.int32()), pa.array(errors)],
                                             names=["row", "part", "entry", "error"])

    return run


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of `vectors(vec_id, embedding)` and the codebooks (part, entry, component).

    Returns `vec_id, code, error` and every other column of the input but `embedding` and
    earlier ones named `code` or `error`. A component x counts as floor(scale * x). `code` has two hex digits per part (so `entries`
    is 256 at most), `error` is the squared distance between vector and code. The codebooks
    start from the vectors with the smallest ids.

    Left out are rows whose vector is null or empty, holds null, NaN or infinite components
    or such beyond 2 ** 26 after scaling, or differs in length from most others. Repeated
    rows are coded and counted each; rows without id come last where the codebooks start. If the
    length isn't a multiple of `parts`, zeros fill the last part. An empty table gives an
    empty result and codebooks without entries.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    kept = written(
        vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable).select(
            F.monotonically_increasing_id().alias("row"), F.struct(*(vectors[c] for c in vectors.columns if c not in ("embedding", "code", "error"))).alias("own"),
            F.size("embedding").alias("length"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")),
        "vectors")
    common = kept.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else parts
    width = -(-length // parts)
    kept = kept.filter(F.col("length") == length)
    first = kept.orderBy(F.col("own.vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = np.zeros((len(first), parts * width), np.int64)
    if first:
        start[:, :length] = [r["vector"] for r in first]
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    if first:
        blocks = written(
            kept.select("row", "vector").mapInArrow(_split(parts, length, codebooks.min(1), codebooks.max(1)), "part int, place long, row long, vector array<int>")
            # The row number splits equal parts, however many there are, between tasks.
            .repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row")
            .mapInArrow(_pack(width), "part int, rows array<long>, vectors array<int>, low array<int>, high array<int>, total array<long>"), "blocks")
        for _ in range(rounds):
            sums = blocks.mapInArrow(_sums(codebooks), "part int, entry int, n long, total array<long>").groupBy("part", "entry") \
                .agg(F.sum("n"), *(F.sum(F.col("total")[k]) for k in range(width))).collect()
            for part, entry, n, *total in sums:
                codebooks[part, entry] = np.array(total) // n
        coded = blocks.mapInArrow(_codes(codebooks), "row long, part int, entry int, error long")
    else:
        coded = kept.select("row", F.lit(0).alias("part"), F.lit(0).alias("entry"), F.lit(0).cast("long").alias("error"))
    digits = F.lpad(F.lower(F.hex("entry")), 2, "0")
    codes = coded.groupBy("row").agg(F.concat(*(F.max(F.when(F.col("part") == p, digits)) for p in range(parts))).alias("code"), F.sum("error").alias("error"))
    return kept.select("row", "own").join(codes, "row").select("own.*", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the whole embeddings table: `vec_id, code, error, label_error, codebooks_sha256`.

    `label_error` is the error of all vectors with the same label (those without one together),
    `codebooks_sha256` identifies the codebooks that the codes belong to.
    """
    codes, codebooks = compress(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]))
    codes = written(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
