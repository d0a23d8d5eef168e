"""Removes documents that hold passages of a benchmark.

The words of a slice of documents are indexed by a suffix array: the places
where a benchmark passage could begin, in the order of the words that follow.
Every benchmark suffix is looked up by binary search in the array of every
slice. Matches are joined into the longest verbatim stretches of the document.

The benchmark is sent to the tasks in blocks of a fixed number of suffixes, so
its size is bound by BLOCK_SUFFIXES whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import ALPHANUMERIC, Words, distinct, hash_words, member, slices, windows
from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

#: Benchmark suffixes sent to the tasks at once, of WINDOW * 8 bytes each.
BLOCK_SUFFIXES = 400_000
WINDOW = 13
#: Words by which the places worth indexing are chosen.
LEAD = 4


def _suffixes(words: Words, at: np.ndarray, size: int, width: int) -> np.ndarray:
    """The `size` words from each place on, as fixed-width byte strings that sort like the words; blank after the document's end."""
    hashes = np.append(words.hashes, np.zeros(width, np.uint64))
    doc = np.append(words.doc, np.full(width, -1))
    rows = np.zeros((len(at), width), ">u8")
    for k in range(size):
        rows[:, k] = np.where(doc[at + k] == doc[at], hashes[at + k], 0)
    return rows.view(f"S{8 * width}").ravel()


def _item_suffixes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                counts = words.counts(len(texts))
                at = np.arange(len(words.doc))
                first = (np.cumsum(counts) - counts)[words.doc]
                at = at[(at - first + window <= counts[words.doc]) | (at == first) & (counts[words.doc] < window)]
                sizes = np.minimum(counts[words.doc[at]], window)
                rows = _suffixes(words, at, window, window)
                leads = np.zeros(len(at), np.uint64)
                for n in range(1, min(LEAD, window) + 1):
                    hashes, places = windows(words, n)
                    by = np.zeros(len(words.doc) + 1, np.uint64)
                    by[places] = hashes
                    own = np.minimum(sizes, LEAD) == n
                    leads[own] = by[at[own]]
                items = batch["item_id"].slice(texts.first, len(texts)).take(pa.array(words.doc[at]))
                yield pa.RecordBatch.from_arrays(
                    [items, pa.array(sizes.astype(np.int32)), pa.array(leads.view(np.int64)),
                     pa.array([r.ljust(8 * window, b"\0") for r in rows.tolist()], pa.binary())],
                    names=["item_id", "size", "lead", "suffix"])

    return run


def _search(block: list, window: int):
    """Looks one block of benchmark suffixes up in each slice of documents."""
    ranked = sorted(((r.suffix, r.size, r.lead, r.items) for r in block), key=lambda r: (r[1], bytes(r[0])))
    by_size = {}
    for size in sorted({r[1] for r in ranked}):
        own = [r for r in ranked if r[1] == size]
        by_size[size] = (np.array([bytes(r[0]) for r in own], f"S{8 * window}"), distinct(np.array([r[2] for r in own], np.int64).view(np.uint64)),
                         [r[3] for r in own])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                stretches: dict[int, list] = {}
                items: dict[int, set] = {}
                for size, (patterns, leads, named) in by_size.items():
                    hashes, at = windows(words, min(size, LEAD))
                    at = at[member(hashes, leads)]
                    suffixes = _suffixes(words, at, size, window)
                    order = np.argsort(suffixes, kind="stable")
                    array, at = suffixes[order], at[order]
                    low, high = np.searchsorted(array, patterns, "left"), np.searchsorted(array, patterns, "right")
                    for k in np.flatnonzero(high > low):
                        places = at[low[k]: high[k]]
                        for d in distinct(words.doc[places]).tolist():
                            items.setdefault(d, set()).update(named[k])
                        for p in places.tolist():
                            stretches.setdefault(int(words.doc[p]), []).append((p, p + size))
                first = np.searchsorted(words.doc, np.arange(len(texts)))
                before = batch.slice(texts.first, len(texts))
                found, named = before["stretches"].to_pylist(), before["items"].to_pylist()
                for d, own in stretches.items():
                    found[d] = _joined([(x["start"], x["end"]) for x in found[d]] + [(a - int(first[d]), b - int(first[d])) for a, b in own])
                    named[d] = sorted({*named[d], *items[d]})
                columns = {"n_words": pa.array(words.counts(len(texts)).astype(np.int64)), "items": pa.array(named, pa.list_(pa.int64())),
                           "stretches": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
                yield pa.RecordBatch.from_arrays([columns.get(c, before[c]) for c in before.schema.names], names=before.schema.names)

    return run


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping word ranges as the longest stretches, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": a, "end": b} for a, b in out]


def _passages(rows: DataFrame, benchmark: DataFrame, window: int, block: int) -> DataFrame:
    """Adds `n_words, items, stretches` to `rows(row, text)`; the struct `row` is carried along."""
    suffixes = written(
        benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_suffixes(window), "item_id long, size int, lead long, suffix binary")
        .groupBy("size", "suffix").agg(F.first("lead").alias("lead"), F.sort_array(F.collect_set("item_id")).alias("items")), "suffixes")
    blocks = max(1, -(-suffixes.count() // block))
    state = rows.withColumns({"n_words": F.lit(0).cast("long"), "items": F.array().cast("array<long>"),
                              "stretches": F.array().cast("array<struct<start: long, end: long>>")})
    for k in range(blocks):
        part = suffixes.filter(F.pmod(F.xxhash64("suffix"), F.lit(blocks)) == k).collect()
        state = state.mapInArrow(_search(part, window), state.schema)
        if k + 1 < blocks:
            state = written(state, "passages")
    return state


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK_SUFFIXES) -> DataFrame:
    """One row per document: `doc_id, n_words, items, stretches`.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`; other columns
    are ignored. `items` are the ids of the benchmark items with a window of `window`
    words in the document (a shorter item is one window), `stretches` the word ranges
    (end exclusive) that such windows cover. Null and empty texts have no words, match
    nothing and are kept as rows; so are repeated rows. A benchmark item without id
    marks the words but is not named.
    """
    return _passages(docs.select(F.struct("doc_id").alias("row"), F.col("text").cast("string")), benchmark, window, block) \
        .select("row.doc_id", "n_words", "items", "stretches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that are contaminated, with all their columns."""
    return _passages(docs.select(F.struct("*").alias("row"), F.col("text").cast("string")), benchmark, WINDOW, BLOCK_SUFFIXES) \
        .filter(F.lit(20) * _hit_words() < F.greatest("n_words", F.lit(1))).select("row.*")


def _hit_words() -> Column:
    return F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: `doc_id, n_words, n_hit, n_items, items_sha256, contaminated`.

    A document is contaminated when benchmark passages cover a twentieth of its words or more.
    """
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words",
        _hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string")))), 256).alias("items_sha256"),
        F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: F.greatest(n, s["end"] - s["start"])).alias("longest_match"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the documents table."""
    return contamination(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
