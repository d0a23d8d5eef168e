"""Ranked search for documents that share rare words with given items.

The documents are read once and turned into segments: runs of documents with
one posting list per term that any item holds. The items travel in bundles. For
every segment, a bundle passes one term owner after the other, from rare terms
to frequent ones. Each owner adds what its terms contribute, in whole numbers, to
the bundle's sparse table of scores, and drops the documents that the terms still
to come can't lift to one of the first places. The best of all segments are
ranked at the end.

A segment is bounded in bytes and a bundle in items, so no task sees all
documents of a frequent word or of an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.llm.blocks import ALPHANUMERIC, distinct, hash_words, slices
from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

#: Bytes of text in a segment (a longer document is one alone).
SEGMENT_BYTES = 1 << 23
#: Items in a bundle, about.
BUNDLE_ITEMS = 64
#: Shares of all documents that part the terms of one owner from those of the next.
OWNER_SHARES = (0.001, 0.01)
#: Bits of the table that tells which terms may belong to an item.
TERM_BITS = 1 << 22
#: No term contributes its weight more often than this.
MOST_TIMES = 1_000_000

INDEX = "segment long, term long, places array<long>, counts array<long>"
BUNDLE = ("segment long, bundle long, docs array<long>, sizes array<long>, "
          "slots array<int>, places array<int>, scores array<long>")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each item."""
    for batch in batches:
        for texts in slices(batch["text"]):
            words = hash_words(texts, ALPHANUMERIC)
            ends = np.cumsum(words.counts(len(texts)))
            for item, start, end in zip(batch["item"].slice(texts.first, len(texts)), np.append(0, ends), ends):
                terms = distinct(words.hashes[start:end]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), item.as_py(), np.int64)), pa.array(terms)], names=["item", "term"])


def _invert(table: bytes):
    """Segments of documents: first a row of their ids and sizes, then one row of places and counts per term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(table, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for texts in slices(batch["text"], SEGMENT_BYTES):
                words = hash_words(texts, ALPHANUMERIC)
                hits = np.flatnonzero(wanted[words.hashes & np.uint64(TERM_BITS - 1)])
                terms, docs = words.hashes[hits].view(np.int64), words.doc[hits]
                order = np.lexsort((docs, terms))
                terms, docs = terms[order], docs[order]
                other = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
                postings = np.flatnonzero(other | np.append(True, docs[1:] != docs[:-1])[: len(terms)])
                lists = np.flatnonzero(other[postings])
                offsets = np.concatenate([[0], lists + len(texts), [len(postings) + len(texts)]]).astype(np.int32)
                ids = batch["doc_id"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lists) + 1, batch["row"][texts.first].as_py())),
                     pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms[postings[lists]])]),
                     pa.ListArray.from_arrays(offsets, pa.concat_arrays([ids, pa.array(docs[postings])])),
                     pa.ListArray.from_arrays(offsets, pa.array(np.append(words.counts(len(texts)), np.diff(np.append(postings, len(terms)))).astype(np.int64)))],
                    names=["segment", "term", "places", "counts"])

    return run


def _values(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """All values of a list column, one list after the other."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)


def _add(best: int):
    """Adds the postings of one owner to the scores of a bundle in a segment."""
    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundle) or not len(postings):
            return bundle
        sizes = _values(bundle["sizes"])
        holders = [[(h["slot"], h["ahead"]) for h in own] for own in postings["holders"].to_pylist()]
        slots, places = _values(bundle["slots"]), _values(bundle["places"])
        scores = np.zeros((max(int(slots.max(initial=0)), max(s for own in holders for s, _ in own)) + 1, len(sizes)), np.int64)
        scores[slots, places] = _values(bundle["scores"])
        at, times = _values(postings["places"]), _values(postings["counts"])
        ends = np.cumsum([len(p) for p in postings["places"]])
        gains = np.repeat(postings["weight"].to_numpy(), np.diff(ends, prepend=0)) * (1_000_000_000 * times // (1000 * times + 8 * sizes[at]))
        ahead = {}
        for own, start, end in zip(holders, np.append(0, ends), ends):
            scores[np.array([s for s, _ in own])[:, None], at[start:end]] += gains[start:end]
            ahead.update(own)
        if len(sizes) > best:
            for slot, rest in ahead.items():
                own = scores[slot]
                own[own + MOST_TIMES * rest < np.partition(own, -best)[-best]] = 0
        slots, places = np.nonzero(scores)
        changed = {"slots": slots.astype(np.int32), "places": places.astype(np.int32), "scores": scores[slots, places]}
        return pa.Table.from_arrays(
            [pa.array([changed[c]], pa.list_(pa.from_numpy_dtype(changed[c].dtype))) if c in changed else bundle[c] for c in bundle.column_names],
            names=bundle.column_names)

    return run


def _terms_by_owner(terms: DataFrame, index: DataFrame, bundles: int, n_docs: int) -> DataFrame:
    """`bundle, term, owner, weight, holders`; a holder is an item's slot in its bundle with the weight of its terms at later owners."""
    found = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("found"))
    owner = sum(((F.col("found") > share * n_docs).cast("int") for share in OWNER_SHARES), F.lit(0))
    weighed = terms.join(found, "term").select(
        _bundle_of("item", bundles).alias("bundle"), "item", "term", owner.alias("owner"),
        F.floor(1000 * F.log((F.lit(2 * n_docs + 2)) / (2 * F.col("found") + 1))).alias("weight"))
    later = Window.partitionBy("bundle", "item").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, -1)
    slot = F.dense_rank().over(Window.partitionBy("bundle").orderBy("item")) - 1
    return written(weighed.withColumns({"slot": slot, "ahead": F.coalesce(F.sum("weight").over(later), F.lit(0))}), "weighed")


def _bundle_of(item: str, bundles: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(bundles).cast("long"))


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The `best` documents for each item: `item_id, rank, doc_id, score`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are
    ignored. Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A term weighs more the fewer documents hold it, and contributes more the more often it
    occurs and the shorter the document is. Only scores above 0 count; equal ones are
    ranked by doc_id.

    Null and empty texts have no terms: such documents are never found, such items find
    nothing. Rows that repeat an id are documents or items of their own. A document
    without id is returned with a null, after others of the same score.
    """
    items = written(items.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("string")), "items")
    terms = written(items.select("item", "text").mapInArrow(_item_terms, "item long, term long"), "terms")
    bit = F.col("term").bitwiseAND(TERM_BITS - 1) + 1
    table = np.zeros(TERM_BITS // 8, np.uint8)
    for number, bits in terms.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
        table[(number - 1) * len(bits): number * len(bits)] = np.frombuffer(bits, np.uint8)
    index = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_invert(table.tobytes()), INDEX), "index")
    segments = index.filter("term is null").select("segment", F.col("places").alias("docs"), "counts")
    n_docs, n_terms = segments.agg(F.coalesce(F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.lit(0)),
                                   F.coalesce(F.sum(F.expr("aggregate(counts, 0L, (a, n) -> a + n)")), F.lit(0))).first()
    bundles = -(-items.count() // BUNDLE_ITEMS) or 1
    weighed = _terms_by_owner(terms, index, bundles, n_docs)
    of_owner = weighed.groupBy("owner", "bundle", "term", "weight").agg(F.collect_list(F.struct("slot", "ahead")).alias("holders"))
    size = f"10 + cast(90 * n as decimal(19, 0)) * cast({n_docs} as decimal(18, 0)) div {max(n_terms, 1)}"
    state = segments.select(
        "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"), "docs",
        F.expr(f"transform(counts, n -> {size})").alias("sizes"),
        F.array().cast("array<int>").alias("slots"), F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores"))
    for owner in range(len(OWNER_SHARES) + 1):
        postings = index.join(of_owner.filter(F.col("owner") == owner), "term").select(F.col("segment").alias("segment"), "bundle", "weight", "holders", "places", "counts")
        state = state.groupBy("segment", "bundle").cogroup(postings.groupBy("segment", "bundle")).applyInArrow(_add(best), BUNDLE)
    place = F.row_number().over(Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = state.select("bundle", "docs", F.explode(F.arrays_zip("slots", "places", "scores")).alias("hit")) \
        .select("bundle", F.col("hit.slots").alias("slot"), F.col("docs")[F.col("hit.places")].alias("doc_id"), F.col("hit.scores").alias("score")) \
        .withColumn("rank", place).filter(F.col("rank") <= best)
    names = weighed.select("bundle", "slot", "item").distinct().join(items.select("item", "item_id"), "item")
    return ranked.join(names, ["bundle", "slot"]).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each item of the benchmark table."""
    return rank_documents(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
