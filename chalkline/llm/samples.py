"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is kept from learning: one fold by the checksum of its id; a row without id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == 2, F.lit(False))


def excerpt(text: str, size: int, places: int = 10) -> Column:
    """A text of up to `size` characters as it is, and of a longer one pieces from evenly spread places, a blank between them."""
    length, piece = F.length(text), size // places
    def start(i):
        return (i * (length - piece) / (places - 1)).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(places - 1)), lambda i: F.substring(text, start(i), F.lit(piece)))
    return F.when(length <= size, F.col(text)).otherwise(F.concat_ws(" ", pieces))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, rows: int, size: int) -> DataFrame:
    """`(doc_id, text, label)`: up to `rows` documents of each label that are not held out.

    The choice follows a hash of the id, so it is the same in every run. Of texts
    over `size` characters an excerpt is taken. Labels other than 0 and 1 are not learned from.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & ~held_out("doc_id", folds) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = usable.filter("label = 1").orderBy(F.xxhash64("doc_id")).limit(rows) \
        .unionByName(usable.filter("label = 0").orderBy(F.xxhash64("doc_id")).limit(rows))
    # at most 2 * rows ids and labels, whatever the size of the tables
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", excerpt("text", size).alias("text"), "label").dropDuplicates(["doc_id"])
