"""Per-group row choices and orderings: keep the best row, sample one row,
split chapters into terms, sort reports, top-k, tagged unions and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.text import first_grade_number


def keep_best(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (e.g. the newest or fullest reading)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def first_arrivals(events: DataFrame, key: str = "mid", order: str = "syncts") -> DataFrame:
    """One row per ``key``: the first to arrive; ties go by the other columns, so reruns keep the same copy.

    Copies of a message can differ in day, device or channel. Reports pass the
    rows they read through this step before they group them, so that a
    message counts once in the whole result.
    """
    ties = [c for c, kind in events.dtypes if c not in (key, order) and "map<" not in kind]
    return keep_best(events, [key], [F.col(c) for c in (order, *ties)])


def assign_terms(chapters: DataFrame, book: str, position: str, index: str) -> DataFrame:
    """Terms of a book's chapters, by position and by the previous chapter's stored index.

    With ``n`` chapters: by position, 0-based position ``p`` is T1 when
    ``p <= n div 2``; by index, a chapter is T1 when it is the first or the
    previous chapter's index is null or ``<= n div 2``. Other chapters are T2.
    """
    w = Window.partitionBy(book).orderBy(position)
    n = F.count(F.lit(1)).over(Window.partitionBy(book))
    half = F.floor(n / 2)
    prev = F.lag(index).over(w)
    first = F.row_number().over(w) == 1
    return chapters.withColumns({
        "n_chapters": n.cast("int"),
        "term_by_position": F.when(F.col(position) <= half, "T1").otherwise("T2"),
        "term_by_index": F.when(first | prev.isNull() | (prev <= half), "T1").otherwise("T2"),
    })


def sort_by_grade(df: DataFrame, grade_col: str, then: list[str] | None = None) -> DataFrame:
    """Sort by the number in the first grade, so Class 2 precedes Class 10; grades without a number first."""
    return df.orderBy(first_grade_number(grade_col).asc_nulls_first(), *(then or []))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows overall by ``order`` (a per-task heap, then one merge), ranked 1..k."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def union_tagged(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Append frames by column name, keeping duplicates, each tagged with its name."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
