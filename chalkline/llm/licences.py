"""Licence notices and texts in documents, by the Dice coefficient over word bigrams.

Documents are compared with short notices, file headers and full licence texts.
A notice may stand anywhere, also inside a longer line or over several lines: runs
of words as long as the template are compared with it. Few documents share enough
bigrams with a template to hold it at all, and only they are searched for runs.
Everything is plain Spark SQL.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sources.tables import read_table

#: File header of the GNU licences.
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Notices by which authors state a licence, under the licence's SPDX name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", "3")),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
#: The notices and the full texts, which are in files named by the licence.
TEMPLATES = NOTICES + [(p.stem, p.read_text("utf-8")) for p in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
#: Runs begin at every matching bigram, for longer templates at steps of this share of their length.
STEPS = 200


def _words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9\\x{80}-\\x{10FFFF}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _longs(values: list[int]) -> str:
    return f"array({', '.join(f'{v}L' for v in values)})"


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id, licences, notices`.

    `docs` has `doc_id` and `text`; other columns are ignored. `notices` lists the runs of
    words that reach a Dice coefficient of `percent` hundredths with a template: number of the
    line they begin in, from 1, licence and coefficient. Of overlapping runs the one with the
    most bigrams in common, less those that differ, counts. `licences` has their distinct names
    in order. Null, empty and unlicensed texts have empty lists. Repeated rows and null ids
    return a row each. The templates' bigrams are part of the plan.
    """
    hashed = docs.sparkSession.range(1).select(F.array(*(_bigrams(_words(F.lit(text))) for _, text in templates)).alias("t")).first().t
    known, every = [], set()
    for (name, _), pairs in zip(templates, hashed, strict=True):
        pairs = pairs[:-1]  # the last word has no neighbour
        distinct = list(dict.fromkeys(pairs))
        # a run that reaches the coefficient shares at least this many bigrams, so its first match is among the template's first ones
        least = -(-len(distinct) * percent // (200 - percent))
        known.append(f"named_struct('licence', '{name}', 'length', {len(pairs)}, 'least', {least}, 'step', {1 + len(pairs) // STEPS}, "
                     f"'pairs', {_longs(distinct)}, 'first', {_longs(distinct[: len(distinct) - least + 1])})")
        every.update(distinct)
    # as SQL text, because tens of thousands of single literals take minutes to build
    literal, shareable = F.expr(f"array({', '.join(known)})"), F.expr(_longs(sorted(every)))

    def runs(t: Column) -> Column:
        """Runs of the template's length that are near it."""
        starts = F.filter(F.transform("pairs", lambda p, i: F.when(F.array_contains(t["first"], p), i)), lambda i: i.isNotNull())
        spread = F.filter(starts, lambda _, k: k % t["step"] == 0)
        cut = F.transform(spread, lambda i: F.struct(i.alias("start"), F.array_distinct(F.slice("pairs", i + 1, t["length"])).alias("run")))
        sized = F.transform(cut, lambda x: F.struct(x["start"].alias("start"), F.size(x["run"]).alias("n"), F.size(F.array_intersect(x["run"], t["pairs"])).alias("same")))
        near = F.filter(sized, lambda x: 200 * x["same"] >= percent * (x["n"] + F.size(t["pairs"])))
        return F.transform(near, lambda x: F.struct(
            (x["n"] + F.size(t["pairs"]) - 3 * x["same"]).alias("order"), x["start"].alias("start"), (x["start"] + t["length"]).alias("end"),
            t["licence"].alias("licence"), (2.0 * x["same"] / (x["n"] + F.size(t["pairs"]))).alias("dice")))

    kind = "array<struct<order: int, start: int, end: int, licence: string, dice: double>>"
    apart = F.aggregate(F.array_sort("runs"), F.array().cast(kind), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(x))))

    def line(start: Column) -> Column:
        """Number of the line that holds the word at this place."""
        sizes = F.transform(F.split("text", "\n"), lambda x: F.size(F.filter(_words(x), lambda w: w != "")))
        return F.aggregate(sizes, F.struct(F.lit(0).alias("seen"), F.lit(1).alias("line")), lambda a, n: F.struct(
            (a["seen"] + n).alias("seen"), (a["line"] + (a["seen"] + n <= start).cast("int")).alias("line")))["line"]

    notices = F.transform(F.array_sort(F.transform("apart", lambda x: F.struct(x["start"].alias("start"), x["licence"].alias("licence"), x["dice"].alias("dice")))),
                          lambda x: F.struct(line(x["start"]).alias("line"), x["licence"].alias("licence"), x["dice"].alias("dice")))
    near = F.filter(literal, lambda t: (F.size("shared") >= t["least"]) & (F.size(F.array_intersect("shared", t["pairs"])) >= t["least"]))
    # Spark would move a later filter on the result below the steps and repeat them for each template; it doesn't move one below explode
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("words", _words(F.col("text"))).withColumn("pairs", _bigrams(F.col("words"))) \
        .withColumn("shared", F.array_intersect("pairs", shareable)) \
        .select("doc_id", "text", F.explode(F.array(F.struct("pairs", near.alias("near")))).alias("x")).select("doc_id", "text", "x.*") \
        .withColumn("runs", F.flatten(F.transform("near", runs)).cast(kind)).withColumn("apart", apart).withColumn("notices", notices) \
        .select("doc_id", F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"), "notices")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated or held in full by every document of the documents table."""
    return find_licences(read_table(spark, root, "documents", ["doc_id", "text"]))
