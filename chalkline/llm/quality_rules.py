"""Quality rules over documents, run as a short-circuit cascade.

Each rule looks at a slice of documents and says which of them it rejects. On a
small sample every rule is timed and its share of rejections measured; the
rules then run in order of rejections per second, each only on the documents
that no earlier rule has rejected. The verdict doesn't depend on the order.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chalkline.llm.blocks import EXACT, SPACED, Texts, byte_class, distinct, hash_words, member, mix, per_document, slices, windows
from chalkline.sources.tables import read_table

SYMBOLS = byte_class(b"#*$%&|<>")
LINE = byte_class(set(range(256)) - {0x0A})
UPPER, LETTER = byte_class(range(0x41, 0x5B)), byte_class({*range(0x41, 0x5B), *range(0x61, 0x7B)})
#: Rows that the cost and selectivity of the rules are estimated on.
SAMPLE_ROWS = 500
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks the values that their document holds twice or more."""
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranked = np.sort(keys)
    return member(keys, distinct(ranked[1:][ranked[1:] == ranked[:-1]]))


class Measures:
    """Counts per document of a slice, each computed when first asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts

    @cached_property
    def _words(self):
        return hash_words(self.texts, SPACED, EXACT)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts(len(self.texts))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that belong to words and start a character."""
        return per_document(SPACED[self.texts.data] & ((self.texts.data & 0xC0) != 0x80), self.texts)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return per_document(SYMBOLS[self.texts.data], self.texts)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document of each line that has a word."""
        lines = hash_words(self.texts, LINE, EXACT)
        inked = np.append(0, np.cumsum(SPACED[self.texts.data], dtype=np.int64))
        full = inked[lines.ends] > inked[lines.starts]
        return lines.hashes[full], lines.doc[full]

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[1], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        hashes, doc = self._lines
        order = np.lexsort((hashes, doc))
        same = (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
        return np.bincount(doc[order][1:][same], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that lie in a window of five words which the text holds twice or more."""
        words = self._words
        hashes, at = windows(words, 5)
        hit = at[_repeated(hashes, words.doc[at])]
        steps = np.bincount(hit, minlength=len(words.doc) + 5) - np.bincount(hit + 5, minlength=len(words.doc) + 5)
        covered = np.cumsum(steps)[: len(words.doc)] > 0
        return np.bincount(words.doc[covered], minlength=len(self.texts))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], np.ndarray]


def _incompressible(m: Measures) -> np.ndarray:
    """Texts of 500 bytes or more that shrink below a tenth repeat themselves in ways the counts miss."""
    size = np.diff(m.texts.offsets)
    return np.array([n >= 500 and 10 * len(zlib.compress(m.texts.bytes_of(i), 1)) < n for i, n in enumerate(size)], bool)


#: The rules of the documents table. A document needs ten words; beyond that each rule rejects text that is mostly
#: repetition, markup or shouting.
RULES = [
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * m.n_lines),
    Rule("shouting", lambda m: 2 * per_document(UPPER[m.texts.data], m.texts) > per_document(LETTER[m.texts.data], m.texts)),
    Rule("redundant", _incompressible),
]


def estimate_order(sample: list[str | None], rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on the sample, the best first."""
    worth = {}
    for rule in rules:
        start, rejected = time.perf_counter(), 0
        for texts in slices(pa.array(sample, pa.string())):
            rejected += int(rule.rejects(Measures(texts)).sum())
        worth[rule.name] = rejected / (time.perf_counter() - start + 1e-9)
    return sorted(rules, key=lambda r: -worth[r.name])


def _subset(texts: Texts, rows: np.ndarray) -> Texts:
    parts = [texts.data[texts.offsets[i]: texts.offsets[i + 1]] for i in rows]
    return Texts(0, np.concatenate(parts) if parts else texts.data[:0], np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64))


def cascade(texts: Texts, rules: list[Rule], measured: Measures | None = None) -> np.ndarray:
    """Whether each document passes all rules; a rejected document is shown to no further rule."""
    alive = np.arange(len(texts))
    measures = measured or Measures(texts)
    for rule in rules:
        rejected = rule.rejects(measures)
        if rejected.any():
            alive, left = alive[~rejected], np.flatnonzero(~rejected)
            if not len(alive):
                break
            measures = _Kept(measures, left)
    kept = np.zeros(len(texts), bool)
    kept[alive] = True
    return kept


class _Kept(Measures):
    """The measures of the documents that are left; counts that are known already are taken over."""

    def __init__(self, parent: Measures, rows: np.ndarray):
        self.texts = _subset(parent.texts, rows)
        self.__dict__.update({k: v[rows] for k, v in parent.__dict__.items() if not k.startswith("_") and isinstance(v, np.ndarray)})


def filter_quality(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: `doc_id`, the counts in COLUMNS, `base_failed` and `kept`.

    `docs` has `doc_id` and `text`; other columns are ignored. `base_failed` is true
    for fewer than ten words or when more than a fifth of the words lie in repeated
    windows; `kept` is false then, else it is the cascade's verdict. Null and empty
    texts have no words and fail. Repeated rows and null ids return a row each.
    Only the order of the rules depends on the sample of `sample_rows` rows.
    """
    docs = docs.select("doc_id", "text")
    ordered = estimate_order([r.text for r in docs.select("text").limit(sample_rows).collect()], rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                m = Measures(texts)
                counts = [getattr(m, c).astype(np.int64) for c in COLUMNS]
                failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
                columns = [*map(pa.array, counts), pa.array(failed), pa.array(cascade(texts, ordered, m) & ~failed)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, len(texts)), *columns],
                                                 names=["doc_id", *COLUMNS, "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, {', '.join(c + ' long' for c in COLUMNS)}, base_failed boolean, kept boolean")


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' verdict on every document of the documents table."""
    return filter_quality(read_table(spark, root, "documents", ["doc_id", "text"]))
