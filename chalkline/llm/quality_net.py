"""Text quality by a small convolutional network over bytes.

Learned filters slide over the bytes of the whole document. Their strongest
responses are pooled in overlapping chunks, each chunk is judged by a hidden
layer, and the mean of the chunks' verdicts gives one probability. The network
is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import Texts, slices
from chalkline.llm.samples import held_out, labelled_sample
from chalkline.sources.tables import read_table

#: Chunks are two cells long and overlap by one.
CELL = 256
#: Bytes that a filter sees, bytes between its places, numbers per byte, filters and hidden units.
WIDTH, STRIDE, DEPTH, FILTERS, HIDDEN = 8, 4, 6, 24, 12
#: Documents of each label learned from at most, the characters taken from a longer one, and the chunks taken from each.
SAMPLE_ROWS, SAMPLE_CHARS, SAMPLE_CHUNKS = 2500, 40_000, 3
STEPS, BATCH, RATE = 2200, 64, 0.01


def cells(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The documents' bytes in rows of CELL, each document from a new row on and filled up with zeros, and the rows' documents."""
    sizes = np.diff(texts.offsets)
    rows = np.maximum(1, -(-sizes // CELL))
    doc = np.repeat(np.arange(len(texts)), rows)
    out = np.zeros(len(doc) * CELL, np.uint8)
    shift = (np.cumsum(rows) - rows) * CELL - texts.offsets[:-1]
    out[np.arange(len(texts.data)) + np.repeat(shift, sizes)] = texts.data
    return out.reshape(-1, CELL), doc


class QualityNet:
    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)), "filters": rng.normal(0, (2 / (WIDTH * DEPTH)) ** 0.5, (WIDTH * DEPTH, FILTERS)),
            "filter_bias": np.zeros(FILTERS), "hidden": rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS + 1, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN), "out": rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), "out_bias": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.p["hidden"] + self.p["hidden_bias"], 0)
        return hidden, hidden @ self.p["out"] + self.p["out_bias"][0]

    def _respond(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses at every place of rows that are WIDTH - STRIDE bytes longer than a multiple of STRIDE."""
        seen = self.p["bytes"][rows]
        places = (rows.shape[1] - WIDTH) // STRIDE + 1
        view = np.lib.stride_tricks.as_strided(seen, (len(rows), places, WIDTH * DEPTH), (seen.strides[0], STRIDE * seen.strides[1], seen.strides[2]))
        return (view.reshape(-1, WIDTH * DEPTH) @ self.p["filters"]).reshape(len(rows), places, FILTERS)

    def scores(self, texts: Texts, at_once: int = 2048) -> np.ndarray:
        """The probability of good quality of each document."""
        rows, doc = cells(texts)
        more = np.zeros((len(rows), WIDTH - STRIDE), np.uint8)  # filters reach into the document's next cell
        same = np.append(doc[1:] == doc[:-1], False)
        more[same] = rows[1:][same[:-1], : WIDTH - STRIDE]
        full = np.concatenate([rows, more], axis=1)
        best = np.concatenate([self._respond(full[i: i + at_once]).max(axis=1) for i in range(0, len(full), at_once)])
        filled = (rows != 0).sum(axis=1)
        # a chunk is a cell and the next one; a document's last cell alone is a chunk only if it is the first
        single = np.append(True, doc[1:] != doc[:-1]) & ~same
        first = np.flatnonzero(same | single)
        second = np.where(same[first], first + 1, first)
        share = np.where(same[first], filled[first] + filled[second], filled[first]) / (2 * CELL)
        pooled = np.maximum(np.maximum(best[first], best[second]) + self.p["filter_bias"], 0)
        logits = self._judge(np.column_stack([pooled, share]).astype(np.float32))[1]
        owner = doc[first]
        mean = np.bincount(owner, logits, len(texts)) / np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))

    def fit(self, chunks: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 11) -> QualityNet:
        """Adam on the log loss of chunks, as many of either label in each batch."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        if not all(map(len, sides)):  # one label alone says nothing about the text
            self.p["out"][:] = 0
            self.p["out_bias"][:] = 2.0 if len(sides[1]) or not len(sides[0]) else -2.0
            return self
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(s, BATCH // 2) for s in sides])
            for k, g in self._gradients(chunks[pick], labels[pick]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                rate = RATE * (1 - step / (steps + 1))
                self.p[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self

    def _gradients(self, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        rows = np.concatenate([chunks, np.zeros((len(chunks), WIDTH - STRIDE), np.uint8)], axis=1)
        responses = self._respond(rows)
        place = responses.argmax(axis=1)
        top = np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + self.p["filter_bias"]
        pooled = np.column_stack([np.maximum(top, 0), (chunks != 0).mean(axis=1)]).astype(np.float32)
        hidden, logits = self._judge(pooled)
        d = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)).astype(np.float32)
        d_hidden = d[:, None] * self.p["out"] * (hidden > 0)
        d_top = (d_hidden @ self.p["hidden"].T)[:, :-1] * (top > 0)
        seen = rows[np.arange(len(rows))[:, None, None], place[:, :, None] * STRIDE + np.arange(WIDTH)]  # chunk, filter, byte
        inputs = self.p["bytes"][seen].reshape(len(rows), FILTERS, WIDTH * DEPTH)
        d_bytes = np.zeros_like(self.p["bytes"])
        np.add.at(d_bytes, seen.reshape(-1), (d_top[:, :, None] * self.p["filters"].T).reshape(-1, DEPTH))
        return {"out": hidden.T @ d, "out_bias": d.sum(keepdims=True), "hidden": pooled.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0),
                "filters": np.einsum("bf,bfk->kf", d_top, inputs), "filter_bias": d_top.sum(axis=0), "bytes": d_bytes}


def train(texts: list[str], labels: list[int], chunks_each: int = SAMPLE_CHUNKS) -> QualityNet:
    """A network fitted to chunks from evenly spread places of each text and to one shortened chunk of each."""
    found, marks, rng = [np.zeros((0, 2 * CELL), np.uint8)], [], np.random.default_rng(3)
    for part in slices(pa.array(texts, pa.string())):
        rows, doc = cells(part)
        for i in range(len(part)):
            own = rows[np.searchsorted(doc, i): np.searchsorted(doc, i, "right")]
            if len(own) == 1:
                own = np.concatenate([own, np.zeros_like(own)])
            at = np.linspace(0, len(own) - 2, min(chunks_each, len(own) - 1)).astype(int)
            chunks = np.concatenate([own[at], own[at + 1]], axis=1)
            short = chunks[:1].copy()  # short texts are rare in a sample, so each text also gives a beginning of any length
            short[0, int(np.exp(rng.uniform(2.5, 6.2))):] = 0
            found += [chunks, short]
            marks += [labels[part.first + i]] * (len(at) + 1)
    return QualityNet().fit(np.concatenate(found), np.array(marks, np.float32))


def _learned(docs: DataFrame, labels: DataFrame, rows: int) -> QualityNet:
    sample = sorted(labelled_sample(docs, labels, "quality", 4, rows, SAMPLE_CHARS).select("doc_id", "label", "text").collect())
    return train([r.text for r in sample], [r.label for r in sample])


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents with a quality score of `threshold` or more, with all their columns."""
    net = _learned(docs, labels, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.scores(texts) for texts in slices(batch["text"])]
            yield batch.filter(pa.array(np.concatenate(scores) >= threshold)) if scores else batch

    return docs.mapInArrow(run, docs.schema)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: `doc_id, held_out, score, predicted`.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `quality`; other columns
    are ignored. Up to `rows` labelled documents of each kind are learned from, none of
    them held out; every whole text is scored. A null text is scored as an empty one.
    Repeated rows and null ids return a row each.
    """
    net = _learned(docs, labels, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                rest = [batch[c].slice(texts.first, len(texts)) for c in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(net.scores(texts).astype(np.float64))], names=["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), "text") \
        .mapInArrow(run, f"doc_id {kind}, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of every document of the documents table."""
    return score_quality(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "quality"]))
