"""Toxicity by class-conditional Kneser-Ney models of how words are spelled.

Two models, one of toxic and one of ordinary documents, give each word's
log-likelihood from its characters. Only the counts of the longest contexts
belong to a class; below them both back off to shared continuation counts, so a
rare inflection of a toxic word is judged by its stem. A document's score
combines the length-normalised difference with its most toxic words, weighted
by a logistic regression on documents that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import ALPHANUMERIC, Lookup, Texts, hash_words, mix, slices
from chalkline.llm.samples import held_out, labelled_sample
from chalkline.sources.tables import read_table

#: Documents of each label that are learned from at most, and the characters taken from a longer one.
SAMPLE_ROWS, SAMPLE_CHARS = 2500, 40_000
#: Bytes in the longest n-gram, and the discount of its counts.
ORDER, DISCOUNT = 6, 0.75
REMEMBERED_WORDS = 1 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of 1 to ORDER bytes that end at each byte of each word, and the word of each byte.

    Every word is preceded by a blank and followed by one. An n-gram that would begin before the first blank is cut there.
    """
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - (np.cumsum(sizes) - sizes)[word]
    letter = np.where(place < (ends - starts)[word], _FOLD[data[np.minimum(starts[word] + place, len(data) - 1)]], 0x20).astype(np.uint64)
    grams = np.zeros((ORDER, len(word)), np.uint64)
    gram = letter + np.uint64(1)
    for n in range(ORDER):
        grams[n] = gram
        back = np.full(len(word), 0x20, np.uint64)
        back[n + 1:] = letter[: max(0, len(word) - n - 1)]
        back[place == n] = 0x20
        gram = np.where(place >= n, gram | (back + np.uint64(1)) << np.uint64(9 * (n + 1)), gram)
    return grams, word


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[new], np.add.reduceat(weights[order], new)


class SpellingModel:
    """Log-likelihood ratios of words; `toxic` and `ordinary` map words to the number of documents that hold them."""

    def __init__(self, toxic: dict[bytes, int], ordinary: dict[bytes, int]):
        grams, weights = [], []
        for counts in (toxic, ordinary):
            words = list(counts) or [b"a"]
            ends = np.cumsum([len(w) for w in words])
            data = np.frombuffer(b"".join(words), np.uint8)
            g, word = _spell(data, ends - [len(w) for w in words], ends)
            grams.append(g)
            weights.append(np.array([counts.get(w, 1) for w in words], float)[word])
        self._shared = []
        every = np.concatenate(grams, axis=1)
        for n in range(ORDER - 1):  # continuation counts: in how many longer n-grams of either class each one ends
            _, at = _first(every[n + 1])
            self._shared.append(self._table(every[n][at], np.ones(len(at))))
        self._classes = [self._table(g[ORDER - 1], w) for g, w in zip(grams, weights, strict=True)]

    @staticmethod
    def _table(keys: np.ndarray, weights: np.ndarray):
        keys, counts = _sums(keys, weights)
        before = keys >> np.uint64(9) << np.uint64(9)
        contexts, totals = _sums(before, counts)
        kinds = _sums(before, np.ones(len(keys)))[1]
        (grams, a), (contexts, b) = _hashed(keys), _hashed(contexts)
        return Lookup(grams), counts[a], Lookup(contexts), totals[b], kinds[b]

    @staticmethod
    def _blend(table, gram: np.ndarray, lower: np.ndarray) -> np.ndarray:
        grams, counts, contexts, totals, kinds = table
        at = grams.find(mix(gram))
        context = contexts.find(mix(gram >> np.uint64(9) << np.uint64(9)))
        total = np.where(context >= 0, totals[context], 1.0)
        seen = np.where(at >= 0, np.maximum(counts[at] - DISCOUNT, 0), 0.0)
        return np.where(context >= 0, (seen + DISCOUNT * kinds[context] * lower) / total, lower)

    def ratios(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary)."""
        if not len(starts):
            return np.zeros(0)
        grams, word = _spell(data, starts, ends)
        p = np.full(grams.shape[1], 1 / 256)
        for n, table in enumerate(self._shared):
            p = self._blend(table, grams[n], p)
        toxic, ordinary = (self._blend(table, grams[ORDER - 1], p) for table in self._classes)
        return np.bincount(word, np.log(toxic) - np.log(ordinary), len(starts))


def _hashed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys)
    order = np.argsort(hashes)
    return hashes[order], order


def _first(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    return keys[order][new], order[new]


class Scorer:
    """Document features and probabilities; ratios of words seen before are looked up, in bounded memory."""

    def __init__(self, model: SpellingModel, weights: np.ndarray | None = None):
        self.model, self.weights = model, weights
        self._keys, self._ratios = np.zeros(REMEMBERED_WORDS, np.uint64), np.zeros(REMEMBERED_WORDS)

    def features(self, texts: Texts) -> np.ndarray:
        """Per document: 1, the mean ratio of its words, the highest one, and how far words exceed a ratio of 3."""
        words = hash_words(texts, ALPHANUMERIC)
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        if not len(words.doc):
            return out
        slot = (words.hashes & np.uint64(REMEMBERED_WORDS - 1)).astype(np.int64)
        ratio = self._ratios[slot]
        unknown = np.flatnonzero(self._keys[slot] != words.hashes)
        if len(unknown):
            new, first = _first(words.hashes[unknown])
            values = self.model.ratios(texts.data, words.starts[unknown][first], words.ends[unknown][first])
            ratio[unknown] = values[np.searchsorted(new, words.hashes[unknown])]
            slot = (new & np.uint64(REMEMBERED_WORDS - 1)).astype(np.int64)
            self._keys[slot], self._ratios[slot] = new, values
        starts = np.flatnonzero(np.append(True, words.doc[1:] != words.doc[:-1]))
        full = words.doc[starts]
        out[full, 1] = np.add.reduceat(ratio, starts) / np.diff(np.append(starts, len(ratio)))
        out[full, 2] = np.maximum.reduceat(ratio, starts)
        out[full, 3] = np.log1p(np.add.reduceat(np.maximum(ratio - 3, 0), starts))
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the bias comes first and isn't shrunk."""
    w, shrink = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (y - p) - shrink @ w)
    return w


def train(texts: list[str], labels: list[int]) -> Scorer:
    """Models from two of three documents; the weights from the third."""
    counts: tuple[dict, dict] = ({}, {})
    fitted = [k % 3 == 2 for k in range(len(texts))]
    for chunk in slices(pa.array(texts, pa.string())):
        words = hash_words(chunk, ALPHANUMERIC)
        folded = _FOLD[chunk.data].tobytes()
        borders = np.searchsorted(words.doc, np.arange(len(chunk) + 1))
        for i in range(len(chunk)):
            if not fitted[chunk.first + i]:
                own = counts[0 if labels[chunk.first + i] else 1]
                for word in {folded[a:b] for a, b in zip(words.starts[borders[i]: borders[i + 1]].tolist(), words.ends[borders[i]: borders[i + 1]].tolist(), strict=True)}:
                    own[word] = own.get(word, 0) + 1
    scorer = Scorer(SpellingModel(*counts))
    rest = [k for k, f in enumerate(fitted) if f]
    if rest:
        x = np.concatenate([scorer.features(t) for t in slices(pa.array([texts[k] for k in rest], pa.string()))])
        scorer.weights = fit_logistic(x, np.array([labels[k] for k in rest], float))
    else:
        scorer.weights = np.array([-2.0, 1.0, 0.0, 0.0])
    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: `doc_id, held_out, score, predicted`.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic`; other columns
    are ignored. Up to `rows` labelled documents of each kind are learned from, none
    of them held out; every whole text is scored. A null or empty text gets the score
    of a text without evidence. Repeated rows and null ids return a row each.
    """
    sample = sorted(labelled_sample(docs, labels, "toxic", 4, rows, SAMPLE_CHARS).select("doc_id", "label", "text").collect())
    scorer = train([r.text for r in sample], [r.label for r in sample])
    model, weights = docs.sparkSession.sparkContext.broadcast(scorer.model), scorer.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Scorer(model.value, weights)
        for batch in batches:
            for texts in slices(batch["text"]):
                rest = [batch[c].slice(texts.first, len(texts)) for c in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(own.scores(texts))], names=["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out("doc_id", 4).alias("held_out"), "text") \
        .mapInArrow(run, f"doc_id {kind}, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of every document of the documents table."""
    return score_toxicity(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "toxic"]))
