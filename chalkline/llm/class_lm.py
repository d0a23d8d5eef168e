"""Log-probabilities of documents under a class-based bigram model.

Words are put into classes by exchange clustering: each word moves to the class that
raises the likelihood of the corpus most. The most frequent words are exchanged one by
one, from their bigram counts. They give the first classes. Then every other word that
occurs LEAST_COUNT times joins in: Spark counts the classes on both sides of each word,
and all words move to their best class at once, in a few rounds. The number of classes
grows with the number of words. A word's probability is that of its class after the
class before, times that of the word within its class. Rarer words and unknown ones
share a class, in which an unknown word counts as one that was seen no time.

Word counts cover all documents learned from. The most frequent words, at most
BROADCAST_WORDS, are sent to the tasks; all others are joined by a shuffle and take the
class of the rare words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import Lookup, Words, hash_words, slices
from chalkline.llm.samples import held_out
from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

#: Words whose counts and classes the tasks hold, and words that are exchanged one by one.
BROADCAST_WORDS, SEEDS = 1 << 20, 800
#: Words that occur less often share a class; rounds in which all others move.
LEAST_COUNT, ROUNDS = 5, 2
#: Bounds of the number of classes, which is half the root of the number of clustered words.
FEWEST_CLASSES, MOST_CLASSES = 24, 128
#: Counts held back in a task before they are handed on.
HELD_COUNTS = 1 << 21
#: Until they have a class, words are told apart by the power of two of their count.
POWERS = 48
#: Pseudo-counts that a class transition takes from the classes' overall shares.
PRIOR = 20.0


def _count(keys_of, name: str):
    """A step that counts the int64 keys which `keys_of()` finds in texts; a key may come out of a task several times."""

    def merged(parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        return keys[order][new], np.add.reduceat(counts[order], new)

    def rows(keys, counts):
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=[name, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, parts, held, known = keys_of(), [], 0, 0
        for batch in batches:
            for texts in slices(batch["text"]):
                keys = np.sort(find(texts))
                if not len(keys):
                    continue
                new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                parts.append((keys[new], np.diff(np.append(new, len(keys)))))
                held += len(new)
                if held > known + HELD_COUNTS:
                    parts = [merged(parts)]
                    held = known = len(parts[0][0])
                    if known > HELD_COUNTS:
                        yield rows(*parts[0])
                        parts, held, known = [], 0, 0
        if parts:
            yield rows(*merged(parts))

    return run


def _words():
    return lambda texts: hash_words(texts).hashes.view(np.int64)


def _symbols(words: Words, n_docs: int, lookup: Lookup, symbol: np.ndarray, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all tokens with an end (symbol 0) after each document, and the place of each document's end."""
    counts = words.counts(n_docs)
    ends = np.cumsum(counts + 1) - 1
    out = np.zeros(len(words.doc) + n_docs, np.int64)
    at = lookup.find(words.hashes)
    out[np.arange(len(words.doc)) + words.doc] = np.where(at >= 0, symbol[at], unknown) if len(symbol) else unknown
    return out, ends


def _count_pairs(known: np.ndarray, symbol: np.ndarray, n_symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, pairs = Lookup(known), np.zeros(n_symbols * n_symbols, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                now, _ = _symbols(hash_words(texts), len(texts), lookup, symbol, n_symbols - 1)
                pairs += np.bincount(np.append(0, now[:-1]) * n_symbols + now, minlength=len(pairs))  # an end stands before each document
        full = np.flatnonzero(pairs)
        for k in range(0, len(full), 100_000):
            part = full[k: k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(pairs[part])], names=["pair", "n"])

    return run


def _neighbours(known: np.ndarray, symbol: np.ndarray, n_symbols: int, clustered: np.ndarray):
    """Keys of every clustered word with the symbol before it, and with the one after it (`n_symbols` higher)."""

    def start():
        lookup = Lookup(known)

        def find(texts):
            words = hash_words(texts)
            now, _ = _symbols(words, len(texts), lookup, symbol, n_symbols - 1)
            place, at = np.arange(len(words.doc)) + words.doc, lookup.find(words.hashes)
            mine = np.flatnonzero(at >= 0)
            mine = mine[clustered[at[mine]]]
            key, place = at[mine] * (2 * n_symbols), place[mine]
            before = np.where(place > 0, now[place - 1], 0)
            return np.concatenate([key + before, key + n_symbols + now[place + 1]])

        return find

    return start


def _best_class(classes: int, step: np.ndarray, size: np.ndarray):
    """The class that makes a word's neighbours likeliest, for rows of `word, around: [(symbol, n)]`."""
    n_symbols, c = len(step), np.arange(1, 1 + classes)
    gain = np.concatenate([step[:, c], step[c].T])  # the class after a symbol, and a symbol after the class
    within = np.log10(np.maximum(size[c], 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                around, borders = part["around"].flatten(), np.diff(part["around"].offsets.to_numpy())
                row = np.repeat(np.arange(len(part)), borders)
                seen = np.bincount(row * 2 * n_symbols + around.field("symbol").to_numpy(), around.field("n").to_numpy(),
                                   len(part) * 2 * n_symbols).reshape(len(part), -1)
                score = seen @ gain - seen[:, :n_symbols].sum(1, keepdims=True) * within
                yield pa.RecordBatch.from_arrays([part["word"], pa.array(c[np.argmax(score, 1)])], names=["word", "class"])

    return run


def _steps(moves: np.ndarray) -> np.ndarray:
    """Smoothed log10 probabilities of a symbol (column) after another (row)."""
    share = (moves.sum(0) + 1) / (moves.sum() + len(moves))
    return np.log10((moves + PRIOR * share) / (moves.sum(1, keepdims=True) + PRIOR))


def _pair_table(learned: DataFrame, known: np.ndarray, symbol: np.ndarray, n_symbols: int) -> np.ndarray:
    """How often each symbol follows another in all texts."""
    found = learned.mapInArrow(_count_pairs(known, symbol, n_symbols), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(n_symbols * n_symbols)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(n_symbols, n_symbols)


def cluster(learned: DataFrame, known: np.ndarray, counts: np.ndarray, seeds: int = SEEDS, classes: int | None = None,
            least: int = LEAST_COUNT, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the `known` words, and how often each class follows another.

    Class 0 is the end of a text, the last one holds all words that occur less than `least` times.
    """
    clustered = counts >= least
    if classes is None:
        classes = int(np.clip(np.sqrt(clustered.sum()) / 2, FEWEST_CLASSES, MOST_CLASSES))
    top = np.lexsort((known, -counts))[:min(seeds, int(clustered.sum()))]
    fixed = 1 + len(top)
    symbol = fixed + np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), POWERS - 1)
    symbol[top] = 1 + np.arange(len(top))
    symbol[~clustered] = fixed + POWERS
    pairs = _pair_table(learned, known, symbol, fixed + POWERS + 1)
    own = exchange(pairs, classes, fixed)
    member = np.eye(int(own.max()) + 1)[own]
    symbol, moves = own[symbol], member.T @ pairs @ member
    for _ in range(rounds):
        n, size = len(moves), np.bincount(symbol, counts, len(moves))
        around = learned.mapInArrow(_count(_neighbours(known, symbol, n, clustered), "key"), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")) \
            .groupBy(F.expr(f"key div {2 * n}").alias("word")).agg(F.collect_list(F.struct(F.expr(f"key % {2 * n}").alias("symbol"), "n")).alias("around"))
        best = around.mapInArrow(_best_class(classes, _steps(moves), size), "word long, class long").toArrow()
        symbol = np.full(len(known), classes + 1)
        symbol[best["word"].to_numpy()] = best["class"].to_numpy()
        moves = _pair_table(learned, known, symbol, classes + 2)
    return symbol, moves


def exchange(pairs: np.ndarray, classes: int, fixed: int, sweeps: int = 8) -> np.ndarray:
    """Classes of words by the exchange algorithm, from their bigram counts.

    The first word and those from `fixed` on keep classes of their own. A move is judged by the
    change of sum(n log n) over class bigrams less that over the classes' margins.
    """
    n = len(pairs)
    own = np.zeros(n, np.int64)
    own[1:fixed] = 1 + np.arange(fixed - 1) % classes
    own[fixed:] = 1 + classes + np.arange(n - fixed)
    total = 1 + classes + n - fixed
    member = np.eye(total)[own]
    table = member.T @ pairs @ member

    def h(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for w in range(1, fixed):
            right, left, loop = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            right[old] -= loop
            left[old] -= loop
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= loop
            c = np.arange(1, 1 + classes)
            rows, columns = table[c], table[:, c].T
            # after the move, row c gains `right`, column c gains `left` and their corner both and the loop
            gain = (h(rows + right) - h(rows)).sum(1) + (h(columns + left) - h(columns)).sum(1)
            corner = table[c, c]
            gain += h(corner + right[c] + left[c] + loop) + h(corner) - h(corner + right[c]) - h(corner + left[c])
            # what comes before and after the word stays in the margins wherever the word goes
            out, into = rows.sum(1) + left[c], columns.sum(1) + right[c]
            gain -= h(out + right.sum() + loop) - h(out) + h(into + left.sum() + loop) - h(into)
            new = int(c[np.argmax(gain)])
            table[new] += right
            table[:, new] += left
            table[new, new] += loop
            if new != old:
                member[w, old], member[w, new], own[w] = 0, 1, new
                moved += 1
        if moved <= fixed // 100:
            break
    return own


def _score(known, counts, symbol, n_classes, step, emission, log_tail, end_score):
    """Parts of the scores that the known words give, and the words that need the shuffled counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, row = Lookup(known), TaskContext.get().partitionId() << 40
        logs = np.log10(counts + 1.0)
        for batch in batches:
            for texts in slices(batch["text"]):
                words = hash_words(texts)
                now, ends = _symbols(words, len(texts), lookup, symbol, n_classes - 1)
                at = lookup.find(words.hashes)
                seen = at >= 0
                n = words.counts(len(texts))
                steps = np.append(0, np.cumsum(step[np.append(0, now[:-1]), now]))
                score = steps[ends + 1] - steps[ends - n]
                if len(known):
                    score += np.bincount(words.doc, np.where(seen, emission[at], log_tail), len(texts))
                    base = np.bincount(words.doc, np.where(seen, logs[at], 0.0), len(texts))
                else:
                    score += log_tail * n
                    base = np.zeros(len(texts))
                rare = np.flatnonzero(~seen)
                borders = np.searchsorted(words.doc[rare], np.arange(len(texts) + 1)).astype(np.int32)
                ids = [batch[c].slice(texts.first, len(texts)) for c in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(texts))), *ids, pa.array(n + 1), pa.array(np.bincount(words.doc[seen], minlength=len(texts)).astype(np.int64)),
                     pa.array(base + end_score), pa.array(score), pa.ListArray.from_arrays(borders, pa.array(words.hashes[rare].view(np.int64)))],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_seen", "base", "score", "rare"])
                row += len(texts)

    return run


def score_documents(docs: DataFrame, broadcast_words: int = BROADCAST_WORDS, seeds: int = SEEDS,
                    classes: int | None = None) -> DataFrame:
    """One row per document: `doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`.

    `docs` has `doc_id` and `text`; other columns are ignored. One fold of seven is
    held out and not learned from. Tokens are the words and one end per document, so a
    null or empty text has one token. `base_score` is the log10 probability under an
    add-one unigram model, `score` under the class model. Repeated rows and rows without
    id return a row each. Without documents to learn from, all words are unknown.
    """
    docs = docs.select("doc_id", held_out("doc_id", 7).alias("held_out"), F.col("text").cast("string").alias("text"))
    learned = docs.filter(~F.col("held_out")).select("text")
    vocabulary = written(learned.mapInArrow(_count(_words, "word"), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_docs = learned.count()
    words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # the lowest count whose words are few enough to be sent, from counts in steps of 1/16 power of two
    level = F.floor(16 * F.log2("n"))
    least, room = 0, broadcast_words
    for r in sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            least = r.level + 1
            break
    table = vocabulary.filter(level >= least).toArrow()
    hashes, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]

    symbol, moves = cluster(learned, hashes, counts, seeds, classes)
    step, n_classes = _steps(moves), len(moves)
    # rare words and those not sent share the last class, with one count more each and one for all unknown words
    rare = symbol == n_classes - 1
    log_tail = -float(np.log10(int(words) - counts[~rare].sum() + kinds - (~rare).sum() + 1))
    size = np.bincount(symbol, counts, n_classes)
    emission = np.where(rare, np.log10(counts + 1.0) + log_tail, np.log10(counts / np.maximum(size[symbol], 1)))
    total, distinct_tokens = int(words) + n_docs, kinds + (n_docs > 0)

    parts = written(docs.mapInArrow(
        _score(hashes, counts, symbol, n_classes, step, emission, log_tail, float(np.log10(n_docs + 1))),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_seen long, base double, score double, rare array<long>"), "parts")
    rare = parts.select("row", F.explode("rare").alias("word")).join(vocabulary.filter(level < least), "word") \
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    return parts.drop("rare").join(rare, "row", "left").na.fill(0, ["n_rare"]).na.fill(0.0, ["more"]).select(
        "doc_id", "held_out", "n_tokens", (F.col("n_seen") + F.col("n_rare") + F.lit(int(n_docs > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more") - F.col("n_tokens") * float(np.log10(total + distinct_tokens + 1))).alias("base_score"),
        (F.col("score") + F.col("more")).alias("score"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document of the documents table."""
    return score_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
