"""Personal data in text: patterns, and a character-level LSTM with CRF transitions.

The patterns find addresses and numbers in their usual form. A bidirectional LSTM,
trained in numpy from labelled spans, also finds them in other forms. It reads
overlapping windows around every digit and @ - no personal data of these kinds is
without one - and each character takes its label from the window whose middle is
nearest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import Texts, byte_class, per_document, slices
from chalkline.llm.samples import excerpt
from chalkline.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")
#: The look-behind spares hopeless starts inside a run of digits; the matches are the same.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = byte_class(b"0123456789@")

#: Characters in a window, and from one window to the next.
WINDOW, STEP = 48, 24
#: Numbers per character, and units of the LSTM in either direction.
DEPTH, UNITS = 10, 16
SAMPLE_CHARS = 2000
SAMPLE_ROWS, TRAIN_WINDOWS, TRAIN_STEPS, BATCH, RATE = 300, 3000, 260, 64, 0.02


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a span can be what its label says."""
    digits = [c for c in text if c in "0123456789"]
    if kind == "email":
        return EMAIL.fullmatch(text.replace(" ", "")) is not None
    if kind == "ip":
        parts = re.split(r"\D+", text)
        return len(parts) == 4 and all(p and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn("".join(digits))
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """`(start, kind, end)` of what the patterns match, in order; kinds by their place in KINDS."""
    found, at = [], text.find("@")
    while at >= 0:  # only the run of address characters around an @ can match
        low = at
        while low and text[low - 1] in EMAIL_PART:
            low -= 1
        high = at
        while high < len(text) and text[high] in EMAIL_PART:
            high += 1
        found += [(m.start() + low, 0, m.end() + low) for m in EMAIL.finditer(text[low:high])]
        at = text.find("@", high)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return sorted(found)


def _codes(text: str) -> np.ndarray:
    """Characters as small numbers: ASCII as it is, 1 for all others; 0 is left for places beyond the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, codes, 1).astype(np.uint8)


class Tagger:
    """Bidirectional LSTM whose outputs a linear-chain CRF turns into one label for each character: 0 for none, 1 + kind."""

    def __init__(self, seed: int = 3):
        rng, n = np.random.default_rng(seed), len(KINDS) + 1
        self.p = {"chars": rng.normal(0, 0.4, (128, DEPTH)), "out": rng.normal(0, 0.3, (2 * UNITS, n)), "out_bias": np.zeros(n),
                  "moves": np.eye(n) * 2.0}
        for side in ("right", "left"):
            self.p[side] = rng.normal(0, 0.25, (DEPTH + UNITS, 4 * UNITS))
            self.p[side + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, side: str):
        """States of one direction; x is (steps, batch, DEPTH)."""
        w, b = self.p[side], self.p[side + "_bias"]
        drive = x @ w[:DEPTH] + b
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        states = []
        for t in range(len(x)):
            gates = drive[t] + h @ w[DEPTH:]
            s = 1 / (1 + np.exp(-gates[:, : 3 * UNITS]))
            g = np.tanh(gates[:, 3 * UNITS:])
            i, f, o = s[:, :UNITS], s[:, UNITS: 2 * UNITS], s[:, 2 * UNITS:]
            before = (h, c)
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            states.append((h, before, i, f, o, g, tanh_c))
        return np.stack([s[0] for s in states]), states

    def _back(self, x: np.ndarray, side: str, states, d_h: np.ndarray):
        w = self.p[side]
        grad, next_h, next_c = np.zeros_like(w), 0.0, 0.0
        bias, d_x = np.zeros(4 * UNITS, np.float32), np.empty_like(x)
        for t in range(len(x) - 1, -1, -1):
            _, (h, c), i, f, o, g, tanh_c = states[t]
            dh = d_h[t] + next_h
            dc = dh * o * (1 - tanh_c**2) + next_c
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            grad[:DEPTH] += x[t].T @ gates
            grad[DEPTH:] += h.T @ gates
            bias += gates.sum(0)
            d_x[t] = gates @ w[:DEPTH].T
            next_h, next_c = gates @ w[DEPTH:].T, dc * f
        return grad, bias, d_x

    def _scores(self, windows: np.ndarray):
        x = self.p["chars"][windows.T]
        right, a = self._run(x, "right")
        left, b = self._run(x[::-1], "left")
        states = np.concatenate([right, left[::-1]], axis=2)
        return states @ self.p["out"] + self.p["out_bias"], states, x, a, b

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely labels of each window (Viterbi)."""
        scores = self._scores(windows)[0]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            steps = best[:, :, None] + self.p["moves"]
            back.append(steps.argmax(axis=1))
            best = steps.max(axis=1) + scores[t]
        labels = [best.argmax(axis=1)]
        for b in reversed(back):
            labels.append(b[np.arange(len(windows)), labels[-1]])
        return np.stack(labels[::-1], axis=1)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the labels per character."""
        scores, states, x, a, b = self._scores(windows)
        steps, batch, n = scores.shape
        moves, size = self.p["moves"], steps * batch

        def log_sum(v, axis):
            top = v.max(axis=axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(v - top).sum(axis=axis))

        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(moves + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
        whole = log_sum(ahead[-1], 1)
        own = np.eye(n, dtype=np.float32)[labels.T]
        d_scores = (np.exp(ahead + behind - whole[:, None]) - own) / size
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]).sum((0, 1))
        d_moves = (pairs - np.einsum("tbi,tbj->ij", own[:-1], own[1:])) / size
        d_states = d_scores @ self.p["out"].T
        right, right_bias, d_x = self._back(x, "right", a, d_states[:, :, :UNITS])
        left, left_bias, d_back = self._back(x[::-1], "left", b, d_states[::-1, :, UNITS:])
        d_chars = np.zeros_like(self.p["chars"])
        np.add.at(d_chars, windows.T, d_x + d_back[::-1])
        return {"chars": d_chars, "out": np.einsum("tbh,tbn->hn", states, d_scores), "out_bias": d_scores.sum((0, 1)), "moves": d_moves,
                "right": right, "right_bias": right_bias, "left": left, "left_bias": left_bias}

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = TRAIN_STEPS, seed: int = 4) -> Tagger:
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), BATCH)
            for k, g in self.gradients(windows[pick], labels[pick]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.005 * (g * g - v)
                change = RATE * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.995**step)) + 1e-8)
                self.p[k] -= change.astype(np.float32)
        return self


def labelled_windows(texts: list[str], n: int = TRAIN_WINDOWS, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given texts with made-up personal data put into two of three, and their labels.

    The numbers are written in many ways, with and without country code, blanks, dots and dashes. The others
    hold digits that are no personal data: versions, hexadecimal keys, years and amounts.
    """
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t and t.strip()] or ["a text with a few words in it, and no more."]

    def digits(k):
        return "".join(map(str, rng.integers(0, 10, k)))

    def name():
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), int(rng.integers(2, 9))))

    def made(kind):
        if kind == 0:
            at = rng.choice(["@", "@", "@", " @ "])
            return name() + rng.choice([".", "_", "", "-"]) + rng.choice([name(), digits(2)]) + at + name() + rng.choice(["", digits(1)]) + "." + rng.choice(["com", "org", "example.com", "net", "de"])
        if kind == 1:
            return ".".join(str(x) for x in rng.integers(0, 256, 4))
        if kind == 2:
            number = digits(int(rng.choice([15, 16, 16, 16])))
            gap = rng.choice(["", "", " ", "-", "."])
            return gap.join(number[k: k + 4] for k in range(0, len(number), 4))
        gap = rng.choice([" ", "-", "."])
        area = rng.choice(["({})", "{}"]).format(digits(3))
        return rng.choice(["+1 ", "+" + digits(2) + " ", "", "00" + digits(2) + " "]) + area + gap + digits(3) + gap + digits(4)

    def other():
        key = "".join(rng.choice(list("0123456789abcdef"), int(rng.integers(20, 40))))
        return rng.choice([digits(1) + "." + digits(1) + ".", key, key.upper(), "20" + digits(2), digits(int(rng.integers(1, 7))), digits(2) + "," + digits(3) + "." + digits(2)])

    windows, labels = np.zeros((n, WINDOW), np.uint8), np.zeros((n, WINDOW), np.uint8)
    for k in range(n):
        text = texts[int(rng.integers(len(texts)))]
        at = int(rng.integers(0, max(1, len(text) - WINDOW)))
        around = text[at: at + WINDOW]
        cut = int(rng.integers(0, len(around) + 1))
        while cut and not around[cut - 1].isspace():
            cut -= 1
        kind = int(rng.integers(0, 6))
        span = made(kind) if kind < 4 else other()
        row = _codes(around[:cut] + span + rng.choice([" ", ".", ", ", "!! ", "### "]) + around[cut:])
        marks = np.zeros(len(row), np.uint8)
        marks[cut: cut + len(span)] = kind + 1 if kind < 4 else 0
        shift = int(rng.integers(0, max(1, len(row) - WINDOW)))
        row, marks = row[shift: shift + WINDOW], marks[shift: shift + WINDOW]
        windows[k, : len(row)], labels[k, : len(row)] = row, marks
    return windows, labels


def _stretches(text: str) -> list[tuple[int, int]]:
    """Character ranges around digits and @, with half a window to either side."""
    codes = _codes(text)
    at = np.flatnonzero((codes >= 48) & (codes < 58) | (codes == 64))
    if not len(at):
        return []
    split = np.flatnonzero(np.diff(at) > WINDOW)
    first, last = at[np.append(0, split + 1)], at[np.append(split, len(at) - 1)]
    return [(max(0, int(a) - STEP), min(len(text), int(b) + STEP + 1)) for a, b in zip(first, last, strict=True)]


def tagged_spans(tagger: Tagger, texts: list[str], at_once: int = 1024) -> list[list[tuple[int, int, int]]]:
    """`(start, kind, end)` of the spans that the tagger finds in each text and that are valid."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    stretches = [(d, a, b) for d, text in enumerate(texts) for a, b in _stretches(text)]
    starts = [(k, s) for k, (_, a, b) in enumerate(stretches) for s in range(a, max(a + 1, b - STEP), STEP)]
    labels = [np.zeros(b - a, np.uint8) for _, a, b in stretches]
    for k in range(0, len(starts), at_once):
        part = starts[k: k + at_once]
        windows = np.zeros((len(part), WINDOW), np.uint8)
        for row, (s, start) in enumerate(part):
            codes = _codes(texts[stretches[s][0]][start: min(start + WINDOW, stretches[s][2])])
            windows[row, : len(codes)] = codes
        for row, (s, start) in zip(tagger.decode(windows), part, strict=True):
            _, a, b = stretches[s]
            # windows overlap by half: each has its middle, the first and the last also their outer quarter
            low = 0 if start == a else STEP // 2
            high = min(WINDOW, b - start)
            labels[s][start - a + low: start - a + high] = row[low:high]
    for (d, a, _), own in zip(stretches, labels, strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if own[start]:
                text = texts[d][a + start: a + end]
                core = text.strip(" .,;:!?#*$%&|\"'\n\t")
                shift = text.find(core)
                kind = KINDS[own[start] - 1]
                if core and valid(kind, core):
                    found[d].append((a + start + shift, int(own[start]) - 1, a + start + shift + len(core)))
    return found


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def spans_of(tagger: Tagger, texts: Texts) -> list[tuple[list, list]]:
    """For each document, the spans of the patterns and those with the tagger's additions."""
    out: list[tuple[list, list]] = [([], []) for _ in range(len(texts))]
    rows = np.flatnonzero(per_document(TRIGGER[texts.data], texts)).tolist()
    documents = [texts.bytes_of(i).decode() for i in rows]
    for i, text, more in zip(rows, documents, tagged_spans(tagger, documents), strict=True):
        base = pattern_spans(text)
        taken = [(a, b) for a, _, b in base]
        out[i] = base, base + [s for s in more if all(s[2] <= a or s[0] >= b for a, b in taken)]
    return out


def _learned(docs: DataFrame, sample_rows: int) -> Tagger:
    # the texts with the smallest hashes of their ids, so the rows' order doesn't matter
    chosen = docs.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    around = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(excerpt("text", SAMPLE_CHARS).alias("t")).collect()
    return Tagger().fit(*labelled_windows(sorted(r.t for r in around if r.t)))


def mask_personal_data(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents with all their columns, and each span of personal data in `text` replaced by its kind, as in [EMAIL]."""
    tagger, place = _learned(docs, sample_rows), docs.columns.index("text")

    def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, kind, end in sorted(spans):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                part = batch.slice(texts.first, len(texts))
                changed = {i: masked(part["text"][i].as_py(), every) for i, (_, every) in enumerate(spans_of(tagger, texts)) if every}
                if changed:
                    column = part["text"].to_pylist()
                    for i, text in changed.items():
                        column[i] = text
                    part = part.set_column(place, part.schema.field(place), pa.array(column, part.schema.field(place).type))
                yield part

    return docs.mapInArrow(run, docs.schema)


def find_personal_data(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: `doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`.

    `docs` has `doc_id` and `text`; other columns are ignored. The counts and the
    checksum are those of the patterns' spans; `spans` also has what the tagger adds
    where no pattern matches. Positions are code points, ends exclusive. The tagger's
    training windows take their surroundings from `sample_rows` texts. Null and empty
    texts have no spans. Repeated rows and null ids return a row each.
    """
    tagger = _learned(docs, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                spans = spans_of(tagger, texts)
                counts = np.zeros((len(spans), len(KINDS)), np.int64)
                for i, (base, _) in enumerate(spans):
                    for _, kind, _ in base:
                        counts[i, kind] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), *(pa.array(c) for c in counts.T.copy()),
                     pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in spans]), pa.array([_written(every) for _, every in spans])],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the documents table."""
    return find_personal_data(read_table(spark, root, "documents", ["doc_id", "text"]))
