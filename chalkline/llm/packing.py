"""Packs tokenised documents into sequences of a fixed length.

Documents are tokenised once; what is longer than a sequence is cut. The pieces
are dealt to partitions and packed there by best-fit decreasing. A lower bound
from dual feasible functions certifies a partition whose number of sequences
can't be beaten. Partitions with a gap hand the documents of their open
sequences on; these are dealt anew, together, and packed again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.blocks import byte_class, hash_spans, slices
from chalkline.llm.tables import written
from chalkline.sources.tables import read_table

SEQUENCE_TOKENS, END_TOKEN = 1024, 2
#: Pieces that one partition packs, and rounds in which open sequences are packed again.
PARTITION_PIECES, ROUNDS = 50_000, 4
#: The tokenizer's way to split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank starts a new part of the text when one of these bytes follows: none of them can belong to white space.
AFTER_BLANK = byte_class(set(range(0x21, 0x7F)) | set(range(0xC3, 0xE1)) | set(range(0xE4, 0xF5)))
#: Remembered parts of texts, and token ids held for them, in each Python worker.
REMEMBERED_PARTS, REMEMBERED_IDS = 1 << 20, 1 << 23


class Encoder:
    """Token ids of texts, equal to those of the byte-level BPE vocabulary in `ranks`.

    The vocabulary's split pattern never joins text across a blank that a
    character follows, so texts are encoded part by part, and parts that were
    seen before are looked up. The memory for them is bounded.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})
        self._clear()

    def _clear(self) -> None:
        self._keys, self._at = np.zeros(REMEMBERED_PARTS, np.uint64), np.zeros(REMEMBERED_PARTS, np.int64)
        self._sizes, self._ids, self._used = np.zeros(REMEMBERED_PARTS, np.int32), np.zeros(1 << 20, np.uint32), 0

    def _learn(self, ids: list[int]) -> int:
        at = self._used
        while at + len(ids) > len(self._ids):
            self._ids = np.append(self._ids, np.zeros(len(self._ids), np.uint32))
        self._ids[at: at + len(ids)] = ids
        self._used += len(ids)
        return at

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's borders among them."""
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if self._used > REMEMBERED_IDS:
            self._clear()
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & AFTER_BLANK[data[1:]]
        cut[texts.offsets] = True
        borders = np.flatnonzero(cut)
        starts, ends = borders[:-1], borders[1:]
        keys = hash_spans(data, starts, ends)
        slot = (keys & np.uint64(REMEMBERED_PARTS - 1)).astype(np.int64)
        at, sizes = self._at[slot], self._sizes[slot]
        unknown = np.flatnonzero((self._keys[slot] != keys) | (sizes == 0))
        if len(unknown):
            new, first = _first_places(keys[unknown])
            places, lengths = np.empty(len(new), np.int64), np.empty(len(new), np.int32)
            for k, i in enumerate(unknown[first].tolist()):
                ids = self._bpe.encode_ordinary(data[starts[i]: ends[i]].tobytes().decode())
                places[k], lengths[k] = self._learn(ids), len(ids)
            which = np.searchsorted(new, keys[unknown])
            at[unknown], sizes[unknown] = places[which], lengths[which]
            slot = (new & np.uint64(REMEMBERED_PARTS - 1)).astype(np.int64)
            self._keys[slot], self._at[slot], self._sizes[slot] = new, places, lengths
        total = np.append(0, np.cumsum(sizes, dtype=np.int64))
        ids = self._ids[np.repeat(at - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(borders, texts.offsets)]


_ENCODERS: dict[int, Encoder] = {}


def _encoder(ranks: bytes) -> Encoder:
    """This worker's encoder, kept from task to task with the parts it has seen."""
    key = zlib.crc32(ranks)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


def _first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    return ranked[new], order[new]


def cut_documents(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The pieces of each document: `doc_id, piece, start, length, ids_crc32`.

    A document's tokens are followed by the id `end`. Only documents longer than
    `size` are cut; their first piece takes what is over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, borders = encoder.encode(texts)
                rows = []
                for i in range(len(texts)):
                    own = np.append(ids[borders[i]: borders[i + 1]], end).astype("<u4")
                    first = len(own) % size or size
                    cuts = [0, *range(first, len(own) + 1, size)]
                    rows += [(i, k, a, b - a, zlib.crc32(own[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                which, *columns = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)).take(pa.array(which)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """A number of sequences that no packing can go below.

    For each threshold the dual feasible function counts a piece above `size` -
    threshold as a whole sequence, one below the threshold as nothing and any
    other by its length.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    tokens = np.cumsum(counts * np.arange(size + 1))
    number = np.cumsum(counts)
    low = np.arange(size // 2 + 1)
    large = number[-1] - number[size - low]
    middle = tokens[size - low] - np.append(0, tokens)[low]
    return int((large - (-middle // size)).max())


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, by best-fit decreasing, and what each sequence has left.

    Open sequences are kept by the room they have; a bit mask finds the least room that suffices.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    mask = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = mask >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            target = by_room[free].pop()
            if not by_room[free]:
                mask ^= 1 << free
        else:
            free, target = size, len(room)
            room.append(size)
        bins[i], offsets[i] = target, size - free
        room[target] = free = free - need
        if free:
            by_room[free].append(target)
            mask |= 1 << free
    return bins, offsets, np.array(room, np.int64)


def _pack(turn: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        # one order whatever way the rows came, so that a task run again packs alike
        table = pa.Table.from_batches(rows).select(["doc_id", "piece", "start", "length", "ids_crc32"]).sort_by(
            [(c, "ascending") for c in ("length", "ids_crc32", "doc_id", "piece")])
        lengths = table["length"].to_numpy()
        bins, offsets, room = best_fit(lengths, size)
        certified = len(room) == fewest_sequences(lengths, size)
        first = (turn << 58) + (TaskContext.get().partitionId() << 34)
        for name, column in (("sequence_id", bins + first), ("offset", offsets), ("settled", certified | (room[bins] == 0))):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches(max_chunksize=10_000)

    return run


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, per_partition: int = PARTITION_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: places without gaps in sequences of at most `size` tokens."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    done, left = [], pieces
    for turn in range(rounds):
        parts = max(1, -(-left.count() // per_partition))
        packed = written(left.repartition(parts, F.xxhash64("doc_id", "piece", F.lit(turn))).mapInArrow(
            _pack(turn, size), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"), "packed")
        left = packed.filter("not settled").select(columns)
        if turn + 1 == rounds or parts == 1 or left.isEmpty():
            done.append(packed)
            break
        done.append(packed.filter("settled"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: `doc_id, piece, start, length, ids_crc32, sequence_id, offset`.

    `docs` has `doc_id` and `text`; other columns are ignored. `tokenizer_dir`
    (by default the environment variable TOKENIZER_DIR) holds the ranks of the
    byte-level BPE vocabulary. A null or empty text is the end token alone.
    Repeated rows and rows without id are packed like any other.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return pack(written(cut_documents(docs, ranks, size), "pieces"), size)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the documents table in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
