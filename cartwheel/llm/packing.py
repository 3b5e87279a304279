"""Packing examples into training sequences under several limits at once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces that wait for a place at the same time.
POOL = 1024
#: Words whose token ids a worker remembers.
MOST_WORDS = 600_000
#: Characters of a long text that are split into words at once.
PART_CHARS = 1_000_000
#: Token ids of one batch of packed pieces.
BATCH_IDS = 2_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most: tokens, segments (pieces of examples) and tokens that bear loss."""

    tokens: int = 4096
    segments: int = 512
    loss: int = 4096


@dataclass(frozen=True)
class Piece:
    """Tokens of an example from ``start`` on, as 32-bit ids; the first ``free`` of them bear no loss."""

    key: object
    start: int
    ids: bytes
    free: int
    example_tokens: int

    def needs(self) -> tuple[int, int, int]:
        size = len(self.ids) // 4
        return size, 1, max(0, size - self.free)

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` tokens and the rest."""
        return (replace(self, ids=self.ids[:4 * tokens]),
                replace(self, start=self.start + tokens, ids=self.ids[4 * tokens:], free=max(0, self.free - tokens)))

    def most(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into this room."""
        return min(tokens, self.free + loss, len(self.ids) // 4)


def fitting_pieces(examples: Iterator[Piece], limits: Limits) -> Iterator[Piece]:
    """Cut examples that are longer than a whole sequence."""
    for rest in examples:
        while rest.ids:
            piece, rest = rest.cut(rest.most(limits.tokens, limits.loss))
            yield piece


def fill_sequences(examples: Iterator[Piece], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Fill one sequence after the other from a pool of waiting pieces.

    Of the pieces that fit, the one with the largest dot product of its needs
    and the room left goes in, each limit weighted by how much the waiting
    pieces need of it, so scarce room isn't spent on pieces that waste it.  With
    ``cut``, the best piece that doesn't fit is cut to fill the sequence, and
    the last few sequences take a power of two tokens each, which leaves no padding.
    """
    pieces = fitting_pieces(examples, limits)
    limit = np.array([limits.tokens, limits.segments, limits.loss], np.int64)
    pool: list[Piece | None] = [None] * POOL
    needs = np.zeros((POOL, 3), np.int64)

    def place(slot: int, piece: Piece | None) -> None:
        pool[slot], needs[slot] = piece, piece.needs() if piece else 0

    while True:
        for slot in np.flatnonzero(needs[:, 0] == 0):
            if (piece := next(pieces, None)) is None:
                break
            place(slot, piece)
        waiting = needs.sum(0)
        if not waiting[0]:
            return
        room = limit.copy()
        if cut and waiting[0] < room[0]:
            room[0] = 1 << (int(waiting[0]).bit_length() - 1)
        weight = waiting / limit / limit / limit
        sequence: list[Piece] = []
        while room[0] and room[1]:
            worth = needs @ (weight * room)
            fits = (needs[:, 0] > 0) & (needs <= room).all(1)
            if fits.any():
                slot = int(np.where(fits, worth, -1.0).argmax())
                piece, rest = pool[slot], None
            else:
                slot = int(np.where(needs[:, 0] > 0, worth, -1.0).argmax())
                if not cut or pool[slot] is None or not (size := pool[slot].most(room[0], room[2])):
                    break
                piece, rest = pool[slot].cut(size)
            sequence.append(piece)
            room -= piece.needs()
            place(slot, rest)
        yield sequence


class WordIds(dict):
    """The token ids of a word, as bytes, by the word; filled as texts need them.

    When it is full, its words are set aside once more, so that common words stay known.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.aside: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {code: split.pre_tokenize_str(chr(code))[0][0] for code in range(256) if chr(code).isalpha()}
        if (self.encoded("Ab c.\n d'é") != b"".join(map(self.encoded, ("Ab", "c", ".", "d'é")))
                or any(self.encoded(word) != self.letters(word.lower()) for word in ("Ab", "Été", "Straße"))):
            raise ValueError("the tokenizer must drop white space, ignore case, split punctuation off and work on bytes")

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, word: str) -> bytes:
        """The ids of one word of small Latin-1 letters, which needs no normalising."""
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word.translate(self.written))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word)
        if ids is None:
            if word.isalpha() and max(word) < "\u0100":
                ids = self.letters(word.lower())
            elif word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2] < "\u0100":
                ids = self[word[:-1]] + self[word[-1]]
            else:
                ids = self.encoded(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text; null text has none."""
        if len(self) > MOST_WORDS:
            self.aside = dict(self)
            self.clear()
        text, parts, begin = (text or "").replace("\n", " "), [], 0
        while begin < len(text):
            end = text.find(" ", begin + PART_CHARS)
            end = len(text) if end < 0 else end
            parts.append(b"".join(map(self.__getitem__, text[begin:end].split(" "))))
            begin = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker, kept from task to task."""
    return WordIds(path)


def _packer(name: str, limits: Limits, cut: bool, end_id: int, key_type: pa.DataType):
    end = np.uint32(end_id).tobytes()

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        words = word_ids(SparkFiles.get(name))
        for batch in batches:
            for key, prompt, text in zip(*(column.to_pylist() for column in batch.columns)):
                free, ids = words.text(prompt), words.text(text)
                ids = free + ids + end
                yield Piece(key, 0, ids, len(free) // 4, len(ids) // 4)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ids, totals, sequences, offsets = zip(*rows)
        ends = np.cumsum([0, *(len(part) // 4 for part in ids)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)),
             pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows, held = TaskContext.get().partitionId() << 33, [], 0
        for k, sequence in enumerate(fill_sequences(examples(batches), limits, cut)):
            offset = 0
            for piece in sequence:
                rows.append((piece.key, piece.start, piece.ids, piece.example_tokens, first + k, offset))
                offset += len(piece.ids) // 4
            held += offset
            if held > BATCH_IDS:
                yield packed(rows)
                rows, held = [], 0
        if rows:
            yield packed(rows)

    return pack


def _packed(docs: DataFrame, tokenizer_path: str, limits: Limits, cut: bool, end_id: int, finish, columns: str) -> DataFrame:
    if min(limits.tokens, limits.segments, limits.loss) < 1:
        raise ValueError("a sequence must have room for a token that bears loss")
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    rows = docs.select("doc_id", F.col("prompt") if "prompt" in docs.columns else F.lit(None).cast("string").alias("prompt"), "text")
    key = rows.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    pack = _packer(tokenizer_path.rsplit("/", 1)[-1], limits, cut, end_id, to_arrow_type(key))
    return rows.mapInArrow(lambda batches: map(finish, pack(batches)),
                           f"doc_id {key.simpleString()}, start long, {columns}, doc_tokens long, sequence_id long, offset long")


def pack_examples(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), cut: bool = False, end_id: int = 2) -> DataFrame:
    """Return the pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) that fill training sequences.

    ``docs`` has doc_id, text and, for instruction data, ``prompt``, whose tokens
    come first and bear no loss.  ``end_id`` ends every example.  A sequence
    keeps all ``limits``; ``start`` counts the example's tokens before the
    piece, ``offset`` those before it in the sequence.  Examples stay whole
    unless they are longer than a sequence; with ``cut`` one more example a sequence
    may be cut, so that no room is left.

    Every task packs its own partition as it reads it, with a bounded number of
    waiting pieces, so nothing is shuffled and no group of rows matters.  Null
    and empty texts are an end token only, equal rows are examples of their own,
    ids may be null or repeat, and an empty table gives no rows.  Other columns
    are ignored.
    """
    return _packed(docs, tokenizer_path, limits, cut, end_id, lambda batch: batch, "ids array<int>")


def _with_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Lengths and checksums in place of the ids."""
    ids = batch.column("ids")
    raw, at = ids.values.to_numpy(), ids.offsets.to_numpy()
    sums = [crc32(raw[a:b]) for a, b in zip(at, at[1:])]
    columns = {name: batch.column(name) for name in batch.schema.names if name != "ids"}
    columns |= {"length": pa.array(np.diff(at), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([columns[name] for name in names], names)


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer defaults to word_bpe_49k.json in $TOKENIZER_DIR.

    Each piece has its length and the checksum of its ids in place of the ids.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return _packed(docs, tokenizer_path, Limits(), True, 2, _with_checksums, "length long, ids_crc32 long")
