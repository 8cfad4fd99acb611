"""Harmonic packing of tokenized documents into sequences of a fixed length.

A piece that fits k times into a sequence belongs to class k, and every sequence
of class k takes exactly k pieces. No worker needs to know another's sequences,
so packing needs no shuffle and a lost task is simply packed again.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.llm.common import documents, small_batches
from seqdock.llm.vocab import TOKEN, word_encoder

LENGTH = 2048
#: From this class on, what k pieces leave free is small, and they stay whole.
FINE_CLASS = 16
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    tokens: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.tokens) // TOKEN.itemsize

    def part(self, start: int, length: int) -> Piece:
        tokens = self.tokens[start * TOKEN.itemsize : (start + length) * TOKEN.itemsize]
        return Piece(self.doc_id, self.start + start, tokens, self.doc_tokens)


def class_cuts(tokens: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and class of a document's pieces.

    The longest piece that fills its class's share of a sequence is cut off
    until the rest belongs to a fine class.
    """
    start = 0
    while rest := tokens - start:
        k = max(1, length // rest)
        if k < FINE_CLASS and rest < length // k:
            k += 1
        size = min(rest, length // k)
        yield start, size, k
        start += size


class Packer:
    """Fills the sequences of one worker."""

    def __init__(self, length: int):
        self.length = length
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Takes a document in; returns the sequences that it completes."""
        for start, size, k in class_cuts(document.doc_tokens, self.length):
            self.open[k].append(document.part(start, size))
            if len(self.open[k]) == k:
                yield self.open.pop(k)

    def close(self) -> Iterator[list[Piece]]:
        """What is left, cut to fill whole sequences and then ones of falling powers of two."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(map(len, pieces))
        sizes = [self.length] * (left // self.length)
        sizes += [1 << b for b in reversed(range(self.length.bit_length())) if (left % self.length) >> b & 1]
        pieces.reverse()
        for size in sizes:
            sequence = []
            while size:
                piece = pieces.pop()
                if len(piece) > size:
                    pieces.append(piece.part(size, len(piece) - size))
                    piece = piece.part(0, size)
                sequence.append(piece)
                size -= len(piece)
            yield sequence


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenizes every whole text, adds ``end_id`` and packs all into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (packed ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Pieces of a sequence follow each other without a
    gap, and each token lies in one piece. Null and empty texts are just their end
    token; repeated rows are packed once each; other columns are ignored.
    Sequence ids are unique but not consecutive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = word_encoder(tokenizer_file), Packer(length), TOKEN.type(end_id).tobytes()
        next_id = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.doc_id, p.start, len(p), p.tokens, p.doc_tokens, next_id, offset))
                    offset += len(p)
                next_id += 1
            columns = zip(*out) if out else [[]] * len(PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in small_batches(batches):
            full = []
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1).cast(pa.binary()), b"")):
                tokens = encode(text.as_py()) + end
                full += packer.add(Piece(doc_id, 0, tokens, len(tokens) // TOKEN.itemsize))
            yield rows(full)
        yield rows([*packer.close()])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        run, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents, with the word vocabulary of the tokenizer folder."""
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its tokens."""
    return packed_documents(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
