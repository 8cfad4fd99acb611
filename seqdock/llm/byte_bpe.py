"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from seqdock.llm.common import documents, small_batches
from seqdock.llm.vocab import TOKEN, byte_encoder, token_bytes


def character_spans(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """First character and end of each token, given the tokens' sizes in bytes.

    A token that holds part of a character counts that character as its own, so
    the spans of tokens that share one overlap there.
    """
    # A byte that doesn't continue a character begins one.
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, dtype=np.uint32) - 1
    ends = np.cumsum(sizes)
    return np.stack([character[ends - sizes], character[ends - 1] + 1], axis=1).astype(TOKEN)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``tokens`` (packed ids) and ``spans`` of every whole text.

    ``spans`` holds two packed integers for each token: its first character and
    the end of its last one. Null counts as empty and gives no tokens. Strings
    that look like special tokens are ordinary text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, sizes = byte_encoder(ranks_file), np.array([len(t) for t in token_bytes(ranks_file)])
        for batch in small_batches(batches):
            tokens, spans = [], []
            for text in pc.fill_null(batch.column(1), "").to_pylist():
                tokens.append(to_ids(text))
                spans.append(character_spans(text.encode(), sizes[np.frombuffer(tokens[-1], TOKEN)]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array(spans, pa.binary())], ["doc_id", "tokens", "spans"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, tokens binary, spans binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds (or replaces) ``decoded``, the bytes that the packed ids in ``tokens`` stand for.

    A character's bytes may lie in several tokens, so bytes are joined before
    anyone reads them as text. In a slice of a document's tokens, a character cut
    at either end stays as its bare bytes; ``readable`` turns them into marks.
    """
    encoded = encoded.drop("decoded")
    columns, place = encoded.columns, encoded.columns.index("tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks_file)
        for batch in small_batches(batches):
            decoded = [
                None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, TOKEN).tolist()))
                for ids in batch.column(place).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*columns, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def readable(decoded: bytes) -> str:
    """Decoded bytes as text, with a replacement character for each cut one."""
    return decoded.decode("utf-8", errors="replace")


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded again."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode(documents(spark, tables_dir), ranks)
    slim = tokens.select("doc_id", "tokens", F.sha2("spans", 256).alias("spans_sha256"))
    return decode(slim, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "spans_sha256",
    )
