from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from seqdock.llm import byte_bpe, packing
from seqdock.llm.vocab import SPLIT, TOKEN, byte_encoder, read_ranks, word_encoder
from tests.llm.helpers import odd_documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
BITS = ["a", "The", " ", "  ", "\n", "\r\n", "\x1c", "\x85", "\xa0", "　", "'s", "é", "é", "Σ", "İ", "ß", "1", "½", "日本", "😀", "--", "$", "\x00", "<|endoftext|>"]


def unpack(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, TOKEN).tolist()


def test_cached_encoders_agree_with_the_libraries():
    whole = Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    reference = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    by_word, by_byte, draw = word_encoder(WORDS), byte_encoder(RANKS), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(BITS, k=draw.randrange(12)))
        assert unpack(by_word(text.encode())) == whole.encode(text, add_special_tokens=False).ids, repr(text)
        assert unpack(by_byte(text)) == reference.encode_ordinary(text), repr(text)


def test_bytes_round_trip_with_character_spans(spark):
    docs = odd_documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    decoded = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(decoded) == 11
    for row in decoded:
        text = texts[row["doc_id"]]
        assert bytes(row["decoded"]).decode() == text
        spans = np.frombuffer(row["spans"], TOKEN).reshape(-1, 2)
        assert len(spans) == len(unpack(row["tokens"]))
        assert (spans[-1][1] if len(spans) else 0) == len(text)
        covered = {i for a, b in spans for i in range(a, b)}
        assert covered == set(range(len(text)))
    assert byte_bpe.readable("é".encode()[:1]) == "�"


def test_every_token_lies_in_one_piece(spark):
    docs = odd_documents(spark)
    encode = word_encoder(WORDS)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    rows = packing.pack(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), WORDS, length=256).collect()
    for r in rows:
        pieces[r["doc_id"]][r["start"]] = bytes(r["tokens"])
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for row in docs.collect():
        if row["doc_id"] is not None:
            own = pieces[row["doc_id"]]
            assert b"".join(own[s] for s in sorted(own)) == encode((row["text"] or "").encode()) + TOKEN.type(1).tobytes()
    padding = 0
    for sequence in sequences.values():
        at = 0
        for offset in sorted(sequence):
            assert offset == at
            at += sequence[offset]
        assert at <= 256
        padding += 0 if at & (at - 1) == 0 else 256 - at
    assert padding < 0.02 * sum(sum(s.values()) for s in sequences.values())
    assert packing.pack(docs.limit(0), WORDS).count() == 0
