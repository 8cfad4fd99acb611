"""Tokenizers inside tasks: byte alphabets, cached pieces and packed token ids.

Token ids travel as little-endian unsigned 32-bit integers in a binary column.
Each Python worker loads a vocabulary once and remembers the ids of the text
pieces it meets, since most pieces of a corpus repeat.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.models import BPE

TOKEN = np.dtype("<u4")
#: Pieces remembered by a worker (some 250 bytes each), and the longest of them.
PIECES, LONGEST = 500_000, 64

#: The split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and what follows it up to the next white space. The split pattern
#: never joins text across such a border. (Python also counts \x1c-\x1f as space.)
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A Latin word and the punctuation after it, for which a shorter way is exact.
LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for
    the characters from U+0100 on.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("ÿ") + 1)} - {0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


ALPHABET = byte_alphabet()


def spelled(data: bytes) -> str:
    """Bytes in the characters of a byte-level vocabulary."""
    return data.decode("latin-1").translate(ALPHABET)


class PieceIds(dict):
    """Packed ids by piece, worked out when first asked for; emptied when full."""

    def __init__(self, encode: Callable[[bytes | str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: bytes | str) -> bytes:
        ids = np.array(self.encode(piece), TOKEN).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[bytes], bytes]:
    """Encodes UTF-8 texts with a tokenizer file that lower-cases and drops white space."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def encode(piece: bytes) -> list[int]:
        text = piece.decode()
        if not (plain := LATIN.fullmatch(text)):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return [t.id for part in plain.groups() if part for t in model.tokenize(spelled(part.lower().encode()))]

    ids = PieceIds(encode)
    return lambda text: b"".join(map(ids.__getitem__, text.split()))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a rank file; empty where an id is free."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> Callable[[str], bytes]:
    """Encodes texts by a rank file: in each match of the split pattern, the pair
    whose joined token has the lowest rank merges first."""
    ranks = read_ranks(path)
    merges = [
        (spelled(token[:i]), spelled(token[i:]))
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    model = BPE({spelled(token): rank for token, rank in ranks.items()}, merges)
    split = regex.compile(SPLIT)
    ids = PieceIds(lambda piece: [t.id for match in split.findall(piece) for t in model.tokenize(spelled(match.encode()))])
    return lambda text: b"".join(map(ids.__getitem__, PIECE.findall(text)))
