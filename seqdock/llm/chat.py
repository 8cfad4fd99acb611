"""Chat formatting: conversations to training text with a loss mask, and back.

Every turn becomes ``<|im_start|>role``, its text and ``<|im_end|>``. Texts are
escaped so that they can't forge a turn. A batch's turns are laid out together:
segment lengths give offsets, offsets say where each byte goes, and everything is
copied into one buffer that Arrow then reads as strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.llm.common import small_batches

START, END, BREAK = "<|im_start|>", "<|im_end|>", "\n"
LEARNED_ROLE = "assistant"
#: Bytes moved by index at once; longer segments are copied as slices.
MOVED_AT_ONCE, SLICED_FROM = 1 << 20, 1 << 12

_CONTROL, _ESCAPED = r"<(\\*)\|", re.compile(r"<\\(\\*)\|")


def escape(texts: pa.Array) -> pa.Array:
    """Puts one more backslash between each ``<`` and ``|``, so no control string is left."""
    return pc.replace_substring_regex(texts, _CONTROL, r"<\\\1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """A role also has to stay on its line."""
    plain = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(plain)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def place(out: np.ndarray, at: np.ndarray, strings: pa.Array) -> None:
    """Copies each string's bytes to its position ``at`` in ``out``."""
    width = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(strings.buffers()[1], width)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    if not len(strings) or offsets[-1] == offsets[0]:
        return
    data, lengths = np.frombuffer(strings.buffers()[2], np.uint8), np.diff(offsets)
    for i in np.flatnonzero(lengths >= SLICED_FROM):
        out[at[i] : at[i] + lengths[i]] = data[offsets[i] : offsets[i + 1]]
    short = np.flatnonzero((lengths > 0) & (lengths < SLICED_FROM))
    for rows in np.array_split(short, 1 + lengths[short].sum() // MOVED_AT_ONCE):
        size = lengths[rows]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[within + np.repeat(at[rows], size)] = data[within + np.repeat(offsets[rows], size)]


def lay_out(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """One string for each conversation, whose number of turns ``turns`` gives.

    Also returns where each turn's text begins and ends in its conversation's
    string, in characters.
    """
    roles, texts = escape_role(roles), escape(texts)
    parts = (START, roles, BREAK, texts, END + BREAK)
    measure = lambda length: np.stack(
        [np.full(len(texts), len(p)) if isinstance(p, str) else length(p).to_numpy(zero_copy_only=False) for p in parts], axis=1
    ).astype(np.int64)
    sizes = measure(pc.binary_length)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(sizes.sum(), np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, str):
            out[begins[:, k, None] + np.arange(len(part))] = np.frombuffer(part.encode(), np.uint8)
        else:
            place(out, begins[:, k], part)
    last = np.cumsum(turns)
    byte_ends = np.concatenate([[0], ends[:, -1]])[np.concatenate([[0], last])]
    strings = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(byte_ends.astype(np.int64)), pa.py_buffer(out))
    characters = measure(pc.utf8_length)
    char_ends = np.cumsum(characters).reshape(characters.shape)
    own_start = np.repeat(np.concatenate([[0], char_ends[:, -1]])[last - turns], turns)
    text_ends = char_ends[:, 3] - own_start
    return strings.cast(pa.string()), text_ends - characters[:, 3], text_ends


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow each other by ``turn``, those without one first; ties go
    by role and text, and repeated rows are repeated turns. Null roles and texts
    are empty, and turns without ``conv_id`` form one conversation. ``loss_spans``
    are the characters of ``formatted`` to learn from: each assistant text.
    A conversation is one value and so has to fit into one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lists = batch.column(1)
            flat, count = lists.flatten(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            roles, texts = pc.struct_field(flat, "role"), pc.struct_field(flat, "text")
            strings, begins, ends = lay_out(roles, texts, count)
            learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False).astype(bool)
            per_conversation = np.concatenate([[0], np.cumsum(learned)])[np.concatenate([[0], np.cumsum(count)])]
            spans = pa.StructArray.from_arrays([pa.array(begins[learned]), pa.array(ends[learned])], ["begin", "end"])
            loss = pa.ListArray.from_arrays(pa.array(per_conversation, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), strings, loss], ["conv_id", "formatted", "loss_spans"])

    spans = "array<struct<begin: bigint, end: bigint>>"
    return grouped.mapInArrow(run, f"conv_id long, formatted string, loss_spans {spans}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    turns = formatted.split(START)[1:]
    split = [turn.removesuffix(END + BREAK).split(BREAK, 1) for turn in turns]
    return [(unescape_role(role), unescape(text)) for role, text in split]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say and of what their loss mask covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in small_batches(batches):
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                said = "".join(f"{role}\n{own}\n" for role, own in turns)
                learned = "".join(unescape(text[s["begin"] : s["end"]]) for s in spans)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                rows.append((conv_id, len(turns), digests[0], len(learned), digests[1], len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
