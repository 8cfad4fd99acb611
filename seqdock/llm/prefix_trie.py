"""A trie of conversation prefixes: how many conversations share each, and what sharing saves.

Conversations are sorted by their turns, so those with a common prefix lie side by
side. Each shard takes a stretch of them and packs them into a double-array trie, where
the child for turn ``c`` of node ``s`` is node ``BASE[s] + c``, if ``CHECK`` there
says ``s``. Walking all conversations through it gives each node's counts. Only nodes on
the first and the last path of a shard can also lie in other shards. Those few are merged
for all shards together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.session import lookup_table, stored

WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256().hexdigest()
#: Places for turns in one trie's input (its rows are as long as the longest), and gaps tried for the children of one node.
SHARD_TURNS, TRIES = 1 << 20, 32
#: Conversation ids in one piece of a list.
IDS_AT_ONCE = 1 << 16

NODES = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, ends string"
)


class DoubleArray:
    """A double-array trie over sequences of turn ids. Node 0 is the root; ids are dense and count from 0."""

    def __init__(self, paths: np.ndarray):
        """``paths`` has a row per sequence, filled up with -1."""
        parents, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        level, nodes = np.zeros(len(paths), np.int64), 1
        width = paths.max(initial=-1) + 1
        for column in paths.T:
            there = column >= 0
            edges, found = np.unique(level[there] * width + column[there], return_inverse=True)
            parents.append(edges // width)
            codes.append(edges % width)
            level[there] = nodes + found
            nodes += len(edges)
        # Most turns have one parent. Numbering them level by level puts siblings side by side, and they fit anywhere.
        seen, first = np.unique(np.concatenate(codes), return_index=True)
        self.codes = np.full(width, -1)  # no child has this code
        self.codes[seen[np.argsort(first)]] = np.arange(len(seen))
        self.pack(np.concatenate(parents), self.codes[np.concatenate(codes)])

    def pack(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Gives every node a place. ``parents`` and ``codes`` are those of nodes 1, 2, ..., siblings side by side.

        Large families look for a gap that fits all of them; only children take what is left.
        """
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(begins, append=len(parents))
        margin = codes.max(initial=0) + TRIES * TRIES
        free, place = np.ones(len(codes) + 2 * margin, bool), np.zeros(len(parents) + 1, np.int64)
        free[0], end, first = False, 1, 1
        for k in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own = codes[begins[k] : begins[k] + sizes[k]]
            if end + 2 * margin > len(free):
                free = np.concatenate([free, np.ones(len(free) + margin, bool)])
            first += int(free[first:].argmax())
            gaps = first + np.flatnonzero(free[first : first + TRIES * TRIES])[:TRIES] - own.min()
            shift = next((g for g in gaps if free[g + own].all()), end - own.min())
            free[shift + own] = False
            place[1 + begins[k] + np.arange(sizes[k])] = shift + own
            end = max(end, shift + own.max() + 1)
        single = 1 + begins[sizes == 1]
        gaps = np.flatnonzero(free[:end])[: len(single)]
        place[single] = np.concatenate([gaps, end + np.arange(len(single) - len(gaps))])
        self.base, self.check = np.zeros(place.max() + 1, np.int64), np.full(place.max() + 1, -1)
        self.base[place[parents]] = place[1:] - codes
        self.check[place[1:]] = place[parents]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn, or -1."""
        to = self.base[nodes] + self.codes[turns]
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)


def turn_keys(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns as digests of role and text, with the words of each text. Texts stay behind."""
    said = lambda t, part: F.coalesce(t[part], F.lit(""))
    key = lambda t: F.unhex(F.md5(F.concat(F.length(said(t, "role")).cast("string"), F.lit(":"), said(t, "role"), said(t, "text")).cast("binary")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, key).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(said(t, "text"), F.lit(WORD)).cast("long")).alias("words"),
    ).withColumn("whole", F.unhex(F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary"))))


def id_lists(keyed: DataFrame) -> DataFrame:
    """For each distinct conversation its smallest id, how often it occurs, and a digest of all its ids.

    The ids of frequent ones are sorted and joined by many tasks. The last one only reads
    through the pieces, since a digest has to be taken from start to end.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            begins = [i for i in range(len(ids)) if i == 0 or whole[i] != whole[i - 1]] + [len(ids)]
            cuts = [(a, min(a + IDS_AT_ONCE, end)) for begin, end in zip(begins, begins[1:]) for a in range(begin, end, IDS_AT_ONCE)]
            pieces = [[str(i) for i in ids[a:b] if i is not None] for a, b in cuts]
            firsts = [next((i for i in ids[a:b] if i is not None), None) for a, b in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole[a] for a, _ in cuts], pa.binary()), pa.array(firsts, pa.int64()), pa.array([b - a for a, b in cuts], pa.int64()),
                 pa.array([",".join(p) for p in pieces], pa.string())],
                ["whole", "first", "n", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, n, text = None, None, 0, hashlib.sha256()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], ["whole", "conv_id", "n", "ends"])

        for batch in batches:
            done = []
            for whole, smallest, count, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if whole != last:
                    if last is not None:
                        done.append((last, first, n, text.hexdigest()))
                    last, first, n, text = whole, None, 0, hashlib.sha256()
                if ids:
                    text.update((("," if first is not None else "") + ids).encode())
                    first = smallest if first is None else first
                n += count
            yield rows(done)
        if last is not None:
            yield rows([(last, first, n, text.hexdigest())])

    parts = keyed.select("whole", "conv_id").repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id")
    pieces = parts.mapInArrow(join, "whole binary, first long, n long, ids string")
    return pieces.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(digest, "whole binary, conv_id long, n long, ends string")


def shard_nodes(ids: np.ndarray, times: np.ndarray, paths: list[list[bytes]], words: list[list[int]], ends: list[str]) -> Iterator[tuple]:
    """The nodes of one shard's conversations, which are distinct and sorted, as rows of ``NODES``.

    ``node`` is only set for those on the first or last path. Their counts cover this
    shard alone, and leave out what such nodes below them hold.
    """
    lengths = np.array([len(p) for p in paths])
    there = np.arange(lengths.max(initial=0)) < lengths[:, None]
    numbers: dict[bytes, int] = {}
    codes, tokens = np.full(there.shape, -1), np.zeros(there.shape, np.int64)
    codes[there] = [numbers.setdefault(turn, len(numbers)) for path in paths for turn in path]
    tokens[there] = [n for own in words for n in own]
    trie = DoubleArray(codes)
    size = len(trie.check)
    depth, convs, smallest, own_words = np.full(size, -1), np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    ends_at, at = np.full(size, -1), np.zeros(len(paths), np.int64)
    rows = np.arange(len(paths))
    names: dict[int, bytes] = {}
    for d in range(there.shape[1] + 1):
        if d:
            rows = rows[lengths[rows] >= d]
            at[rows] = trie.step(at[rows], codes[rows, d - 1])
            own_words[at[rows]] = tokens[rows, d - 1]
        depth[at[rows]] = d
        np.add.at(convs, at[rows], times[rows])
        np.minimum.at(smallest, at[rows], ids[rows])
        over = rows[lengths[rows] == d]
        ends_at[at[over]] = over
        for edge in (0, len(paths) - 1):
            if lengths[edge] >= d:
                above = names[trie.check[at[edge]]] + paths[edge][d - 1] if d else b""
                names[at[edge]] = hashlib.blake2b(above, digest_size=16).digest()
    edges = np.array([*names])
    open_node = np.zeros(size, bool)
    open_node[edges] = True
    children, saved = np.zeros(size, np.int64), (convs - 1) * own_words
    saved[edges] = 0
    leaves = np.zeros(size, np.int64)
    order = np.argsort(-depth, kind="stable")[: np.count_nonzero(depth >= 0)]
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[nodes[(children[nodes] == 0) & ~open_node[nodes]]] = 1
        nodes = nodes[~open_node[nodes]]
        for total, part in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(total, trie.check[nodes], part)
    known = lambda i: None if i == np.iinfo(np.int64).max else int(i)
    for s in order:
        up = trie.check[s]
        closed_above = s and not open_node[up]
        yield (
            names.get(s), names.get(up) if s else None, known(smallest[s]), int(depth[s]), known(smallest[up]) if closed_above else None, int(convs[s]),
            int(children[s]), int(leaves[s]), int(saved[s]), int(own_words[s]), ends[ends_at[s]] if ends_at[s] >= 0 else None,
        )


def merged(shared: DataFrame) -> DataFrame:
    """Nodes that several shards may hold, each once, with whole counts.

    Counts of nodes below are added from ever further down: first from children, then
    from what lies two, four, eight levels deeper.
    """
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent", "depth", "words", "ends")]
    nodes = stored(shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same), "shared-nodes")
    below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = stored(
        nodes.join(below, "node", "left").withColumns({
            "n_children": children,
            "n_leaves": F.col("n_leaves") + F.when(children == 0, 1).otherwise(0),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
            "up": F.col("parent"),
        }).drop("more"),
        "shared-nodes",
    )
    while not nodes.filter("up is not null").isEmpty():
        more = nodes.filter("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
        )
        jump = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(more, "node", "left").join(jump, "up", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
            "up": F.col("next"),
        })
        nodes = stored(nodes.drop("next", "more_leaves", "more_saved"), "shared-nodes")
    return nodes


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations, the empty one included, as a row.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``; other columns are ignored. Null roles and texts are empty, null turns are
    none. Repeated ids count as conversations of their own; those without an id count,
    but aren't listed. Without conversations there are no nodes.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (prefixes at or below
    it that nothing continues), ``saved_tokens`` (words that needn't be processed again
    if each prefix at or below it is processed once) and ``ends_sha256`` (a digest of the
    sorted ids of conversations that end here).
    """
    keyed = stored(turn_keys(conversations), "conversation-turns")
    lists = stored(id_lists(keyed), "conversation-ids")
    texts = keyed.groupBy("whole").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"))
    distinct = texts.join(lists, "whole").select("path", "words", "conv_id", "n", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([
            *((n, pa.binary()) for n in ("node", "parent")),
            *((n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")), ("ends", pa.string()),
        ])

        def nodes(held: list[tuple]) -> pa.RecordBatch:
            paths, words, ids, times, ends = zip(*held)
            ids = np.array([np.iinfo(np.int64).max if i is None else i for i in ids])
            columns = zip(*shard_nodes(ids, np.array(times), paths, words, ends))
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)

        held, longest = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                longest = max(longest, 1 + len(row[0]))
                if held and longest * (1 + len(held)) > SHARD_TURNS:
                    yield nodes(held)
                    held, longest = [], 1 + len(row[0])
                held.append(row)
        if held:
            yield nodes(held)

    found = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(run, NODES), "prefix-nodes")
    shared = stored(merged(found.filter("node is not null")), "shared-nodes")
    above = lookup_table(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), "shared-ids")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")]
    inner = found.filter("node is null and parent is null").select("conv_id", "depth", "parent_conv_id", *counts)
    outer = found.filter("node is null and parent is not null").drop("parent_conv_id").unionByName(shared.drop("up"))
    joined = outer.join(above, "parent", "left").select("conv_id", "depth", F.col("above").alias("parent_conv_id"), *counts)
    return inner.unionByName(joined)
