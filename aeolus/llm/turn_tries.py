"""Prefixes that conversations share, found with double-array tries.

Conversations are dealt to tasks by their first turns, so that most of what they share
meets in one task, and a very common beginning is still spread over many. A task numbers
its turns densely and packs the prefixes of a bounded number of turns into two arrays: the
turn with number c leads from node s to node BASE[s] + c, and CHECK names each node's
parent. Nodes that several tries have are then merged by a digest of their prefix. What a
node's subtree adds up to is summed inside each trie first, every node counting in one of
the tries that have it, and then over the tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.llm.text_arrays import mix
from aeolus.session import scratch_path, ship_package

#: Turns in one trie, unless a single conversation is longer.
TRIE_TURNS = 200_000
#: First turns that decide which task gets a conversation.
SHARD_TURNS = 4

NODES = ("trie long, node long, parent_node long, depth long, a long, b long, parent_a long, parent_b long, "
         "conv_id long, n_convs long, words long, ends array<long>")


class DoubleArray:
    """The arrays BASE and CHECK; node 0 is the root, and free places have CHECK -1."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no place before it is free

    def reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def free_places(self, count: int) -> np.ndarray:
        width = 2 * count + 64
        while True:
            self.reach(self.free + width)
            places = np.flatnonzero(self.check[self.free:self.free + width] < 0)
            if len(places) >= count:
                return places[:count] + self.free
            width *= 2

    def add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Add all children of some nodes, given as pairs sorted by parent; their places."""
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(firsts, append=len(parents))
        places = np.empty(len(parents), np.int64)
        for first, size in zip(firsts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            family = codes[first:first + size]
            places[first:first + size] = self.fit(family) + family
            self.check[places[first:first + size]] = parents[first]
        # an only child fits anywhere
        only = firsts[sizes == 1]
        if len(only):
            places[only] = self.free_places(len(only))
            self.check[places[only]] = parents[only]
            self.free = int(places[only[-1]]) + 1
        self.base[parents] = places - codes
        return places

    def fit(self, family: np.ndarray) -> int:
        """The first base that puts all codes of ``family``, in rising order, on free places."""
        start, width = self.free, max(1, (1 << 18) // len(family))
        while True:
            self.reach(start + width + int(family[-1]) + 1)
            firsts = np.flatnonzero(self.check[start:start + width] < 0) + start
            fits = (self.check[(firsts - family[0])[:, None] + family] < 0).all(axis=1)
            if fits.any():
                return int(firsts[fits.argmax()] - family[0])
            start += width


def turns_by_depth(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth: the conversations that reach it, and where their turns of that depth are."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    reaching = np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    for depth, shorter in enumerate(reaching.tolist()):
        live = longest_first[:len(lengths) - shorter]
        yield live, offsets[live] + depth


def dense_codes(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers from 0 for equal turns, by first appearance, early turns of all conversations first."""
    depths = np.arange(len(digests)) - np.repeat(offsets[:-1], np.diff(offsets))
    order = np.argsort(depths, kind="stable")
    _, firsts, codes = np.unique(digests[order], return_index=True, return_inverse=True)
    result = np.empty(len(digests), np.int64)
    result[order] = np.argsort(np.argsort(firsts))[codes]
    return result


def build_trie(codes: np.ndarray, offsets: np.ndarray) -> DoubleArray:
    """A trie of the conversations whose turns are ``codes[offsets[i]:offsets[i + 1]]``."""
    trie = DoubleArray(2 * len(codes) + 64)
    at, width = np.zeros(len(offsets) - 1, np.int64), int(codes.max(initial=0)) + 1
    for live, turns in turns_by_depth(offsets):
        steps, own = np.unique(at[live] * width + codes[turns], return_inverse=True)
        at[live] = trie.add(steps // width, steps % width)[own]
    return trie


def trie_nodes(trie_id: int, convs: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray,
               words: np.ndarray) -> pa.RecordBatch:
    """All nodes of the trie of some conversations, with what these conversations tell about them."""
    codes = dense_codes(a, offsets)
    trie = build_trie(codes, offsets)
    size = len(trie.check)
    depth, n_convs, last_words = (np.zeros(size, np.int64) for _ in range(3))
    keys = np.zeros((2, size), np.uint64)
    smallest = np.full(size, np.iinfo(np.int64).max)
    at = np.zeros(len(convs), np.int64)
    n_convs[0], smallest[0] = len(convs), convs.min()
    for level, (live, turns) in enumerate(turns_by_depth(offsets), 1):
        before = at[live]
        at[live] = now = trie.base[before] + codes[turns]
        assert (trie.check[now] == before).all()
        np.add.at(n_convs, now, 1)
        np.minimum.at(smallest, now, convs[live])
        depth[now], last_words[now] = level, words[turns]
        for key, digests in zip(keys, (a, b)):
            key[now] = mix(key[before] * np.uint64(0x2545F4914F6CDD1D) + digests[turns].view(np.uint64))
    used = np.flatnonzero(n_convs)
    parents = trie.check[used]
    ending = np.lexsort((convs, at))
    ends = pa.ListArray.from_arrays(
        pa.array(np.append(np.searchsorted(at[ending], used), len(at)).astype(np.int32)), pa.array(convs[ending]))
    keys = keys.view(np.int64)
    no_parent = used == 0
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(used), trie_id)), pa.array(used), pa.array(parents, mask=no_parent),
        pa.array(depth[used]), pa.array(keys[0][used]), pa.array(keys[1][used]),
        pa.array(keys[0][parents], mask=no_parent), pa.array(keys[1][parents], mask=no_parent),
        pa.array(smallest[used]), pa.array(n_convs[used]), pa.array(last_words[used]), ends],
        [field.split()[0] for field in NODES.split(", ")])


def local_nodes(batches: Iterator[pa.RecordBatch], trie_turns: int) -> Iterator[pa.RecordBatch]:
    """Tries of the conversations that a task gets, each with at most ``trie_turns`` turns if possible."""
    first_id, tries = TaskContext.get().partitionId() << 32, 0
    waiting, size = [], 0

    def nodes() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        paths = table.column("turns").combine_chunks()
        turns = paths.flatten()
        offsets = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy())])
        a, b, words = (turns.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "words"))
        return trie_nodes(first_id + tries, table.column("conv_id").to_numpy(), offsets, a, b, words)

    for batch in batches:
        lengths = batch.column("turns").value_lengths().to_numpy() + 1
        while len(batch):
            fitting = max(int(np.searchsorted(np.cumsum(lengths), trie_turns - size, "right")), not waiting)
            waiting.append(batch.slice(0, fitting))
            size += int(lengths[:fitting].sum())
            batch, lengths = batch.slice(fitting), lengths[fitting:]
            if len(batch):
                yield nodes()
                waiting, size, tries = [], 0, tries + 1
    if waiting:
        yield nodes()


def subtree_sums(table: pa.Table) -> pa.Table:
    """Add up ``leaves`` and ``saved_tokens`` over the subtrees of one trie; name each node's parent."""
    table = table.sort_by([("depth", "ascending"), ("node", "ascending")])
    node, depth = table.column("node").to_numpy(), table.column("depth").to_numpy()
    by_node = np.argsort(node)
    parent = np.nan_to_num(table.column("parent_node").to_numpy(), nan=0).astype(np.int64)
    parent = by_node[np.searchsorted(node, parent, sorter=by_node)]
    sums = [table.column(name).to_numpy().copy() for name in ("leaves", "saved_tokens")]
    levels = np.searchsorted(depth, np.arange(1, depth[-1] + 2))
    for first, last in zip(levels[-2::-1].tolist(), levels[:0:-1].tolist()):
        for total in sums:
            np.add.at(total, parent[first:last], total[first:last])
    convs = table.column("conv_id").to_numpy()
    table = table.append_column("parent_conv_id", pa.array(convs[parent], mask=depth == 0))
    for name, total in zip(("leaves", "saved_tokens"), sums):
        table = table.set_column(table.column_names.index(name), name, pa.array(total))
    return table.select(["a", "b", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                         "leaves", "saved_tokens"])


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; ids stream by in order."""
    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["end_a", "end_b", "ends_sha256"])

    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == key:
                digest.update(f",{conv}".encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(str(conv).encode())
        yield rows(done)
    if key:
        yield rows([(*key, digest.hexdigest())])


def shared_prefixes(turns: DataFrame, conversations: DataFrame, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used. Null roles and texts read as empty. Turns follow by number, null first, and with
    equal numbers by role and text; a repeated row is a further turn. ``conversations``
    lists all ids in ``conv_id``: those without turns only share the empty prefix. Rows
    without a ``conv_id`` belong to no conversation.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the ends of the subtree;
    ``saved_tokens``, the words that needn't be read again if each turn of the subtree is
    read once; ``ends_sha256``, a digest of the conversations that end here.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = turns.where("conv_id is not null").select(
        "conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", role, text)).alias("place"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    paths = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns"))
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left")
    everyone = everyone.withColumn("turns", F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType)))
    beginning = [F.get("turns", F.lit(i))["a"] for i in range(SHARD_TURNS)]
    sharded = everyone.repartitionByRange(*beginning, "conv_id").sortWithinPartitions(*beginning, "conv_id")
    path = scratch_path(spark, "trie-nodes")
    sharded.mapInArrow(lambda batches: local_nodes(batches, trie_turns), NODES).write.parquet(path)
    local = spark.read.parquet(path)

    merged = local.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("trie").alias("owner"),
        *[F.max(name).alias(name) for name in ("words", "parent_a", "parent_b")])
    children = (merged.where("parent_a is not null").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    known = merged.drop("parent_a", "parent_b").join(children, ["a", "b"], "left").fillna(0, ["n_children"])
    counted = F.col("trie") == F.col("owner")
    weighed = local.select("trie", "node", "parent_node", "depth", "a", "b").join(known, ["a", "b"]).select(
        "trie", "node", "parent_node", "depth", "a", "b", "conv_id", "n_convs", "n_children",
        (counted & (F.col("n_children") == 0)).cast("long").alias("leaves"),
        F.when(counted, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved_tokens"))
    summed = weighed.groupBy("trie").applyInArrow(subtree_sums, (
        "a long, b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "leaves long, saved_tokens long")).groupBy("a", "b").agg(
            *[F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")],
            F.sum("leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = (local.select("a", "b", F.explode("ends").alias("conv_id")).repartition("a", "b")
            .sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(id_digests, "end_a long, end_b long, ends_sha256 string"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return (summed.join(ends, (F.col("a") == F.col("end_a")) & (F.col("b") == F.col("end_b")), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nobody).alias("ends_sha256")))
