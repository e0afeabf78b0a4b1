"""The tree of conversation beginnings: which turns conversations share, and how much text that saves.

A node is a distinct sequence of first turns.  The tree is built as a burst trie.
Conversations are sequences of turn ids; equal ones are folded into one first.
The others lie in containers, one for each beginning (at first the first turn),
and a container with too many of them bursts: its conversations move on to
containers that are told apart by their next turn.  What remains is sorted and
swept once, so a task holds the open nodes of one container and no more.  The few
nodes above the containers are summed up from the containers' totals.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_path

#: Distinct conversations in a container before it bursts.
CONTAINER_SIZE = 512
#: Ids that one row of a group of equal conversations covers: 2 ** 16.
_BLOCK_BITS = 16
#: Bytes of a turn id.
_ID = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, its turn ids one after the other as ``path``, and the ``words`` of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("placed"), F.col("turn").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    paths = turns.where("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t")
    ).select("conv_id", F.unhex(F.array_join("t.name", "")).alias("path"), F.col("t.words").alias("words"))
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<bigint>").alias("words")))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its number ``n`` of conversations, the ``first`` of their ids, and a digest of all as ``ends``."""
    kind = "path binary, words array<bigint>, n bigint, first bigint, ends string"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = digest = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if last and row["name"] == last["name"]:
                    digest.update(b"," + row["ids"].encode())
                    last["n"] += row["n"]
                    continue
                if last:
                    out.append(last | {"ends": digest.hexdigest()})
                last, digest = row, hashlib.sha256(row["ids"].encode())
            yield _batch(out, kind)
        if last:
            yield _batch([last | {"ends": digest.hexdigest()}], kind)

    blocks = paths.groupBy(F.md5("path").alias("name"), F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("path").alias("path"), F.first("words").alias("words"))
    blocks = blocks.select("name", "block", "path", "words", F.size("ids").cast("long").alias("n"),
                           F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))
    return blocks.repartition("name").sortWithinPartitions("name", "block").mapInArrow(fold, kind)


_TYPES = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}


def _batch(rows: list[dict], kind: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, _TYPES[t]) for n, t in (c.split(" ") for c in kind.split(", "))]))


def _beginning(turns) -> F.Column:
    """The first ``turns`` turn ids of the path."""
    return F.substring(F.col("path"), F.lit(1), (turns * _ID).cast("int"))


def _burst(rows: DataFrame, size: int) -> DataFrame:
    """Give each path the ``depth`` of its container, whose conversations share that many first turns.

    A path that ends above its container's depth is a node of its own there.
    """
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, f"turn-containers-{uuid.uuid4().hex}")
    rows = rows.withColumn("depth", F.lit(1).cast("long"))
    turn = 0
    while True:
        rows.write.parquet(f"{folder}/{turn}")
        rows = spark.read.parquet(f"{folder}/{turn}").withColumn("head", _beginning(F.col("depth")))
        inside = rows.where(F.length("path") >= F.col("depth") * _ID)
        full = inside.groupBy("head", "depth").agg(
            F.count(F.lit(1)).alias("size"), F.min("path").alias("low"), F.max("path").alias("high")).where(F.col("size") > size)
        # All paths of a container share what its lowest and highest share; they part at the turn after that.
        shared = F.expr(f"size(filter(sequence(1L, least(length(low), length(high)) div {_ID}), "
                        f"i -> substring(low, 1, int({_ID} * i)) = substring(high, 1, int({_ID} * i))))")
        full.select("head", "depth", (shared + 1).cast("long").alias("next")).write.parquet(f"{folder}/full-{turn}")
        full = spark.read.parquet(f"{folder}/full-{turn}")
        if full.isEmpty():
            return rows
        rows = rows.join(full, ["head", "depth"], "left").withColumn("depth", F.coalesce("next", "depth")).drop("next", "head")
        turn += 1


@dataclass(slots=True)
class _Node:
    words: int
    first: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[dict] = field(default_factory=list)

    def add(self, n: int, first: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(first, self.first)


_SWEPT = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string, path binary, words array<bigint>")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose paths come in order; a container's top node carries its ``path`` and ``words``."""
    out: list[dict] = []
    open_nodes: list[_Node] = []  # from the container's top node down
    last = None

    def close(keep: int) -> None:
        while len(open_nodes) > keep:
            node = open_nodes.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.words
            out.extend(child | {"parent_conv_id": node.first} for child in node.below)
            found = {"conv_id": node.first, "depth": last["depth"] + len(open_nodes), "n_convs": node.n, "n_children": node.children,
                     "n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": node.ends}
            if open_nodes:
                parent = open_nodes[-1]
                parent.add(node.n, node.first)
                parent.children += 1
                parent.leaves += node.leaves
                parent.saved += node.saved
                parent.below.append(found)
            else:
                out.append(found | {"path": last["head"], "words": last["words"][:last["depth"]]})

    for batch in batches:
        for row in batch.to_pylist():
            shared = 0
            if last and row["head"] == last["head"]:
                path, before = row["path"], last["path"]
                shared = last["depth"]
                while path[shared * _ID:(shared + 1) * _ID] == before[shared * _ID:(shared + 1) * _ID]:
                    shared += 1
                close(shared - last["depth"] + 1)
            else:
                close(0)
                shared = row["depth"] - 1
            last = row
            open_nodes.extend(_Node(words) for words in row["words"][shared:])
            open_nodes[-1].add(row["n"], row["first"])
            open_nodes[-1].ends = row["ends"]
        yield _batch(out, _SWEPT)
        out.clear()
    if last:
        close(0)
        yield _batch(out, _SWEPT)


def _nodes_above(entries: DataFrame) -> DataFrame:
    """Nodes above the containers, from the totals of what lies below them."""
    level = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_level"))).alias("depth")
    seen = entries.select("*", level)
    total = seen.groupBy("depth", _beginning(F.col("depth")).alias("node"),
                         F.when(F.length("path") > F.col("depth") * _ID, _beginning(F.col("depth") + 1)).alias("child")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"), F.max(F.get("words", (F.col("depth") - 1).cast("int"))).alias("words"),
        F.max(F.when(F.length("path") == F.col("depth") * _ID, F.col("ends_sha256"))).alias("ends_sha256"))
    return total.groupBy("depth", F.col("node").alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved"),
        F.coalesce(F.max("words"), F.lit(0)).alias("words"), F.max("ends_sha256").alias("ends_sha256"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node of the tree of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns do not
    matter.  A conversation's turns are ordered by ``turn``, those without one
    first, equal ones by a hash of role and text; a null role or text is empty.
    Rows without a ``conv_id`` take no part.  ``conversations`` may list ids, so
    that those without turns count too.  Without any conversation there is no node.

    A node is named by the smallest ``conv_id`` that starts with it and its
    ``depth``.  ``saved_tokens`` counts the words that need not be stored or
    processed again, in the node and below; ``ends_sha256`` digests the ids of the
    conversations that end there.  One conversation's turn ids (16 bytes each)
    must fit in a task.
    """
    spark, folder = turns.sparkSession, scratch_path(turns.sparkSession, f"prefix-tree-{uuid.uuid4().hex}")
    rows = _burst(_distinct_paths(conversation_paths(turns, conversations)), container_size)
    inside = F.length("path") >= F.col("depth") * _ID
    rows.where(inside).repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, _SWEPT).write.parquet(f"{folder}/swept")
    swept = spark.read.parquet(f"{folder}/swept")

    tops = swept.where("path is not null")
    ended = rows.where(~inside).select(
        F.col("first").alias("conv_id"), F.col("n").alias("n_convs"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"), "path", "words", (F.length("path") / _ID).cast("long").alias("last_level"))
    entries = tops.withColumn("last_level", F.col("depth") - 1).select(ended.columns).unionByName(ended)
    _nodes_above(entries).write.parquet(f"{folder}/above")
    above = spark.read.parquet(f"{folder}/above")
    own = above.select("path", ((F.col("n_convs") - 1) * F.col("words")).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("depth"))
    own = own.groupBy(_beginning(F.col("depth")).alias("path")).agg(F.sum("own").alias("own"))
    above = above.join(own, "path").withColumn("saved_tokens", F.col("saved") + F.col("own"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = spark.read.parquet(f"{folder}/above").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    without_parent = [c for c in columns if c != "parent_conv_id"] + ["path"]
    named = tops.select(without_parent).unionByName(above.select(without_parent))
    named = named.withColumn("parent", F.when(F.col("depth") > 0, _beginning(F.col("depth") - 1))).join(parents, "parent", "left")
    return swept.where("path is null").select(columns).unionByName(named.select(columns)).fillna({"ends_sha256": _NO_ENDS})
