"""A prefix tree of conversations: which beginnings they share, and what storing these once saves.

Equal conversations are merged first. The others start in one container below the root. A container that
holds too many bursts: the turns that all its conversations share become the nodes of a trie head, and the
next turn's id sends each conversation on to a container of its own. What is left in the containers is
sorted, so that one sweep over neighbouring conversations makes their nodes, a shard of containers at a
time. Sums over subtrees are added to all heads above.

A conversation's turns are put in the order of ``turn`` (null first), then of role and text hash. Null roles
and texts count as empty, and repeated rows as repeated turns. Rows without a conversation id are left
out. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.tables import send_if_small

#: Distinct conversations that one container holds at most.
CONTAINER = 200
#: Conversation ids that are written as one text at a time.
RUN = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the ids of its turns in order) and ``sizes`` (bytes of their texts).

    ``others`` may name further conversations (``conv_id``), which have no turns if ``turns`` has none.
    """
    role, text = (F.coalesce(turns[name], F.lit("")) for name in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text)))
    rows = turns.select("conv_id", F.struct("turn", role, turn_id.alias("id"), F.octet_length(text).alias("size")).alias("own"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id"), allowMissingColumns=True)
    own = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return own.select("conv_id", F.col("own.id").alias("path"), F.col("own.size").alias("sizes"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation text from its runs of ids, which arrive in order."""
    key, first, count, digest = None, 0, 0, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([value]) for value in (first, count, digest.hexdigest())], ["conv_id", "n_convs", "ends_sha256"])

    for batch in batches:
        made = []
        for row in batch.to_pylist():
            if row["key"] == key:
                digest.update(b",")
            else:
                made.extend([done()] if count else [])
                key, first, count, digest = row["key"], row["first"], 0, hashlib.sha256()
            digest.update(row["ids"].encode())
            count += row["n"]
        if made:
            yield pa.Table.from_batches(made).combine_chunks().to_batches()[0]
    if count:
        yield done()


def merge_equal(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: its smallest ``conv_id``, ``n_convs`` and ``ends_sha256`` of all ids.

    Ids are joined in runs of bounded size first, so that a group of any size is hashed run by run.
    """
    key = F.md5(F.array_join(F.transform("path", F.hex), ""))
    keyed = paths.select("conv_id", key.alias("key"), F.expr(f"conv_id div {RUN}").alias("run"))
    runs = keyed.groupBy("key", "run").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("key", F.get("ids", F.lit(0)).alias("first"), F.size("ids").cast("long").alias("n"), F.array_join("ids", ",").alias("ids"))
    dealt = runs.repartition("key").sortWithinPartitions("key", "first")
    groups = dealt.mapInArrow(_hash_ids, "conv_id long, n_convs long, ends_sha256 string")
    return paths.join(groups, "conv_id")


def _common(first: Column, second: Column) -> Column:
    """How many turns two paths share at their start."""
    differs = F.array_position(F.zip_with(first, second, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differs == 0, F.size(first)).otherwise(differs - 1).cast("int")


def burst(distinct: DataFrame, limit: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """Trie heads, and the conversations in containers of at most ``limit`` below them.

    A head stands for the nodes from ``depth`` to ``stem``. ``heads`` are the keys of all heads above.
    """
    crowded = distinct.select(
        "*",
        F.lit("").alias("container"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.array().cast("array<string>").alias("heads"),
    ).checkpoint()
    made, settled = [], []
    while True:
        ends = F.struct("path", "sizes")
        found = crowded.groupBy("container", "depth", "parent_conv_id", "heads").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min(ends).alias("low"), F.max("path").alias("high")
        )
        stem = _common(F.col("low.path"), F.col("high"))
        head = found.withColumn("stem", stem).withColumn("sizes", F.slice("low.sizes", 1, F.col("stem"))).drop("low", "high").checkpoint()
        above = head.select("container", "stem", F.col("conv_id").alias("head_conv_id"))
        inside = crowded.drop("parent_conv_id").join(send_if_small(above), "container")
        ended = inside.where(F.size("path") == F.col("stem")).select("container", "ends_sha256")
        made.append(head.join(ended, "container", "left"))

        below = inside.where(F.size("path") > F.col("stem")).select(
            *distinct.columns,
            F.md5(F.concat(F.unhex("container"), F.get("path", F.col("stem")))).alias("container"),
            (F.col("stem") + 1).alias("depth"),
            F.col("head_conv_id").alias("parent_conv_id"),
            F.concat("heads", F.array("container")).alias("heads"),
        ).checkpoint()
        full = below.groupBy("container").count().where(F.col("count") > limit).select("container").checkpoint()
        if full.isEmpty():
            return reduce(DataFrame.unionByName, made), reduce(DataFrame.unionByName, [*settled, below])
        full = send_if_small(full)
        settled.append(below.join(full, "container", "left_anti"))
        crowded = below.join(full, "container", "left_semi")


def _close(open_nodes: list[dict], depth: int, made: list[dict]) -> None:
    """Finish the open nodes deeper than ``depth``; a node's children are complete once it is."""
    while open_nodes and open_nodes[-1]["depth"] > depth:
        node = open_nodes.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("size")
        children = node.pop("children")
        node["n_children"] = len(children)
        for child in children:
            child["parent_conv_id"] = node["conv_id"]
        made.extend(children)
        if not open_nodes:
            made.append(node)
            continue
        above = open_nodes[-1]
        above["children"].append(node)
        above["conv_id"] = min(above["conv_id"], node["conv_id"])
        for name in ("n_convs", "n_leaves", "saved_tokens"):
            above[name] += node[name]


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted containers. ``heads`` is set for the top node of each."""
    schema = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in (part.split()[0] for part in NODE.split(", "))])
    schema = schema.append(pa.field("heads", pa.list_(pa.string())))
    open_nodes: list[dict] = []
    container, path = None, []
    for batch in batches:
        made: list[dict] = []
        for row in batch.to_pylist():
            top = row["depth"]
            if row["container"] == container:
                shared = len(commonprefix([path, row["path"]]))
                _close(open_nodes, shared, made)
            else:
                shared = top - 1
                _close(open_nodes, -1, made)
            container, path = row["container"], row["path"]
            for depth in range(shared + 1, len(path) + 1):
                open_nodes.append(
                    {"conv_id": row["conv_id"], "depth": depth, "size": row["sizes"][depth - 1], "children": [], "ends_sha256": NO_ENDS}
                    | dict.fromkeys(("n_convs", "n_leaves", "saved_tokens"), 0)
                    | ({"parent_conv_id": row["parent_conv_id"], "heads": row["heads"]} if depth == top else {})
                )
            open_nodes[-1].update(n_convs=row["n_convs"], ends_sha256=row["ends_sha256"])
        yield pa.RecordBatch.from_pylist(made, schema)
    made = []
    _close(open_nodes, -1, made)
    yield pa.RecordBatch.from_pylist(made, schema)


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of all trie heads, given the top nodes of all containers (with ``heads``)."""
    own = F.transform("sizes", lambda size, k: F.when(k >= F.col("depth") - 1, (F.col("n_convs") - 1) * size).otherwise(0))
    saved = F.aggregate(own, F.lit(0).cast("long"), lambda total, value: total + value)
    parts = heads.select("heads", F.lit(0).cast("long").alias("n_leaves"), saved.alias("saved_tokens")).unionByName(
        tops.select("heads", "n_leaves", "saved_tokens")
    )
    each = parts.select(F.size("heads").alias("above"), F.posexplode("heads").alias("place", "container"), "n_leaves", "saved_tokens")
    below = each.groupBy("container").agg(
        F.count_if(F.col("place") == F.col("above") - 1).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"),
    )
    nodes = heads.join(below, "container", "left").withColumn("node", F.explode(F.sequence("depth", "stem")))
    is_last = F.col("node") == F.col("stem")
    stored = F.slice("sizes", F.greatest("node", F.lit(1)), F.greatest(F.col("stem") - F.greatest("node", F.lit(1)) + 1, F.lit(0)))
    chain = F.aggregate(stored, F.lit(0).cast("long"), lambda total, size: total + size)
    return nodes.select(
        "conv_id",
        F.col("node").cast("long").alias("depth"),
        F.when(F.col("node") == F.col("depth"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(is_last, F.coalesce("n_children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.coalesce("saved_below", F.lit(0)) + (F.col("n_convs") - 1) * chain).cast("long").alias("saved_tokens"),
        F.when(is_last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"),
    )


def conversation_trie(turns: DataFrame, others: DataFrame | None = None, limit: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation with this beginning of ``depth`` turns, ``parent_conv_id`` that of
    one turn less, ``n_convs`` counts the conversations, ``n_children`` the next turns and ``n_leaves`` the ends
    below. ``saved_tokens`` are the bytes saved in the subtree by storing each turn once, and ``ends_sha256`` is
    the hash of the ids, ascending and joined by commas, of the conversations that end here.
    """
    paths = conversation_paths(turns, others).checkpoint()
    heads, settled = burst(merge_equal(paths), limit)
    dealt = settled.repartition("container").sortWithinPartitions("container", "path")
    swept = dealt.mapInArrow(sweep, f"{NODE}, heads array<string>").checkpoint()
    return _head_nodes(heads, swept.where("heads IS NOT NULL")).unionByName(swept.drop("heads"))
