"""Link documents whose sets of word sequences are similar: an exact join by ordered prefixes.

Two sets with a Jaccard similarity of at least 80 % share a member among the first fifth of each, in any
common order of all members. With the rarest first, that beginning says most. The join runs in steps:

1. One pass computes each document's set, and how often members occur, in a table of fixed size.
   Documents with the same set form one class from here on.
2. Each class sends the beginning of its ordered set out by member, a tenth longer than needed to meet
   a similar class once: similar classes then meet at a tenth of their members. Classes with too few
   meetings, such as those that only quote a common passage, have no partner and drop out. The others,
   where they meet and are similar enough in size, form families: whatever is similar lies in one.
3. The sets of each family are compared in a prefix tree. A family too large for one task is cut into
   blocks, and each pair of blocks is one task. Tasks return only pairs that connect something new.

Sets are told apart by 64-bit hashes. Null and empty texts have no members and are linked with nothing.
Repeated rows share a class. A document without an id names its component only if all others lack theirs too.
Rows are told apart by their id and text, since ids may be missing or shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts, slices
from bluelamp.operators.graph import connected_components
from bluelamp.llm.prefix_tree import similar_sets
from bluelamp.llm.shingles import shingle_sets
from bluelamp.llm.tables import send_if_small

#: Entries of the table of frequencies, and of each of the parts in which it is summed.
TABLE, PART = 1 << 20, 1 << 14
#: Set members that one block of a family may hold.
BLOCK = 1 << 20


def _set_id(members: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


def place_of(members: np.ndarray) -> np.ndarray:
    """The members' places in the table of frequencies."""
    return (members >> np.uint64(64 - TABLE.bit_length() + 1)).astype(np.int64)


def count_members(members: np.ndarray) -> np.ndarray:
    """A table of frequencies of ``members``."""
    return np.bincount(place_of(members), minlength=TABLE).astype(np.uint32)


def packed_counts(table: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The numbers of the table's used parts, and their compressed counts."""
    pieces = table.reshape(-1, PART)
    used = np.flatnonzero(pieces.any(axis=1))
    packed = [pa.compress(pieces[k].tobytes(), "lz4_raw", asbytes=True) for k in used]
    return pa.array(used, pa.int32()), pa.array(packed, pa.binary())


def _text_id(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"])


def _same_row(docs: DataFrame, rows: DataFrame) -> Column:
    """Whether a row of ``docs`` has the ``doc_id`` and ``text_id`` of one in ``rows``."""
    return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (_text_id(docs) == rows["text_id"])


def _sets_and_frequencies(docs: DataFrame, width: int) -> DataFrame:
    """A row per document, and rows with each task's part of the table of frequencies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                sets = shingle_sets(part.column("text").to_pylist(), width)
                table += count_members(np.concatenate(sets))
                ids = pa.array([_set_id(own) if len(own) else None for own in sets], pa.int64())
                lengths = pa.array([len(own) for own in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_id"),
                        lengths,
                        ids,
                        pa.nulls(len(sets), pa.int32()),
                        pa.nulls(len(sets), pa.binary()),
                    ],
                    ["doc_id", "text_id", "n_shingles", "set_id", "part", "counts"],
                )
        parts, counts = packed_counts(table)
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, parts, counts],
            ["doc_id", "text_id", "n_shingles", "set_id", "part", "counts"],
        )

    return docs.select("doc_id", "text", _text_id(docs).alias("text_id")).mapInArrow(
        run, "doc_id long, text_id long, n_shingles long, set_id long, part int, counts binary"
    )


def sum_frequencies(parts: DataFrame) -> np.ndarray:
    """The summed table; its size doesn't depend on the data."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                own = np.frombuffer(pa.decompress(counts, PART * 4, "lz4_raw"), np.uint32)
                sums[part] = sums.get(part, 0) + own.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([own.tobytes() for own in sums.values()], pa.binary())],
            ["part", "counts"],
        )

    summed = parts.select("part", "counts").repartition("part").mapInArrow(run, "part int, counts binary")
    table = np.zeros(TABLE, np.int64)
    for row in summed.collect():
        table[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["counts"], np.int64)
    return table


def _beginnings(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """The members among which a similar set has one in ten in common: ``member``, ``set_id``, ``n``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        members, ids, lengths = [np.empty(0, np.uint64)], [], []
        for own in shingle_sets(batch.column("text").to_pylist(), width):
            if len(own):
                needed = -(-len(own) * percent // 100)
                first = len(own) - needed + 1 + len(own) // 10
                members.append(own[np.lexsort((own, frequencies[place_of(own)]))[:first]])
                ids.append(_set_id(own))
                lengths.append(len(own))
        counts = [len(own) for own in members[1:]]
        columns = [np.concatenate(members).view(np.int64), np.repeat(np.array(ids, np.int64), counts), np.repeat(np.array(lengths, np.int64), counts)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["member", "set_id", "n"])

    return map_texts(docs.select("text"), "text", run, "member long, set_id long, n long")


def possible_families(beginnings: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``family`` of the sets that may have a similar one; similar sets share a family."""
    by_size = Window.partitionBy("member").orderBy("n", "set_id")

    def neighbours(rows: DataFrame) -> DataFrame:
        near = rows.withColumns(
            {"a": F.lag("set_id").over(by_size), "smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)}
        )
        return near.withColumn("after", F.expr(f"100 * smaller >= {percent} * n"))

    met = neighbours(beginnings.repartition("member").distinct()).where(f"after OR 100 * n >= {percent} * larger")
    met = met.select("member", "set_id", "n").checkpoint()
    # A partner may be smaller, and its beginning a tenth of its own members longer.
    enough = F.floor(F.ceil(F.col("n") * percent / 100) / 10) + 1
    possible = met.groupBy("set_id", "n").agg(F.count("*").alias("meetings")).where(F.col("meetings") >= enough)
    pairs = neighbours(met.join(possible.select("set_id"), "set_id")).where("after")
    return connected_components(pairs.select("a", F.col("set_id").alias("b"))).toDF("set_id", "family")


def with_tasks(families: DataFrame) -> DataFrame:
    """``families`` (``set_id``, ``family``, ``n`` and others) with the ``tasks`` that compare each set with all of its family."""
    so_far = Window.partitionBy("family").orderBy("n", "set_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = families.withColumn("block", F.floor(F.coalesce(F.sum("n").over(so_far), F.lit(0)) / BLOCK))
    last = blocks.groupBy("family").agg(F.max("block").alias("last"))
    pair = "concat_ws(':', family, least(block, other), greatest(block, other))"
    tasks = F.expr(f"transform(filter(sequence(0L, last), other -> last = 0 OR other != block), other -> {pair})")
    return blocks.join(last, "family").withColumn("tasks", tasks).drop("family", "n", "block", "last")


def links_in_tasks(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all similar sets of each task; ``sets`` has ``set_id``, ``tasks`` and the ``members``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        ids = group["set_id"].to_numpy()
        pairs = similar_sets([np.frombuffer(own, np.uint64) for own in group["members"]], percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"], dtype="int64")

    spread = sets.select("set_id", F.explode("tasks").alias("task"), "members")
    return spread.groupBy("task").applyInPandas(compare, "a long, b long")


def _links_within(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of similar sets inside families; ``families`` has ``doc_id``, ``text_id``, ``set_id``, ``family``, ``n``."""
    tasks = with_tasks(families).select("doc_id", "text_id", "set_id", "tasks").checkpoint()

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shingle_sets(batch.column("text").to_pylist(), width)
        wanted = batch.column("set_id").to_pylist()
        first = {want: k for k, want in reversed(list(enumerate(wanted)))}
        right = [first[want] == k and _set_id(own) == want for k, (own, want) in enumerate(zip(found, wanted, strict=True))]
        columns = [batch.column("set_id"), batch.column("tasks"), pa.array([own.tobytes() for own in found], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["set_id", "tasks", "members"]).filter(pa.array(right, pa.bool_()))

    needed = docs.join(send_if_small(tasks), _same_row(docs, tasks)).select(tasks["set_id"], tasks["tasks"], docs["text"])
    return links_in_tasks(map_texts(needed, "text", sets, "set_id long, tasks array<string>, members binary"), percent)


def _linked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's ``doc_id``, ``text_id`` and ``n_shingles``, and the ``first`` row that links lead to.

    ``first`` has the smallest document id, and is null for texts without words.
    """
    first = _sets_and_frequencies(docs, width).checkpoint()
    members = first.where("part IS NULL").select("doc_id", "text_id", "n_shingles", "set_id")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    classes = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(row).alias("row"), F.first("n_shingles").alias("n"))
    beginnings = _beginnings(docs, sum_frequencies(first.where("part IS NOT NULL")), width, percent)
    families = possible_families(beginnings, percent).join(classes.select("set_id", "row.doc_id", "row.text_id", "n"), "set_id")
    linked = connected_components(_links_within(docs, families, width, percent).checkpoint()).toDF("set_id", "component")
    named = classes.join(linked, "set_id", "left").select("set_id", "row", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("row").alias("first"))
    components = named.join(smallest, "component").select("set_id", "first")
    return members.join(components, "set_id", "left").select("doc_id", "text_id", "n_shingles", "first")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id that links lead to."""
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _linked(docs, width, percent).select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of all that links connect: the one with the smallest id, and one of its repeated rows."""
    linked = _linked(docs, width, percent).where("first IS NOT NULL")
    is_first = F.expr("doc_id <=> first.doc_id AND text_id = first.text_id")
    rows = linked.groupBy("doc_id", "text_id").agg(F.max(is_first).alias("is_first"), F.count("*").alias("copies"))
    others = rows.where("NOT is_first OR copies > 1").checkpoint()
    alone = docs.join(send_if_small(others), _same_row(docs, others), "left_anti").select(docs.columns)
    repeated = others.where("is_first")
    if repeated.isEmpty():
        return alone
    copies = docs.join(send_if_small(repeated), _same_row(docs, repeated), "left_semi")
    one = copies.groupBy("doc_id", _text_id(docs)).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return alone.unionByName(one)
