"""Find paragraphs that repeat across documents, also with small changes.

A paragraph is a line of at least 50 words. Its set of five-word sequences is sketched by 32 minimal hashes in
eight bands of four, which brings together 98 % of all pairs with a similarity of 0.8. Equal paragraphs are merged first.
In each band's groups, every set is compared exactly with two of the group, the least and the greatest, so a
group of any size makes as many comparisons as it has members.

An exact join finds the links that this leaves out. Similar sets always meet among their rarest members, and those that
may be similar form families, as in ``set_join``. A family that the bands' links don't hold together yet is compared
as a whole. Links of at least 0.8 form clusters, and the document with the smallest id keeps the paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts, slices
from bluelamp.llm.set_join import TABLE, count_members, links_in_tasks, packed_counts, place_of, possible_families, sum_frequencies, with_tasks
from bluelamp.llm.shingles import mix, sequence_hashes, word_hashes
from bluelamp.llm.tables import send_if_small
from bluelamp.operators.graph import connected_components

#: Words of a sequence, words of a paragraph at least, and similarity of a link in percent.
WIDTH, LEAST, PERCENT = 5, 50, 80
BANDS, ROWS = 8, 4
_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _paragraphs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word sequences of all paragraphs one after another, where each starts, its row, and its first word there."""
    lines = [(text or "").split("\n") for text in batch.column("text").to_pylist()]
    owners = np.repeat(np.arange(len(lines)), [len(own) for own in lines])
    words, bounds = word_hashes([line for own in lines for line in own])
    long = np.flatnonzero(np.diff(bounds) >= LEAST)
    counts = np.diff(bounds)[long] - WIDTH + 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    runs = sequence_hashes(words, WIDTH)[np.arange(starts[-1]) + np.repeat(bounds[long] - starts[:-1], counts)]
    rows = owners[long]
    return runs, starts, rows, bounds[long] - bounds[np.searchsorted(owners, rows)]


def _set_ids(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per paragraph of its whole sequence."""
    places = np.arange(len(runs)) - np.repeat(starts[:-1], np.diff(starts))
    return np.add.reduceat(mix(runs + places.astype(np.uint64)), starts[:-1]).view(np.int64)


def _bands(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per paragraph one hash per band, made of ``ROWS`` minimal hashes."""
    found = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(starts) - 1, axis=0)
    for number, factor in enumerate(_FACTORS):
        band = number // ROWS
        found[:, band] = mix(found[:, band] + np.minimum.reduceat(runs * factor, starts[:-1]))
    return found.view(np.int64)


def sketch_paragraphs(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """All paragraphs, and a table of how often word sequences occur in them.

    A paragraph has its ``doc_id``, its words there (``first_word`` to before ``end_word``), its ``set_id`` and ``bands``.
    """
    names = ["doc_id", "first_word", "end_word", "set_id", "bands", "part", "counts"]

    def sketch(batch: pa.RecordBatch, runs: np.ndarray, starts: np.ndarray, rows: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        end = first + np.diff(starts) + WIDTH - 1
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS, pa.array(_bands(runs, starts).ravel()))
        places = [pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(_set_ids(runs, starts)), lists]
        none = [pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *places, *none], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                runs, starts, rows, first = _paragraphs(part)
                if len(rows):
                    table += count_members(runs)
                    yield sketch(part, runs, starts, rows, first)
        parts, counts = packed_counts(table)
        none = [pa.nulls(len(parts), kind) for kind in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*none, parts, counts], names)

    schema = "doc_id long, first_word int, end_word int, set_id long, bands array<long>, part int, counts binary"
    sketched = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, schema).checkpoint()
    return sketched.where("part IS NULL").drop("part", "counts"), sum_frequencies(sketched.where("part IS NOT NULL"))


def paragraph_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and the set of ``shingles`` of every paragraph."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, starts, rows, _ = _paragraphs(batch)
        sets = [np.unique(runs[start:end]).view(np.int64) for start, end in zip(starts[:-1], starts[1:], strict=True)]
        ids = _set_ids(runs, starts) if len(rows) else np.empty(0, int)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    return map_texts(docs.select("text"), "text", run, "set_id long, shingles array<long>")


def rarest_members(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The members among which a similar set has one in ten in common: ``member``, ``set_id`` and the set's size ``n``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, starts, rows, _ = _paragraphs(batch)
        ids = _set_ids(runs, starts) if len(rows) else np.empty(0, int)
        owners = np.repeat(np.arange(len(rows)), np.diff(starts))
        runs = runs[np.lexsort((runs, frequencies[place_of(runs)], owners))]
        is_new = np.ones(len(runs), bool)
        is_new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
        runs, owners = runs[is_new], owners[is_new]
        sizes = np.bincount(owners, minlength=len(rows))
        wanted = sizes + (-sizes * PERCENT // 100) + 1 + sizes // 10
        chosen = np.arange(len(runs)) - (np.cumsum(sizes) - sizes)[owners] < wanted[owners]
        runs, owners = runs[chosen], owners[chosen]
        return pa.RecordBatch.from_arrays([pa.array(own) for own in (runs.view(np.int64), ids[owners], sizes[owners])], ["member", "set_id", "n"])

    return map_texts(docs.where("doc_id IS NOT NULL").select("text"), "text", run, "member long, set_id long, n long")


def sets_of(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """``holders`` (``set_id`` and a ``doc_id`` that has it) with the ``shingles``; only their documents are read."""
    read = docs.join(send_if_small(holders.select("doc_id").distinct()), "doc_id", "left_semi")
    return paragraph_sets(read).join(send_if_small(holders.drop("doc_id")), "set_id").dropDuplicates(["set_id"])


def banded_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a`` < ``b``) between sets that share a band with the least or the greatest of its group."""
    group = Window.partitionBy("band")
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    ends = F.array(F.min("set_id").over(group), F.max("set_id").over(group))
    met = banded.select(F.col("set_id").alias("a"), ends.alias("ends")).select("a", F.explode("ends").alias("b")).where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    found = sets_of(docs, sets.select("set_id", "doc_id").join(wanted, "set_id", "left_semi").checkpoint()).checkpoint()
    first, second = (found.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in ("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    is_similar = 100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(first, "a").join(second, "b").where(is_similar).select("a", "b").checkpoint()


def similar_sets(docs: DataFrame, found: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of ``found``."""
    sets = found.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first(F.col("end_word") - F.col("first_word")).alias("n")
    )
    sets = sets.checkpoint()
    links = banded_links(docs, sets)
    # Sets linked with the same one are connected, so a family with a single such set has no link left to find.
    nearest = links.union(links.select("b", "a")).groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("nearest"))
    families = possible_families(rarest_members(docs, frequencies), PERCENT).join(nearest, "set_id", "left")
    families = families.select("set_id", "family", F.least("set_id", "nearest").alias("nearest")).checkpoint()
    is_open = families.groupBy("family").agg(F.min("nearest").alias("least"), F.max("nearest").alias("greatest")).where("least < greatest")
    compared = families.join(is_open, "family", "left_semi").join(sets, "set_id").select("set_id", "doc_id", "family", "n")
    members = sets_of(docs, with_tasks(compared).checkpoint()).withColumnRenamed("shingles", "members")
    return links.union(links_in_tasks(members, PERCENT)).checkpoint()


def find_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """One row per repeated paragraph and document: its words, its ``cluster``, and whether it is ``removable``.

    Repeats inside one document don't count, and documents without an id are left out.
    """
    found, frequencies = sketch_paragraphs(docs)
    return repeated_paragraphs(found, connected_components(similar_sets(docs, found, frequencies)).checkpoint())


def repeated_paragraphs(found: DataFrame, clusters: DataFrame) -> DataFrame:
    """The paragraphs of ``found`` that several documents share, equal or in one component of ``clusters``."""
    clusters = clusters.withColumnsRenamed({"node": "set_id", "component": "cluster"})
    placed = found.select("doc_id", "first_word", "end_word", "set_id").join(send_if_small(clusters), "set_id", "left")
    placed = placed.withColumn("cluster", F.coalesce("cluster", "set_id"))
    keepers = placed.groupBy("cluster").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other")).where("keeper < other").checkpoint()
    repeated = placed.join(send_if_small(keepers), "cluster")
    return repeated.select("doc_id", "first_word", "end_word", "cluster", (F.col("doc_id") != F.col("keeper")).alias("removable"))
