"""Find passages that repeat across documents, wherever they stand in a text.

Paragraphs that repeat as a whole, also with small changes, come from ``paragraphs``. Passages inside other text
are found here. Every overlapping paragraph of 28 words is sketched by the smallest hash of its five-word sequences.
Neighbouring paragraphs mostly share that minimum, so about one word in twelve starts a sketched block,
and a passage of 51 words or more always holds such a block whole. Blocks that start with the same
sequence and are at least 80 % similar can differ in their last two words only; they are compared by the
words before these. Repeated blocks that touch form passages, and passages that share blocks form
clusters. The document with the smallest id keeps a block.

Up to 23 words at either end of a shared passage lie outside its blocks. The words around each passage's
first and last block are therefore compared with those around the same block elsewhere: in the document that keeps
it, or, for the keeper's own copy, in the one with the greatest id. The passage ends where they differ.

Null, empty and short texts have no blocks. Rows with the same document id count as one document, and
repeats inside one document don't count. Documents without an id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts
from bluelamp.operators.graph import connected_components
from bluelamp.llm.paragraphs import repeated_paragraphs, similar_sets, sketch_paragraphs
from bluelamp.llm.shingles import mix, sequence_hashes, word_hashes
from bluelamp.llm.tables import frequent_values, join_frequent, send_if_small

#: Words of a shingle, shingles of a sketched paragraph, and words by which blocks are compared.
WIDTH, PARAGRAPH, BLOCK = 5, 24, 26


def _sliding(values: np.ndarray, width: int, merge: np.ufunc) -> np.ndarray:
    """``merge`` over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = merge(values[: len(values) - step], values[step:])
        done += step
    return values


def block_starts(runs: np.ndarray) -> np.ndarray:
    """Where a value is the smallest of some run of ``PARAGRAPH`` values."""
    if len(runs) < PARAGRAPH:
        return np.empty(0, int)
    smallest = _sliding(runs, PARAGRAPH, np.minimum)
    edge = np.zeros(PARAGRAPH - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), PARAGRAPH, np.maximum) == runs)


def _block_hashes(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of the ``BLOCK`` words from each of ``starts`` on."""
    hashed = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, BLOCK - WIDTH, WIDTH), BLOCK - WIDTH):
        hashed = mix(hashed + runs[starts + offset])
    return hashed


def sketch_blocks(docs: DataFrame) -> DataFrame:
    """Each document's sketched blocks: their ``starts`` (word numbers) and ``blocks`` (hashes of their words)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = word_hashes(batch.column("text").to_pylist())
        runs = sequence_hashes(words, WIDTH)
        starts, blocks = [np.empty(0, int)], [np.empty(0, np.uint64)]
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = runs[first : max(first, end - WIDTH + 1)]
            found = block_starts(own)
            found = found[found + BLOCK <= end - first]
            starts.append(found)
            blocks.append(_block_hashes(own, found))
        bounds = pa.array(np.cumsum([len(own) for own in starts]), pa.int32())
        values = pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(blocks).view(np.int64))
        lists = [pa.ListArray.from_arrays(bounds, own) for own in values]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "starts", "blocks"])

    return map_texts(docs.select("doc_id", "text"), "text", run, "doc_id long, starts array<int>, blocks array<long>")


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage and document: its words from ``first_word`` to before ``end_word``.

    ``cluster`` is equal for passages that share blocks, and for similar paragraphs. ``removable`` is false where the
    document is the one that keeps the text. A passage may lie inside a paragraph that is reported too.
    """
    passages = shared_passages(docs)
    paragraphs, frequencies = sketch_paragraphs(docs)
    clusters = connected_components(passage_links(passages).union(similar_sets(docs, paragraphs, frequencies))).checkpoint()
    return with_clusters(docs, passages, clusters).unionByName(repeated_paragraphs(paragraphs, clusters))


def find_shared_blocks(docs: DataFrame) -> DataFrame:
    """The passages inside other text, to their first and last word."""
    passages = shared_passages(docs)
    return with_clusters(docs, passages, connected_components(passage_links(passages)))


def repeated_blocks(docs: DataFrame) -> DataFrame:
    """Every place of a block that several documents share, with the least (``keeper``) and the greatest (``other``) of its places."""
    sketched = sketch_blocks(docs.where("doc_id IS NOT NULL")).checkpoint()
    blocks = sketched.select("doc_id", F.inline(F.arrays_zip("starts", "blocks")).alias("start", "block"))
    place, same = F.struct("doc_id", "start"), Window.partitionBy("block")
    frequent = F.broadcast(frequent_values(blocks, "block").checkpoint())
    held_by_many = blocks.join(frequent, "block", "left_semi")
    ends = held_by_many.groupBy("block").agg(F.min(place).alias("keeper"), F.max(place).alias("other"))
    rest = blocks.join(frequent, "block", "left_anti").withColumns({"keeper": F.min(place).over(same), "other": F.max(place).over(same)})
    return held_by_many.join(F.broadcast(ends), "block").unionByName(rest).where("keeper.doc_id < other.doc_id")


def shared_passages(docs: DataFrame) -> DataFrame:
    """The passages that repeated blocks form: their ``first`` and ``last`` block, each with its ``twin`` elsewhere, and all ``blocks``."""
    removable = F.col("doc_id") != F.col("keeper.doc_id")
    found = repeated_blocks(docs).select(
        "doc_id", "start", "block", removable.alias("removable"), F.when(removable, F.col("keeper")).otherwise(F.col("other")).alias("twin")
    )
    inside = Window.partitionBy("doc_id", "removable").orderBy("start", "block")
    opens = F.coalesce(F.col("start") > F.lag("start").over(inside) + BLOCK, F.lit(True)).cast("int")
    numbered = found.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(inside))
    block = F.struct("start", "block", "twin")
    passages = numbered.groupBy("doc_id", "removable", "passage").agg(
        F.min(block).alias("first"), F.max(block).alias("last"), F.collect_set("block").alias("blocks")
    )
    return passages.withColumn("first_block", F.col("first.block")).checkpoint()


def passage_links(passages: DataFrame) -> DataFrame:
    """Links between the first blocks of passages that share a block, and from each to the least block of its passage.

    Their number follows that of the different passages, however long these are.
    """
    held = passages.select("first_block", F.explode("blocks").alias("block")).distinct()
    shared = held.select(F.col("first_block").alias("a"), F.min("first_block").over(Window.partitionBy("block")).alias("b"))
    return shared.where("a <> b").union(passages.select("first_block", F.array_min("blocks"))).distinct()


def with_clusters(docs: DataFrame, passages: DataFrame, clusters: DataFrame) -> DataFrame:
    """``passages`` to their first and last word, each with the component of its blocks in ``clusters``."""
    return (
        extend(docs, passages.drop("blocks"))
        .join(clusters.withColumnRenamed("node", "first_block"), "first_block", "left")
        .select("doc_id", "first_word", "end_word", F.coalesce("component", "first_block").alias("cluster"), "removable")
    )


def surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Hashes of the ``PARAGRAPH`` words ``before`` (nearest first) and ``after`` each block of ``wanted``.

    ``wanted`` has ``doc_id``, ``start`` and ``block``. Beyond a text's ends the hashes are null.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = word_hashes(batch.column("text").to_pylist())
        runs, short = sequence_hashes(words, WIDTH), (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
        starts = batch.column("starts")
        rows = np.repeat(np.arange(len(starts)), starts.value_lengths().to_numpy())
        places = starts.flatten().to_numpy() + bounds[rows]
        fits = places + BLOCK <= bounds[rows + 1]
        rows, places = rows[fits], places[fits]
        steps = np.arange(PARAGRAPH)
        around = []
        for near in (places[:, None] - 1 - steps, places[:, None] + BLOCK + steps):
            outside = (near < bounds[rows][:, None]) | (near >= bounds[rows + 1][:, None])
            hashes = pa.array(short[np.where(outside, 0, near)].ravel() if len(rows) else [], pa.int32(), mask=outside.ravel())
            around.append(pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * PARAGRAPH, hashes))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(rows)),
                pa.array(places - bounds[rows], pa.int32()),
                pa.array(_block_hashes(runs, places).view(np.int64)),
                *around,
            ],
            ["doc_id", "start", "block", "before", "after"],
        )

    starts = wanted.groupBy("doc_id").agg(F.collect_set("start").alias("starts")).checkpoint()
    read = docs.select("doc_id", "text").join(send_if_small(starts), "doc_id")
    rows = map_texts(read, "text", run, "doc_id long, start int, block long, before array<int>, after array<int>")
    return rows.groupBy("doc_id", "start", "block").agg(F.min(F.struct("before", "after")).alias("around"))


def extend(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``passages`` with ``first_word`` and ``end_word``, found by comparing the words around their ``first`` and ``last`` blocks.

    A kept passage that lies inside a removable one of the same document is left out.
    """
    key = ["doc_id", "removable", "passage", "first_block"]
    ends = passages.select(*key, F.explode(F.array_distinct(F.array("first", "last"))).alias("end")).select(*key, "end.*")
    place = ["doc_id", "start", "block"]
    twins = ends.groupBy(F.col("twin.doc_id").alias("doc_id"), F.col("twin.start").alias("start"), "block").agg(F.count("*").alias("uses"))
    # Both kinds of places meet their surroundings in one join, so that these are shuffled once.
    asked = ends.select(*place, F.struct(*key[1:], "twin").alias("end"), F.lit(None).cast("long").alias("uses"))
    asked = asked.union(twins.select(*place, F.lit(None).cast(asked.schema["end"].dataType), "uses"))
    around = surroundings(docs, ends.select("doc_id", "start").union(ends.select("twin.*")))
    known = asked.join(around, place).checkpoint()
    of_ends = known.where("end IS NOT NULL").select(*place, "end.*", "around")
    of_twins = known.where("end IS NULL").select(F.struct("doc_id", "start").alias("twin"), "block", "uses", F.col("around").alias("there"))
    both = join_frequent(of_ends, of_twins, ["twin", "block"])

    def equal_words(side: str) -> Column:
        same = F.zip_with(f"around.{side}", f"there.{side}", lambda a, b: F.coalesce(a == b, F.lit(False)))
        differs = F.array_position(same, False)
        return F.when(differs > 0, differs - 1).otherwise(PARAGRAPH).cast("int")

    extended = both.groupBy(*key).agg(
        F.min(F.col("start") - equal_words("before")).alias("first_word"),
        F.max(F.col("start") + BLOCK + equal_words("after")).alias("end_word"),
    )
    # Near a passage's ends, blocks depend on the words around it, so the keeper may lack one that later copies share.
    so_far = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max(F.when(F.col("removable"), F.col("end_word"))).over(so_far) >= F.col("end_word"), F.lit(False))
    return extended.withColumn("covered", covered).where("removable OR NOT covered").drop("covered")
