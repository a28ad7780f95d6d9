"""Score the quality of documents with boosted trees over statistics of their texts.

Each text is read once: its statistics, a few numbers per document, are written to the checkpoint folder,
and both fitting and scoring use them. The model is fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bluelamp.llm.batches import map_texts
from bluelamp.llm.boosted_trees import BoostedTrees, fit
from bluelamp.llm.shingles import mix, sequence_hashes, word_hashes
from bluelamp.llm.tables import whole_text

#: Kinds of bytes that are counted; every other byte is of the first kind.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\f", "\n", ".,;:?'\"()-", "!", "#*$%&|<>")
_KIND = np.zeros(256, np.uint8)
for _number, _characters in enumerate(KINDS, 1):
    _KIND[list(_characters.encode())] = _number

#: Labelled documents that the model is fitted on at most.
SAMPLE = 20_000


def _new_in_text(hashes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Per text how many different hashes it holds."""
    _, first = np.unique(mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(owners[first], minlength=count)


def statistics(texts: list[str]) -> np.ndarray:
    """One row of numbers per text: its size, and shares of kinds of characters and of repeated words."""
    count = len(texts)
    raw = [text.encode() for text in texts]
    sizes = np.array([len(own) for own in raw], int)
    kinds = _KIND[np.frombuffer(b"".join(raw), np.uint8)]
    width = len(KINDS) + 1
    held = np.bincount(kinds + np.repeat(np.arange(count) * width, sizes), minlength=count * width).reshape(count, width)

    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    owners = np.repeat(np.arange(count), n_words)
    same = np.bincount(owners[1:][(words[1:] == words[:-1]) & (owners[1:] == owners[:-1])], minlength=count)
    inside = owners[2:] == owners[:-2]
    triples = _new_in_text(sequence_hashes(words, 3)[inside], owners[2:][inside], count)

    per_word = np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(sizes),
            np.log1p(n_words),
            held / np.maximum(sizes, 1)[:, None],
            held[:, 5:] / per_word[:, None],
            (sizes - held[:, 4] - held[:, 5]) / per_word,
            held[:, 2] / np.maximum(held[:, 1] + held[:, 2], 1),
            _new_in_text(words, owners, count) / per_word,
            triples / np.maximum(n_words - 2, 1),
            same / per_word,
        ]
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's ``statistics`` for every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = statistics(batch.column("text").to_pylist())
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    rows = docs.select("doc_id", whole_text(docs).alias("text"))
    return map_texts(rows, "text", run, "doc_id long, statistics array<double>")


def is_held_out(doc_id: Column) -> Column:
    """True for a quarter of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(measured: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """A model of ``labels.quality`` from at most ``sample`` measured documents that aren't held out.

    Ids are taken in the order of a hash, so the sample doesn't depend on partitions.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(*order).limit(sample)
    known = measured.join(F.broadcast(chosen), "doc_id").orderBy(*order, "statistics").limit(sample)
    rows = known.select("statistics", F.col("quality").cast("double")).toArrow()
    values = np.array(rows.column("statistics").to_pylist(), float).reshape(rows.num_rows, statistics([]).shape[1])
    return fit(values, rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, limit: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``limit`` on) for every document.

    Null and empty texts have statistics like any other. Repeated rows get equal scores. Labels without an
    id or a quality are ignored; without labels every score is one half.
    """
    measured = measure(docs).checkpoint()
    model = fit_quality(measured, labels, sample)

    def run(batches):
        for batch in batches:
            values = np.asarray(batch.column("statistics").flatten()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    scored = measured.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
