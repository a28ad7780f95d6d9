"""Encode documents to SentencePiece ids and decode them again.

The result is the model's own: merges by rank, not the segmentation with the largest sum of scores.
No piece of such a model holds a word mark after another character, so a text can be cut before any
space that follows a visible character: both parts keep their ids. Giant documents are encoded in such
parts, which bounds the memory of one call.

A null or empty text has no ids and decodes to an empty text. Repeated rows are encoded each.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from bluelamp.llm.batches import map_texts

#: Characters after which a giant document's part ends at the next possible cut.
PART = 1 << 16

_CUT = re.compile(r"(?<=[^\s▁]) ")


@lru_cache
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model at ``path``, a file that every executor has."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def parts(text: str, size: int = PART) -> list[str]:
    """``text`` cut into parts of at least ``size`` characters whose ids follow each other.

    The space at each cut is left out: the model puts a word mark before every part.
    """
    found, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]]


def encode(texts: list[str | None], model: str) -> list[np.ndarray]:
    """The ids of each text."""
    pieces = [parts(text or "") for text in texts]
    ids = iter(load_model(model).encode(list(chain.from_iterable(pieces)), num_threads=1))
    return [np.fromiter(chain.from_iterable(next(ids) for _ in own), np.int32) for own in pieces]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *arrays]))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Per document its ids, their number, and whether decoding them gives the text back exactly."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        ids = encode(texts, model)
        back = load_model(model).decode([own.tolist() for own in ids], num_threads=1)
        exact = [(text or "") == again for text, again in zip(texts, back, strict=True)]
        lengths = pa.array([len(own) for own in ids], pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lengths, _lists(ids), pa.array(exact)], ["doc_id", "n_ids", "ids", "decodes_exactly"]
        )

    schema = "doc_id long, n_ids long, ids array<int>, decodes_exactly boolean"
    return map_texts(docs.select("doc_id", "text"), "text", run, schema, limit=1 << 20)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The text of each row's ``ids``; null ids give an empty text."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = load_model(model).decode([ids or [] for ids in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
