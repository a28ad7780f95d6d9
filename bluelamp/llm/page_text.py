"""Extract a page's main text with a linear-chain conditional random field over its leaf blocks.

Each block is main text or not. Features of its ancestors and its text score both labels, neighbouring
labels have scores of their own, and Viterbi finds the best sequence. The model is trained on labelled
pages by gradient steps on the sequences' log-likelihood.

A null or empty page, and a page without main text, gives an empty text. Repeated rows are extracted
each.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bluelamp.llm.batches import map_texts
from bluelamp.llm.page_blocks import Block, blocks
from bluelamp.llm.page_samples import labelled_pages


class Model(NamedTuple):
    """Log-odds of "main text" per feature, and the scores of two neighbouring labels."""

    weights: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]


def _marginals(odds: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of "main text" per block, and the expected number of each pair of labels."""
    scores = np.stack([np.zeros_like(odds), odds], axis=1)
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for k in range(1, len(odds)):
        ahead[k] = scores[k] + np.logaddexp(ahead[k - 1, 0] + pairs[0], ahead[k - 1, 1] + pairs[1])
        own = scores[-k] + back[-k]
        back[-k - 1] = np.logaddexp(pairs[:, 0] + own[0], pairs[:, 1] + own[1])
    total = np.logaddexp(*ahead[-1])
    both = np.exp(ahead[:-1, :, None] + pairs + (scores + back)[1:, None, :] - total)
    return np.exp(ahead[:, 1] + back[:, 1] - total), both.sum(axis=0)


def train(pages: list[tuple[str, list[bool]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Fit the field to labelled pages with adaptive gradient steps, one page at a time."""
    parsed = [(blocks(page), np.array(labels, int)) for page, labels in pages]
    names = {name: k for k, name in enumerate(sorted({f for own, _ in parsed for b in own for f in b.features}))}
    data = [([np.array([names[f] for f in b.features]) for b in own], labels) for own, labels in parsed]
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    seen, seen_pairs = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        for features, labels in data:
            share, both = _marginals(np.array([weights[own].sum() for own in features]), pairs)
            gradient = np.bincount(
                np.concatenate(features), np.repeat(labels - share, [len(own) for own in features]), len(names)
            ) - decay * weights
            seen += gradient**2
            weights += rate * gradient / np.sqrt(seen)
            true = np.zeros((2, 2))
            np.add.at(true, (labels[:-1], labels[1:]), 1)
            seen_pairs += (true - both) ** 2
            pairs += rate * (true - both) / np.sqrt(seen_pairs)
    return Model({name: float(weights[k]) for name, k in names.items()}, tuple(map(tuple, pairs.tolist())))


@lru_cache
def default_model(pages: int = 1500, seed: int = 7) -> Model:
    """The model trained on ``pages`` labelled pages."""
    return train(labelled_pages(pages, seed))


def best_labels(page: list[Block], model: Model) -> list[bool]:
    """The most likely sequence of labels."""
    (off_off, off_on), (on_off, on_on) = model.pairs
    off = on = 0.0
    choices = []
    for k, block in enumerate(page):
        odds = sum(model.weights.get(feature, 0.0) for feature in block.features)
        if k:
            choices.append((on + on_off > off + off_off, on + on_on >= off + off_on))
            off, on = max(off + off_off, on + on_off), max(off + off_on, on + on_on)
        on += odds
    labels = [on >= off] if page else []
    for choice in reversed(choices):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def main_text(page: str | None, model: Model) -> str:
    """The blocks of the main text, joined by an empty line."""
    found = blocks(page or "")
    return "\n\n".join(block.text for block, main in zip(found, best_labels(found, model), strict=True) if main)


def extract_pages(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in characters for every page."""
    field = model or default_model()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page, field) for page in batch.column("html").to_pylist()]
        lengths = pa.array([len(text) for text in texts], pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), lengths],
            ["page_id", "url", "text", "n_chars"],
        )

    columns = pages.select("page_id", "url", "html")
    return map_texts(columns, "html", run, "page_id long, url string, text string, n_chars long")
