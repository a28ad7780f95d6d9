"""Find similar sets by walking a prefix tree of them once."""

from __future__ import annotations

import numpy as np


def similar_sets(sets: list[np.ndarray], percent: int = 80) -> list[tuple[int, int]]:
    """Pairs of sets that connect all sets linked by a Jaccard similarity of at least ``percent``.

    The sets' members are put in one order, the most frequent first, and the ordered sets form a tree in
    which equal beginnings are stored once. Walking it carries the overlap of the path so far with every
    set, so a shared beginning is compared once for all sets below it. A subtree is left out when even
    its longest remainder can't bring two sets to the needed overlap. A pair is returned only if earlier
    pairs don't connect its sets yet.
    """
    count = len(sets)
    sizes = np.array([len(own) for own in sets])
    owners = np.repeat(np.arange(count), sizes)
    _, members, uses = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
    rank = np.empty(len(uses), np.int64)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    shared = uses[members] > 1
    ranks, owners = rank[members[shared]], owners[shared]
    by_rank = np.argsort(ranks, kind="stable")
    holders = np.split(owners[by_rank], np.cumsum(np.sort(uses[uses > 1])[::-1])[:-1]) if len(ranks) else []

    by_owner = np.lexsort((ranks, owners))
    paths = np.split(ranks[by_owner], np.searchsorted(owners[by_owner], np.arange(1, count)))
    order = sorted(range(count), key=lambda k: paths[k].astype(">u4").tobytes())
    lengths = np.array([len(paths[k]) for k in order], int)
    common = np.zeros(count + 1, int)
    for k in range(1, count):
        length = min(lengths[k - 1], lengths[k])
        differs = np.flatnonzero(paths[order[k - 1]][:length] != paths[order[k]][:length])
        common[k] = differs[0] if len(differs) else length

    group = np.arange(count)
    found: list[tuple[int, int]] = []
    nodes = [(0, count, 0, np.zeros(count, int))] if count > 1 else []
    while nodes:
        low, high, depth, overlap = nodes.pop()
        end = lengths[low] if high - low == 1 else common[low + 1 : high].min()
        if end > depth:
            path = np.concatenate([holders[r] for r in paths[order[low]][depth:end]])
            overlap = overlap + np.bincount(path, minlength=count)
        below = order[low:high]
        possible = overlap + lengths[low:high].max() - end
        if np.count_nonzero((100 + percent) * possible >= percent * (sizes + sizes[below].min())) < 2:
            continue
        if high - low > 1:
            cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)), high]
            nodes.extend((start, stop, end, overlap) for start, stop in zip(cuts[:-1], cuts[1:], strict=True))
            continue
        own = below[0]
        linked = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[own]))
        linked = linked[(group[linked] != group[own]) & (sizes[linked] > 0)]
        for other_group, first in zip(*np.unique(group[linked], return_index=True), strict=True):
            found.append((own, int(linked[first])))
            group[group == other_group] = group[own]
    return found
