"""Common subexpression elimination across many sums, using a DAG of shared operand sets.

In search, the operands are weighted terms and each query sums a subset of them. An operand set
shared by several sums becomes a node that is evaluated once. The node replaces those operands in
each sum, and may itself become part of another shared set.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np


def mine_shared_sets(sums: Sequence[Iterable[int]], n_leaves: int) -> list[list[int]]:
    """Return the operands of each shared node, followed by the operands of each sum.

    Operands below ``n_leaves`` are leaves. Operand ``n_leaves + i`` is node i, and nodes are in
    topological order. Each greedy step pairs the most frequent operand with the one it co-occurs
    with most, then extracts the intersection of all sums with that pair: a closed frequent itemset.
    """
    sums = [set(operands) for operands in sums]
    inverted_index: dict[int, set[int]] = defaultdict(set)
    for sum_id, operands in enumerate(sums):
        for operand in operands:
            inverted_index[operand].add(sum_id)
    shareable = [
        {operand for operand in operands if len(inverted_index[operand]) > 1}
        for operands in sums
    ]
    queue = sorted(
        (-len(sum_ids), operand)
        for operand, sum_ids in inverted_index.items()
        if len(sum_ids) > 1
    )

    nodes: list[list[int]] = []
    while queue:
        priority, operand = heapq.heappop(queue)
        if len(inverted_index[operand]) == -priority:
            cooccurrences = Counter(
                chain.from_iterable(shareable[i] for i in inverted_index[operand])
            )
            del cooccurrences[operand]
            support, paired_operand = max(
                zip(cooccurrences.values(), cooccurrences), default=(0, 0)
            )
            if support < 2:
                for sum_id in inverted_index[operand]:
                    shareable[sum_id].discard(operand)
                continue
            matching_sums = inverted_index[operand] & inverted_index[paired_operand]
            common = set.intersection(*[shareable[sum_id] for sum_id in matching_sums])
            node = n_leaves + len(nodes)
            nodes.append(sorted(common))
            for operands in chain.from_iterable(
                (sums[i], shareable[i]) for i in matching_sums
            ):
                operands -= common
                operands.add(node)
            for member in common:
                inverted_index[member] -= matching_sums
            inverted_index[node] = matching_sums
            heapq.heappush(queue, (-len(matching_sums), node))
        if len(inverted_index[operand]) > 1:
            heapq.heappush(queue, (-len(inverted_index[operand]), operand))
    return nodes + [sorted(operands) for operands in sums]


def evaluate_sum_graph(
    graph: Sequence[Sequence[int]],
    n_leaves: int,
    n_sums: int,
    size: int,
    add_leaf: Callable[[np.ndarray, int], None],
) -> Iterator[np.ndarray]:
    """Yield an accumulator of ``size`` integers for each sum in a ``mine_shared_sets`` graph.

    ``add_leaf`` adds a leaf to an accumulator in place. Each shared node is computed once, cached,
    and evicted after its last use.
    """
    ref_counts = Counter(
        operand for operand in chain.from_iterable(graph) if operand >= n_leaves
    )
    partial_sums: dict[int, np.ndarray] = {}
    for index, operands in enumerate(graph):
        accumulator = np.zeros(size, np.int64)
        for operand in operands:
            if operand < n_leaves:
                add_leaf(accumulator, operand)
            else:
                ref_counts[operand] -= 1
                accumulator += (
                    partial_sums[operand]
                    if ref_counts[operand]
                    else partial_sums.pop(operand)
                )
        if index < len(graph) - n_sums:
            partial_sums[n_leaves + index] = accumulator
        else:
            yield accumulator
