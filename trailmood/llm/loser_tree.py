"""K-way merge of sorted strings using a loser tree that skips known common prefixes.

Follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting". Each node stores its
loser and an offset-value code: the length of the loser's longest common prefix (LCP) with the
winner, and its first differing byte. On the path of the last emitted string, all codes are relative
to that string, so the candidate with the higher code sorts first. Strings are only compared when
their codes tie, starting after the known prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

_EXHAUSTED = -1

# Strings with a longer common prefix are usually duplicates, so check suffix equality first.
_FAR = 16


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, run_starts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the row indices in merged order and their LCP array.

    ``strings`` has one row of bytes per string, in sorted runs delimited by ``run_starts``.
    ``lcp`` holds each row's common prefix length with the previous row in its run. Those prefix
    bytes are never read, so front-coded runs do not need to be decoded.
    """
    (n_rows, width), n_runs = strings.shape, len(run_starts) - 1
    data, equal_code = strings.tobytes(), width * 256
    distinct_rows = np.flatnonzero(lcp < width)
    codes = lcp.astype(np.int32) * 256
    codes[distinct_rows] += 255 - strings[distinct_rows, lcp[distinct_rows]]

    # Every run starts with the same virtual minimum sentinel, so the initial tree is already valid.
    # Sentinels use the row indices after ``n_rows``; ``n_rows`` itself marks the end of any run.
    codes = [*codes.tolist(), _EXHAUSTED]
    successors = [*range(1, n_rows + 2), *run_starts[:-1]]
    paths = [()] * len(successors)
    sentinels = range(n_rows + 1, len(successors))
    for leaf, sentinel, (start, end) in zip(
        range(n_runs, 2 * n_runs), sentinels, pairwise(run_starts)
    ):
        paths[sentinel] = [leaf >> level for level in range(1, leaf.bit_length())]
        paths[start:end] = [paths[sentinel]] * (end - start)
        successors[end - 1 if end > start else sentinel] = n_rows
    winners = [*[0] * n_runs, *sentinels]
    losers = [0] * n_runs
    loser_codes = [equal_code] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = winners[2 * node : 2 * node + 2]

    winner, n_steps = winners[1], n_runs - 1 + n_rows
    order, output_codes = [0] * n_steps, [0] * n_steps
    for step in range(n_steps):
        path, winner = paths[winner], successors[winner]
        code = codes[winner]
        for node in path:
            loser_code = loser_codes[node]
            if loser_code < code:
                continue
            if loser_code > code:
                winner, losers[node] = losers[node], winner
                code, loser_codes[node] = loser_code, code
            elif code != _EXHAUSTED:
                winner_start = winner * width
                loser_start = losers[node] * width
                pos = (code >> 8) + 1
                if pos > _FAR and data.startswith(
                    data[winner_start + pos : winner_start + width], loser_start + pos
                ):
                    pos = width
                while pos < width:
                    winner_byte = data[winner_start + pos]
                    loser_byte = data[loser_start + pos]
                    if winner_byte != loser_byte:
                        if loser_byte < winner_byte:
                            winner, losers[node], loser_byte = (
                                losers[node],
                                winner,
                                winner_byte,
                            )
                        loser_codes[node] = pos * 256 + 255 - loser_byte
                        break
                    pos += 1
                else:
                    loser_codes[node] = equal_code
        order[step], output_codes[step] = winner, code
    order, output_codes = np.array([order, output_codes], np.intp)[:, n_runs - 1 :]
    return order, (output_codes >> 8).astype(lcp.dtype)
