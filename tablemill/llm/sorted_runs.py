"""Front coding and k-way merging of sorted runs of fixed-width strings.

The merge uses a loser tree that tracks longest common prefix (LCP) lengths.
See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import numpy as np

from tablemill.llm.arrays import sizes_to_offsets

_EXHAUSTED = -1


def front_code(strings: np.ndarray, lcps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strip the prefix each row of a byte matrix shares with the previous row; return the suffixes and their sizes."""
    width = strings.shape[1]
    return strings[np.arange(width) >= lcps[:, None]], width - lcps


def merge_runs(
    suffixes: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the non-empty, front-coded runs delimited by ``run_offsets``.

    Returns the sorted strings, their LCP array and their indices in the input.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. When the winner's
    successor moves up the tree, both it and the stored loser have a known LCP with the last emitted string. The longer
    LCP wins without a string comparison; on a tie, the strings are compared from that byte onward.
    """
    data = suffixes.tobytes()
    offsets = sizes_to_offsets(width - lcps.astype(np.int64)).tolist()
    lcp_list = lcps.tolist()
    cursors = run_offsets[:-1].tolist()
    ends = run_offsets[1:].tolist()
    num_runs = len(run_offsets) - 1
    heads = [data[offsets[idx] : offsets[idx + 1]] for idx in cursors]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int] | None:
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node] = run
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp and _EXHAUSTED < lcp < width:
                key = int.from_bytes(heads[run][lcp:])
                other_key = int.from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = width - ((key ^ other_key).bit_length() + 7 >> 3)
                if other_key < key:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner = None
    for run in range(num_runs):
        winner = sift_up(run, 0)
    merged, out_lcps, order = bytearray(), [], []
    for _ in lcp_list:
        run, lcp = winner
        merged += heads[run]
        out_lcps.append(lcp)
        order.append(cursors[run])
        idx = cursors[run] = cursors[run] + 1
        if idx < ends[run]:
            heads[run] = (
                heads[run][: lcp_list[idx]] + data[offsets[idx] : offsets[idx + 1]]
            )
            winner = sift_up(run, lcp_list[idx])
        else:
            winner = sift_up(run, _EXHAUSTED)
    return (
        np.frombuffer(merged, np.uint8).reshape(-1, width),
        np.array(out_lcps, np.int64),
        np.array(order, np.int64),
    )
