"""Column-wise suffix array construction for a collection of many short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013) with the LCP extension of Cox, Garofalo,
Rosone and Sciortino (2016). Each iteration prepends one symbol to every string's suffix and merges
the new suffixes into the collection's Burrows-Wheeler transform (BWT) and longest common prefix
(LCP) array. Between iterations both are stored in a file that is only read and written
sequentially. Each iteration costs a full pass over that file, so strings should be short.
"""

import io
import tempfile
from collections.abc import Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """All suffixes of a collection in sorted order, including the empty suffixes.

    Suffix ``i`` starts at ``offset[i]`` of string ``string[i]`` and has its first ``lcp[i]`` bytes
    in common with suffix ``i - 1``. A common prefix never extends past the end of a string.
    """

    string: np.ndarray
    offset: np.ndarray
    lcp: np.ndarray


def build_suffix_array(
    strings: Sequence[bytes], temp_dir: str | None = None
) -> SuffixArray:
    """Build the suffix array of a non-empty collection of strings.

    Iterations alternate between two anonymous temporary files in ``temp_dir``, which are removed
    even if the task fails or is killed. Without ``temp_dir``, in-memory buffers are used.
    """
    # Strings are left-aligned and read right to left. Shorter strings start in later iterations and
    # all finish in the last one, so no byte value has to be reserved as a sentinel.
    lengths = np.array([len(string) for string in strings])
    longest_first = np.argsort(-lengths, kind="stable")
    width = int(lengths.max())
    padded = b"".join(b"\0" + strings[i].ljust(width, b"\0") for i in longest_first)
    preceding_symbols = (
        np.frombuffer(padded, np.uint8).reshape(len(strings), width + 1).T
    )
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    lcp_type = np.min_scalar_type(width)

    rows, size = np.empty(0, np.intp), 0
    open_buffer = (
        partial(tempfile.TemporaryFile, dir=temp_dir) if temp_dir else io.BytesIO
    )
    with open_buffer() as current_file, open_buffer() as next_file:
        for offset in range(width, -1, -1):
            bwt, lcp = _read_bwt_and_lcp(current_file, size, lcp_type)
            bwt, lcp, rows = _extend_bwt(
                bwt, lcp, rows, preceding_symbols[offset, : active_counts[offset]]
            )
            _write(next_file, bwt, lcp)
            current_file, next_file, size = next_file, current_file, len(bwt)

    string, offset = _recover_suffix_positions(bwt, rows, active_counts)
    return SuffixArray(longest_first[string], offset, lcp[:-1])


def _read_bwt_and_lcp(
    file: BinaryIO, size: int, lcp_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Read the BWT and the LCP array, which is padded with one trailing zero."""
    bwt = np.empty(size, np.uint8)
    lcp = np.zeros(size + 1, lcp_type)
    file.seek(0)
    file.readinto(bwt)
    file.readinto(lcp)
    return bwt, lcp


def _write(file: BinaryIO, bwt: np.ndarray, lcp: np.ndarray) -> None:
    file.seek(0)
    file.write(bwt)
    file.write(lcp)


def _extend_bwt(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Insert one suffix per string; return the new BWT, the new LCP and the suffixes' rows.

    ``rows`` holds the row of each string's longest suffix so far, and ``symbols`` the symbol that
    precedes each new suffix. For a string with a symbol but no row yet, the empty suffix is added.
    """
    # LF mapping: suffixes with the same first symbol are ordered by its occurrences in the BWT.
    symbol_order = np.argsort(bwt, kind="stable")
    is_active = np.zeros(len(bwt), bool)
    is_active[rows] = True
    ranks = np.empty_like(rows)
    ranks[np.lexsort((rows, bwt[rows]))] = np.flatnonzero(is_active.take(symbol_order))

    extended_rows = len(symbols) + ranks
    new_rows = np.concatenate([extended_rows, np.arange(len(rows), len(symbols))])
    is_existing = np.ones(len(lcp) + len(symbols), bool)
    is_existing[new_rows] = False
    new_bwt = np.empty(len(is_existing) - 1, np.uint8)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    new_bwt[is_existing[:-1]], new_bwt[new_rows] = bwt, symbols
    new_lcp[is_existing] = lcp

    # Adjacent suffixes with the same first symbol have an LCP of 1 plus that of their remainders.
    boundaries = np.sort(np.concatenate([ranks, ranks + 1]))
    boundaries = boundaries[(boundaries > 0) & (boundaries < len(bwt))]
    boundaries = boundaries[
        bwt[symbol_order[boundaries - 1]] == bwt[symbol_order[boundaries]]
    ]
    min_lcp = _compute_range_minima(
        lcp, symbol_order[boundaries - 1] + 1, symbol_order[boundaries] + 1
    )
    new_lcp[len(symbols) + boundaries] = min_lcp + 1
    return new_bwt, new_lcp, new_rows


def _compute_range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # ``reduceat`` also reduces from each stop to the next start; descending order makes that empty.
    descending_order = np.argsort(-starts)
    bounds = np.stack(
        [starts[descending_order], stops[descending_order]], axis=1
    ).ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[descending_order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _recover_suffix_positions(
    bwt: np.ndarray, full_string_rows: np.ndarray, active_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string and offset by following the LF mapping from the empty suffixes."""
    symbols = bwt.astype(np.int16)
    symbols[full_string_rows] = -1
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(bwt))

    string_ids, offsets = np.empty((2, len(bwt)), np.int32)
    rows = np.empty(0, np.intp)
    for offset in reversed(range(len(active_counts))):
        rows = np.concatenate(
            [lf_mapping[rows], np.arange(len(rows), active_counts[offset])]
        )
        string_ids[rows], offsets[rows] = np.arange(len(rows)), offset
    return string_ids, offsets
