"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hash of each prefix. The hash of any span follows
from two prefixes, so equality of any two spans costs constant time, and the
longest common extension of two positions is found by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.llm.ragged import byte_array, mix, runs, slices, words

PRIME = (1 << 31) - 1
BASES = 1_000_003, 998_244_353
SPAN_WORDS = 5
CELLS = 64
SLICE = 1 << 18
ROWS = 200
_LOW = np.uint64(PRIME)
_SHIFT = np.uint64(31)

_powers: dict[int, np.ndarray] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime 2**31 - 1, for x below 2**63."""
    x = (x & _LOW) + (x >> _SHIFT)
    x = (x & _LOW) + (x >> _SHIFT)
    return np.where(x >= _LOW, x - _LOW, x)


def _base_powers(base: int, n: int) -> np.ndarray:
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, _reduced(have * np.uint64(pow(base, len(have), PRIME)))])
    _powers[base] = have
    return have[:n]


class PrefixHashes:
    """Prefix hash arrays of a byte sequence under two bases, 62 bits together."""

    def __init__(self, data: np.ndarray):
        self.prefixes = []
        for base in BASES:
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_reduced((data.astype(np.uint64) + np.uint64(1)) * _base_powers(base, len(data))), out=total[1:])
            self.prefixes.append(total)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end), the same wherever an equal byte string stands."""
        out = np.zeros(len(starts), np.uint64)
        for base, total in zip(BASES, self.prefixes):
            back = _base_powers(pow(base, -1, PRIME), len(total))[starts]
            out = out << _SHIFT | _reduced(_reduced(total[ends] - total[starts]) * back)
        return out


def common_extensions(a: PrefixHashes, b: PrefixHashes, a_spans: np.ndarray, b_spans: np.ndarray) -> np.ndarray:
    """How many bytes agree from the start of each pair of spans, found by binary search.

    The spans are given by their bounds: row i runs from spans[i] to spans[i + 1].
    """
    low = np.zeros(len(a_spans) - 1, np.int64)
    high = np.minimum(np.diff(a_spans), np.diff(b_spans))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.spans(a_spans[:-1], a_spans[:-1] + middle) == b.spans(b_spans[:-1], b_spans[:-1] + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Hex fingerprint of each text: 16 digits for the whole text, then 4 for each cell.

    The hashes of all five-word spans (of all words in a shorter text) are dealt to
    64 cells; a cell keeps the least, cut to 16 bits, or 0 where it got none.
    """
    hashes = PrefixHashes(data)
    starts, ends, bounds = words(data, offsets)
    counts = np.diff(bounds)
    spans = np.where(counts > 0, np.maximum(counts - SPAN_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), spans)
    first = bounds[:-1][doc] + runs(spans)
    last = np.minimum(first + SPAN_WORDS, bounds[1:][doc]) - 1
    hashed = mix(hashes.spans(starts[first], ends[last]))
    none = np.uint64((1 << 64) - 1)
    least = np.full(len(counts) * CELLS, none)
    np.minimum.at(least, doc * CELLS + (hashed >> np.uint64(58)).astype(np.int64), hashed)
    cells = np.where(least == none, 0, mix(least) >> np.uint64(48) | np.uint64(1)).astype(">u2").reshape(-1, CELLS)
    whole = mix(hashes.spans(offsets[:-1], offsets[1:])).astype(">u8")
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(whole, cells)]


@F.arrow_udf(T.StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each whole text; null counts as empty, equal texts have equal fingerprints."""
    for texts in batches:
        yield pa.array([f for part in slices(texts, SLICE) for f in fingerprints(*part)], pa.string())


def _cells(prints: pa.Array) -> np.ndarray:
    digits = "".join(prints.to_pylist())
    return np.frombuffer(bytes.fromhex(digits), ">u2").reshape(len(prints), -1)


@F.arrow_udf(T.DoubleType())
def likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Estimated share of five-word spans that two fingerprinted texts have in common, 0 to 1.

    Equal texts get 1. Texts without a word are alike only if equal.
    """
    for one, other in batches:
        a, b = _cells(one), _cells(other)
        equal = (a[:, :4] == b[:, :4]).all(1)
        a, b = a[:, 4:], b[:, 4:]
        used = ((a > 0) | (b > 0)).sum(1)
        overlap = ((a == b) & (a > 0)).sum(1) / np.maximum(used, 1)
        yield pa.array(np.where(equal, 1.0, 2 * overlap / (1 + overlap)))


@F.arrow_udf(T.LongType())
def common_prefix(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of leading UTF-8 bytes that two whole texts share."""
    for one, other in batches:
        found = []
        for k in range(0, len(one), ROWS):
            a, b = byte_array(one[k : k + ROWS]), byte_array(other[k : k + ROWS])
            found.append(common_extensions(PrefixHashes(a[0]), PrefixHashes(b[0]), a[1], b[1]))
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

