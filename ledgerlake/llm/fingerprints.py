"""Fingerprints of texts made from their least probable byte strings.

Every window of a text's bytes is rated by its entropy; windows whose entropy is far
from that of ordinary text are improbable, and so telling. A window that is the most
improbable one of many neighbourhoods becomes a feature. Features are set in small
Bloom filters, a new one whenever the last is full, and two texts are compared by how
many bits their filters share beyond chance.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import MIX_A, mix

WINDOW = 32
# Entropy of ordinary text over one window, in bits a byte.
TYPICAL = 3.6
# Windows that compete with each other, and how many contests a feature must win.
RIVALS, WINS = 48, 12
FILTER_BITS, HASHES, FEATURES = 2048, 5, 160

_N = np.arange(WINDOW + 1)
_TERM = np.round(_N * np.log2(np.maximum(_N, 1)) * 4096).astype(np.int64)
_ADD = np.append(_TERM[1:] - _TERM[:-1], 0)
_DROP = np.append(0, _TERM[:-1] - _TERM[1:])


def improbability(data: np.ndarray) -> np.ndarray:
    """How far the entropy of the window from every byte on is from ordinary text's.

    Windows of almost one repeated byte tell nothing and come last.
    """
    before, after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    total = np.cumsum(_ADD[before])
    total[WINDOW:] += np.cumsum(_DROP[after[:-WINDOW] + 1])
    bits = np.log2(WINDOW) - total[WINDOW - 1 :] / (4096 * WINDOW)
    return np.where(bits < 1, 0, np.abs(bits - TYPICAL) * 1000 + 1).astype(np.int64)


def features(data: np.ndarray) -> np.ndarray:
    """Hashes of a text's improbable windows, in order; a short text is its own feature."""
    if not len(data):
        return np.zeros(0, np.uint64)
    if len(data) < WINDOW:
        data = np.concatenate([data, np.zeros(WINDOW - len(data), np.uint8)])
    rate = improbability(data)
    # The best of each neighbourhood, the leftmost on a tie.
    best, size = (rate << 32) + np.arange(len(rate))[::-1], 1
    width = min(RIVALS, len(rate))
    while size < width:
        step = min(size, width - size)
        best = np.maximum(best[:-step], best[step:])
        size += step
    winners, wins = np.unique(len(rate) - 1 - (best & 0xFFFFFFFF), return_counts=True)
    winners = winners[wins >= min(WINS, wins.max())]
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[winners]).view("<u8")
    h = np.zeros(len(winners), np.uint64)
    for column in words.T:
        h = mix(h * MIX_A + column)
    return h


def digest(text: str | None) -> str:
    """The filters of a text in base64; an empty or null text has none."""
    found = features(np.frombuffer((text or "").encode(), np.uint8))
    found = found[np.sort(np.unique(found, return_index=True)[1])]
    filters = np.zeros((-(-len(found) // FEATURES), FILTER_BITS), np.uint8)
    for i in range(HASHES):
        filters[np.arange(len(found)) // FEATURES, mix(found ^ np.uint64(i << 40)) % np.uint64(FILTER_BITS)] = 1
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def compare(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1: the shared bits of each filter of the
    shorter one with its best match, less those expected by chance."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, two = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b))
    if len(one) > len(two):
        one, two = two, one
    size, other = (np.bitwise_count(x).sum(axis=1).astype(float) for x in (one, two))
    best = np.zeros(len(one))
    for i, own in enumerate(one):
        shared = np.bitwise_count(own & two).sum(axis=1)
        chance = size[i] * other / FILTER_BITS
        best[i] = np.max((shared - chance) / np.maximum(np.minimum(size[i], other) - chance, 1))
    return float(np.clip(np.average(best, weights=size), 0, 1))


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column; equal texts have equal fingerprints."""
    return text.map(digest)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, 0 if either is null."""
    return pd.Series([compare(x or "", y or "") if x is not None and y is not None else 0.0 for x, y in zip(a, b)])
