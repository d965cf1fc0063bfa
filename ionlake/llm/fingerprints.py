"""Fingerprints that stay close when a text is edited: quartile digests of byte triplets.

A text's byte triplets are hashed into 256 buckets and counted. The digest keeps, for each
bucket, only the quarter of all buckets that its count falls into (two bits), and in front a code
for the length. Two digests are compared bucket by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
#: Difference of two buckets by how many quarters they lie apart.
STEP = np.array([0, 1, 2, 6], np.int64)
#: Mean difference of unrelated digests, and with it the bound of the difference: 13/8 a bucket.
UNRELATED = BUCKETS * 13 // 8


def digest(text: str | None) -> str:
    """Fingerprint of one text: 2 hexadecimal digits for its length, 128 for its buckets.

    None counts as empty. Texts of fewer than three bytes have no triplets and differ by their
    length only.
    """
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    triplets = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.partition(counts, (63, 127, 191))[[63, 127, 191]]
    code = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = code[:, 0] << 6 | code[:, 1] << 4 | code[:, 2] << 2 | code[:, 3]
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """digest() of each text."""
    for batch in texts:
        yield batch.map(digest).astype(object)


def likenesses(a: list[str], b: list[str]) -> np.ndarray:
    """1 for equal fingerprints, falling with their difference to 0 at UNRELATED."""
    def parts(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), -1)
        return raw[:, 0].astype(np.int64), (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3

    (len_a, code_a), (len_b, code_b) = parts(a), parts(b)
    apart = STEP[np.abs(code_a.astype(np.int8) - code_b.astype(np.int8))].sum(axis=(1, 2))
    return 1 - np.minimum(apart + np.abs(len_a - len_b), UNRELATED) / UNRELATED


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """likenesses() of two fingerprint columns, from 0 to 1."""
    step = 2048
    return pd.Series(np.concatenate([
        likenesses(a[i:i + step].tolist(), b[i:i + step].tolist()) for i in range(0, len(a), step)
    ] or [np.empty(0)]))
