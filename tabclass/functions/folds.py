"""Reproducible k-fold assignment from a row key.

A fold is the first 8 hex digits of md5('<seed>:' || key parts joined by '|'),
read as an unsigned integer, modulo k.  It depends only on the key, so repeats
and re-exports of a key share a fold, and neither row order nor partitioning
changes it (unlike folds cut from rand(seed)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(keys: Sequence[str], seed: int = 123, k: int = 3) -> Column:
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(key).cast("string"))
    digest = F.md5(F.concat(*parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % k).cast("int")
