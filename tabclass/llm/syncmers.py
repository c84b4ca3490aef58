"""Fingerprint texts by closed syncmers.

Among all runs of ``K`` words, a closed syncmer is one whose smallest word (by hash) is
its first or its last.  That depends on the run alone, not on the text around it, so
texts that share a passage share its anchors.  The fingerprint holds the ``ANCHORS``
smallest anchor hashes, so its size is bounded and two fingerprints estimate how much of
the texts' anchors agree.

A text without a closed syncmer (one with fewer than ``K`` words, or with ``K`` of which
the middle one is the smallest) has one anchor, all of it.  Null and empty texts have
an empty fingerprint; two empty ones are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 3
ANCHORS = 64


def anchors(text: Column) -> Column:
    """Hashes (32 bits) of all closed syncmers, ascending and distinct."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def closed(h: Column) -> Column:
        """Of three words, the smallest is at an edge unless it is the middle one."""
        runs = F.transform(
            F.slice(h, 2, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda middle, i: F.when((middle >= h[i]) | (middle >= h[i + 2]), F.xxhash64(h[i], middle, h[i + 2])),
        )
        # Of two neighbouring runs, one at least is closed, so only a single run can leave none.
        none = (F.size(h) < K) | ((F.size(h) == K) & (F.get(h, F.lit(1)) < F.least(F.get(h, F.lit(0)), F.get(h, F.lit(2)))))
        return F.when(~none, F.array_compact(runs)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    # Binding the hashes to a variable computes them once, not once per use.
    found = F.flatten(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), closed))
    return F.sort_array(F.array_distinct(F.transform(found, lambda x: F.shiftrightunsigned(x, 32))))


def fingerprint(text: Column) -> Column:
    """The smallest anchors of a text, each as 8 hexadecimal digits, joined to one string."""
    return F.array_join(F.transform(F.slice(anchors(text), 1, ANCHORS), lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common anchors of two fingerprints, from 0 to 1."""
    parts = lambda c: F.regexp_extract_all(c, F.lit("([0-9a-f]{8})"))
    smallest = F.slice(F.array_sort(F.array_union(parts(left), parts(right))), 1, ANCHORS)
    common = F.size(F.array_intersect(F.array_intersect(smallest, parts(left)), parts(right)))
    return F.when(left == right, F.lit(1.0)).otherwise(common / F.greatest(F.size(smallest), F.lit(1)))
