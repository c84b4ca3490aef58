"""Find near-duplicate documents with an inverted index over MinHash coordinates.

A document's set holds its distinct shingles of ``words`` consecutive words; a text
with fewer words has one shingle, the whole of it.  Two documents are linked when
the Jaccard similarity of their sets reaches ``threshold``, and linked documents form
a group.

Documents with equal sets are one class.  A class has a signature of ``COORDINATES``
MinHash values and is posted under (coordinate, value) pairs.  Similar classes agree in
at least ``matches`` coordinates (a pair at the threshold misses that with a
probability below 1e-7), so they share one of each other's ``COORDINATES - matches +
1`` rarest postings.  Only those are merged; the frequent postings that a common
passage produces are skipped and only counted for pairs found elsewhere.  Pairs with
enough equal coordinates are confirmed on their full sets.

No posting list is expanded into all its pairs.  One member of each list is compared with
the rest, and what it links is merged.  Classes on lists that still hold several groups are
then posted under their rarest shingles, which tells apart copies that were edited too
much; a few members of each of these lists are compared with the rest, those with the
fewest rare shingles first, until every pair is in one group, has been compared or can't
share enough shingles.

Null and empty texts have no shingles and are linked with nothing.  Rows with a null
id take part like others.  Repeated rows are one class.  An empty table gives an empty
result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.components import components
from tabclass.llm.text import Block, blocks, lists, mix, saved
from tabclass.sources.tables import read_table

COORDINATES = 64
_MULTIPLIERS = np.random.default_rng(64).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text whose shingles are made at once; the arrays for them take about 50 times as much.
_BLOCK_BYTES = 1 << 20
#: Bits of the filter that spares rereading sets nobody will compare; 8 MB.
_FILTER_BITS = 26


def least_matches(threshold: float, miss: float = 1e-7) -> int:
    """Most coordinates that a pair at ``threshold`` falls short of with probability ``miss`` at most."""
    below = 0.0
    for m in range(COORDINATES + 1):
        below += comb(COORDINATES, m) * threshold**m * (1 - threshold) ** (COORDINATES - m)
        if below > miss:
            return max(m, 1)
    return COORDINATES


def shingle_sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle keys of each text of a block."""
    keys, offsets = block.word_keys, block.word_offsets
    factors = [np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % (1 << 64)) for i in range(words)]
    rolled = np.zeros(max(len(keys) - words + 1, 0), dtype=np.uint64)
    for i, factor in enumerate(factors):
        rolled += mix(keys[i : i + len(rolled)] * factor)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        n = stop - start
        if n >= words:
            found = np.sort(rolled[start : stop - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            short = np.uint64(n)
            for key, factor in zip(keys[start:stop], factors):
                short = mix(np.array([short * factor + key]))[0]
            yield np.array([short])
        else:
            yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the least of the shingles' hashes."""
    least = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i : i + 4096, None] * _MULTIPLIERS) >> np.uint64(32)).min(axis=0), out=least)
    return least.astype(np.uint32).view(np.int32)


def class_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))]))[0])


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True, size=_BLOCK_BYTES):
                sets = list(shingle_sets(block, words))
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([class_key(s) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
                        lists(np.concatenate([signature(s) for s in sets]), np.arange(block.rows + 1) * COORDINATES),
                    ],
                    names=["doc_id", "n_shingles", "node", "signature"],
                )

    return run


def _full_sets(words: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True, size=_BLOCK_BYTES):
                found, nodes = [], []
                for shingles in shingle_sets(block, words):
                    node = class_key(shingles) if len(shingles) else 0
                    slot = node & ((1 << _FILTER_BITS) - 1)
                    if len(shingles) and bits[slot >> 6] >> np.uint64(slot & 63) & np.uint64(1):
                        found.append(shingles.view(np.int64))
                        nodes.append(node)
                if nodes:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(nodes, np.uint64).view(np.int64)), lists(np.concatenate(found), np.cumsum([0, *map(len, found)]))],
                        names=["node", "shingles"],
                    )

    return run


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit for every value of the low bits of ``nodes``; its size doesn't depend on the data."""
    slot = F.col("node").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = (
        nodes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    )
    bits = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.uint64)
    bits[rows.column(0).to_numpy()] = rows.column(1).to_numpy().view(np.uint64)
    return bits


def _can_reach(percent: int, common: Column, n: Column, other: Column) -> Column:
    """Whether sets of ``n`` and ``other`` shingles, at most ``common`` in both, can be similar enough."""
    return F.lit(100) * common >= F.lit(percent) * (n + other - common)


def _shingle_lists(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(token, node, n, shared): posting lists of the rarest shingles of some of the sets.

    Similar sets share one of the first shingles in order of frequency.  If a list's shingle is
    the first they share, what they have in common is at most ``shared``, the shingles from it on."""
    items = sets.join(nodes, "node", "left_semi").select("node", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("token"))
    frequency = items.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    # Shingles of no other set come first; only their number matters.
    first = F.expr(f"slice(sort_array(collect_list(struct(sets, token))), 1, int(greatest((100 - {percent}) * n div 100 + 1 - (n - count(1)), 0)))")
    return (
        items.join(frequency, "token").groupBy("node", "n").agg(first.alias("first"), F.count(F.lit(1)).alias("others"))
        .select("node", "n", "others", F.posexplode("first.token").alias("place", "token"))
        .select("token", "node", "n", (F.col("others") - F.col("place")).alias("shared"))
    )


def _labelled(open_lists: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Posting lists with the component of every node and that component's size."""
    rows = open_lists.select("token", "node", "n", "shared")
    if labels is None:
        return rows.withColumn("component", F.col("node")).withColumn("size", F.lit(1).cast("long"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return rows.join(labels.join(sizes, "component"), "node", "left").select(
        "token", "node", "n", "shared", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
    )


def _links(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame | None:
    """(node, component) of all classes linked with another one; None if there are none."""
    spark = classes.sparkSession
    matches = least_matches(percent / 100)
    posted = classes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", (F.col("coordinate").cast("long") * (1 << 32) + F.col("value").bitwiseAND(F.lit(0xFFFFFFFF))).alias("token")
    )
    shared = posted.groupBy("token").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # Unshared postings are the rarest and find nobody: only their number matters.
    prefix = F.expr(f"slice(sort_array(collect_list(struct(size, token))), 1, greatest({COORDINATES - matches + 1} - ({COORDINATES} - count(1)), 0))")
    postings = saved(
        posted.join(shared, "token").groupBy("node").agg(prefix.alias("kept")).select("node", F.explode("kept.token").alias("token"))
    )
    if postings.isEmpty():
        return None
    wanted = spark.sparkContext.broadcast(_node_filter(postings.select("node")))
    sets = saved(
        texts.mapInArrow(_full_sets(words, wanted), "node long, shingles array<long>")
        .join(postings.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
        .join(classes, "node")
    )
    sizes = sets.select("node", F.size("shingles").cast("long").alias("n"), F.size("shingles").cast("long").alias("shared"))
    open_lists = _labelled(postings.join(sizes, "node"), None)
    links, labels, hubs, by_shingle = None, None, 1, False
    while True:
        several = open_lists.groupBy("token").agg((F.min("component") != F.max("component")).alias("open"), F.min("n").alias("least")).filter("open")
        possible = _can_reach(percent, F.col("shared"), F.col("n"), F.greatest("least", "shared"))
        open_lists = saved(open_lists.join(several.select("token", "least"), "token").filter(possible).drop("least"))
        if open_lists.isEmpty():
            return labels
        # Members that lead in this round, one for each of ``hubs`` slices of a list.  At first it
        # is the one with the fewest rare shingles, which links most others if they are edits of
        # one text, then those of small groups: once they have led, only the largest group is left.
        order = ["own", "size"] if hubs == 1 else ["size", "own"]
        leaders = open_lists.withColumn("own", F.col("n") - F.col("shared")).groupBy("token", F.pmod(F.xxhash64("node"), F.lit(hubs))).agg(
            F.min(F.struct(*order, "node", "component", "n", "shared")).alias("hub")
        ).select("token", F.col("hub.node").alias("hub"), *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("component", "n", "shared")])
        comparable = _can_reach(percent, F.least("shared", "hub_shared"), F.col("n"), F.col("hub_n"))
        pairs = saved(
            open_lists.join(leaders.withColumnRenamed("token", "hub_token"), (F.col("token") == F.col("hub_token")) & (F.col("component") != F.col("hub_component")) & comparable)
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
            .distinct()
        )
        left = sets.select(F.col("node").alias("a"), F.col("signature").alias("signature_a"), F.col("shingles").alias("shingles_a"))
        right = sets.select(F.col("node").alias("b"), F.col("signature").alias("signature_b"), F.col("shingles").alias("shingles_b"))
        agree = F.expr("aggregate(zip_with(signature_a, signature_b, (x, y) -> int(x = y)), 0, (n, x) -> n + x)")
        alike = (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("signature").alias("signature_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("signature").alias("signature_b")), "b")
            .filter(agree >= matches)
            .select("a", "b")
        )
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        confirmed = saved(
            alike.join(left.drop("signature_a"), "a")
            .join(right.drop("signature_b"), "b")
            .withColumn("common", common)
            .filter(F.lit(100) * F.col("common") >= F.lit(percent) * (F.size("shingles_a") + F.size("shingles_b") - F.col("common")))
            .select("a", "b")
        )
        if not confirmed.isEmpty():
            links = confirmed if links is None else links.union(confirmed)
            labels = components(links)
        if by_shingle:
            open_lists = open_lists.join(leaders.select("token", F.col("hub").alias("node")), ["token", "node"], "left_anti")
            hubs *= 16
        open_lists = _labelled(open_lists, labels)
        if not by_shingle:
            several = open_lists.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
            nodes = saved(open_lists.join(several, "token", "left_semi").select("node").distinct())
            open_lists, by_shingle = _labelled(_shingle_lists(nodes, sets, percent), labels), True


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (the group's smallest id) and kept (whether it is that document)."""
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = saved(texts.mapInArrow(_signatures(words), f"doc_id {kind}, n_shingles long, node long, signature array<int>"))
    classes = signed.filter("n_shingles > 0").select("node", "signature").dropDuplicates(["node"])
    labels = _links(classes, texts.select("text"), words, percent)
    rows = signed.drop("signature")
    if labels is None:
        grouped = rows.withColumn("component", F.col("node"))
    else:
        grouped = rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        grouped.join(least, "component", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 %."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=3, percent=85)
