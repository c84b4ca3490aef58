"""Find benchmark items in documents by spaced-seed hashing.

Texts become lower-cased words of letters and digits.  Each mask hashes the words at its
marked places and ignores the others, so a seed also hits where a few words were replaced.
The seeds of the documents are joined with those of the benchmark; around every hit,
``WINDOW`` words of the item (or all, if it has fewer) are compared with the document at the
same alignment, and ``AGREEMENT`` of them must be equal.

Short items have masks of their own (``MASKS``): however a fifth of their words is replaced, one
of these still hits.  Items of two to four words are found word for word only.  One word alone
does not identify an item: such items, null and empty texts match nothing.  Rows with a null id
take part.  Repeated rows give one result per id and item.  Empty tables give an empty result.
Columns other than the ids and texts are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.sources.tables import read_table

#: Masks by the least number of words an item must have for them, the shortest mask first.
#: All begin with two marked words, so the pair alone rules most places out.
MASKS = {2: ("11",), 3: ("111", "1101"), 12: ("1101001101", "1110010011", "1101110001")}
WINDOW = 15
AGREEMENT = 0.8
#: The benchmark's seeds are sent to every executor up to this many, about 50 MB.
BROADCAST_SEEDS = 200_000
#: Bits (as powers of two) of the filter that drops places no seed can match before any row is
#: made for them: eight or more for each place of the benchmark, within these bounds (2 MB at most).
FILTER_BITS = (20, 24)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, at: Column, masks: Sequence[str]) -> list[Column]:
    """The seed of every mask at position ``at`` of ``words``, null where the words end before the mask."""
    return [
        F.when(F.size(words) >= at + len(mask), F.xxhash64(F.lit(n), *[F.get(words, at + i) for i, mark in enumerate(mask) if mark == "1"]))
        for n, mask in enumerate(masks)
    ]


def _pair_filter(places: DataFrame, power: int) -> DataFrame:
    """One row with 2^``power`` bits, in which every hash of two words that begin a seed sets one."""
    pairs = places.select(F.xxhash64(F.col("item_words")[F.col("item_at")], F.col("item_words")[F.col("item_at") + 1]).alias("pair"))
    slot = F.col("pair").bitwiseAND(F.lit((1 << power) - 1))
    rows = pairs.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(pair & 63))")).alias("bits")).collect()
    bits = [0] * (1 << (power - 6))
    for row in rows:
        bits[row["at"]] = row["bits"]
    return places.sparkSession.createDataFrame([(0, bits)], "one int, bits array<bigint>")


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """doc_id, item_id, start_word (where the item begins) and equal_share (of the best window) of every match."""
    questions = items.select(items[item_id].alias("item_id"), word_hashes(items[text]).alias("item_words"))
    texts = docs.select(docs[doc_id].alias("doc_id"), word_hashes(docs[text]).alias("words"))
    least = reduce(lambda found, n: F.when(F.size("item_words") >= n, n).otherwise(found), MASKS, F.lit(0))
    # Documents are read once for every kind of item the benchmark has, which mostly is one.
    kinds = [r["least"] for r in questions.select(least.alias("least")).distinct().collect() if r["least"]]
    parts = [_matches(texts, questions.filter(least == n), MASKS[n]) for n in sorted(kinds) or MASKS]
    return (
        reduce(DataFrame.union, parts)
        .groupBy("doc_id", "item_id")
        .agg(F.min("start_word").alias("start_word"), F.max("equal_share").alias("equal_share"))
    )


def _matches(texts: DataFrame, questions: DataFrame, masks: Sequence[str]) -> DataFrame:
    span, longest = len(masks[0]), len(masks[-1])
    seeds = questions.select("*", F.explode(F.sequence(F.lit(0), F.size("item_words") - span)).alias("item_at"))
    n_places = seeds.count()
    power = min(max((8 * n_places).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    size = F.least(F.size("item_words"), F.lit(WINDOW))
    # The compared window starts a little before the seed, but stays within the item.
    first = F.greatest(F.least(F.col("item_at") - 2, F.size("item_words") - size), F.lit(0))
    known = _pair_filter(seeds, power)
    seeds = seeds.select(
        "item_id", "item_at", (F.col("item_at") - first).alias("before"), F.slice("item_words", first + 1, size).alias("window"),
        F.explode(F.array(*_seeds(F.col("item_words"), F.col("item_at"), masks))).alias("seed"),
    ).filter(F.col("seed").isNotNull())
    if n_places * len(masks) <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    def listed(pair: Column) -> Column:
        word = F.col("bits")[F.shiftright(pair, 6).bitwiseAND(F.lit((1 << (power - 6)) - 1)).cast("int")]
        return F.getbit(word, pair.bitwiseAND(F.lit(63)).cast("int")) == 1

    texts = texts.withColumn("one", F.lit(0)).filter(F.size("words") >= span)
    begin = F.greatest(F.col("at") - WINDOW, F.lit(0))
    places = (
        texts.join(F.broadcast(known), "one")
        .select("doc_id", "words", "bits", F.zip_with(F.slice("words", 1, F.size("words") - span + 1), F.slice("words", 2, F.size("words") - span + 1), lambda x, y: F.xxhash64(x, y)).alias("pairs"))
        .select("doc_id", F.transform(
            F.array_compact(F.transform("pairs", lambda pair, at: F.when(listed(pair), at))),
            lambda at: F.struct(at.alias("at"), F.slice("words", F.greatest(at - WINDOW, F.lit(0)) + 1, 2 * WINDOW + longest).alias("near")),
        ).alias("places"))
        .select("doc_id", F.explode("places").alias("place"))
        .select("doc_id", "place.*")
    )
    equal = F.expr("aggregate(zip_with(slice(near, start + 1, size(window)), window, (x, y) -> int(x <=> y)), 0, (n, x) -> n + x)")
    return (
        places.select("doc_id", "at", "near", F.explode(F.array(*_seeds(F.col("near"), F.col("at") - begin, masks))).alias("seed"))
        .join(seeds, "seed")
        .withColumn("start", F.col("at") - begin - F.col("before"))
        .filter("start >= 0")
        .select("doc_id", "item_id", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start_word"), (equal / F.size("window")).alias("equal_share"))
        .filter(F.col("equal_share") >= AGREEMENT)
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, a few replaced words allowed."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
