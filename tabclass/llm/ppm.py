"""Score documents with a byte model trained by prediction by partial matching (PPM).

The model is a trie of byte contexts of up to ``ORDER`` bytes.  A byte is coded in
the longest context seen in training; if it never followed that context, an escape
(method C: as likely as the number of different bytes seen there) is coded and the
next shorter context is tried, without the bytes the longer one has ruled out.

The probability of a byte depends on the ``ORDER`` bytes before it only, so it is
computed once for every distinct (context, byte) of the corpus, with joins over the
trie's nodes, and documents add up those values.  Nodes and words are never pruned:
the tables grow with the corpus and stay distributed.

Texts are lower-cased (A-Z), and every text ends with an end symbol.  Null texts are
empty.  Rows with a null id are scored and belong to the training rows.  Repeated
rows count as often as they occur.  An empty table gives an empty result.  Columns
other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.lookup import ItemCounts, frequent_items, rare_sums
from tabclass.llm.text import Block, blocks, held_out, mix, saved, sums_by_row
from tabclass.sources.tables import read_table

#: Longest context in bytes; a node's key packs the context and the next byte.
ORDER = 5
#: Follows every text and pads the context before it; never occurs in UTF-8.
END = 0xFF
_KEY_BITS = 8 * (ORDER + 1)
#: Words and trie nodes share one table of items: words have negative keys.
_WORD_BIT = np.uint64(1 << 63)
END_WORD = mix(np.zeros(1, np.uint64))[0] | _WORD_BIT


def context_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Key of every (context, byte) of a block, end symbols included, and each text's offsets."""
    lengths = np.diff(block.offsets)
    gap = ORDER + 1
    starts = block.offsets[:-1] + gap * np.arange(block.rows)
    padded = np.full(len(block.data) + gap * block.rows + ORDER, END, dtype=np.uint8)
    shift = np.repeat(gap * np.arange(block.rows) + ORDER, lengths)
    padded[np.arange(len(block.data)) + shift] = block.data
    size = len(padded) - ORDER
    keys = np.zeros(size, dtype=np.uint64)
    for i in range(gap):
        keys <<= np.uint64(8)
        keys |= padded[i : i + size]
    keep = np.ones(size, dtype=bool)
    pads = (starts + lengths + 1)[:, None] + np.arange(ORDER)
    keep[pads[pads < size]] = False
    return keys[keep], block.offsets + np.arange(block.rows + 1)


def word_items(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of a block, an end token after each text, and each text's offsets."""
    offsets = block.word_offsets + np.arange(block.rows + 1)
    items = np.full(offsets[-1], END_WORD, dtype=np.uint64)
    keep = np.ones(len(items), dtype=bool)
    keep[offsets[1:] - 1] = False
    items[keep] = block.word_keys | _WORD_BIT
    return items, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {True: ItemCounts(1), False: ItemCounts(1)}

    def out(trained: bool, part: pa.RecordBatch | None):
        if part is not None:
            n = part.column(1)
            zero = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), n, n if trained else zero], names=["item", "frequency", "n"])

    for batch in batches:
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        for trained in (True, False):
            texts = batch.column("text").filter(pa.array(held != trained))
            for block in blocks(texts, lower=True):
                yield from out(trained, counts[trained].add(context_keys(block)[0], None))
                yield from out(trained, counts[trained].add(word_items(block)[0], None))
    for trained in (True, False):
        yield from out(trained, counts[trained].take())


def byte_scores(nodes: DataFrame) -> DataFrame:
    """(item, score): log10 probability of the last byte of every key after its context.

    ``nodes`` has the keys of full length and how often each occurs in training (n).
    """

    def at(level: Column, key: Column) -> Column:
        """Key of the node that keeps ``level`` bytes of context, marked with its level."""
        mask = F.element_at(F.array(*[F.lit((1 << 8 * (k + 1)) - 1) for k in range(ORDER + 1)]), level + 1)
        return key.bitwiseAND(mask).bitwiseOR(F.shiftleft(level.cast("long") + 1, _KEY_BITS))

    levels = F.explode(F.sequence(F.lit(0), F.lit(ORDER)))
    trie = saved(
        nodes.filter("n > 0")
        .select("item", "n", levels.alias("level"))
        .groupBy("level", at(F.col("level"), F.col("item")).alias("node"))
        .agg(F.sum("n").alias("n"))
    )
    shorter = trie.select((F.col("level") + 1).alias("level"), F.col("node").alias("shorter"), F.col("n").alias("n_shorter"))
    low = (1 << _KEY_BITS) - 1
    contexts = saved(
        trie.withColumn("shorter", at(F.greatest(F.col("level") - 1, F.lit(0)), F.col("node").bitwiseAND(F.lit(low))))
        .join(shorter, ["level", "shorter"], "left")
        .groupBy("level", F.shiftright("node", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            F.count(F.lit(1)).alias("symbols"),
            F.sum("n_shorter").alias("total_shorter"),
        )
    )
    # A key seen in training is coded in its full context; others need every level.
    needed = F.when(F.col("n") > 0, F.array(F.lit(ORDER))).otherwise(F.sequence(F.lit(ORDER), F.lit(0)))
    steps = nodes.select("item", F.explode(needed).alias("level")).withColumn("node", at(F.col("level"), F.col("item")))
    steps = (
        steps.withColumn("context", F.shiftright("node", 8))
        .join(contexts, ["level", "context"], "left")
        .join(trie.select("level", "node", "n"), ["level", "node"], "left")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("level", "n", "total", "symbols", "total_shorter")), asc=False).alias("steps"))
    )

    def code(state: Column, step: Column) -> Column:
        total = step["total"] - state["ruled_total"]
        symbols = step["symbols"] - state["ruled_symbols"]
        escape = F.greatest(symbols, F.lit(1))
        coded = F.struct(
            (state["score"] + F.log10(step["n"] / (total + symbols))).alias("score"),
            F.lit(0).cast("long").alias("ruled_total"), F.lit(0).cast("long").alias("ruled_symbols"), F.lit(True).alias("done"),
        )
        escaped = F.struct(
            (state["score"] + F.log10(escape / (total + escape))).alias("score"),
            F.coalesce(step["total_shorter"], F.lit(0)).cast("long").alias("ruled_total"),
            step["symbols"].cast("long").alias("ruled_symbols"), F.lit(False).alias("done"),
        )
        unseen = state["done"] | step["total"].isNull()
        return F.when(unseen, state).when(step["n"].isNotNull(), coded).otherwise(escaped)

    start = F.struct(
        F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("ruled_total"),
        F.lit(0).cast("long").alias("ruled_symbols"), F.lit(False).alias("done"),
    )
    uniform = F.lit(float(-np.log10(257)))
    finish = lambda s: s["score"] + F.when(s["done"], 0.0).otherwise(uniform)
    return steps.select("item", F.aggregate("steps", start, code, finish).alias("score"))


def score_documents(docs: DataFrame, held: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``held`` is false and score all rows.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    drawn independently, add-one smoothing), score (the byte model) and n_bytes.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_key"), docs[doc_id].alias("doc_id"),
        held.alias("held_out"), docs[text].cast("string").alias("text"),
    )
    counts = saved(
        rows.select("held_out", "text")
        .mapInArrow(_count, "item long, frequency long, n long")
        .groupBy("item")
        .agg(F.sum("frequency").alias("frequency"), F.sum("n").alias("n"))
    )
    words = counts.filter("item < 0")
    known = words.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, vocabulary = int(known[0]), int(known[1])
    nodes = counts.filter("item >= 0")
    values = saved(
        words.select("item", "frequency", F.log10(F.col("n") + 1.0).alias("word_score"), (F.col("n") > 0).cast("long").alias("known"), F.lit(0.0).alias("byte_score"))
        .unionByName(
            nodes.join(byte_scores(nodes), "item").select(
                "item", "frequency", F.lit(0.0).alias("word_score"), F.lit(0).cast("long").alias("known"), F.col("score").alias("byte_score")
            )
        )
    )
    columns = ["word_score", "known", "byte_score"]
    head = frequent_items(values, columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = head.value
        for batch in batches:
            # Small blocks, as each byte takes about a hundred here.
            for block in blocks(batch.column("text"), lower=True, size=1 << 19):
                sums, rare, rare_rows = np.zeros((block.rows, 3)), [], []
                word_keys, word_offsets = word_items(block)
                byte_keys, byte_offsets = context_keys(block)
                for keys, offsets, used in ((word_keys, word_offsets, (0, 1)), (byte_keys, byte_offsets, (2,))):
                    at = table.positions(keys)
                    missing = np.flatnonzero(at < 0)
                    for c in used:
                        found = table.values[:, c][at] if len(table.items) else np.zeros(len(at))
                        found[missing] = 0
                        sums[:, c] = sums_by_row(found, offsets)
                    rare.append(keys[missing])
                    rare_rows.append(np.searchsorted(offsets, missing, side="right") - 1)
                row = np.concatenate(rare_rows)
                order = np.argsort(row, kind="stable")
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row_key"), part.column("doc_id"), part.column("held_out"),
                        pa.array(np.diff(word_offsets)), pa.array(np.diff(block.offsets)),
                        *[pa.array(sums[:, c]) for c in range(3)],
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(row[order], np.arange(block.rows + 1)).astype(np.int32)),
                            pa.array(np.concatenate(rare)[order].view(np.int64)),
                        ),
                    ],
                    names=["row_key", "doc_id", "held_out", "n_tokens", "n_bytes", *columns, "rare"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    partial = saved(
        rows.mapInArrow(
            add_up,
            f"row_key long, doc_id {kind}, held_out boolean, n_tokens long, n_bytes long, "
            "word_score double, known double, byte_score double, rare array<long>",
        )
    )
    rest = rare_sums(partial, values, columns).select("row_key", *[F.col(c).alias(f"rare_{c}") for c in columns])
    both = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}"), F.lit(0))
    return partial.join(rest, "row_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        both("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (both("word_score") - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + vocabulary + 1)))).alias("base_score"),
        both("byte_score").alias("score"),
        "n_bytes",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; the rest is held out."""
    docs = read_table(spark, root, "documents")
    return score_documents(docs, held_out(docs["doc_id"], 7))
