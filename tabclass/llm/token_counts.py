"""Count the tokens of documents under a unigram vocabulary.

A word, with the mark for the space before it, is cut into the pieces whose scores add
up highest.  That is done once for each distinct word of the corpus.  The words are
sorted and dealt out in ranges, so words with a common prefix follow each other, and the
best scores up to each letter of the path through their trie are kept: a word computes
only what lies below the prefix it shares with the word before, and stores its count at
its end.  Documents then add up the counts of their words.

Letters without a piece count as one token for each byte.  Null and empty texts have no
words and no tokens.  Rows with a null id and repeated rows are counted like others.  An
empty table gives an empty result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.lookup import frequent_items, rare_sums
from tabclass.llm.text import blocks, saved, shuffle_partitions, sums_by_row
from tabclass.sources.tables import read_table

SPACE_MARK = "▁"
#: Score of a byte that no piece covers, below that of any piece.
BYTE_SCORE = -20.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces.

    Public vocabularies of merged pieces come with ranks, not probabilities; by Zipf's
    law the piece of rank r has a probability proportional to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> Iterator[int]:
    """Tokens of each word's best segmentation; fast when words with a common prefix are neighbours."""
    longest = max(map(len, scores), default=1)
    path, best, tokens = SPACE_MARK, [0.0], [0]
    for word in words:
        text = SPACE_MARK + word
        shared = 0
        for a, b in zip(path, text):
            if a != b:
                break
            shared += 1
        shared = min(shared, len(best) - 1)
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            size = len(text[end - 1].encode())
            top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        path = text
        yield tokens[-1]


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            items, at, counts = np.unique(block.word_keys, return_index=True, return_counts=True)
            data, (starts, ends) = block.data.tobytes(), block.word_bounds
            words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array(items.view(np.int64)), pa.array(counts)], names=["word", "item", "n"]
            )


def token_counts(docs: DataFrame, scores: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words and n_tokens of every row."""
    pieces = docs.sparkSession.sparkContext.broadcast(scores)
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.array(count_tokens(batch.column("word").to_pylist(), pieces.value), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("frequency"), counted], names=["item", "frequency", "tokens"])

    words = saved(rows.select("text").mapInArrow(_distinct, "word string, item long, n long").groupBy("word", "item").agg(F.sum("n").alias("frequency")))
    ranges = words.repartitionByRange(shuffle_partitions(docs.sparkSession), "word").sortWithinPartitions("word")
    values = saved(ranges.mapInArrow(segment, "item long, frequency long, tokens long"))
    head = frequent_items(values, ["tokens"], limit=1 << 19)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = head.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                at = table.positions(block.word_keys)
                found = table.values[:, 0][at] if len(table.items) else np.zeros(len(at))
                missing = np.flatnonzero(at < 0)
                found[missing] = 0
                part = batch.slice(block.first, block.rows)
                ends = np.searchsorted(missing, block.word_offsets).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row_key"), part.column("doc_id"), pa.array(np.diff(block.word_offsets)),
                        pa.array(sums_by_row(found, block.word_offsets).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(block.word_keys[missing].view(np.int64))),
                    ],
                    names=["row_key", "doc_id", "n_words", "tokens", "rare"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    partial = saved(rows.mapInArrow(add_up, f"row_key long, doc_id {kind}, n_words long, tokens long, rare array<long>"))
    rest = rare_sums(partial, values, ["tokens"]).withColumnRenamed("tokens", "rare_tokens")
    return partial.join(rest, "row_key", "left").select("doc_id", "n_words", (F.col("tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a public vocabulary of 32,000 pieces."""
    scores = piece_scores(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(read_table(spark, root, "documents"), scores)
