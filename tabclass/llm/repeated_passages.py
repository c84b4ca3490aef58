"""Remove passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a window
whose words also start anywhere else, in the same document or another, is removed; windows
are judged on the input, not on what is left.

Each window is represented by one phrase of ``PHRASE`` words, the one with the smallest
hash in it, so equal windows share their phrase.  Phrases that recur in the corpus are
compiled into Aho-Corasick automata, one for each block of documents, from the phrases
that the block holds: however large the corpus is, an automaton is bounded by its block.
Every document is streamed through its block's automaton, which gives all places of
recurring phrases.  The windows they represent are then compared exactly, by 64-bit hashes.

Null and empty texts have no words and nothing removed.  Rows with a null id take part.
Repeated rows are copies of each other, so all their windows recur.  An empty table gives an
empty result.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.text import Block, blocks, lists, mix, saved, shuffle_partitions
from tabclass.sources.tables import read_table

WINDOW = 35
PHRASE = 8
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _rolling(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` keys."""
    total = np.zeros(len(keys) - size + 1, dtype=np.uint64)
    for i in range(size):
        total *= _STEP
        total += keys[i : i + len(total)]
    return mix(total)


def phrase_places(keys: np.ndarray) -> np.ndarray:
    """For every window of a text's word keys, where the phrase with the smallest hash starts."""
    if len(keys) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    hashes = _rolling(keys, PHRASE)
    width = WINDOW - PHRASE + 1
    least = np.arange(len(hashes))
    reach = 1
    while reach < width:  # least[i] covers the places from i on, `reach` of them
        step = min(reach, width - reach)
        left, right = least[:-step], least[step:]
        least = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return least


def _letters(keys: np.ndarray) -> np.ndarray:
    """Word keys cut to the 31 bits an automaton's letter can have."""
    return (keys >> np.uint64(33)).astype(np.uint32)


def _texts(block: Block) -> Iterator[np.ndarray]:
    for start, stop in zip(block.word_offsets[:-1], block.word_offsets[1:]):
        yield block.word_keys[start:stop]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of_row = batch.column("block").to_numpy()
        for block in blocks(batch.column("text")):
            letters, phrases, owners = _letters(block.word_keys), [], []
            for row, keys in enumerate(_texts(block)):
                places = phrase_places(keys)
                places = places[np.concatenate([[True], places[1:] != places[:-1]])] if len(places) else places
                phrases.append(places + block.word_offsets[row])
                owners.append(np.full(len(places), of_row[block.first + row]))
            at = np.concatenate(phrases)
            if len(at):
                values = np.ascontiguousarray(letters[at[:, None] + np.arange(PHRASE)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(owners)), pa.Array.from_buffers(pa.binary(4 * PHRASE), len(at), [None, pa.py_buffer(values)]).cast(pa.binary())],
                    names=["block", "phrase"],
                )


def _finish(words: list[bytes], digest: bool) -> str:
    text = b" ".join(words)
    return hashlib.sha256(text).hexdigest() if digest else text.decode()


def _locate(digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, current, compiled = None, None, False
        for batch in batches:
            of_row, phrases = batch.column("block").to_numpy(), batch.column("phrase")
            is_phrase = phrases.is_valid().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((of_row[1:] != of_row[:-1]) | (is_phrase[1:] != is_phrase[:-1])) + 1
            for first, last in zip([0, *changes], [*changes, len(of_row)]):
                if of_row[first] != current:
                    current, compiled = of_row[first], False
                    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
                if is_phrase[first]:
                    for phrase in phrases.slice(first, last - first).to_pylist():
                        automaton.add_word(tuple(np.frombuffer(phrase, np.uint32).tolist()))
                    continue
                if not compiled:
                    automaton.make_automaton()
                    compiled = True
                rows = batch.slice(first, last - first)
                for block in blocks(rows.column("text")):
                    texts = rows.column("text").slice(block.first, block.rows).to_pylist()
                    kept, left, starts, hashes = [], [], [], []
                    for text, keys in zip(texts, _texts(block)):
                        windows = np.zeros(0, dtype=np.int64)
                        if len(keys) >= WINDOW and len(automaton):
                            ends = [end for end, _ in automaton.iter(tuple(_letters(keys).tolist()))]
                            found = np.zeros(len(keys), dtype=bool)
                            found[np.array(ends, dtype=np.int64) - (PHRASE - 1)] = True
                            windows = np.flatnonzero(found[phrase_places(keys)])
                        starts.append(windows)
                        hashes.append(_rolling(keys, WINDOW)[windows] if len(windows) else np.zeros(0, np.uint64))
                        kept.append(None if len(windows) else _finish((text or "").encode().split(), digest))
                        left.append(text if len(windows) else None)
                    ends = np.cumsum([0, *map(len, starts)])
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id").slice(block.first, block.rows), pa.array(np.diff(block.word_offsets)), pa.array(kept, pa.string()),
                            pa.array(left, pa.string()), lists(np.concatenate(starts).astype(np.int32), ends), lists(np.concatenate(hashes).view(np.int64), ends),
                        ],
                        names=["doc_id", "n_words", "kept", "text", "starts", "hashes"],
                    )

    return run


def _remove(digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, n_words, starts in zip(batch.column("text").to_pylist(), batch.column("n_words").to_pylist(), batch.column("repeated")):
                change = np.zeros(n_words + 1, dtype=np.int64)
                at = starts.values.to_numpy() if starts.is_valid else np.zeros(0, np.int64)
                change[at] += 1
                change[at + WINDOW] -= 1
                stays = np.cumsum(change[:-1]) == 0
                words = text.encode().split()
                kept.append(_finish([words[i] for i in np.flatnonzero(stays)], digest))
                removed.append(n_words - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the words that stay, joined by one space (with ``digest``, its SHA-256)."""
    parts = 4 * shuffle_partitions(docs.sparkSession)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    recurring = (
        rows.select("block", "text")
        .mapInArrow(_phrases, "block int, phrase binary")
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks"))
        .filter("n > 1")
        .select(F.explode("blocks").alias("block"), "phrase")
    )
    streamed = (
        recurring.select("block", "phrase", F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("string").alias("text"))
        .unionByName(rows.withColumn("phrase", F.lit(None).cast("binary")))
        .repartition(shuffle_partitions(docs.sparkSession), "block")
        .sortWithinPartitions("block", F.col("phrase").isNull())
    )
    located = saved(
        streamed.mapInArrow(_locate(digest), f"doc_id {kind}, n_words long, kept string, text string, starts array<int>, hashes array<long>")
        .withColumn("row_key", F.monotonically_increasing_id())
    )
    windows = located.filter(F.size("starts") > 0).select("row_key", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select("row_key", "w.*")
    repeated = (
        windows.join(windows.groupBy("hashes").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hashes"), "hashes")
        .groupBy("row_key")
        .agg(F.collect_list("starts").alias("repeated"))
    )
    changed = located.filter(F.size("starts") > 0).select("row_key", "doc_id", "n_words", "text").join(repeated, "row_key", "left")
    untouched = located.filter(F.size("starts") == 0).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept")
    return untouched.union(
        changed.select("doc_id", "n_words", "text", "repeated").mapInArrow(_remove(digest), f"doc_id {kind}, n_words long, n_removed long, kept string")
    )


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages, as a checksum."""
    return without_repeated_passages(read_table(spark, root, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")
