"""Pack tokenized documents into sequences of bounded length.

A document's ids are those of a tokenizer file, followed by an end id.  Documents
longer than ``capacity`` are cut into full pieces; the first piece takes the remainder.

Full pieces are sequences of their own.  The others are packed in rounds: each
partition places its pieces by best fit, longest first.  The emptiest sequences go on as
items, each moved as a whole, to a round with far fewer partitions, up to a single one; all
others are emitted, as nothing that is left could fill them.  Every piece is placed.

Null and empty texts give the end id alone.  Repeated rows and null ids are packed
like others.  An empty table gives an empty result.  Columns other than the id and the
text are ignored.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.text import lists, saved
from tabclass.sources.tables import read_table

END_ID = 2
#: About how many items one task packs in a round: some MB of memory.
ITEMS_PER_TASK = 50_000
#: Tokens never reach over the start of one of these runs, so each is encoded once
#: and remembered.  The class lists Unicode's white space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_REMEMBERED = 1_200_000
_tokenizers: dict[str, tuple] = {}


def _tokenizer(definition: str):
    """The tokenizer, its memory of encoded runs, the pattern of its added tokens, and one of
    them (text and id) that can stand between runs, or None; kept for the life of a worker."""
    found = _tokenizers.get(definition)
    if found is None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokens = tokenizer.get_added_tokens_decoder()
        added = sorted((t.content for t in tokens.values()), key=len, reverse=True)
        whole = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        found = _tokenizers[definition] = (tokenizer, {}, whole, _separator(tokens))
    return found


def _separator(tokens: dict) -> tuple[str, int] | None:
    """The only added token, if it is found right behind any text and takes nothing from its neighbours."""
    if len(tokens) != 1:
        return None
    (number, token), = tokens.items()
    text = token.content
    overlaps = any(text.startswith(text[i:]) for i in range(1, len(text)))
    return None if overlaps or token.lstrip or token.rstrip or token.single_word or token.normalized else (text, number)


def _runs(text: str, whole: re.Pattern | None) -> list[str]:
    """Cut a text into runs; an added token is a run of its own and ends the one before it."""
    if whole is None or not whole.search(text):
        return _RUNS.findall(text)
    return [run for i, part in enumerate(whole.split(text)) for run in ([part] if i % 2 else _RUNS.findall(part))]


def _encoded(runs: list[str], tokenizer, separator: tuple[str, int] | None) -> Iterator[bytes]:
    """Ids of each run.  With a separator, which is none of them, many runs are encoded as one
    text: a call's cost for each text is more than that for a word."""
    if separator is None:
        for encoded in tokenizer.encode_batch_fast(runs, add_special_tokens=False):
            yield np.array(encoded.ids, dtype="<u4").tobytes()
        return
    text, number = separator
    joined = [text.join(runs[i : i + 100]) for i in range(0, len(runs), 100)]
    for encoded in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
        ids = np.array(encoded.ids, dtype="<u4")
        ends = (4 * np.flatnonzero(ids == number)).tolist()
        data = ids.tobytes()
        for start, end in zip([0, *[e + 4 for e in ends]], [*ends, len(data)]):
            yield data[start:end]


def encode(texts: list[str], definition: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers."""
    tokenizer, known, whole, separator = _tokenizer(definition)
    runs = [_runs(text, whole) for text in texts]
    new = set().union(*runs).difference(known)
    if len(known) + len(new) > _REMEMBERED:
        known.clear()
        new = set().union(*runs)
    if separator:
        known[separator[0]] = np.array([separator[1]], dtype="<u4").tobytes()
        new.discard(separator[0])
    new = list(new)
    for i in range(0, len(new), 10_000):
        part = new[i : i + 10_000]
        known.update(zip(part, _encoded(part, tokenizer, separator), strict=True))
    return [b"".join(map(known.__getitem__, found)) for found in runs]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, piece, start, length and token_ids (little-endian unsigned 32-bit) of every piece."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, pieces, starts, ids = [], [], [], []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for row, encoded in enumerate(encode(texts, definition.value)):
                    encoded += end
                    cuts = [*range(len(encoded) // 4 % capacity or capacity, len(encoded) // 4 + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip([0, *cuts], cuts)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        ids.append(encoded[4 * start : 4 * stop])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "token_ids"],
                )

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item, and each bin's free space: longest items first, each into the fullest bin it fits."""
    bins, free = np.zeros(len(lengths), dtype=np.int64), []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces: list[int] = []  # the sizes of free space that some bin has, ascending
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(spaces, length)
        if at < len(spaces):
            space = spaces[at]
            chosen = by_space[space].pop()
            if not by_space[space]:
                del spaces[at]
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        free[chosen] = rest = space - length
        if rest:
            if not by_space[rest]:
                insort(spaces, rest)
            by_space[rest].append(chosen)
        bins[item] = chosen
    return bins, np.array(free, dtype=np.int64)


def _merged(capacity: int):
    """Pack each task's items (length, and the places and offsets of their pieces) into bins, items of the same form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        bins, free = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        first = np.append(np.searchsorted(bins[order], np.arange(len(free))), len(order))
        starts = np.cumsum(lengths[order]) - lengths[order]
        starts -= np.repeat(starts[first[:-1]], np.diff(first))
        places, offsets = (pa.chunked_array(table.column(c).take(pa.array(order)).chunks).combine_chunks() for c in ("places", "offsets"))
        sizes = places.value_lengths().to_numpy()
        cuts = np.append(0, np.cumsum(sizes))[first]
        moved = offsets.flatten().to_numpy() + np.repeat(starts, sizes)
        yield from pa.table({"length": capacity - free, "places": lists(places.flatten().to_numpy(), cuts), "offsets": lists(moved, cuts)}).to_batches(10_000)

    return run


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to the rows of ``pieces``, which need a length of 1 to ``capacity``."""
    rows = saved(pieces.withColumn("place", F.monotonically_increasing_id()))
    whole = F.col("length") >= capacity
    items = rows.filter(~whole).select("length", F.array("place").alias("places"), F.array(F.lit(0).cast("long")).alias("offsets"))
    emitted, count = [], items.count()
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        mixed = items.repartition(tasks, F.xxhash64(F.get("places", F.lit(0)), F.lit(len(emitted))))
        bins = saved(mixed.mapInArrow(_merged(capacity), "length long, places array<long>, offsets array<long>"))
        sizes = sorted(map(tuple, bins.groupBy("length").count().collect()))
        # No two bins of a task fit together, so a merger needs a bin at most half full, of
        # which each task leaves one at most.  If they fit anywhere, they fit into the emptiest.
        small = sum(n for length, n in sizes if 2 * length <= capacity)
        longest = left = 0
        if tasks > 1 and sum(n for _, n in sizes) < count:
            for length, n in sizes:
                if left >= 2 * small or length + sizes[0][0] > capacity:
                    break
                longest, left = length, left + n
        emitted.append(bins.filter(F.col("length") > longest))
        items, count = bins.filter(F.col("length") <= longest), left
    full = rows.filter(whole).withColumn("sequence_id", F.col("place")).withColumn("offset", F.lit(0).cast("long"))
    if not emitted:
        return full.drop("place")
    # A sequence is named after its first piece.
    placed = reduce(DataFrame.union, emitted).select(F.get("places", F.lit(0)).alias("sequence_id"), F.explode(F.arrays_zip("places", "offsets")).alias("piece"))
    placed = placed.select(F.col("piece.places").alias("place"), "sequence_id", F.col("piece.offsets").alias("offset"))
    return full.union(rows.filter(~whole).join(placed, "place").select(full.columns)).drop("place")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenized_pieces(read_table(spark, root, "documents"), file)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(summed)
