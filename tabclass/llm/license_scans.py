"""License notices in texts: an exact set-similarity join of text blocks with templates.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.  A
template of m words is compared with blocks of 2m consecutive words, one starting at every
m-th word, so each passage of its length lies whole in one of them.  A block meets the
template if it holds at least ``threshold`` of the template's distinct words.

The words of all templates are counted over the whole corpus and ordered from the rarest.
Only blocks that hold one of a template's few rarest words (its prefix) can meet it, which
leaves out nearly all text; blocks with too few template words (length), or too few from the
first shared word on in that order (position), are dropped next, and the rest are compared.
No filter loses a match.  Templates are given by the caller and sent to every executor.

Beside this, places are found where the words of a fixed phrase stand one after another.

Defined results: a null text counts as empty and has no words; texts of any length are read
whole; repeated rows and rows with a null id are scanned each on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.text import Block, blocks
from tabclass.sources.tables import read_table

THRESHOLD = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary wording of license notices, as (label, text).
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("creative-commons", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Word bytes as they are, A-Z in lower case, everything else as a space.
_WORD_BYTES = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
_WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def _word_blocks(texts: pa.Array) -> Iterator[Block]:
    for block in blocks(texts):
        yield Block(block.first, _WORD_BYTES[block.data], block.offsets)


def _word_keys(text: str) -> np.ndarray:
    return next(_word_blocks(pa.array([text]))).word_keys


@dataclass
class Vocabulary:
    """The words of all templates and phrases by key; ``ranks`` orders them from the rarest."""

    keys: np.ndarray
    ranks: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rank of every word, -1 for words of no template."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


@dataclass
class Template:
    """A template's distinct words as ascending ranks, and how many of them a block must hold."""

    label: str
    length: int
    words: np.ndarray
    least: int

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.least + 1]


def _counted(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How often each word of ``keys`` occurs in all texts."""
    plain = docs.sparkSession.sparkContext.broadcast(Vocabulary(keys, np.arange(len(keys))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(plain.value.keys), dtype=np.int64)
        for batch in batches:
            for block in _word_blocks(batch.column(0)):
                found = plain.value.find(block.word_keys)
                counts += np.bincount(found[found >= 0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["word", "n"])

    table = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(keys), dtype=np.int64)
    counts[table["word"]] = table["n"]
    return counts


def _matches(ranks: np.ndarray, ends: np.ndarray, starts: np.ndarray, template: Template) -> tuple[np.ndarray, np.ndarray]:
    """First word of every block that meets the template, and the share of its words there.

    ``starts`` and ``ends`` are the bounds of the text of each word."""
    held = np.flatnonzero(np.isin(ranks, template.prefix))
    size = template.length
    whole = held - (held - starts[held]) % size
    first = np.unique(np.concatenate([whole, whole[whole > starts[held]] - size]))
    if not len(first):
        return first, np.zeros(0)
    at = first[:, None] + np.arange(2 * size)
    inside = at < ends[first][:, None]
    words = np.where(inside, ranks[np.minimum(at, len(ranks) - 1)], -1)
    place = np.searchsorted(template.words, words)
    shared = template.words[np.minimum(place, len(template.words) - 1)] == words
    rarest = np.where(shared, place, len(template.words)).min(axis=1)
    later = (words >= template.words[np.minimum(rarest, len(template.words) - 1)][:, None]).sum(axis=1)
    possible = np.minimum(len(template.words) - rarest, later) >= template.least
    first, place, shared = first[possible], place[possible], shared[possible]
    present = np.zeros((len(first), len(template.words)), dtype=bool)
    block, word = np.nonzero(shared)
    present[block, place[block, word]] = True
    common = present.sum(axis=1)
    return first[common >= template.least], common[common >= template.least] / len(template.words)


def _found_lists(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], offsets: np.ndarray) -> pa.Array:
    """Finds (word index in the block, label, share) as one list a text, ordered by word."""
    words, labels, shares = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, str), np.zeros(0))
    order = np.lexsort((labels, words))
    words, labels, shares = words[order], labels[order], shares[order]
    text = np.searchsorted(offsets, words, side="right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(words - offsets[text]), pa.array(labels.astype(object), pa.string()), pa.array(shares)], names=["word", "label", "share"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(words, offsets).astype(np.int32)), rows)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of ``docs`` (doc_id, text).

    ``phrases`` and ``notices`` list the finds as (word, label, share): the index of the first
    word of the phrase or block, its label, and the share of the template's words found there.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = [(label, _word_keys(text)) for label, text in templates]
    sought = [(label, _word_keys(text)) for text, label in phrases.items()]
    keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *[k for _, k in [*known, *sought]]]))
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[np.lexsort((keys, _counted(docs, keys)))] = np.arange(len(keys))
    vocabulary = Vocabulary(keys, ranks)
    ordered = []
    for label, words in known:
        distinct = np.unique(vocabulary.find(words))
        if len(distinct):
            ordered.append(Template(label, len(words), distinct, max(1, math.ceil(threshold * len(distinct) - 1e-9))))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, ordered, [(label, vocabulary.find(words)) for label, words in sought if len(words)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, templates, phrases = shared.value
        for batch in batches:
            for block in _word_blocks(batch.column("text")):
                ranks, offsets = vocabulary.find(block.word_keys), block.word_offsets
                sizes = np.diff(offsets)
                starts, ends = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
                places, notices = [], []
                for label, words in phrases:
                    at = np.flatnonzero(ranks == words[0])
                    at = at[at + len(words) <= ends[at]]
                    for i, word in enumerate(words[1:], 1):
                        at = at[ranks[at + i] == word]
                    places.append((at, np.full(len(at), label), np.ones(len(at))))
                for template in templates:
                    at, share = _matches(ranks, ends, starts, template)
                    notices.append((at, np.full(len(at), template.label), share))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows), pa.array(sizes.astype(np.int64)),
                        _found_lists(places, offsets), _found_lists(notices, offsets),
                    ],
                    names=["doc_id", "n_words", "phrases", "notices"],
                )

    finds = "array<struct<word: long, label: string, share: double>>"
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_id}, n_words long, phrases {finds}, notices {finds}")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or noticed in every document; score is the largest share of a phrase or template found."""
    found = scan_licenses(read_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, noticed = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, noticed)).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"),
    )
