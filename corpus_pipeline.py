"""Prepare a documents table for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet
and read again as the next stage's input.  All but the last return the columns of the
documents table.  Rows are told apart by a key of their own, so null and repeated ids are
no obstacle.  Each stage begins by removing the intermediate tables of the one before, whose
result has been written by then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from tabclass.llm.text import release, saved
from tabclass.session import run_dir
from tabclass.sources.tables import read_table

# Names that no column of the documents has.
ROW, SCORE = "_row_key", "_toxicity"


def _with_row_keys(docs: DataFrame) -> DataFrame:
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, takes for toxic."""
    release(spark)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    weights, intercept = toxicity.fit(docs.select("doc_id", "text"), labels)
    scored = toxicity.score_texts(docs, weights, intercept, output=SCORE)
    return scored.filter(F.col(SCORE) < toxicity.THRESHOLD).drop(SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 %."""
    release(spark)
    rows = _with_row_keys(docs)
    kept = near_duplicates.near_duplicate_groups(rows, words=5, percent=80, doc_id=ROW).filter("kept")
    return rows.join(kept.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    release(spark)
    rows = _with_row_keys(docs)
    leaks = decontamination.contaminated(rows, read_table(spark, root, "benchmark"), doc_id=ROW)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    release(spark)
    # Numbered names, as documents may have columns with the names of the operator's own.
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns)}
    found = personal_data.find_personal_data(docs.toDF(*names.values()), names["doc_id"], names["text"], keep=tuple(names.values()))
    text = personal_data.redacted(F.col(names["text"]), F.col("spans"))
    cleaned = found.withColumn(names["text"], text).select(*names.values()).toDF(*names)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into sequences of 1,024 tokens: every piece with its ids and place."""
    release(spark)
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
