"""Score texts for toxicity with a linear classifier over character n-grams.

Every n-gram of ``GRAMS`` bytes (A-Z lower-cased) is hashed to one of ``BUCKETS``
features, present or absent in a text.  Over the labelled training texts, each feature
gets its naive Bayes log-count ratio, log of its share among toxic texts over its share
among others.  Presence times that ratio is the input of a logistic regression over the
``FEATURES`` features that separate the classes best.  Both steps learn from at most about
``SAMPLE`` labelled texts of each class, weighted back to the classes' true shares, so rare
toxic labels are all used.  Labels, sources, languages and ids are never inputs.

Null and empty texts have no features and get the score of the intercept.  Rows without
a label, or with a null id, are scored and not learned from; repeated rows and labels
count as often as they occur.  Without both classes among the labels every score is the
share of toxic labels, 0 if there are none.  An empty table gives an empty result.
Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.text import blocks, held_out, saved
from tabclass.sources.tables import read_table

GRAMS = (4, 5, 6)
BUCKETS = 1 << 18
FEATURES = 4096
SAMPLE = 20_000
#: Scores from this one on count as toxic.
THRESHOLD = 0.3


def gram_features(data: np.ndarray) -> np.ndarray:
    """Feature of every n-gram of one or more texts laid end to end."""
    found, value = [], np.zeros(len(data) + 1, dtype=np.uint32)
    for n in range(1, max(GRAMS) + 1):
        value = value[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(1)
        if len(value) == 0:
            break
        if n in GRAMS:
            found.append((value * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(14))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for block in blocks(batch.column("text"), lower=True):
            for row, (start, stop) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                seen = np.zeros(BUCKETS, dtype=bool)
                seen[gram_features(block.data[start:stop])] = True
                counts[int(toxic[block.first + row])] += seen
    used = np.flatnonzero(counts.sum(axis=0))
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["feature", "clean", "toxic"])


def _drawn_labels(labels: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` labels of each class at most, with the number of labels each stands for."""
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: min(1.0, sample / r["count"]) for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    return usable.filter(F.rand(7) < share).withColumn("weight", 1 / share)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weight of every feature and the intercept, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only the drawn labels are sent to the texts, which are read where they lie."""
    drawn_labels = saved(_drawn_labels(labels, sample))
    known = saved(docs.join(F.broadcast(drawn_labels), "doc_id").select("text", "toxic", "weight"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    weights = np.zeros(BUCKETS)
    if len(sizes) < 2:
        return weights, 40.0 if sizes.get(1) else -40.0
    # At most as many features as there are buckets, whatever the number of texts.
    table = known.select("text", "toxic").mapInArrow(_count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    counts = np.zeros((2, BUCKETS))
    for kind in (0, 1):
        counts[kind][table.column(0).to_numpy()] = table.column(kind + 1).to_numpy()
    shares = [(counts[k] + 1) / (sizes[k] + 2) for k in (0, 1)]
    ratios = np.log(shares[1] / shares[0])
    spread = np.sqrt(sum(shares[k] * (1 - shares[k]) / sizes[k] for k in (0, 1)))
    chosen = np.sort(np.argsort(-np.abs(shares[1] - shares[0]) / spread, kind="stable")[:FEATURES])
    kept = np.zeros(BUCKETS, dtype=bool)
    kept[chosen] = True

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                found = []
                for start, stop in zip(block.offsets[:-1], block.offsets[1:]):
                    features = gram_features(block.data[start:stop])
                    found.append(np.unique(features[kept[features]]).astype(str).astype(object))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found), pa.string()))
                kept_columns = [batch.column(c).slice(block.first, block.rows) for c in ("toxic", "weight")]
                yield pa.RecordBatch.from_arrays([*kept_columns, grams], names=["toxic", "weight", "grams"])

    rows = saved(known.mapInArrow(present, "toxic int, weight double, grams array<string>"))
    counted = CountVectorizerModel.from_vocabulary([str(f) for f in chosen], "grams", "presence")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios[chosen]), inputCol="presence", outputCol="features")
    model = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=0.01, standardization=False, maxIter=60).fit(scaled.transform(counted.transform(rows)))
    weights[chosen] = model.coefficients.toArray() * ratios[chosen]
    return weights, float(model.intercept)


def score_texts(docs: DataFrame, weights: np.ndarray, intercept: float, output: str = "score") -> DataFrame:
    """Add ``output``, a score from 0 to 1, to the rows of ``docs``, which has a column text."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        used = weights != 0
        for batch in batches:
            totals = np.full(batch.num_rows, intercept)
            for block in blocks(batch.column("text"), lower=True):
                for row, (start, stop) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    features = gram_features(block.data[start:stop])
                    totals[block.first + row] += weights[np.unique(features[used[features]])].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(totals, -500, 500))))], names=[*columns, output])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{output}` double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model of three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    weights, intercept = fit(docs, labels.filter(~held_out(F.col("doc_id"), 4)))
    scored = score_texts(docs, weights, intercept).drop("text")
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
