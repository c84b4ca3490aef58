"""Sums over all rows for fits that read them many times, on made-up rows."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from tabclass.operators.task_sums import matrices_of, summed


def _rows(spark, partitions):
    label = (F.col("id") % 2).cast("double").alias("label")
    return spark.range(0, 400, 1, partitions).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"), label, (F.col("id") % 3).cast("int").alias("fold"))


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_the_driver_gets_one_array_however_many_tasks(spark, monkeypatch, partitions):
    collected, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda self: collected.append(self.getNumPartitions()) or collect(self))
    total = summed(matrices_of(_rows(spark, partitions)), lambda m: np.append(m[0].sum(axis=0), [m[1].sum(), m[2].sum()]))
    assert total.tolist() == [79800, 400, 200, 399]
    assert collected == [1]


def test_no_rows_have_no_sum(spark):
    assert summed(matrices_of(_rows(spark, 3).where("label > 1")), lambda m: m[1]) is None


def test_many_partitions_are_put_together(spark):
    rows = spark.range(0, 500, 1, 50).selectExpr("array(double(id)) AS features", "double(id % 2) AS label", "0 AS fold")
    matrices = matrices_of(rows)
    assert matrices.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism
    assert summed(matrices, lambda m: np.array([len(m[0]), m[0].sum()])).tolist() == [500, 499 * 250]
