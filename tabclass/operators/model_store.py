"""Versioned linear models in a folder, one of which is the promoted one.

Each model is a table of its own below ``versions``; promoting one appends a pointer to it
(see ``tabclass.sources.pointers``), so readers never see half a model and earlier versions
stay available to go back to.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabclass.sources.pointers import newest, point_to


@dataclass
class ModelStore:
    path: str

    def save(self, weights: DataFrame) -> str:
        """Write a model's weights and return the name of the new version."""
        version = uuid.uuid4().hex
        weights.write.parquet(f"{self.path}/versions/{version}")
        return version

    def promote(self, spark: SparkSession, version: str) -> None:
        """Make ``version`` the current model."""
        last = newest(spark, f"{self.path}/promotions")
        point_to(spark, f"{self.path}/promotions", last[0] + 1 if last else 0, version)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """Weights of the promoted model, None before the first promotion."""
        last = newest(spark, f"{self.path}/promotions")
        return spark.read.parquet(f"{self.path}/versions/{last[1]}") if last else None
