"""Category encoding and feature assembly.

``CategoryFeaturizer`` picks the string columns of a table (or a given list), fits
one vocabulary table for all of them and returns a ``CategoryFeaturizerModel``
that codes any table with those columns: a value's code, or K for a null or
unseen value.  No input row is dropped.

Columns with short vocabularies (sizes are known from the fitted model) are coded first and
together, by a ``StringIndexerModel`` that holds those vocabularies.  Each other column is coded
with a left join to its part of the vocabulary, a broadcast join while these vocabularies together
hold at most ``broadcast_limit`` values.  Only then are larger ones (an id or title column at
scale) joined, with shuffles that carry codes instead of texts and that adaptive execution splits
when a value is hot.  The long form (one row per row and feature) needs one broadcast join for all
small vocabularies and one shuffle join for the values of the large ones.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.vocabulary import fit_vocabulary, long_values, string_columns, vocabulary_sizes
from tabclass.session import shared_dir

DEFAULT_BROADCAST_VALUES = 2_000_000
# Vocabularies of at most this many values are looked up without a join.
SHARED_VALUES = 10_000


class CategoryFeaturizer(Estimator, HasOutputCol):
    """Estimator: fit frequency-ranked vocabularies of categorical columns.

    ``input_cols`` defaults to every string column in schema order, minus
    ``exclude`` and ``label``.  ``numeric_cols`` are appended after the codes as
    doubles (rows with a null in one of them are left out by ``transform``).  The
    fitted model's ``transform`` appends the feature vector as ``outputCol``, so
    the featurizer can open a ``pyspark.ml.Pipeline``.
    """

    def __init__(
        self,
        input_cols: Sequence[str] | None = None,
        exclude: Sequence[str] = (),
        label: str | None = None,
        numeric_cols: Sequence[str] = (),
        broadcast_limit: int = DEFAULT_BROADCAST_VALUES,
        output_col: str = "features",
    ):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(outputCol=output_col)
        self.input_cols = list(input_cols) if input_cols is not None else None
        self.exclude = list(exclude)
        self.label = label
        self.numeric_cols = list(numeric_cols)
        self.broadcast_limit = broadcast_limit

    def feature_columns(self, df: DataFrame) -> list[str]:
        skip = set(self.exclude) | ({self.label} if self.label else set())
        cols = self.input_cols if self.input_cols is not None else string_columns(df)
        cols = [c for c in cols if c not in skip]
        if not cols:
            raise ValueError("no string column to encode")
        return cols

    def _fit(self, df: DataFrame) -> "CategoryFeaturizerModel":
        shared_dir(df.sparkSession)
        features = self.feature_columns(df)
        vocabulary = fit_vocabulary(df, features).checkpoint(eager=True)
        sizes = {r["feature"]: int(r["k"]) for r in vocabulary_sizes(vocabulary, features).collect()}
        return CategoryFeaturizerModel(
            features, vocabulary, sizes, self.numeric_cols, self.broadcast_limit, self.getOutputCol()
        )


class CategoryFeaturizerModel(Model, HasOutputCol):
    """A fitted vocabulary: the ordered feature list, the vocabulary table and the
    size K of each column's vocabulary (one integer per column)."""

    def __init__(
        self,
        features: Sequence[str],
        vocabulary: DataFrame,
        sizes: dict[str, int],
        numeric_cols: Sequence[str] = (),
        broadcast_limit: int = DEFAULT_BROADCAST_VALUES,
        output_col: str = "features",
    ):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(outputCol=output_col)
        self.features = list(features)
        self.vocabulary = vocabulary
        self.sizes = dict(sizes)
        self.numeric_cols = list(numeric_cols)
        self.broadcast_limit = broadcast_limit

    @property
    def width(self) -> int:
        return len(self.features) + len(self.numeric_cols)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Every input column plus the feature vector in ``outputCol``."""
        return self.feature_vector(df, df.columns, output=self.getOutputCol())

    def broadcast_features(self) -> list[str]:
        """Features whose vocabularies together fit within ``broadcast_limit`` values,
        smallest first; they share one broadcast table."""
        chosen, total = [], 0
        for feature in sorted(self.features, key=lambda f: self.sizes.get(f, 0)):
            k = self.sizes.get(feature, 0)
            if total + k > self.broadcast_limit:
                break
            chosen.append(feature)
            total += k
        return chosen

    def _short_codes(self, df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
        """``df`` with ``output``, an array of the codes of ``features``, which are looked up without a join.

        A ``StringIndexerModel`` fitted on the vocabularies gives each value a place, and an array
        for each feature turns places into codes."""
        texts, places = ([f"_{kind}_{i}" for i in range(len(features))] for kind in ("text", "place"))
        known = self.vocabulary.where(F.col("feature").isin(*features)).select(
            "feature", "code", *[F.when(F.col("feature") == f, F.col("value").cast("string")).alias(text) for f, text in zip(features, texts)]
        )
        indexer = StringIndexer(inputCols=texts, outputCols=places, handleInvalid="keep").fit(known)
        own = F.coalesce(*[F.when(F.col("feature") == f, F.col(place)) for f, place in zip(features, places)])
        placed = indexer.transform(known).select("feature", "code", own.alias("place")).toPandas().sort_values("place")
        found = {feature: part.tolist() for feature, part in placed.groupby("feature")["code"]}
        # Sent as text, since a literal array is built with a call for each element.
        codes = [
            F.coalesce(F.get(F.from_json(F.lit(json.dumps(found.get(f, []))), "array<double>"), F.col(place).cast("int")), F.lit(float(self.sizes.get(f, 0))))
            for f, place in zip(features, places)
        ]
        named = df.select("*", *[F.col(f"`{f}`").cast("string").alias(text) for f, text in zip(features, texts)])
        return indexer.transform(named).select(*[f"`{c}`" for c in df.columns], F.array(*codes).alias(output))

    def with_codes(self, df: DataFrame, prefix: str = "_code_", keep: Sequence[str] | None = None) -> DataFrame:
        """The columns ``keep`` (default: all) and one double column ``<prefix><i>`` per feature.

        A task reckons with the memory of every broadcast table it joins, however small, so
        vocabularies of at most ``SHARED_VALUES`` values are looked up without a join.  Larger
        ones are broadcast one by one, and those beyond ``broadcast_limit`` are joined with a
        shuffle, last.  A text is dropped once it has its code.
        """
        keep = list(df.columns if keep is None else keep)
        small = self.broadcast_features()
        short = [f for f in small if self.sizes.get(f, 0) <= SHARED_VALUES]
        vocab = self.vocabulary.select("feature", "value", "code")
        order = sorted((i for i, f in enumerate(self.features) if f not in short), key=lambda i: (self.features[i] not in small, i))
        waiting = [self.features[i] for i in order]
        out = self._short_codes(df, short, "_short") if short else df
        out = out.select(*[f"`{c}`" for c in dict.fromkeys([*keep, *waiting])], *(["_short"] if short else []))
        for done, i in enumerate(order, 1):
            feature = self.features[i]
            side = vocab.where(F.col("feature") == feature).select(
                F.col("value").alias("_vocab_value"), F.col("code").alias("_vocab_code")
            )
            side = (F.broadcast(side) if feature in small else side).alias(f"_v{i}")
            k = float(self.sizes.get(feature, 0))
            code = F.coalesce(F.col(f"_v{i}._vocab_code").cast("double"), F.lit(k)).alias(f"{prefix}{i}")
            left = [c for c in out.columns if c in keep or c not in self.features or c in waiting[done:]]
            out = out.join(side, F.col(f"_v{i}._vocab_value") == out[feature], "left").select(*[f"`{c}`" for c in left], code)
        codes = [
            F.col("_short")[short.index(f)].alias(f"{prefix}{i}") if f in short else F.col(f"{prefix}{i}") for i, f in enumerate(self.features)
        ]
        return out.select(*[f"`{c}`" for c in keep], *codes)

    def feature_array(self, df: DataFrame, keep: Sequence[str], output: str = "features") -> DataFrame:
        """Rows of ``df`` with ``keep`` columns and ``output``, an array of codes then
        numeric columns as doubles.  Rows with a null numeric column are left out."""
        coded = self.with_codes(df, prefix="_f_", keep=dict.fromkeys([*keep, *self.numeric_cols]))
        parts = [F.col(f"_f_{i}") for i in range(len(self.features))]
        parts += [F.col(c).cast("double") for c in self.numeric_cols]
        for c in self.numeric_cols:
            coded = coded.where(F.col(c).isNotNull())
        return coded.select(*keep, F.array(*parts).alias(output))

    def feature_vector(self, df: DataFrame, keep: Sequence[str], output: str = "features") -> DataFrame:
        """As ``feature_array`` with the array turned into an ML vector."""
        arr = self.feature_array(df, keep, output="_features")
        return arr.select(*keep, array_to_vector("_features").alias(output))

    def long_codes(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """One row per input row and feature: ids, feature, value (raw) and code (double)."""
        spark = df.sparkSession
        sizes = F.broadcast(spark.createDataFrame(list(self.sizes.items()), "feature string, k long"))
        vocabulary = self.vocabulary.select("feature", "value", "code")
        small = self.broadcast_features()
        large = [f for f in self.features if f not in small]
        parts = []
        if small:
            known = F.broadcast(vocabulary.where(F.col("feature").isin(*small)))
            parts.append(long_values(df, small, ids).join(known, ["feature", "value"], "left"))
        if large:
            known = vocabulary.where(F.col("feature").isin(*large))
            parts.append(long_values(df, large, ids).join(known, ["feature", "value"], "left"))
        return reduce(DataFrame.unionByName, parts).join(sizes, "feature").select(
            *ids, "feature", "value", F.coalesce(F.col("code"), F.col("k")).cast("double").alias("code")
        )

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet and the feature list and sizes as one JSON line."""
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = {"features": self.features, "sizes": self.sizes, "numeric_cols": self.numeric_cols}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryFeaturizerModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(meta["features"], vocabulary, meta["sizes"], meta["numeric_cols"])
