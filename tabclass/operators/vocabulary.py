"""Frequency-ranked vocabularies of string columns.

A vocabulary numbers the distinct non-null values of a column from 0 by
descending row count, ties by ascending value in code-point order; a null or
unseen value later receives K, the column's number of values.  All columns are
counted in one pass: the table is unpivoted to (feature, value), counted with a
partial aggregation, and numbered with distributed running totals, so a column
with a value per row is not squeezed into one task and no vocabulary passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabclass.operators.sequence import dense_row_numbers


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string-typed columns in schema order, minus ``exclude``."""
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows (ids..., feature, value); null values are kept."""
    return df.select(*ids, *columns).unpivot(list(ids), list(columns), "feature", "value")


def value_counts(df: DataFrame, columns: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """Rows per (feature, value) over all rows, repeats counted: (feature, value, n)."""
    values = long_values(df, columns)
    if not keep_nulls:
        values = values.where(F.col("value").isNotNull())
    return values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def number_values(counts: DataFrame) -> DataFrame:
    """Add ``code`` to a (feature, value, n) table: 0.. by n descending, value ascending."""
    return dense_row_numbers(
        counts, ["feature"], [F.col("n").desc(), F.col("value").asc()], output="code"
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The vocabulary table (feature, value, n, code) of ``columns`` over ``df``."""
    return number_values(value_counts(df, columns))


def cutoff_vocabularies(df: DataFrame, columns: Sequence[str], known_from: str, cutoffs: Sequence[int]) -> DataFrame:
    """One vocabulary per cutoff: (cutoff, feature, value, n, code).

    A row counts for every cutoff from its ``known_from`` on.  The rows are counted once, by
    value and ``known_from``; each cutoff's counts are then sums of those.
    """
    counts = (
        long_values(df, columns, [known_from]).where(F.col("value").isNotNull())
        .groupBy("feature", "value", known_from).agg(F.count(F.lit(1)).alias("n"))
    )
    later = F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: c >= F.col(known_from))
    per_cutoff = (
        counts.select(F.explode(later).alias("cutoff"), "feature", "value", "n")
        .groupBy("cutoff", "feature", "value").agg(F.sum("n").alias("n"))
    )
    return dense_row_numbers(per_cutoff, ["cutoff", "feature"], [F.col("n").desc(), F.col("value").asc()], output="code")


def vocabulary_sizes(vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, k) for every column, 0 for a column without values.

    The column list is as wide as the schema, so the small table of names is built
    on the driver and joined as a broadcast.
    """
    spark = vocabulary.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, position int")
    sizes = vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
    return (
        F.broadcast(names)
        .join(sizes, "feature", "left")
        .select("feature", "position", F.coalesce("k", F.lit(0)).cast("long").alias("k"))
    )


def column_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(position, feature) for a list of columns, built from the schema."""
    spark = df.sparkSession
    return spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "position int, feature string")
