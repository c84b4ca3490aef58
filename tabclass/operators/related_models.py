"""Several logistic models over the same rows, fitted together.

Models that differ only in their features, their penalties or the folds they learn from share
every pass over the data: a pass adds up loss, gradient and second derivatives of all models at
once, and Newton steps on these sums need about ten passes.  So a whole grid search costs about
as much as one fit.  Each model minimizes

    mean log-loss + r * ((1 - a) / 2 * sum_j (w_j * s_j)^2 + a * sum_j |w_j * s_j|)

over the rows of its folds, r and a being its penalty and the L1 share of it, and s_j the sample
standard deviation of feature j in those rows (a feature without spread gets weight 0), with a
free intercept.  This is the objective of ``learners.logistic``.

A task holds one matrix of features x features for each model, so a call suits tens of models
and up to a few hundred features; neither depends on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.task_sums import Matrices, matrices_of, summed

MAX_PASSES = 50
MAX_SWEEPS = 5000
GRADIENT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ModelPlan:
    """Positions of a model's features, the folds it learns from, and its penalty."""

    features: tuple[int, ...]
    folds: tuple[int, ...]
    reg_param: float = 0.1
    elastic_net_param: float = 0.0


@dataclass
class LogisticModels:
    """Intercept and weights of each model, one row a model, on the features' own scale."""

    intercepts: np.ndarray
    weights: np.ndarray

    def only(self, model: int) -> LogisticModels:
        return LogisticModels(self.intercepts[model : model + 1], self.weights[model : model + 1])

    @property
    def intercept(self) -> float:
        """Intercept of the first model."""
        return float(self.intercepts[0])

    @property
    def coefficients(self) -> DenseVector:
        """Weights of the first model."""
        return DenseVector(self.weights[0])

    def margin(self, features: str, model: Column | int = 0) -> Column:
        """Intercept plus weighted features of the array column ``features``, for model ``model``."""
        index = (F.lit(model) if isinstance(model, int) else model) + 1
        table = F.array(*[F.array(*[F.lit(float(w)) for w in [*row, b]]) for row, b in zip(self.weights, self.intercepts)])
        products = F.zip_with(F.concat(F.col(features), F.array(F.lit(1.0))), F.element_at(table, index), lambda x, w: x * w)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    def margins(self, features: str, group: Column, size: int) -> Column:
        """Array with the margins of the ``size`` models of group ``group`` (int column, from 0), when
        the models come in groups of that size.

        Terms are added in the order of the features, so rows with equal features have equal margins."""
        weights, intercepts = self.weights, self.intercepts

        def of_rows(features: pa.Array, group: pa.Array) -> pa.Array:
            chosen = group.to_numpy(zero_copy_only=False)
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), -1)
            total = np.zeros((len(chosen), size))
            for g in np.unique(chosen):
                mine, models = chosen == g, slice(g * size, (g + 1) * size)
                own, part = x[mine], np.zeros((mine.sum(), size))
                for j in range(x.shape[1]):
                    part += own[:, j, None] * weights[models, j]
                total[mine] = part + intercepts[models]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * size), pa.array(total.ravel()))

        return F.arrow_udf(of_rows, "array<double>")(F.col(features), group)


def spread(rows: RDD, folds: int | None = None) -> np.ndarray | None:
    """Per fold: rows, sums and sums of squares of every feature, stacked along the first axis.

    Without ``folds``, all rows count as one fold."""

    def part(matrices: Matrices) -> np.ndarray:
        x, _, fold = matrices
        of_fold = (fold == np.arange(folds)[:, None]).astype(float) if folds else np.ones((1, len(x)))
        return np.stack([of_fold @ np.ones_like(x), of_fold @ x, of_fold @ (x * x)])

    return summed(rows, part)


def mean_and_deviation(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, total, squares = sums
    mean = total / np.maximum(n, 1)
    variance = squares - n * mean**2
    variance[variance <= 1e-12 * squares] = 0
    return mean, np.sqrt(variance / np.maximum(n - 1, 1))


def _sparse_steps(curvature: np.ndarray, gradient: np.ndarray, at: np.ndarray, l1: np.ndarray, active: np.ndarray) -> np.ndarray:
    """For each model, the step d that minimizes gradient.d + d.curvature.d / 2 + sum(l1 * |at + d|),
    found one coordinate at a time for all models together."""
    step, slope = np.zeros_like(at), gradient.copy()
    bend = np.maximum(np.einsum("mjj->mj", curvature), 1e-12)
    for _ in range(MAX_SWEEPS):
        moved = 0.0
        for j in range(at.shape[1]):
            now = at[:, j] + step[:, j]
            aim = now - slope[:, j] / bend[:, j]
            new = np.sign(aim) * np.maximum(np.abs(aim) - l1[:, j] / bend[:, j], 0)
            change = np.where(active[:, j], new - now, 0)
            step[:, j] += change
            slope += change[:, None] * curvature[:, :, j]
            moved = max(moved, np.abs(change).max(initial=0))
        if moved < 1e-12:
            break
    return step


def fit_models(rows: DataFrame, plans: Sequence[ModelPlan]) -> LogisticModels:
    """Fit all ``plans`` to ``rows`` (features array<double>, label double 0/1, fold int from 0).

    ``rows`` is read once and kept as matrices for all passes.  A model whose folds hold no row
    gets zero weights.
    """
    folds = 1 + max(f for plan in plans for f in plan.folds)
    kept = matrices_of(rows.where(F.col("fold") < folds)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fitted(kept, plans, folds)
    finally:
        kept.unpersist()


def _fitted(rows: RDD, plans: Sequence[ModelPlan], folds: int) -> LogisticModels:
    sums = spread(rows, folds)
    width = sums.shape[2] if sums is not None else 1 + max(j for plan in plans for j in plan.features)
    if sums is None:
        return LogisticModels(np.zeros(len(plans)), np.zeros((len(plans), width)))
    # All models see the same standardized features; the penalties make up for the
    # difference between this common scale and each model's own.
    mean, deviation = mean_and_deviation(sums.sum(axis=1))
    scale = np.where(deviation > 0, deviation, 1)
    learns = np.array([[f in plan.folds for f in range(folds)] for plan in plans])
    counts = np.maximum(learns @ sums[0, :, 0], 1)
    active = np.zeros((len(plans), width + 1), dtype=bool)
    ridge, l1 = np.zeros((2, len(plans), width + 1))
    for m, plan in enumerate(plans):
        own = mean_and_deviation(sums[:, learns[m]].sum(axis=1))[1]
        active[m, list(plan.features)] = own[list(plan.features)] > 0
        active[m, width] = sums[0, learns[m], 0].sum() > 0
        ridge[m, :width] = plan.reg_param * (1 - plan.elastic_net_param) * (own / scale) ** 2
        l1[m, :width] = plan.reg_param * plan.elastic_net_param * own / scale

    def slopes(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per model: second derivatives with the gradient as one more row, and the loss."""

        def part(matrices: Matrices) -> np.ndarray:
            x, label, fold = matrices
            z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
            margin = z @ weights.T
            used = learns.T[fold]
            probability = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            out = np.zeros((len(weights), width + 2, width + 1))
            for m in range(len(weights)):
                curve = probability[:, m] * (1 - probability[:, m]) * used[:, m]
                out[m, :-1] = (z * curve[:, None]).T @ z
                out[m, -1] = ((probability[:, m] - label) * used[:, m]) @ z
            loss = (np.logaddexp(0, np.where(label[:, None] == 1, -margin, margin)) * used).sum(axis=0)
            return np.concatenate([out.ravel(), loss])

        total = summed(rows, part)
        found = total[: -len(weights)].reshape(len(weights), width + 2, width + 1) / counts[:, None, None]
        return found, total[-len(weights) :] / counts

    at = np.zeros((len(plans), width + 1))
    step, best = np.zeros_like(at), np.full(len(plans), np.inf)
    for _ in range(MAX_PASSES):
        found, loss = slopes(at + step)
        loss = loss + (ridge * (at + step) ** 2 / 2 + l1 * np.abs(at + step)).sum(axis=1)
        better = loss <= best + 1e-12
        # A step that went too far is halved; the others are taken.
        step[~better] /= 2
        at[better] += step[better]
        best[better] = loss[better]
        gradient = np.where(active, found[:, -1] + ridge * at, 0)
        # Distance of the slope from zero, or from what the L1 part allows.
        left = np.where(at != 0, np.abs(gradient + l1 * np.sign(at)), np.maximum(np.abs(gradient) - l1, 0))
        if better.all() and left.max() < GRADIENT_TOLERANCE:
            break
        curvature = found[:, :-1] + ridge[:, :, None] * np.eye(width + 1)
        sparse = l1.any(axis=1)
        for m in np.flatnonzero(better & ~sparse):
            use = np.flatnonzero(active[m])
            step[m] = 0
            step[m, use] = -np.linalg.lstsq(curvature[m][np.ix_(use, use)], gradient[m, use], rcond=None)[0]
        again = better & sparse
        if again.any():
            step[again] = _sparse_steps(curvature[again], gradient[again], at[again], l1[again], active[again])
    weights = at[:, :width] / scale
    return LogisticModels(at[:, width] - weights @ mean, weights)


def mean_losses(rows: DataFrame, models: LogisticModels) -> np.ndarray:
    """Mean log-loss of every model over ``rows`` (features, label, fold), in one pass."""

    def part(matrices: Matrices) -> np.ndarray:
        x, label, _ = matrices
        margin = x @ models.weights.T + models.intercepts
        sign = np.where(label == 1, -1, 1)[:, None]
        return np.append(np.logaddexp(0, sign * margin).sum(axis=0), len(x))

    total = summed(matrices_of(rows), part)
    return total[:-1] / total[-1] if total is not None else np.full(len(models.intercepts), np.nan)


def held_out_counts(rows: DataFrame, models: LogisticModels, folds: Sequence[int]) -> np.ndarray:
    """tn, fp, fn, tp of every model on the rows of its own fold in ``folds``, in one pass.

    A model predicts 1 when its margin is positive."""

    def part(matrices: Matrices) -> np.ndarray:
        x, label, fold = matrices
        held = fold[:, None] == np.asarray(folds)
        positive, truth = x @ models.weights.T + models.intercepts > 0, label[:, None] == 1
        return np.stack([(held & cell).sum(axis=0) for cell in (~truth & ~positive, ~truth & positive, truth & ~positive, truth & positive)], axis=1)

    total = summed(matrices_of(rows), part)
    return total if total is not None else np.zeros((len(folds), 4), dtype=int)
