"""Text quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the pooled variances in each class covariance.
SHRINKAGE = 0.1
#: Scores from here on count as good quality.
THRESHOLD = 0.3
_GROUPS = tuple(
    s.encode() for s in (string.ascii_uppercase, string.digits, ".,;:?", "!", "#*$%&", "|<>{}[]=_~^\\")
)


def statistics(text: str | None) -> np.ndarray:
    """Statistics of one text, transformed so that their spread is even over short and long texts."""
    text = text or ""
    raw, tokens, lines = text.encode(), text.split(), text.split("\n")
    size, n = len(raw) + 1, len(tokens) + 1
    shares = [(size - 1 - len(raw.translate(None, group))) / size for group in _GROUPS]
    return np.array(
        [
            np.log(n),
            np.log((len(text) + 1) / n),
            np.log((len(set(tokens)) + 1) / n),
            np.log((len(set(zip(tokens, tokens[1:]))) + 2) / (n + 1)),
            np.log(len(lines) / n),
            np.sqrt(1 - len(set(lines)) / len(lines)),
            *np.sqrt(shares),
        ]
    )


@dataclass(frozen=True)
class Discriminant:
    """One Gaussian for each label; ``factors`` are inverted Cholesky factors of the covariances."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        away = np.einsum("cij,ncj->nci", self.factors, rows[:, None, :] - self.means)
        logs = self.offsets - 0.5 * (away**2).sum(axis=2)
        # tempered by the number of statistics, which are not independent of each other
        return 1 / (1 + np.exp(-np.clip((logs[:, 1] - logs[:, 0]) / rows.shape[1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit the discriminant to all documents (``doc_id``, ``text``) with a label (``doc_id``, ``quality``).

    Spark sums the moments of both classes, so any number of labels can be used and only one
    small matrix for each class reaches the driver. Rows with a null id or label are ignored.
    Returns None if one of the labels 0 and 1 is missing.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([np.append(statistics(t), 1.0) for t in texts])

    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # the texts are reduced to statistics before the join, so none of them is shuffled
    rows = docs.select("doc_id", measured("text").alias("x")).join(known, "doc_id")
    size = len(statistics(""))
    cells = [(i, j) for i in range(size + 1) for j in range(i + 1)]
    sums = rows.groupBy("quality").agg(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in cells)).collect()
    if len(sums) < 2:
        return None
    total = np.zeros((2, size + 1, size + 1))
    for quality, *values in sums:
        for (i, j), value in zip(cells, values):
            total[quality, i, j] = total[quality, j, i] = value
    counts = total[:, size, size]
    means = total[:, size, :size] / counts[:, None]
    spread = total[:, :size, :size] / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
    pooled = np.einsum("c,cii->i", counts / counts.sum(), spread) + 1e-6
    factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * np.diag(pooled))
    offsets = np.log(counts / counts.sum()) - np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), offsets)


def quality_score(text: Column, model: Discriminant | None) -> Column:
    """Score texts from 0 to 1; higher means label 1 is likelier.

    Null texts count as empty ones, which are scored like any other. Without a model every
    text gets 1.0, so nothing is rejected for want of labels.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text)
