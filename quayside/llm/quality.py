"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Every document is reduced to a short vector of transformed statistics (word lengths, shares of
symbols, capitals and digits, repetition). Each class is a Gaussian whose covariance is shrunk
towards the pooled one and towards its own diagonal; the score is the posterior probability of
the good class from the difference of the two log densities, each a Mahalanobis distance through a
Cholesky factor that is computed once.

Defined results: texts are read whole, however long; a null or empty text gets the statistics of an empty document; repeated rows get
equal scores; extra columns are kept or ignored; without labelled rows of both classes every score is 1
(nothing is rejected); an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import id_remainder, labelled_sample, table

TRAINING_ROWS = 40_000  # most labelled documents that the class moments are taken from
KEEP_AT = 0.3           # score from which a document counts as good
SPACE = b" \t\n\r\x0b\x0c"


def _byte_class(members: bytes) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(members)] = 1
    return mask


# One row of 0/1 flags per kind of byte; a product with a document's byte histogram counts them all.
BYTE_KINDS = np.stack([_byte_class(x) for x in (
    SPACE, b"\n", string.ascii_uppercase.encode(), string.ascii_lowercase.encode(), string.digits.encode(),
    b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))])


def document_statistics(text: str) -> np.ndarray:
    """Twelve transformed statistics of a whole text. Every share is drawn towards a usual value by
    a few pseudo-counts, so that a text of three words doesn't look odd by chance."""
    data = text.encode("utf-8", "replace")
    space, lines, upper, lower, digits, points, symbols, accents = (
        BYTE_KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256))
    words = data.split()
    n_words, n_bytes = len(words), len(data) - space
    doubled = sum(a == b for a, b in zip(words, words[1:]))

    def share(part: float, whole: float, usual: float, pseudo: float) -> float:
        return np.log((part + usual * pseudo) / (whole + pseudo))

    return np.array([
        np.log(n_words + 20),
        np.log((n_bytes + 120) / (n_words + 20)),
        share(lines, n_words, 0.03, 50),
        share(upper, n_bytes, 0.03, 100),
        share(lower, n_bytes, 0.9, 100),
        share(digits, n_bytes, 0.01, 100),
        share(points, n_bytes, 0.03, 100),
        share(symbols, n_bytes, 0.005, 100),
        share(accents, n_bytes, 0.05, 100),
        np.log((len(set(words)) + 20) / (n_words + 20)) / np.log(n_words + 20),
        share(doubled, n_words, 0.02, 50),
        share(len(set(data.split(b"\n"))), lines + 1, 1, 10),
    ])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: log prior, mean, Cholesky factor of the covariance and its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row."""
        bad, good = (prior - 0.5 * logdet - 0.5 * (np.linalg.solve(factor, (x - mean).T) ** 2).sum(0)
                     for prior, mean, factor, logdet in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _moments(batches):
    """Per class: row count, sums and outer products of the statistics in one partition."""
    size = len(document_statistics(""))
    total = np.zeros((2, 1 + size + size * size))
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            x = document_statistics(text)
            total[label] += np.concatenate([[1.0], x, np.outer(x, x).ravel()])
    yield pd.DataFrame({"label": [0, 1], "sums": list(total)})


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS,
                shrink_pooled: float = 0.1, shrink_diagonal: float = 0.1) -> QuadraticDiscriminant | None:
    """Fit on at most ``limit`` labelled documents; None without rows of both classes. Only sums come
    to the driver: one vector per class and partition."""
    sample = labelled_sample(docs, labels, "quality", limit)
    rows = sample.mapInPandas(_moments, "label int, sums array<double>").collect()
    sums = [np.sum([r["sums"] for r in rows if r["label"] == k] or [[0.0]], axis=0) for k in (0, 1)]
    if min(s[0] for s in sums) < 2:
        return None
    size = len(document_statistics(""))
    means = [s[1:size + 1] / s[0] for s in sums]
    scatters = [s[size + 1:].reshape(size, size) - s[0] * np.outer(m, m) for s, m in zip(sums, means)]
    n = sum(s[0] for s in sums)
    pooled = sum(scatters) / n
    classes = []
    for s, mean, scatter in zip(sums, means, scatters):
        own = scatter / s[0]
        weight = max(shrink_pooled, min(1.0, size / s[0]))  # a small class leans on the pooled estimate
        cov = (1 - weight) * own + weight * pooled
        cov = (1 - shrink_diagonal) * cov + shrink_diagonal * np.diag(np.diag(cov)) + 1e-4 * np.eye(size)
        factor = np.linalg.cholesky(cov)
        classes.append((float(np.log(s[0] / n)), mean, factor, float(2 * np.log(np.diag(factor)).sum())))
    return QuadraticDiscriminant(tuple(classes))


def quality_scorer(model: QuadraticDiscriminant | None) -> Callable:
    """A column function from text to the score, 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(np.ones(len(texts)))
        return pd.Series(model.score(np.stack([document_statistics(t or "") for t in texts])))

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_scorer(fit_quality(docs, table(spark, tables_dir, "labels")))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int")))
