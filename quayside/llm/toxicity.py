"""Toxicity: a factorization machine over hashed terms.

A text's terms are its distinct words and their leading four and five letters, which carry insults
over to inflected forms. Terms are hashed; the ones whose presence differs between toxic and clean
training documents become features. The machine adds to each feature's weight an interaction
for every pair of features, a product of short vectors, so that a pair such as an insult and a
group can weigh more than its parts.

Defined results: texts are read whole, however long; a null or empty text has no terms and gets the model's base score; repeated rows get
equal scores; extra columns are kept or ignored; without labelled rows of both classes every score is 0
(nothing is rejected); an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import id_remainder, labelled_sample, stored, table

TRAINING_ROWS = 20_000   # most labelled documents that the model is fitted on
MAX_FEATURES = 1_024     # most hashed terms that the model weighs
BUCKETS = 1 << 22
WORD = re.compile(r"\w+")
REMEMBERED = 500_000     # words whose features a task keeps at hand


def word_terms(word: str) -> list[int]:
    """Hash buckets of a word and of its leading four and five letters."""
    forms = [word] + [f"{word[:n]}*" for n in (4, 5) if len(word) >= n]
    return [zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for f in forms]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def hashed_terms(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted({t for w in set(WORD.findall(x.lower())) for t in word_terms(w)}) for x in texts])


@dataclass(frozen=True)
class FactorizationMachine:
    features: dict[int, int]  # hash bucket to row of the weights
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, active: list[int]) -> float:
        """Probability of label 1 for a document with these feature rows."""
        v = self.factors[active]
        pairs = 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[active].sum() + pairs, -500, 500))))


def _train(docs: list[np.ndarray], labels: np.ndarray, size: int, factors: int = 4, epochs: int = 20,
           rate: float = 0.1, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Minibatch Adagrad on the logistic loss. Column 0 of the parameters holds the weights."""
    rng = np.random.default_rng(7)
    p = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.01, (size, factors))])
    seen, bias, bias_seen = np.full_like(p, 1e-6), 0.0, 1e-6
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 256)):
            ids = np.concatenate([docs[i] for i in part])
            doc = np.repeat(np.arange(len(part)), [len(docs[i]) for i in part])
            x = p[ids]
            total = np.stack([np.bincount(doc, c, len(part)) for c in x.T], 1)
            squares = np.bincount(doc, (x[:, 1:] ** 2).sum(1), len(part))
            margin = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            slope = total[doc] - x
            slope[:, 0] = 1
            grad = np.stack([np.bincount(ids, c, size) for c in (error[doc, None] * slope).T], 1)
            grad += decay * p * (grad != 0)
            seen, bias_seen = seen + grad ** 2, bias_seen + error.sum() ** 2
            p, bias = p - rate * grad / np.sqrt(seen), bias - rate * error.sum() / np.sqrt(bias_seen)
    return bias, p[:, 0], p[:, 1:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS,
                 max_features: int = MAX_FEATURES) -> FactorizationMachine | None:
    """Fit on at most ``limit`` labelled documents; None without rows of both classes. Spark counts
    the terms; the driver gets the chosen terms and, per sampled document, which of them it has."""
    sample = stored(labelled_sample(docs, labels, "toxic", limit)
                    .select("label", hashed_terms("text").alias("terms"))
                    .withColumn("row", F.monotonically_increasing_id()), "toxicity-terms")
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < n:
        return None
    rate = positive / n
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic"))
    # The score test of independence between a term's presence and the label.
    test = ((F.col("toxic") - F.col("n") * rate) ** 2) / (F.col("n") * (1 - F.col("n") / (n + 1)) * rate * (1 - rate))
    chosen = counts.where(F.col("n") >= 3).withColumn("test", test).where("test > 12").orderBy(F.desc("test"), "term")
    features = {r["term"]: i for i, r in enumerate(chosen.limit(max_features).collect())}
    if not features:
        return FactorizationMachine({}, float(np.log(rate / (1 - rate))), np.zeros(0), np.zeros((0, 1)))
    wanted = F.array(*map(F.lit, sorted(features)))
    rows = sample.select("label", F.array_intersect("terms", wanted).alias("terms")).collect()
    active = [np.array([features[t] for t in r["terms"]], int) for r in rows]
    bias, weights, factors = _train(active, np.array([r["label"] for r in rows], float), len(features))
    return FactorizationMachine(features, bias, weights, factors)


def toxicity_scorer(model: FactorizationMachine | None) -> Callable:
    """A column function from text to the score, 0 to 1."""
    known: dict[str, tuple[int, ...]] = {}

    def rows_of(word: str) -> tuple[int, ...]:
        if word not in known:
            if len(known) >= REMEMBERED:
                known.clear()
            known[word] = tuple(model.features[t] for t in word_terms(word) if t in model.features)
        return known[word]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.zeros(len(texts)))
        return pd.Series([model.score(sorted({r for w in set(WORD.findall((t or "").lower())) for r in rows_of(w)}))
                          for t in texts], dtype="float64")

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    score = toxicity_scorer(fit_toxicity(docs, table(spark, tables_dir, "labels")))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
