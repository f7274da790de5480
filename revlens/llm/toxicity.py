"""Toxicity by a classifier chain of linear models.

Categories are predicted one after the other. Every later model also sees the
probabilities of the earlier categories; in training these come from models
that were fitted without the row in question, so that the chain learns from
predictions as good as it will meet later. Texts are described by the words
and word beginnings they contain, whole texts throughout.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

SAMPLE = 20_000          # labelled documents that the chain is fitted on
FEATURES = 200           # words and word beginnings kept per category
LEAST_TEXTS = 5          # a feature must occur in so many sampled texts
FOLDS = 3
_WORD = re.compile(r"[^\W\d_]+")

#: Categories in chain order, each with the label column it is read from and the value that counts as positive.
CATEGORIES = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}


def features(text: str | None) -> set[str]:
    """Words of a whole text in lower case, and their first four letters marked with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:4]}*" for w in words if len(w) > 4}


@dataclass
class Link:
    """One model of the chain: weights of features and of the earlier categories."""

    category: str
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    earlier: list[float] = field(default_factory=list)


def score(chain: list[Link], text: str | None) -> list[float]:
    """Probability of every category, in chain order."""
    present, known = features(text), []
    for link in chain:
        z = link.bias + sum(w * p for w, p in zip(link.earlier, known, strict=True))
        z += sum(link.weights[f] for f in sorted(present & link.weights.keys()))
        known.append(1 / (1 + math.exp(-max(-500.0, min(500.0, z)))))
    return known


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([batch.column(c).to_pylist() for c in CATEGORIES]).reshape(len(CATEGORIES), -1)
        counts: dict[tuple[int, str], np.ndarray] = {}
        for i, (fold, text) in enumerate(zip(batch.column("fold").to_pylist(), batch.column("text"), strict=True)):
            one = np.append(marks[:, i], 1)
            for f in features(text.as_py()):
                known = counts.get((fold, f))
                counts[fold, f] = one if known is None else known + one
        table = {"fold": [fold for fold, _ in counts], "feature": [f for _, f in counts]}
        sums = np.array(list(counts.values()), np.int64).reshape(-1, len(CATEGORIES) + 1)
        yield pa.RecordBatch.from_pydict(table | {c: sums[:, k] for k, c in enumerate([*CATEGORIES, "n"])})


def _telling_features(counts: DataFrame, totals: DataFrame, held_out: int | None = None) -> list[str]:
    """The features whose share of positive texts lies furthest from the rest, for each category.

    `counts` has texts by fold and feature, `totals` by fold. Labels of the fold
    that is held out play no part.
    """
    seen = F.lit(True) if held_out is None else F.col("fold") != held_out
    n_texts, *positives = totals.where(seen).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ["n", *CATEGORIES]]).first()
    summed = counts.where(seen).groupBy("feature").agg(*[F.sum(c).alias(c) for c in ["n", *CATEGORIES]]).where(F.col("n") >= LEAST_TEXTS)
    gaps = []
    for category, positive in zip(CATEGORIES, positives, strict=True):
        share, rate = F.col("n") / n_texts, positive / max(n_texts, 1)
        gaps.append(F.abs(F.col(category) - F.col("n") * rate) / F.sqrt(F.col("n") * (1 - share) + 1))
    return sorted({r[0] for gap in gaps for r in summed.orderBy(gap.desc(), "feature").limit(FEATURES).collect()})


def _describe(examples: DataFrame, names: list[str]) -> DataFrame:
    """The examples with `x`, which says of each named feature whether the text has it."""
    place = {name: i for i, name in enumerate(names)}
    others = [c for c in examples.columns if c != "text"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(place)))
            for i, text in enumerate(batch.column("text")):
                rows[i, [place[f] for f in features(text.as_py()) & place.keys()]] = 1
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in others} | {"x": pa.array(list(rows), pa.list_(pa.float64()))})

    types = dict(examples.dtypes)
    described = examples.select(*others, "text").mapInArrow(describe, "".join(f"{c} {types[c]}, " for c in others) + "x array<double>")
    return materialize(described.coalesce(6), "described")


def count_features(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts and positive texts of each category, by fold and feature, and by fold."""
    sums = [F.sum(c).alias(c) for c in ["n", *CATEGORIES]]
    counts = examples.select("fold", "text", *CATEGORIES).mapInArrow(
        _count_features, "fold long, feature string, " + ", ".join(f"{c} long" for c in [*CATEGORIES, "n"])).groupBy("fold", "feature").agg(*sums)
    return materialize(counts, "features"), materialize(examples.withColumn("n", F.lit(1)).groupBy("fold").agg(*sums), "totals")


def unseen_examples(examples: DataFrame, counts: DataFrame, totals: DataFrame) -> list[DataFrame]:
    """The examples once for each fold, described by features that were chosen without that fold's labels."""
    return [_describe(examples, _telling_features(counts, totals, k)) for k in range(FOLDS)]


def fit_chain(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Link]:
    """Fit the chain on at most `sample` labelled documents, chosen by a hash of their ids.

    A category whose sampled labels are all alike gets that constant as its
    probability; without labels every probability is 0.
    """
    marks = [F.coalesce((F.col(column) == value).cast("int"), F.lit(0)).alias(c) for c, (column, value) in CATEGORIES.items()]
    picked = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).alias(c) for c, _ in CATEGORIES.values()]).select(
        F.col("doc_id").cast("long").alias("_id"), *marks).orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = documents.select(F.col("doc_id").cast("long").alias("_id"), "text")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "_id"), F.lit(FOLDS)).cast("int")
    examples = materialize(texts.join(F.broadcast(picked), "_id").withColumn("fold", fold), "examples")      # at most `sample` short rows
    if not examples.take(1):
        return [Link(c, bias=-math.inf, earlier=[0.0] * i) for i, c in enumerate(CATEGORIES)]
    counts, totals = count_features(examples)
    names = _telling_features(counts, totals)
    known, unseen = _describe(examples, names), unseen_examples(examples, counts, totals)
    chain, earlier = [], []
    for category in CATEGORIES:
        weights, bias = _fit(known, category, earlier)
        chain.append(Link(category, bias, {n: float(w) for n, w in zip(names, weights, strict=False) if w},
                          [float(w) for w in weights[len(names):]]))
        if category != list(CATEGORIES)[-1]:
            guesses = materialize(held_out_guesses(unseen, category, earlier), "held-out")
            known, *unseen = [rows.join(F.broadcast(guesses), "_id") for rows in [known, *unseen]]       # at most `sample` short rows
            earlier.append(f"p_{category}")
    return chain


def held_out_guesses(unseen: list[DataFrame], category: str, earlier: list[str]) -> DataFrame:
    """Probability of a category for every example, as `_id` and `p_<category>`, by a model fitted on the other folds."""
    parts = [_predict(rows.where(F.col("fold") == k), *_fit(rows.where(F.col("fold") != k), category, earlier), category, earlier)
             for k, rows in enumerate(unseen)]
    guesses = parts[0]
    for part in parts[1:]:
        guesses = guesses.unionAll(part)
    return guesses.groupBy("_id").agg(F.first(f"p_{category}").alias(f"p_{category}"))


def _inputs(earlier: list[str]) -> Column:
    return F.concat("x", F.array(*earlier)) if earlier else F.col("x")


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of a category on features and earlier probabilities."""
    # Only the driver fits; workers that score texts need not load this package.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    size, n, positive = rows.agg(F.max(F.size(_inputs(earlier))), F.count("*"), F.sum(category)).first()
    if not n or positive in (0, n):
        return np.zeros(size or 0), math.inf if n and positive == n else -math.inf
    model = LogisticRegression(featuresCol="v", labelCol="y", regParam=1e-4, maxIter=40).fit(
        rows.select(array_to_vector(_inputs(earlier)).alias("v"), F.col(category).cast("double").alias("y")))
    return model.coefficients.toArray(), float(model.intercept)


def _predict(rows: DataFrame, weights: np.ndarray, bias: float, category: str, earlier: list[str]) -> DataFrame:
    """The model's probability for every row, as `_id` and `p_<category>`."""
    z: Column = F.aggregate(F.zip_with(_inputs(earlier), F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w),
                            F.lit(0.0), lambda a, x: a + x) if len(weights) else F.lit(0.0)
    return rows.select("_id", (1 / (1 + F.exp(-(z + F.lit(max(-500.0, min(500.0, bias))))))).alias(f"p_{category}"))


def score_documents(documents: DataFrame, chain: list[Link]) -> DataFrame:
    """Probability of every category for every document.

    Returns `doc_id`, one column `p_<category>` each, and `toxic` (probability
    of the last category at least 0.5). NULL and empty texts are scored as
    texts without words. Other columns are ignored.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([score(chain, t.as_py()) for t in batch.column("text")]).reshape(-1, len(chain))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{
                f"p_{link.category}": rows[:, i] for i, link in enumerate(chain)}, "toxic": rows[:, -1] >= 0.5})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rate, "doc_id long, " + ", ".join(f"p_{link.category} double" for link in chain) + ", toxic boolean")


def acceptable_documents(documents: DataFrame, chain: list[Link]) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score(chain, t.as_py())[-1] < 0.5 for t in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
