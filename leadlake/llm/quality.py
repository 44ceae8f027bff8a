"""Quality classifier learned from trusted positives and unlabelled text.

Negatives need no labels: the risk of calling good text bad is measured on trusted positives,
and the risk of calling bad text good is what unlabelled text shows beyond the share that the
positives explain. That difference is a risk and so cannot be negative; training takes no
step that makes it so (the non-negative unbiased risk estimator).

The features describe a text's form in any language: how much of it is capitals, digits,
symbols, table bars or exclamations, and how often words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.tables import saved
from leadlake.llm.texts import find_words, slices, string_bytes, word_hashes

#: Characters counted per word, each group as one feature.
SYMBOL_GROUPS = ("!", "|", "$%&*#@^~", "<>{}[]\\/=+_", ".", ",;:", "\"'()-?")

N_FEATURES = 7 + len(SYMBOL_GROUPS)


class QualityModel(NamedTuple):
    """Weights of the standardised features; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def _shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each document."""
    words = find_words(data, offsets, lower=False)
    n = len(offsets) - 1
    kinds = np.zeros(256, np.uint8)
    kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 3
    for k, group in enumerate(SYMBOL_GROUPS, 4):
        kinds[list(group.encode())] = k
    letters = np.repeat(np.arange(n), np.diff(offsets)) * 16 + kinds[data]
    by_kind = np.bincount(letters, minlength=16 * n).reshape(n, 16)[:, : 4 + len(SYMBOL_GROUPS)]
    n_words = np.bincount(words.document, minlength=n)
    most = np.maximum(n_words, 1)
    hashes = word_hashes(words)
    again = (hashes[1:] == hashes[:-1]) & (words.document[1:] == words.document[:-1])
    repeated = np.bincount(words.document[1:][again], minlength=n)
    order = np.lexsort((hashes, words.document))
    hashes, document = hashes[order], words.document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    distinct = np.bincount(document[new], minlength=n)
    size = np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [
            np.sqrt(by_kind[:, 1:4] / size[:, None]),
            np.sqrt(by_kind[:, 4:] / most[:, None]),
            np.sqrt(repeated / most),
            np.log1p(distinct) / np.log1p(most),
            np.log1p(n_words),
            np.minimum(size / most, 40.0),
        ]
    )


def text_features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of features for each whole text; null counts as empty."""
    data, offsets = string_bytes(texts)
    rows = [np.zeros((0, N_FEATURES))]
    for first, last in slices(offsets):
        places = offsets[first : last + 1]
        rows.append(_shares(data[places[0] : places[-1]], places - places[0]))
    return np.concatenate(rows)


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and the features of every document's whole text, packed as doubles."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in text_features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features binary")


def _unpacked(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist())).reshape(-1, N_FEATURES)


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``measure`` over all rows: its result for the trusted rows, then that for the unlabelled ones.

    Spark adds up the tasks' results, so the driver gets one number for each place of the result.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(measure(np.zeros((0, N_FEATURES))))))
        for batch in batches:
            features, trusted = _unpacked(batch.column("features")), batch.column("trusted").to_numpy(False)
            total += [measure(features[trusted]), measure(features[~trusted])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "n"])

    sums = rows.mapInArrow(add, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * len(measure(np.zeros((0, N_FEATURES)))))
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return total.reshape(2, -1)


def _margins(features: np.ndarray, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The standardised features with a constant, and the model's log odds of each row."""
    x = np.column_stack([(features - model.mean) / model.scale, np.ones(len(features))])
    return x, np.clip(x @ model.weights, -30, 30)


def _risk_terms(features: np.ndarray, models: list[QualityModel]) -> np.ndarray:
    """For each model: the number of rows, their loss if called good, its slope, its curvature, and the features' sums."""
    terms = []
    for model in models:
        x, z = _margins(features, model)
        sure = 1 / (1 + np.exp(-z))
        curve = (x * (sure * (1 - sure))[:, None]).T @ x
        terms.append(np.concatenate([[len(x), np.logaddexp(0, z).sum()], x.T @ sure, curve.ravel(), x.sum(0)]))
    return np.concatenate(terms)


def fit_positive_unlabelled(rows: DataFrame, model: QualityModel, rounds: int = 20, penalty: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a logistic model over all rows with Newton's method.

    ``rows`` has features and trusted; ``model`` gives the prior and the first weights. With the logistic loss,
    the unbiased risk is convex. Every round reads the rows once and tries several lengths of the next step. It takes
    the longest of those that lower the risk and leave the part that stands for bad text non-negative.
    """
    width = N_FEATURES + 1
    ridge = np.append(np.full(N_FEATURES, penalty), 0.0)
    tried, least = [model], np.inf
    for _ in range(rounds):
        good, every = _total(rows, lambda features, tried=tried: _risk_terms(features, tried)).reshape(2, len(tried), -1)
        good, every = good / good[:, :1], every / every[:, :1]
        bad_risk = every[:, 1] - model.prior * good[:, 1]
        on_good = good[:, -width:]
        weights = np.array([each.weights for each in tried])
        risk = every[:, 1] - model.prior * (on_good * weights).sum(1) + (ridge * weights**2).sum(1) / 2
        allowed = np.flatnonzero((bad_risk >= 0) & (risk < least - 1e-7))
        if not len(allowed):
            break
        best = allowed[0]
        model, least = tried[best], risk[best]
        slope = every[best, 2 : 2 + width] - model.prior * on_good[best] + ridge * model.weights
        curve = every[best, 2 + width : -width].reshape(width, width) + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        tried = [model._replace(weights=model.weights - step / 4**k) for k in range(4)]
    return model


def estimate_prior(rows: DataFrame, model: QualityModel, bins: int = 1000, doubt: float = 0.1) -> float:
    """The share of good text among the unlabelled rows, from how the model ranks them and the trusted ones.

    The rows above any score hold at least as much good text as the trusted rows above it stand for. So the
    ratio of both shares bounds the prior from above, and is closest where hardly any bad text scores as high.
    That score is chosen with an allowance for chance, which is large where few rows lie above it.
    """

    def count(features: np.ndarray) -> np.ndarray:
        places = bins / (1 + np.exp(-_margins(features, model)[1]))
        return np.bincount(np.minimum(places.astype(int), bins - 1), minlength=bins).astype(float)

    above = np.cumsum(_total(rows, count)[:, ::-1], axis=1)
    n = above[:, -1:]
    good, every = above / n
    chance = np.sqrt(np.log(4 / doubt) / (2 * n)).sum()
    some = good > 0
    best = np.argmin((every[some] + chance) / good[some])
    return float(np.clip(every[some][best] / good[some][best], 0.01, 0.99))


def learn_quality(features: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model on all trusted positives and all documents, which count as unlabelled.

    ``features`` comes from document_features and is read once a round, so it should be a written table. ``labels`` has
    doc_id and quality. Positives are the documents labelled 1; all other labels are ignored, and the share of
    good text is estimated. Repeated labels count once, repeated documents each time, and a null id has no
    label. Without positives or documents there is no model.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    trusted = saved(features.join(good, "doc_id", "left_semi").select("features"), "trusted")
    rows = trusted.withColumn("trusted", F.lit(True)).union(features.select("features", F.lit(False)))
    sums = _total(rows, lambda x: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    if not sums[:, 0].all():
        return None
    _, mean, square = np.split(sums[1] / sums[1, 0], [1, 1 + N_FEATURES])
    scale = np.sqrt(np.maximum(square - mean**2, 1e-12))
    start = QualityModel(mean, scale, np.zeros(N_FEATURES + 1), 0.5)
    prior = estimate_prior(rows, fit_positive_unlabelled(rows, start, rounds=6))
    return fit_positive_unlabelled(rows, start._replace(prior=prior))


def _scores(features: np.ndarray, model: QualityModel | None) -> np.ndarray:
    """The model's probability that each text is good; 0.5 for all without a model."""
    if model is None:
        return np.full(len(features), 0.5)
    return 1 / (1 + np.exp(-_margins(features, model)[1]))


def quality_scores(features: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score of every row of document_features; null and empty texts have one and the same score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(_unpacked(batch.column("features")), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel | None, least: float = 0.3) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns; repeated rows share their fate."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(text_features(batch.column(place)), model) >= least))

    return docs.mapInArrow(keep, docs.schema)
