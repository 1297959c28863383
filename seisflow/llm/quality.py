"""Quality scores from a generalised additive model with pairwise interactions.

A text becomes a few numbers: shares of capitals, digits, symbols and
repeated words, line and word lengths. Boosting goes round the features in
turn and fits a shallow tree to what is still unexplained, first one feature
at a time, then the pairs of features that explain most of the rest. As every
tree sees one feature or one pair only, all trees of a feature add up to one
lookup table over its bins: the model is a handful of small tables, and
scoring is a sum of table entries. Each table can be read and checked by eye.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import labelled_sample

FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "repeats_in_a_row",
    "distinct_lines",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "stops",
    "spaces",
    "non_ascii",
)
#: Labelled texts per class that the model is fitted on.
ROWS_PER_CLASS = 10_000
BINS = 32
PAIRS = 6
ROUNDS = 150
RATE = 0.1

_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!?",
    "stops": b".,;:",
    "spaces": b" \t\n\r",
}
_BYTE_KINDS = np.zeros((256, len(_KINDS) + 1))
for _i, _chars in enumerate(_KINDS.values()):
    _BYTE_KINDS[list(_chars), _i] = 1
_BYTE_KINDS[128:, -1] = 1


def text_features(text: str) -> list[float]:
    """The numbers in :data:`FEATURES` for one whole text; defined for empty text too."""
    words = text.split()
    n = max(len(words), 1)
    lines = [x for x in text.split("\n") if x]
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(data, minlength=256) @ _BYTE_KINDS / max(len(data), 1)
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        same / n,
        len(set(lines)) / max(len(lines), 1),
        *shares.tolist(),
    ]


def _feature_rows(texts: list[str]) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(len(texts), len(FEATURES))


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a row of bins; place 0 is no split."""
    if len(grad) < 2:
        return 0.0, 0
    g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    total_g, total_h = grad.sum(), hess.sum()
    gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1 if gain[at] > 0 else 0


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of every bin of a tree of ``depth`` splits over one feature."""
    at = _best_cut(grad, hess)[1] if depth else 0
    if not at:
        return np.full(len(grad), grad.sum() / (hess.sum() + 1))
    return np.concatenate(
        [_tree(grad[:at], hess[:at], depth - 1), _tree(grad[at:], hess[at:], depth - 1)]
    )


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """The same over a grid of two features: one split of the first, then each
    part by the second."""
    at = _best_cut(grad.sum(axis=1), hess.sum(axis=1))[1]
    out = np.empty_like(grad)
    for rows in (slice(0, at), slice(at, None)) if at else (slice(None),):
        out[rows] = _tree(grad[rows].sum(axis=0), hess[rows].sum(axis=0), 1)
    return out


@dataclass
class QualityModel:
    """Bin edges and lookup tables; ``base`` is the log odds before any table."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)]
        return np.column_stack(columns) if columns else np.zeros((len(x), 0), int)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            z += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            z += table[b[:, i], b[:, j]]
        return z

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(_feature_rows(texts)), -30, 30)))


def fit_tables(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the tables to feature rows ``x`` and classes ``y`` (0 or 1).

    With one class only, or no rows, the model is a constant.
    """
    rate = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(float(np.log(rate / (1 - rate))))
    if len(np.unique(y)) < 2:
        return model
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    b, z = model.bins(x), np.full(len(y), model.base)
    sizes = [len(t) for t in model.tables]

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            grad, hess = (np.bincount(b[:, i], v, sizes[i]) for v in rest())
            step = RATE * _tree(grad, hess)
            table += step
            z += step[b[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell, shape = b[:, i] * sizes[j] + b[:, j], (sizes[i], sizes[j])
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in rest())

    def gain(pair: tuple[int, int]) -> float:
        grad, hess = grid(*pair)
        return float((_pair_tree(grad, hess) * grad).sum())

    chosen = sorted(itertools.combinations(range(len(sizes)), 2), key=gain, reverse=True)[:PAIRS]
    model.pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            step = RATE * _pair_tree(*grid(i, j))
            table += step
            z += step[b[:, i], b[:, j]]
    return model


def fit(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = 5,
    held_out_fold: int = 0,
    rows_per_class: int = ROWS_PER_CLASS,
) -> QualityModel:
    """Fit the model to labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    Rows whose id falls in ``held_out_fold`` are not used, and of the rest at
    most ``rows_per_class`` of each class. Only the features of those texts
    reach the driver. Without labels of both classes the score is a constant.
    """
    sample = labelled_sample(documents, labels, "quality", folds, held_out_fold, rows_per_class)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(_feature_rows(batch["text"].tolist()), columns=FEATURES)
            yield found.assign(label=batch["label"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int, doc_id long"
    rows = sample.mapInPandas(features, schema).toArrow().to_pandas().sort_values("doc_id")
    return fit_tables(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float))


def quality_score(model: QualityModel, documents: DataFrame) -> Column:
    """Column with the quality score (0 to 1) of the whole text; null text is empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.score(texts.tolist()))

    return score(F.coalesce(documents["text"], F.lit("")))
