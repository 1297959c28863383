"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is estimated from toxic and one from ordinary labelled texts. As
Kneser-Ney smoothing has it, a word counts by the number of different words it
follows, not by how often it occurs, so copied texts and repeated lines add
nothing. The discounts are estimated from the counts. What they take goes to a
backoff distribution that both models share: the word counts of the whole
corpus. Words with few contexts in a class are left to the backoff altogether,
so a rare expression gets about the same probability from both models.

Toxic texts are ordinary for the most part. So the toxic likelihood of a text
lets each word come from the toxic model with a small probability and from the
ordinary one otherwise. A text's evidence is the log ratio of its toxic and its
ordinary likelihood, normalised by length, which a logistic curve turns into a
score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import labelled_sample, stored

#: Words with fewer contexts in a class get its backoff probability only.
LEAST_CONTEXTS = 3
#: Share of a toxic text's words that the toxic model accounts for.
TOXIC_SHARE = 0.01
#: Labelled texts per class that the models are estimated from.
ROWS_PER_CLASS = 6000
#: Weight of a toxic text against an ordinary one when the score curve is fitted.
TOXIC_WEIGHT = 2.0

#: Distinct words that a task counts before it passes the counts on.
_WORDS_HELD = 300_000
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@dataclass
class ClassModel:
    """Kneser-Ney probabilities of one class, given the shared backoff."""

    contexts: dict[str, int]
    total: int
    discount: float

    @classmethod
    def from_counts(cls, contexts: dict[str, int], total: int, once: int, twice: int, thrice: int, four: int) -> ClassModel:
        """From the words with enough contexts, the contexts of all words, and
        the numbers of words that have one to four contexts."""
        kept = once / max(once + 2 * twice, 1)
        discount = 3 - 4 * kept * four / max(thrice, 1)
        return cls(contexts, max(total, 1), min(max(discount, 0.5), 2.5))

    @property
    def backoff(self) -> float:
        """Probability that the discounts and the rare words leave to the backoff."""
        return max(1 - sum(n - self.discount for n in self.contexts.values()) / self.total, 1 / self.total)

    def probabilities(self, shared: dict[str, float]) -> dict[str, float]:
        """Probability of each word in ``shared``, which has its backoff probability."""
        backoff = self.backoff
        return {
            w: max(self.contexts.get(w, 0) - self.discount, 0) / self.total + backoff * p
            for w, p in shared.items()
        }


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of every word, and the slope and constant of the score curve."""

    ratio: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    curve: tuple[float, float] = (0.0, -30.0)

    @classmethod
    def from_classes(cls, toxic: ClassModel, ordinary: ClassModel, shared: dict[str, float]) -> ToxicityModel:
        def log_ratio(of_toxic: float, of_ordinary: float) -> float:
            return float(np.log1p(TOXIC_SHARE * (of_toxic / of_ordinary - 1)))

        p, q = toxic.probabilities(shared), ordinary.probabilities(shared)
        return cls({w: log_ratio(p[w], q[w]) for w in shared}, log_ratio(toxic.backoff, ordinary.backoff))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Log ratio of the two likelihoods a word; 0 for texts without words."""
        out = np.zeros(len(texts))
        for k, text in enumerate(texts):
            words = words_of(text)
            if words:
                out[k] = sum(map(self.ratio.get, words, repeat(self.other))) / len(words)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        slope, constant = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.evidence(texts) + constant, -30, 30)))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word, n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
                if len(held) > _WORDS_HELD:
                    yield pd.DataFrame(held.items(), columns=["word", "n"], dtype=object)
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"], dtype=object)

    texts = documents.where("text is not null").select("text")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halved(sample: DataFrame) -> DataFrame:
    half = (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).cast("int").alias("half")
    return sample.select(half, "label", "text")


def _context_counts(sample: DataFrame) -> DataFrame:
    """In how many contexts each word occurs: ``part, label, word, n``.

    Parts 0 and 1 are the halves of the sample, part 2 is all of it.
    """

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (half, label), own in batch.groupby(["half", "label"]):
                found = set()
                for text in own["text"]:
                    words = words_of(text)
                    found.update(zip(["", *words], words))
                yield pd.DataFrame(found, columns=["before", "word"], dtype=object).assign(half=half, label=label)

    return (
        _halved(sample)
        .mapInPandas(pairs, "half int, label int, before string, word string")
        .select(F.explode(F.array("half", F.lit(2))).alias("part"), "label", "before", "word")
        .distinct()
        .groupBy("part", "label", "word")
        .agg(F.count("*").alias("n"))
    )


def _class_models(contexts: DataFrame, corpus: DataFrame) -> list[ToxicityModel]:
    """A model from each half of the sample, and one from all of it."""
    sizes = contexts.groupBy("part", "label").agg(
        F.sum("n").alias("total"), *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    )
    size = {(r.part, r.label): r[2:] for r in sizes.collect()}
    occurrences = corpus.agg(F.sum("n")).first()[0] or 1
    # The sample is bounded, and so are its words.
    known = contexts.where(F.col("n") >= LEAST_CONTEXTS).join(corpus.withColumnRenamed("n", "occurs"), "word")
    known = known.toPandas()
    out = []
    for part in (0, 1, 2):
        own = known[known["part"] == part]
        shared = dict(zip(own["word"], own["occurs"] / occurrences))
        toxic, ordinary = (
            ClassModel.from_counts(dict(zip(rows["word"], rows["n"])), *size.get((part, label), (0,) * 5))
            for label, rows in ((1, own[own["label"] == 1]), (0, own[own["label"] == 0]))
        )
        out.append(ToxicityModel.from_classes(toxic, ordinary, shared))
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a ridge logistic regression, by Newton steps."""
    scale = max(float(x.std()), 1e-9)
    x = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.where(y == 1, TOXIC_WEIGHT, 1.0)
    ridge = np.diag([1.0, 1e-6])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.clip(np.linalg.solve(hessian, x.T @ (weight * (y - p)) - ridge @ w), -2, 2)
    return float(w[0] / scale), float(w[1])


def fit(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out_fold: int = 2,
    rows_per_class: int = ROWS_PER_CLASS,
) -> ToxicityModel:
    """Estimate both class models, the shared backoff and the score curve.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows whose id falls in
    ``held_out_fold`` are not used. The class models use at most
    ``rows_per_class`` labelled texts of each class; the backoff counts cover
    all documents, in a table that grows with them. The curve is fitted on
    evidence that each half of the sample gets from the other half's counts.
    Without labelled texts of both classes every score is 0.
    """
    sample = labelled_sample(documents, labels, "toxic", folds, held_out_fold, rows_per_class)
    contexts = stored(_context_counts(sample), "word-contexts")
    *halves, model = _class_models(contexts, stored(word_counts(documents), "corpus-words"))
    sent = sample.sparkSession.sparkContext.broadcast(halves)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, part in batch.groupby("half"):
                found = sent.value[1 - half].evidence(part["text"].tolist())
                yield pd.DataFrame({"x": found, "y": part["label"].to_numpy()})

    rows = _halved(sample).mapInPandas(evidence, "x double, y int").toArrow().to_pandas()
    if rows["y"].nunique() == 2:
        model.curve = _logistic(rows["x"].to_numpy(), rows["y"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel, documents: DataFrame) -> Column:
    """Column with the toxicity score (0 to 1) of the whole text; null text is empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(texts.tolist()))

    return score(F.coalesce(documents["text"], F.lit("")))
