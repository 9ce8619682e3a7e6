"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the words of
a text and the probabilities of the categories before its own. In training
those probabilities come from models that have not seen the text (out of
fold), so that a later model learns to trust them only as far as they deserve.

Models are fitted on a bounded sample of labelled texts; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from eventide.llm.tables import bounded_batches
from eventide.llm.words import slices, word_codes

#: Weights of a model; words share one by the low bits of their code.
FEATURES = 1 << 18
#: Labelled texts that a chain is fitted on at most.
LABELLED_ROWS = 12_000
FOLDS = 3
#: A model uses the words whose share among positive texts differs most from chance: so many
#: standard deviations at least, and so many words at most.
STANDS_OUT, MODEL_WORDS = 4.5, 400


def text_features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, and where each text's begin (one more offset at the end). `used` marks those wanted."""
    codes, offsets = word_codes(texts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = (codes & np.uint64(FEATURES - 1)).astype(np.int64)
    if used is not None:
        text, found = text[used[found]], found[used[found]]
    pairs = np.unique(text * FEATURES + found)
    return (pairs % FEATURES).astype(np.int32), np.searchsorted(pairs // FEATURES, np.arange(len(offsets)))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for texts without any."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class LinearModel:
    """Logistic regression on the words of a text and the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, features: np.ndarray, offsets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(sums(self.words[features], offsets) + earlier @ self.earlier + self.bias)


def telling_words(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features whose texts are positive more or less often than chance allows. `labels` has a label for each entry of `features`."""
    every, positive = np.bincount(features, minlength=FEATURES), np.bincount(features, labels, FEATURES)
    share = labels.mean() if len(labels) else 0.0
    far = np.abs(positive - every * share) / np.sqrt(np.maximum(every * share * (1 - share), 1e-9))
    chosen = np.argsort(-far, kind="stable")[:MODEL_WORDS]
    return chosen[(far[chosen] >= STANDS_OUT) & (every[chosen] > 0)]


def fit(features: np.ndarray, offsets: np.ndarray, earlier: np.ndarray, labels: np.ndarray, rows: np.ndarray, *, ridge: float = 0.3,
        steps: int = 25) -> LinearModel:
    """Logistic regression with a quadratic penalty over `rows` (true where a text takes part), by Newton's method."""
    text = np.repeat(np.arange(len(labels)), np.diff(offsets))
    own = rows[text]
    words = telling_words(features[own], labels[text[own]])
    column = np.full(FEATURES, -1)
    column[words] = np.arange(len(words))
    x = np.zeros((len(labels), len(words) + earlier.shape[1] + 1))
    entry = column[features] >= 0
    x[text[entry], column[features[entry]]] = 1
    x[:, len(words):-1] = earlier
    x[:, -1] = 1
    x, y = x[rows], labels[rows]
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    every = np.zeros(FEATURES)
    every[words] = weights[:len(words)]
    return LinearModel(every, weights[len(words):-1], float(weights[-1]))


@dataclass
class Chain:
    """A model and a threshold for each category, in order."""

    categories: list[str]
    models: list[LinearModel]
    thresholds: list[float]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, a row for each text and a column for each category."""
        features, offsets = text_features(texts, np.any([m.words != 0 for m in self.models], axis=0))
        out = np.zeros((len(offsets) - 1, 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(features, offsets, out)])
        return out


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The probability where cutting gives the best F1, halfway to the next score in log odds; above 1 (never) without positive labels."""
    if not labels.any():
        return 1.1
    order = np.argsort(-scores, kind="stable")
    hits, ranked = np.cumsum(labels[order]), np.clip(scores[order], 1e-12, 1 - 1e-12)
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores fall on one side
    k = int(np.argmax(f1))
    around = ranked[[k, min(k + 1, len(order) - 1)]]
    return float(sigmoid(np.log(around / (1 - around)).mean()))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], *, doc_id: str = "doc_id", text: str = "text",
                max_rows: int = LABELLED_ROWS, folds: int = FOLDS) -> Chain:
    """Fit a chain on the 0/1 columns `categories` of `labels`, in this order.

    At most `max_rows` labelled documents are used, those whose id has the
    smallest hash: the same ones whatever the partitioning. Rows with a null
    label are left out. Without labelled texts the chain rejects nothing.
    """
    bounded_batches(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found, offsets = text_features(part["text"])
            yield pa.RecordBatch.from_arrays([part["of"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), part["labels"]],
                                             ["of", "features", "labels"])

    chosen = (labels.dropna(subset=[doc_id, *categories])
              .select(F.col(doc_id).cast("long").alias("of"), F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
              .orderBy(F.xxhash64("of"), "of").limit(max_rows))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("of")).select("of", "text", "labels")
    sample = rows.mapInArrow(features, "of long, features array<int>, labels array<int>").toArrow().sort_by("of")
    lists = sample["features"].combine_chunks()
    sizes = np.array([len(x) for x in lists], np.int64)
    n, found = len(sizes), lists.flatten().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    labels = np.array(sample["labels"].to_pylist(), float).reshape(n, len(categories))
    fold = np.arange(n) % folds
    earlier, chain = np.zeros((n, 0)), Chain(list(categories), [], [])
    for k in range(len(categories)):
        held_out = np.zeros(n)
        for f in range(folds):
            model = fit(found, offsets, earlier, labels[:, k], fold != f)
            held_out[fold == f] = model.predict(found, offsets, earlier)[fold == f]
        chain.models.append(fit(found, offsets, earlier, labels[:, k], np.ones(n, bool)))
        chain.thresholds.append(best_threshold(held_out, labels[:, k]))
        earlier = np.column_stack([earlier, held_out])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain, *, text: str = "text") -> DataFrame:
    """The input's columns, then p_<category> for each category and `rejected`.

    A text is rejected if the chain's last category reaches its threshold. A
    null or empty text has no words and gets the base rate. Input columns with
    the names of the new ones are replaced.
    """
    new = [*(f"p_{c}" for c in chain.categories), "rejected"]
    docs = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # its size is fixed by FEATURES

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text)):
            found = shared.value.predict(part[text])
            rejected = found[:, -1] >= shared.value.thresholds[-1]
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(p) for p in found.T), pa.array(rejected)], [*part.schema.names, *new])

    schema = StructType([*docs.schema, *(StructField(c, DoubleType()) for c in new[:-1]), StructField("rejected", BooleanType())])
    return docs.mapInArrow(score, schema)
