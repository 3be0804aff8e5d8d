"""Quality classifier: a factorisation machine over hashed words and text statistics.

Each feature has a weight and a short vector; the score of a text adds the dot
products of all pairs of its features. Half of (square of the sum minus sum of
the squares) gives that in one pass over the features, so scoring takes linear
time. Spark MLlib fits the machine; the corpus is scored with NumPy on Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import extended, stored
from shelfcast.llm.word_hashes import hash_words, slices, text_bytes

#: Columns that hashed words are counted in.
BUCKETS = 256
#: Labelled texts that the fit reads at most.
SAMPLE_DOCS = 6000
RANK = 4

#: Classes of bytes: upper case, lower case, digit, white space, line end, other ASCII, non-ASCII.
_KINDS = np.full(256, 5, dtype=np.uint8)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[[32, 9, 11, 12, 13]], _KINDS[10], _KINDS[128:] = 0, 1, 2, 3, 4, 6
N_STATS = 22


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: hashed word frequencies, then statistics, all from 0 to 1."""
    n = len(offsets) - 1
    words, bounds = hash_words(data, offsets)
    row = np.repeat(np.arange(n), np.diff(bounds))
    total = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((n, BUCKETS + N_STATS))
    counts = np.bincount(row * BUCKETS + (words >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=n * BUCKETS).reshape(n, BUCKETS)
    out[:, :BUCKETS] = np.sqrt(counts / total[:, None])

    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * 7 + _KINDS[data], minlength=n * 7).reshape(n, 7) / size[:, None]
    ordered = np.lexsort((words, row))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[ordered][1:] != words[ordered][:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row[new], minlength=n) / total
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    repeats = np.bincount(row[same], minlength=n) / total
    letters = np.maximum(kinds[:, 0] + kinds[:, 1], 1e-9)
    length = np.log1p(total)
    stats = [
        *kinds.T,
        *(np.minimum(1, 10 * kinds[:, [2, 4, 5]]).T),
        kinds[:, 0] / letters,
        distinct,
        distinct**4,
        repeats,
        (repeats > 0.2),
        np.minimum(1, size / total / 16),
        np.minimum(1, length / 10),
        length < 2,
        length < 3,
        length < 4,
        np.minimum(1, distinct * length / 8),
        np.diff(offsets) == 0,
    ]
    out[:, BUCKETS:] = np.array(stats, dtype=float).T
    return out


@dataclass
class FactorisationMachine:
    """Parameters of the fitted machine."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + x @ self.linear + pairs, -40, 40)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in slices(offsets):
            ends = offsets[low : high + 1]
            x = features(data[ends[0] : ends[-1]], ends - ends[0])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label")[low:high], lists], names=["label", "x"])


def fit_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", key_col: str = "doc_id") -> FactorisationMachine:
    """Fit the machine on texts labelled 0 or 1.

    At most about ``SAMPLE_DOCS`` rows are used, chosen by the hash of
    ``key_col``; rows with another label or none are left out. A table without
    any such row gives a machine that scores every text 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    # Counting by the key and label alone reads no text.
    n = rows.select(key_col, label_col).count()
    if not n:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + N_STATS), np.zeros((BUCKETS + N_STATS, RANK)))
    share = F.xxhash64(F.lit("quality sample"), F.col(key_col)) / F.lit(2.0**64) + 0.5
    sample = rows.where(share < min(1.0, SAMPLE_DOCS / n)).select(F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text"))
    sample = stored(sample.mapInArrow(_feature_rows, "label double, x array<double>"), "quality-sample")
    fm = FMClassifier(factorSize=RANK, maxIter=80, stepSize=0.1, regParam=1e-5, initStd=0.05, seed=5)
    model = fm.fit(sample.select("label", array_to_vector("x").alias("features")))
    return FactorisationMachine(float(model.intercept), model.linear.toArray(), model.factors.toArray())


def _score(shared, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_col))
            for low, high in slices(offsets):
                ends = offsets[low : high + 1]
                p = model.probability(features(data[ends[0] : ends[-1]], ends - ends[0]))
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(p)], names=[*rows.schema.names, "quality_score"])

    return run


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, the chance (0 to 1) that a text is of good quality.

    Only the whole text counts. Null and empty texts get the score of a text
    without words. Rows and other columns stay; an input column with this name is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_score(shared, text_col), extended(docs, quality_score="double"))
