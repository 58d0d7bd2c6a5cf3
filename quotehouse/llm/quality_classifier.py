"""Document quality learned from labels, by a support vector machine on Naive Bayes features.

A text is the set of its n-grams: short runs of bytes, and runs of words in which a word
that repeats the one before it counts as a ditto mark. Each n-gram is scaled by the log of
how much more often good texts have it than bad ones, and a linear machine is fitted to the
scaled sets by dual coordinate descent on the hinge loss. A sigmoid fitted to texts that the
machine hasn't seen turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.staging import ship_package
from quotehouse.llm.words import hash_places, mix, word_places
from quotehouse.session import read_table

# N-grams are hashed to this many features.
FEATURES = 1 << 16
BYTE_RUNS = (1, 2, 3, 4)
WORD_RUNS = (2, 3, 4)
# Runs of only "new word" and "ditto", which show texts that double every word.
DITTO_RUNS = (4, 6)

# Labelled texts that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_TEXTS = 6000
# Every so many of them are held back to fit the sigmoid.
HELD_BACK = 4

PENALTY = 1.0
PASSES = 20
KEEP_FROM = 0.7

_BLOCK = 1 << 22
_DITTO, _NEW = np.uint64(1), np.uint64(2)
_SALTS = np.random.default_rng(12).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(text: bytes) -> np.ndarray:
    """The distinct n-gram features of a text, ascending."""
    seen = np.zeros(FEATURES, bool)
    longest = max(BYTE_RUNS)
    # Blocks overlap, so that no run is cut; a block's words may be, at its edges.
    for first in range(0, len(text), _BLOCK):
        data = np.frombuffer(text, np.uint8, min(_BLOCK + longest - 1, len(text) - first), first)
        code = np.zeros(len(data), np.uint32)
        for length in range(1, longest + 1):
            if len(data) < length:
                break
            code = (code[:len(data) - length + 1] << np.uint32(8)) | data[length - 1:]
            if length in BYTE_RUNS:
                seen[(code * np.uint32(_SALTS[length] & np.uint64(0xFFFFFFFF))) >> np.uint32(16)] = True
        starts, ends, _ = word_places(data, np.array([0, len(data)]))
        words = hash_places(data, starts, ends)
        words[1:][words[1:] == words[:-1]] = _DITTO
        for units, lengths in ((words, WORD_RUNS), (np.where(words == _DITTO, _DITTO, _NEW), DITTO_RUNS)):
            for length in lengths:
                if len(units) >= length:
                    run = sum(units[i:len(units) - length + 1 + i] * _SALTS[8 + i] for i in range(length))
                    seen[mix(run) >> np.uint64(48)] = True
    return np.flatnonzero(seen).astype(np.uint16)


def ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share among good texts over its share among bad ones."""
    shares = []
    for label in (True, False):
        counts = np.ones(FEATURES)
        for row, is_good in zip(rows, good):
            if is_good == label:
                counts[row] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def descend(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, penalty: float = PENALTY,
            passes: int = PASSES) -> np.ndarray:
    """Weights of a linear machine on the scaled rows, by dual coordinate descent.

    Both classes weigh the same in total. The last weight is the bias.
    """
    weights = np.zeros(FEATURES + 1)
    values = [scaled(row, scale) for row in rows]
    limits = penalty * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    duals = np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            # Rows have length 1, and the bias adds 1.
            new = min(max(duals[i] - slope / 2, 0.0), limits[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                duals[i] = new
    return weights


def scaled(row: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """A row's values, brought to length 1."""
    values = scale[row]
    return values / max(np.sqrt(values @ values), 1e-9)


def sigmoid(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the sigmoid that best turns margins into probabilities.

    Targets lie a little inside 0 and 1, so that cleanly split classes keep a finite slope.
    """
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        curvature = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        move = np.linalg.solve(curvature, x @ (targets - p) - 1e-3 * line)
        line = line + np.clip(move, -2, 2)
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class QualityModel:
    """Weight of every feature, its scale, and the sigmoid from margin to probability."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        """Signed distance of a text's features from the border between the classes."""
        return float(self.weights[row] @ scaled(row, self.scale) + self.weights[-1])

    def probability(self, text: bytes) -> float:
        """Probability that a text is good."""
        line = self.slope * self.margin(ngrams(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(line, -500, 500))))


def fit_rows(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit a model to the features of labelled texts.

    Without texts of both kinds, every text gets the share of good labels, smoothed by one
    label of each kind.
    """
    held = np.arange(len(rows)) % HELD_BACK == 0
    if min(good[held].sum(), (~good[held]).sum(), good[~held].sum(), (~good[~held]).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES + 1), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    kept = [r for r, h in zip(rows, held) if not h]
    scale = ratios(kept, good[~held])
    trial = QualityModel(descend(kept, good[~held], scale), scale, 1.0, 0.0)
    line = sigmoid(np.array([trial.margin(r) for r, h in zip(rows, held) if h]), good[held])
    scale = ratios(rows, good)
    return QualityModel(descend(rows, good, scale), scale, *line)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [ngrams((t.as_py() or "").encode()).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("order"), pa.array(rows, pa.binary()), batch.column("good")],
                                         ["order", "features", "good"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = sorted(row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("order", "features", "good"))))
    model = fit_rows([np.frombuffer(f, np.uint16) for _, f, _ in found], np.array([g for *_, g in found], bool))
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.scale.tobytes()]),
                                      pa.array([model.slope]), pa.array([model.offset])],
                                     ["weights", "scale", "slope", "offset"])


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                label_col: str = "quality", texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit a model to labelled documents: at most `texts` of them, chosen by a hash of their ids.

    `labels` has the document's id and 1 for good or 0 for bad. Rows without an id or a label,
    and labels without a document, are passed over. A null text is empty. One task fits the
    model, on up to 128 KB of features for each text.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64(F.col(id_col))
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("labelled_id"), (F.col(label_col) > 0).alias("good"), order.alias("order"))
              .distinct().orderBy("order", "labelled_id", "good").limit(texts))
    # The chosen ids are bounded by `texts`.
    rows = (docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "labelled_id").select("order", "text", "good")
            .mapInArrow(_features, "order long, features binary, good boolean"))
    fitted = rows.repartition(1).mapInArrow(_fit, "weights binary, scale binary, slope double, offset double").collect()
    if not fitted:
        return fit_rows([], np.zeros(0, bool))
    row = fitted[0]
    return QualityModel(np.frombuffer(row.weights), np.frombuffer(row.scale), row.slope, row.offset)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with quality_score, the probability from 0 to 1 that the text is good.

    A null text is scored as an empty one. Repeated rows score alike. Other columns pass
    through; one named quality_score is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("quality_score")
    rows = kept.select(F.struct(*kept.columns).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.probability((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    scored = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select("row.*", F.col("score").alias("quality_score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
