"""Grades the severity of toxic text with a cumulative-link ordinal regression.

A text's features are the distinct runs of five bytes in it, A-Z lower-cased,
hashed into a table; such runs catch both words and word stems in any language.
One weight vector w serves all grades: P(grade <= k) = sigmoid(threshold_k - w.x),
with ascending thresholds. The expected severity is the mean grade under these
probabilities.

A long text is scored in overlapping windows and gets the severity of its worst
one. Over a whole book, weak features that any text holds now and then would
add up to a toxic score.

The model is fitted in one task on a bounded sample of the labelled rows; texts
are scored in one pass. Labels that only tell toxic from clean are refined into
grades by how many different telling features the toxic texts hold.

Null and empty texts have no features and get the severity of an unremarkable
text. Labels without a text, texts without a label and null labels do not
train. Without any toxic label the severity of every text is 0. Repeated rows
are scored alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import read_table, row_key

#: Labelled rows that train the model, at most; a text's hash decides which.
SAMPLE_ROWS = 20_000

#: Bytes in a run, size of the table, and table entries that the model weighs.
RUN_BYTES, TABLE_BITS, FEATURES = 5, 18, 4096

#: Runs of a text that are scored together; each window begins in the middle of the one before.
WINDOW = 8192

#: How many times commoner in toxic texts a feature has to be.
COMMONER = 8


def feature_runs(text: str | None) -> np.ndarray:
    """The table entries of all runs of five bytes, repeated as they occur."""
    data = np.frombuffer(text.encode().lower() if text else b"", np.uint8).astype(np.uint64)
    n = max(0, len(data) - RUN_BYTES + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN_BYTES):
        runs |= data[k:k + n] << np.uint64(8 * k)
    return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def telling_features(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The table entries that are much commoner in toxic texts than in clean ones, most telling first kept."""
    counts = np.zeros((2, 1 << TABLE_BITS))
    for present, label in zip(rows, toxic):
        counts[int(label), present] += 1
    share = (counts + 0.5) / (np.bincount(toxic.astype(int), minlength=2) + 1)[:, None]
    telling = np.flatnonzero((share[1] >= COMMONER * share[0]) & (counts[1] >= 2))
    return np.sort(telling[np.argsort(-counts[1, telling], kind="stable")[:FEATURES]])


def severity_grades(toxic: np.ndarray, amount: np.ndarray, grades: int) -> np.ndarray:
    """0 for clean texts, 1..grades for toxic ones, in bands of equal size by their amount of telling features."""
    result = np.zeros(len(toxic), int)
    if toxic.any():
        bounds = np.quantile(amount[toxic], np.arange(1, grades) / grades)
        result[toxic] = 1 + np.searchsorted(bounds, amount[toxic], side="right")
    return result


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grade: np.ndarray, n_features: int, penalty: float = 1e-4,
                steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximize the likelihood of ``grade``, by gradient steps (Adam).

    ``rows`` and ``columns`` list the features present in each row. Weights are
    not negative, so no amount of harmless text hides a toxic part.
    """
    n, levels = len(grade), max(int(grade.max()), 1)
    below = np.array([np.mean(grade <= k) for k in range(levels)]).clip(1 / n, 1 - 1 / n)
    start = np.log(below / (1 - below))
    # Thresholds are a first one and positive gaps, so they stay in order.
    values = np.r_[np.zeros(n_features), start[0], np.log(np.maximum(np.diff(start), 1e-2))]
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    each = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1:])
        thresholds = values[n_features] + np.r_[0, np.cumsum(gaps)]
        signal = np.bincount(rows, weights[columns], minlength=n)
        upto = np.c_[np.zeros(n), 1 / (1 + np.exp(np.clip(signal[:, None] - thresholds, -40, 40))), np.ones(n)]
        slope = upto * (1 - upto)
        chance = np.maximum(upto[each, grade + 1] - upto[each, grade], 1e-12)
        high, low = slope[each, grade + 1] / chance, slope[each, grade] / chance
        gradient = np.empty(len(values))
        gradient[:n_features] = np.bincount(columns, (high - low)[rows], minlength=n_features) / n + penalty * weights
        by_threshold = np.array([low[grade == k + 1].sum() - high[grade == k].sum() for k in range(levels)]) / n
        gradient[n_features] = by_threshold.sum()
        gradient[n_features + 1:] = np.cumsum(by_threshold[:0:-1])[::-1] * gaps
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        values = values - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(values[:n_features], 0, out=values[:n_features])
    return values[:n_features], values[n_features] + np.r_[0, np.cumsum(np.exp(values[n_features + 1:]))]


def train(docs: DataFrame, labels: DataFrame, grades: int = 3, sample_rows: int = SAMPLE_ROWS) -> dict | None:
    """Fit on ``labels`` (doc_id, toxic) and the texts of ``docs``; None without both kinds of label."""
    sample = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "present": [np.unique(feature_runs(t)).tobytes() for t in batch["text"]]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "toxic"], ignore_index=True)
        toxic = rows["toxic"].to_numpy() > 0
        present = [np.frombuffer(x, np.int32) for x in rows["present"]]
        chosen = telling_features(present, toxic)
        slot = np.full(1 << TABLE_BITS, -1)
        slot[chosen] = np.arange(len(chosen))
        kept = [slot[p][slot[p] >= 0] for p in present]
        amount = np.array([len(k) for k in kept])
        weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), amount), np.concatenate(kept),
                                          severity_grades(toxic, amount, grades), len(chosen))
        return pd.DataFrame({"features": [chosen], "weights": [weights], "thresholds": [thresholds],
                             "both": [bool(toxic.any() and not toxic.all())]})

    model = (texts.mapInPandas(features, "doc_id long, toxic int, present binary")
             .groupBy().applyInPandas(  # one group of at most sample_rows rows
                 fit, "features array<int>, weights array<double>, thresholds array<double>, both boolean")).first()
    return model.asDict() if model and model["both"] else None


def strongest_signal(runs: np.ndarray, chosen: np.ndarray, table: np.ndarray) -> float:
    """The largest sum, over the windows of a text, of the weights of the distinct ``chosen`` features in a window."""
    places = np.flatnonzero(chosen[runs])
    found = runs[places]
    starts = np.arange(0, max(1, len(runs) - WINDOW // 2), WINDOW // 2)
    return max(table[np.unique(found[low:high])].sum()
               for low, high in zip(*np.searchsorted(places, [starts, starts + WINDOW])))


def score(docs: DataFrame, model: dict | None) -> DataFrame:
    """(doc_id, expected_severity, grade, toxic): the mean and the likeliest grade, and whether toxic is likelier than not."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, chosen = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS, bool)
        thresholds = np.array([np.inf])
        if model:
            table[model["features"]], chosen[model["features"]] = model["weights"], True
            thresholds = np.array(model["thresholds"])
        for batch in batches:
            signal = [strongest_signal(feature_runs(text), chosen, table) for text in batch["text"]]
            above = 1 / (1 + np.exp(np.clip(thresholds - np.array(signal)[:, None], -700, 700)))
            chances = -np.diff(np.c_[np.ones(len(batch)), above, np.zeros(len(batch))], axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_severity": above.sum(axis=1) if model else 0.0,
                                "grade": chances.argmax(axis=1), "toxic": above[:, 0] >= 0.5})

    # doc_id passes as text, since pandas would turn whole numbers beside a null into floats.
    scored = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, expected_severity double, grade int, toxic boolean")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are toxic rather than not."""
    texts = docs.select(row_key().alias("doc_id"), "text")
    toxic = score(texts, train(docs, labels)).where("toxic").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row_key()).join(toxic, "_row", "left_anti").select(docs.columns)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity of every document under a model fitted on the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    return score(docs, train(docs, read_table(spark, source_dir, "labels")))
