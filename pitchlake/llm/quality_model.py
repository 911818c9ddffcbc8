"""A learned quality score: a linear-chain conditional random field over lines."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tokens import in_portions

# Labelled texts that the model is fitted on at most.
TRAINING_TEXTS = 4_000
STEPS = 300
RATE = 0.05
PENALTY = 1e-3
_CLASSES = [s.encode() for s in (string.ascii_uppercase, string.digits, "#*$%&|<>", "!?", ".,;:", "'\"()[]{}-_/\\+=@^~`")]
LINE_FEATURES = 8 + len(_CLASSES)


def line_features(line: str) -> list[float]:
    """What one line looks like, by counts of kinds of characters and of words."""
    data = line.encode()
    size, words = max(1, len(data)), data.split()
    n = max(1, len(words))
    return [
        *[(len(data) - len(data.translate(None, chars))) / size for chars in _CLASSES],
        float(not words),
        np.log1p(len(words)),
        min(size / n, 40.0),
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        float(data.rstrip()[-1:] in (b".", b"!", b"?", b":")),
        (len(data) - len(line)) / size,
        data.count(b"!!") / n,
    ]


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts with those of their neighbours, line counts by text, and weights."""
    split = [(text or "").split("\n") for text in texts]
    counts = np.array([len(lines) for lines in split])
    own = np.array([line_features(line) for lines in split for line in lines], dtype=np.float32)
    weights = np.array([len(line) + 1 for lines in split for line in lines], dtype=np.float64)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    ends = counts.cumsum()
    first, last = np.zeros(len(own), dtype=np.float32), np.zeros(len(own), dtype=np.float32)
    first[ends - counts], last[ends - 1] = 1, 1
    before[first > 0], after[last > 0] = 0, 0
    return np.concatenate([own, before, after, first[:, None], last[:, None]], axis=1), counts, weights


def marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and the expected moves between states, by forward-backward.

    ``scores`` are log odds of single lines, ``moves`` the log weights of a step
    from bad (0) or good (1) to either. Texts advance side by side, a line a step.
    """
    order = np.argsort(-counts, kind="stable")
    start = (counts.cumsum() - counts)[order]
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max()), side="right")
    odds = np.exp(np.clip(scores, -30, 30))
    node = np.stack([1 / (1 + odds), odds / (1 + odds)], axis=1)
    step = np.exp(moves - moves.max())
    ahead, back = node.copy(), np.ones_like(node)
    ahead[start] /= ahead[start].sum(axis=1, keepdims=True)
    for k in range(1, len(active)):
        at = start[: active[k]] + k
        now = (ahead[at - 1] @ step) * node[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for k in range(len(active) - 1, 0, -1):
        at = start[: active[k]] + k
        later = node[at] * back[at]
        pairs = ahead[at - 1][:, :, None] * step * later[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = later @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), expected


@dataclass
class LineModel:
    """Weights of the field, and the scale of its features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance that a text's lines are good, weighted by their length."""
        features, counts, sizes = text_features(texts)
        good, _ = marginals(self._inputs(features) @ self.weights, counts, self.moves)
        firsts = counts.cumsum() - counts
        return np.add.reduceat(good * sizes, firsts) / np.add.reduceat(sizes, firsts)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.concatenate([scaled, np.ones((len(scaled), 1))], axis=1)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the likelihood of the lines' labels; a line has the label of its text."""
    scale = features.std(axis=0)
    model = LineModel(features.mean(axis=0), np.where(scale > 1e-6, scale, 1), np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    inputs, good = model._inputs(features), np.repeat(labels, counts).astype(np.float64)
    seen = np.diag([float(((1 - labels) * (counts - 1)).sum()), float((labels * (counts - 1)).sum())])
    n_weights = len(model.weights)
    mean, square = np.zeros(n_weights + 4), np.zeros(n_weights + 4)
    for k in range(1, STEPS + 1):
        chance, expected = marginals(inputs @ model.weights, counts, model.moves)
        slope = np.concatenate([inputs.T @ (good - chance), (seen - expected).ravel()]) / len(good)
        slope -= PENALTY * np.concatenate([model.weights, model.moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = RATE * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
        model.weights += change[:n_weights]
        model.moves += change[n_weights:].reshape(2, 2)
    return model


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS, text_column: str = "text"
) -> LineModel:
    """Fit the field on labelled texts, ``training_texts`` of them at most.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Which texts are taken
    depends on a hash of their ids alone. Features are computed in tasks, and
    those of the chosen texts go to the driver. Rows without a label or an id
    are not used. Without any labelled text every score is one half.
    """
    chosen = labels.filter("quality is not null and doc_id is not null").filter(~held_out("doc_id"))
    chosen = chosen.select(F.col("doc_id").alias("labelled"), "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
    chosen = F.broadcast(chosen.limit(training_texts))  # bounded by the parameter
    rows = docs.select("doc_id", docs[text_column].alias("text")).join(chosen, F.col("doc_id") == F.col("labelled"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                yield pd.DataFrame({"quality": [quality], "features": [text_features([text])[0].tobytes()]})

    found = rows.select("text", "quality").mapInPandas(scan, "quality int, features binary").toPandas()
    width = 3 * LINE_FEATURES + 2
    if found.empty:
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    lines = [np.frombuffer(x, dtype=np.float32).reshape(-1, width) for x in found["features"]]
    return fit(np.concatenate(lines), np.array([len(x) for x in lines]), found["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text is scored as an empty one, which is a single empty line. Repeated
    rows are scored each, and an empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for portion in in_portions(batch["text"]):
                part = batch.iloc[portion]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.score(part["text"].tolist())})

    return rows.mapInPandas(scan, f"doc_id {kind}, score double")
