"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own and of the lines before and after it, and a label good or bad.
Forward-backward gives each line's probability of being good; a document's score is their mean,
weighted by line length.  The model is fitted on labelled documents (each line takes its document's
label) and applied to all documents in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import byte_lines, line_words, text_blocks

#: Lines that one training chain holds at most; longer documents give several chains.
CHAIN_LINES = 64
_BLOCK_CHARS = 1 << 19
_CLASSES = ("upper", "lower", "digit", "blank", "stop", "mark", "beyond")


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters, digits, white space, sentence punctuation, other marks, non-ASCII."""
    table = np.full(256, 5, np.uint8)
    table[ord("A"):ord("Z") + 1], table[ord("a"):ord("z") + 1], table[ord("0"):ord("9") + 1] = 0, 1, 2
    table[list(b" \t\n\x0b\x0c\r")] = 3
    table[list(b".,;:'\"?()-")] = 4
    table[0xC0:], table[0x80:0xC0] = 1, 6  # a lead byte counts as the letter, the rest of it as nothing
    return table


_CLASS = _byte_classes()


def line_features(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines of ``texts``, and where each text's lines end."""
    data, starts, ends = byte_lines(texts)
    kinds = _CLASS[data]
    share = {name: np.add.reduceat((kinds == i).astype(np.int64), starts) for i, name in enumerate(_CLASSES)}
    length = np.diff(starts, append=len(data)) - 1
    letters = share["upper"] + share["lower"]
    solid = np.maximum(letters + share["digit"] + share["stop"] + share["mark"], 1)
    words, repeats = line_words(data, starts)
    own = np.stack([share["upper"] / np.maximum(letters, 1), share["digit"] / solid, share["mark"] / solid,
                    share["stop"] / solid, letters / solid, np.log1p(length) / 5,
                    solid / np.maximum(words, 1) / 10, repeats / np.maximum(words, 1), (words == 0)], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[np.r_[0, ends[:-1]]] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length + 1.0, ends


def _marginals(scores: np.ndarray, ends: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of each line, and the expected number of each label pair, for chains that end at ``ends``.

    ``scores`` are log-odds of good; ``links[i, j]`` is the log-weight of label j after label i.
    All chains advance together, longest first, so a step touches only those still running.
    """
    starts = np.r_[0, ends[:-1]]
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - np.r_[0, ends[:-1]])[order]
    good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    local = np.stack([1 - good, good], axis=1)
    step = np.exp(links)
    running = [int(np.searchsorted(-sizes, -t, "left")) for t in range(sizes[0])]
    ahead = local.copy()
    for t in range(1, len(running)):
        at = starts[:running[t]] + t
        now = (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    first = starts
    ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
    back = np.ones_like(ahead)
    pairs = np.zeros((2, 2))
    for t in range(len(running) - 1, 0, -1):
        at = starts[:running[t]] + t
        coming = local[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * coming[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = coming @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of the field: one per feature, and a 2 x 2 table for neighbouring labels."""

    weights: np.ndarray
    links: np.ndarray

    def scores(self, texts: list) -> np.ndarray:
        """Length-weighted mean probability of a good line, for each text."""
        features, lengths, ends = line_features(texts)
        good, _ = _marginals(features @ self.weights, ends, self.links)
        starts = np.r_[0, ends[:-1]]
        return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)


def fit_lines(texts: list, labels: list[int], steps: int = 200, rate: float = 0.3, penalty: float = 1e-6) -> LineModel:
    """Fit by gradient ascent on the likelihood; without texts every line is as likely good as bad."""
    if not texts:
        return LineModel(np.zeros(28), np.zeros((2, 2)))
    parts = [line_features(block) for block in text_blocks(texts, _BLOCK_CHARS)]
    features = np.concatenate([f for f, _, _ in parts])
    ends = np.cumsum(np.concatenate([np.diff(e, prepend=0) for _, _, e in parts]))
    starts = np.r_[0, ends[:-1]]
    truth = np.repeat(np.asarray(labels, float), ends - starts)
    ends = np.unique(np.concatenate([np.r_[np.arange(s + CHAIN_LINES, e, CHAIN_LINES), e] for s, e in zip(starts, ends)]))
    inner = np.ones(len(truth), bool)
    inner[np.r_[0, ends[:-1]]] = False
    after = truth[inner].astype(int)
    seen = np.bincount(2 * truth[np.flatnonzero(inner) - 1].astype(int) + after, minlength=4).reshape(2, 2)
    size = features.shape[1]
    theta, m, v = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for i in range(1, steps + 1):
        good, pairs = _marginals(features @ theta[:size], ends, theta[size:].reshape(2, 2))
        up = np.r_[features.T @ (truth - good), (seen - pairs).ravel()] / len(truth) - penalty * theta
        m, v = 0.9 * m + 0.1 * up, 0.99 * v + 0.01 * up * up
        theta = theta + rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-8)
    return LineModel(theta[:size], theta[size:].reshape(2, 2))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 5000) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out, null and contradictory labels
    are not used.  The sample is the only thing that reaches the driver.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).select("doc_id", F.col("high").alias("label"))
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_lines(rows["text"].tolist(), rows["label"].tolist())


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality of a text between 0 and 1; null and empty texts are scored as one empty line."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        out = [model.scores(block) for block in text_blocks(list(texts), _BLOCK_CHARS)]
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return of(text)
