"""Text quality as a probability, from a convolutional network over bytes.

The network reads the UTF-8 bytes of a whole text.  Each byte comes with a
mark that tells whether the four bytes from there on also stood a few bytes
earlier, as in a stuttering text.  Learned filters look at a few neighbouring
bytes each.  Every filter keeps its largest answer in each chunk of text;
chunks overlap by half.  The mean over the chunks gives one number for each
filter, and a logistic unit turns these into the probability.

The network is fitted in numpy on a bounded sample of labelled texts.  Texts
are scored inside Spark tasks, each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = 12
WIDTH = 4
#: Half a chunk, in bytes.
STEP = 128
#: How far back a stutter is looked for, in bytes.
LAGS = range(2, 25)

#: The labelled texts that the network is fitted on: at most so many for each
#: label, and of each an excerpt of at most so many characters.
TRAIN_ROWS = 1500
TRAIN_CHARS = 3000
PASSES = 12


def symbols(text: str | None) -> np.ndarray:
    """One number for each byte of ``text``: the byte, plus 256 where it stutters.

    Zeros fill the last half chunk.  An empty text is one blank half chunk.
    """
    data = (text or "").encode("utf-8", "replace")
    size = max(1, -(-len(data) // STEP)) * STEP
    own = np.frombuffer(data.ljust(size + WIDTH, b"\0"), np.uint8)
    four = own[:size].astype(np.uint32)
    for k in (1, 2, 3):
        four |= own[k:size + k].astype(np.uint32) << np.uint32(8 * k)
    stutter = np.zeros(size, bool)
    for lag in LAGS:
        stutter[lag:] |= four[lag:] == four[:-lag]
    stutter[len(data):] = False
    marked = np.zeros(size + WIDTH - 1, np.int64)
    marked[:size] = own[:size] + 256 * stutter
    return marked


@dataclass
class Network:
    """``taps[k, s]`` is what symbol ``s`` adds to the filters at place ``k``."""

    taps: np.ndarray
    weights: np.ndarray
    bias: float

    def answers(self, own: np.ndarray) -> np.ndarray:
        """Each filter's answer at each byte, negative ones as 0."""
        size = len(own) - WIDTH + 1
        out = np.take(self.taps[0], own[:size], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.taps[k], own[k:size + k], axis=0)
        return np.maximum(out, 0, out=out)

    def pooled(self, own: np.ndarray) -> np.ndarray:
        halves = self.answers(own).reshape(-1, STEP, FILTERS).max(axis=1)
        chunks = np.maximum(halves[1:], halves[:-1]) if len(halves) > 1 else halves
        return chunks.mean(axis=0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.pooled(symbols(text)) @ self.weights + self.bias))))


def fit(texts: list[str], good: np.ndarray, passes: int = PASSES, seed: int = 11) -> Network:
    """A network that tells texts with ``good`` 1 from those with 0.

    Gradient steps with momentum scaling, one text at a time in small groups.
    The same texts always give the same network.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 512, FILTERS)).astype(np.float32),
                  rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    inputs = [symbols(t) for t in texts]
    bias = np.zeros(1, np.float32)
    params = [net.taps, net.weights, bias]
    mean, square = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(passes if len(set(good.tolist())) > 1 else 0):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), 32):
            slopes = [np.zeros_like(p) for p in params]
            for i in order[at:at + 32]:
                own = inputs[i]
                halves = net.answers(own).reshape(-1, STEP, FILTERS)
                top = halves.max(axis=1)
                if len(top) > 1:
                    later = top[1:] > top[:-1]
                    source = np.arange(len(top) - 1)[:, None] + later
                    top = np.maximum(top[1:], top[:-1])
                else:
                    source = np.zeros((1, FILTERS), np.int64)
                pooled = top.mean(axis=0)
                error = 1 / (1 + np.exp(-(pooled @ net.weights + bias[0]))) - good[i]
                slopes[1] += error * pooled
                slopes[2] += error
                place = halves.argmax(axis=1)[source, np.arange(FILTERS)] + source * STEP
                pull = np.where(top > 0, error * net.weights / len(top), 0)
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (own[place + k], np.arange(FILTERS)), pull)
            step += 1
            for p, g, m, s in zip(params, slopes, mean, square, strict=True):
                g /= 32
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    net.bias = float(bias[0])
    return net


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> pd.DataFrame:
    """Up to ``rows`` texts for each label, spread over the ids, as excerpts."""
    known = labels.where(F.col("good").isin(0, 1)).select("doc_id", "good").distinct()
    chosen = known.where("good = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).unionByName(
        known.where("good = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    size = F.length("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(size - TRAIN_CHARS, F.lit(1)))
    return (docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "good", F.substring("text", start.cast("int") + 1, F.lit(TRAIN_CHARS))
                    .alias("text"))
            .orderBy("doc_id", "text").limit(4 * rows).toPandas())


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                    doc_id: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row of ``docs``.

    ``held_out`` is a condition on the column ``doc_id``; labels of ids that
    meet it are never learned from.  The score depends on the text alone and
    is the probability of label 1.  NULL texts are scored as empty ones.
    Without labels of both kinds all texts score close to one half.
    """
    held = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    own = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    known = labels.select(labels[doc_id].alias("doc_id"), labels[label].alias("good")).where(~held)
    sample = training_rows(own, known)
    net = fit(sample["text"].tolist(), sample["good"].to_numpy(np.float32))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score(t) for t in texts], dtype="float64")

    return own.select("doc_id", held.alias("held_out"), score("text").alias("score"))
