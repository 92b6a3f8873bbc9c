"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256  # bytes that the network sees at once
SYMBOLS = 64
WIDTHS = (2, 3)
FILTERS = 16
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"

# Letters keep their place in the alphabet whatever their case; bytes beyond ASCII, which the
# UTF-8 forms of accented letters end in, fold the same way into a second alphabet.
_byte = np.arange(256)
SYMBOL_OF = np.where(_byte >= 128, 32 + (_byte & 31), np.where((_byte & 64 > 0) & ((_byte & 31) <= 26), _byte & 31, 0)).astype(np.int32)


@dataclass
class LanguageModel:
    """Filters by width, (width, SYMBOLS, FILTERS); their biases; the output layer; its languages."""

    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray
    languages: list[str]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], steps: int = 500, batch: int = 64, seed: int = 5) -> LanguageModel:
    """Fit the network to ``windows``, symbols of (n, WINDOW), by Adam on the cross-entropy."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(x) for x in labels])
    by_label = [np.flatnonzero(truth == k) for k in range(len(languages))]
    random = np.random.default_rng(seed)
    shapes = [(w, SYMBOLS, FILTERS) for w in WIDTHS]
    params = [random.normal(0, 0.3, s) for s in shapes] + [np.zeros(FILTERS) for _ in WIDTHS]
    params += [random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    k = len(WIDTHS)
    for step in range(1, steps + 1):
        # Every language is as frequent in a batch as any other.
        rows = np.array([random.choice(by_label[i]) for i in random.integers(0, len(languages), batch)])
        x, grads, pooled, peaks = windows[rows], [np.zeros_like(p) for p in params], [], []
        for i, width in enumerate(WIDTHS):
            n = WINDOW - width + 1
            out = sum(params[i][j][x[:, j : j + n]] for j in range(width)) + params[k + i]
            peaks.append(out.argmax(axis=1))
            pooled.append(np.maximum(out.max(axis=1), 0))
        hidden = np.concatenate(pooled, axis=1)
        error = _softmax(hidden @ params[-2] + params[-1])
        error[np.arange(batch), truth[rows]] -= 1
        error /= batch
        grads[-2], grads[-1] = hidden.T @ error, error.sum(axis=0)
        back = (error @ params[-2].T) * (hidden > 0)
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            grads[k + i] = part.sum(axis=0)
            for j in range(width):
                seen = np.take_along_axis(x, peaks[i] + j, axis=1)
                np.add.at(grads[i][j], (seen, np.arange(FILTERS)[None, :]), part)
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    small = [p.astype(np.float32) for p in params]
    return LanguageModel(small[:k], small[k : 2 * k], small[-2], small[-1], languages)


def _responses(model: LanguageModel) -> list[np.ndarray]:
    """Each filter's response to every run of symbols of its width."""
    tables = []
    for kernel, bias in zip(model.filters, model.biases):
        table = kernel[0]
        for part in kernel[1:]:
            table = (table[:, None, :] + part[None, :, :]).reshape(-1, FILTERS)
        tables.append(table + bias)
    return tables


def _window_scores(model: LanguageModel, tables: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    pooled = []
    for width, table in zip(WIDTHS, tables):
        n = WINDOW - width + 1
        run = x[:, :n]
        for j in range(1, width):
            run = run * SYMBOLS + x[:, j : j + n]
        pooled.append(np.maximum(table[run].max(axis=1), 0))
    return _softmax(np.concatenate(pooled, axis=1) @ model.weights + model.offsets)


def text_scores(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """The mean score of each language over all windows of each text, a text's last one padded."""
    tables, totals = _responses(model), np.zeros((len(texts), len(model.languages)))
    symbols = np.zeros((WINDOWS_AT_ONCE, WINDOW), dtype=np.int32)
    owners: list[int] = []

    def flush() -> None:
        if owners:
            np.add.at(totals, owners, _window_scores(model, tables, symbols[: len(owners)]))
            owners.clear()

    for row, text in enumerate(texts):
        body = text.as_buffer() if text.is_valid else b""
        data = SYMBOL_OF[np.frombuffer(body, dtype=np.uint8)]
        for start in range(0, max(len(data), 1), WINDOW):
            part = data[start : start + WINDOW]
            symbols[len(owners), : len(part)] = part
            symbols[len(owners), len(part) :] = 0
            owners.append(row)
            if len(owners) == WINDOWS_AT_ONCE:
                flush()
    flush()
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def learn_languages(
    docs: DataFrame, text: str = "text", language: str = "lang", id_column: str = "doc_id", per_language: int = 400
) -> LanguageModel | None:
    """Train on up to ``per_language`` documents of each language; None without labelled text.

    The sample, documents with the smallest hashes of their ids, gives up to
    four windows each and is all that reaches the driver.
    """
    hashed = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(id_column).alias("hash")
    )
    first = Window.partitionBy("lang").orderBy("hash")
    ranked = hashed.select("lang", "hash").withColumn("place", F.row_number().over(first))
    last = ranked.where(F.col("place") <= per_language).groupBy("lang").agg(F.max("hash").alias("last"))
    near = hashed.join(F.broadcast(last), "lang").where("hash <= last").select(
        "lang", "hash", F.substring("text", 1, 4 * WINDOW).alias("text")
    )
    sample = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
    windows, labels = [], []
    for row in sample.orderBy("lang", "hash", "text").select("lang", "text").collect():
        data = SYMBOL_OF[np.frombuffer(row["text"].encode(), dtype=np.uint8)]
        for start in range(0, min(len(data), 4 * WINDOW), WINDOW):
            part = data[start : start + WINDOW]
            if start == 0 or len(part) == WINDOW:
                windows.append(np.pad(part, (0, WINDOW - len(part))))
                labels.append(row["lang"])
    return train(np.array(windows), labels) if windows else None


def predict_language(model: LanguageModel | None, text: Column) -> Column:
    """(lang, score) of each whole text: its best language and that one's mean score, from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text without a model.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = text_scores(model, texts)
            top = scores.argmax(axis=1) if len(texts) else np.zeros(0, dtype=int)
            yield pa.StructArray.from_arrays(
                [pa.array([model.languages[i] for i in top], pa.string()), pa.array(scores.max(axis=1, initial=0))],
                ["lang", "score"],
            )

    return F.when(F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False)), best(text.cast("binary"))).otherwise(unknown)
