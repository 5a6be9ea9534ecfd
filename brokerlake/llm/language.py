"""Language identification with a byte-level convolutional network.

A text's UTF-8 bytes are cut into windows of fixed length. Byte embeddings pass
filters of several widths, each filter's largest response in the window is
kept, and a softmax layer turns them into language probabilities. A text's
languages are judged by the mean log-probability over all its windows. The
network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches
from brokerlake.llm.training import Adam, softmax

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 4
WINDOW = 256
WINDOWS_AT_ONCE = 256


def cut_windows(text: str) -> np.ndarray:
    """All bytes of ``text`` in rows of ``WINDOW``, the last one filled with spaces."""
    data = text.encode()
    data += b" " * (-len(data) % WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


@dataclass
class LanguageModel:
    languages: list[str]
    parameters: dict[str, np.ndarray]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte patches of the widest filter at every position, and all filters' responses to them."""
        width, places = WIDTHS[-1], WINDOW - WIDTHS[-1] + 1
        embedded = self.parameters["bytes"][windows].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        patches = patches.reshape(-1, width * EMBEDDING)
        return patches, (patches @ self.parameters["filters"]).reshape(len(windows), places, -1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            pooled = np.maximum(self._responses(windows[start : start + WINDOWS_AT_ONCE])[1].max(axis=1) + self.parameters["bias"], 0)
            out.append(np.log(softmax(pooled @ self.parameters["dense"] + self.parameters["offset"]) + 1e-9))
        return np.concatenate(out)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; texts without a letter are undetermined, with score 0."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        windows = [cut_windows(texts[i]) for i in known]
        if known and self.languages:
            starts = np.append(0, np.cumsum([len(w) for w in windows])[:-1])
            scores = np.add.reduceat(self.log_probabilities(np.concatenate(windows)), starts, axis=0)
            shares = softmax(scores / np.array([len(w) for w in windows])[:, None])
            for i, share in zip(known, shares):
                out[i] = (self.languages[int(share.argmax())], float(share.max()))
        return out


def train(texts: list[str], languages: list[str], epochs: int = 5, seed: int = 7) -> LanguageModel:
    """Fit the network on the windows of ``texts``; each language weighs the same."""
    names, random = sorted(set(languages)), np.random.default_rng(seed)
    mask = np.concatenate([np.repeat(np.arange(WIDTHS[-1]) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1)
    shapes = {
        "bytes": (256, EMBEDDING), "filters": mask.shape, "bias": (mask.shape[1],),
        "dense": (mask.shape[1], len(names)), "offset": (len(names),),
    }
    parameters = {k: (random.normal(0, 0.3, v) * (len(v) > 1)).astype(np.float32) for k, v in shapes.items()}
    parameters["filters"] *= mask
    model, adam = LanguageModel(names, parameters), Adam(parameters, rate=0.005)
    if len(names) < 2:
        return model
    windows = [cut_windows(t) for t in texts]
    labels = np.repeat([names.index(x) for x in languages], [len(w) for w in windows])
    data = np.concatenate(windows)
    weights = (len(labels) / np.maximum(np.bincount(labels, minlength=len(names)), 1) / len(names))[labels]
    for _ in range(epochs):
        order = random.permutation(len(data))
        for batch in np.array_split(order, max(1, len(data) // 64)):
            patches, responses = model._responses(data[batch])
            at = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + parameters["bias"]
            active = np.maximum(pooled, 0)
            error = softmax(active @ parameters["dense"] + parameters["offset"])
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= (weights[batch] / len(batch))[:, None]
            back = (error @ parameters["dense"].T) * (pooled > 0)
            chosen = patches.reshape(len(batch), -1, patches.shape[1])[np.arange(len(batch))[:, None], at]
            bytes_back = np.zeros_like(parameters["bytes"])
            inputs = (back[:, :, None] * parameters["filters"].T).reshape(-1, EMBEDDING)
            codes = data[batch][np.arange(len(batch))[:, None, None], at[:, :, None] + np.arange(WIDTHS[-1])]
            np.add.at(bytes_back, codes.reshape(-1), inputs)
            adam.update({
                "dense": active.T @ error, "offset": error.sum(axis=0), "bias": back.sum(axis=0),
                "filters": np.einsum("nf,nfk->kf", back, chosen) * mask, "bytes": bytes_back,
            })
    return model


def train_on(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", language_rows: int = 500,
    sample_characters: int = 2_000,
) -> LanguageModel:
    """Train on ``sample_characters`` of at most ``language_rows`` rows of each language, all rows of a rarer one.

    They are picked by the hash of key and text, so a language is learned however small its share is.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    usable = usable.select(F.col(language).alias("lang"), F.substring(text, 1, sample_characters).alias("text"), F.col(key).alias("key"))
    usable = usable.where(F.col("text").rlike(r"\p{L}")).withColumn("place", F.xxhash64("key", "text"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("rows"))  # one row for each language
    # Twice the rows needed are expected below the limit, so only few are ranked.
    share = (F.col("place") / F.lit(2.0**64) + 0.5) * F.col("rows")
    few = usable.join(F.broadcast(counts), "lang").where((share < 2 * language_rows) | (F.col("rows") <= 2 * language_rows))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    rows = few.withColumn("rank", rank).where(F.col("rank") <= language_rows).orderBy("key", "text").select("text", "lang").collect()
    rows = [r for r in rows if any(map(str.isalpha, r.text))]
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged on whole texts."""

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = model.predict(batch.column(text).to_pylist())
        kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in ("lang_pred", "score")]
        columns = [*(c for _, c in kept), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names=[*(n for n, _ in kept), "lang_pred", "score"])

    schema = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return map_batches(docs, predict, schema)
