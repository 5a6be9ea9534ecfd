"""Toxicity scores from a convolutional text classifier over hashed word embeddings.

A word (letters only, A-Z lower-cased) is embedded as the sum of three hashed
embeddings: of the whole word, of its first five and of its first four bytes,
so inflected forms share a signal. Filters over one, two and three words in a
row respond to the embeddings, each filter's largest response in the text is
kept, and a logistic layer scores them. The network is trained in numpy on a
bounded sample of labelled texts.

Languages differ in how strongly the network responds, so the logit is shifted
by a threshold for the language; 0.5 is the decision point everywhere. The
language is judged from the words of the text, never read from a column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches
from brokerlake.llm.hashing import find_words
from brokerlake.llm.training import Adam

BUCKETS = 1 << 17
PREFIXES = (1 << 62, 5, 4)
EMBEDDING = 4
WIDTHS = (1, 2, 3)
FILTERS = 4

# Bytes as they count inside words: A-Z as a-z, other ASCII characters than letters as spaces.
NORMAL_BYTES = np.arange(256, dtype=np.uint8)
NORMAL_BYTES[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]

Features = tuple[np.ndarray, np.ndarray]  # buckets of each word (words x hashes), first word of each row


def features(texts: pa.Array) -> Features:
    words = find_words(texts, NORMAL_BYTES)
    hashes = [(words.prefix_hashes(p) % np.uint64(BUCKETS)).astype(np.int32) for p in PREFIXES]
    return np.stack(hashes, axis=1), words.rows


def _row_maximum(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest value of each column in each row's words, and the word it is at (rows without words: 0)."""
    out, at = np.zeros((len(rows) - 1, values.shape[1]), values.dtype), np.zeros((len(rows) - 1, values.shape[1]), np.int64)
    for i, (low, high) in enumerate(zip(rows, rows[1:])):
        if high > low:
            at[i] = low + values[low:high].argmax(axis=0)
            out[i] = values[at[i], np.arange(values.shape[1])]
    return out, at


@dataclass
class ToxicityModel:
    parameters: dict[str, np.ndarray]
    languages: np.ndarray | None = None  # log-likelihood of each language for the words of a bucket
    thresholds: np.ndarray | None = None  # logits by language

    def pooled(self, found: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the filters' largest responses and the words they start at; and the embeddings of all words."""
        buckets, rows = found
        table = self.parameters["words"]
        embedded = sum(table[i][buckets[:, i]] for i in range(len(PREFIXES)))
        padded = np.concatenate([embedded, np.zeros((WIDTHS[-1], EMBEDDING), np.float32)])
        last = np.repeat(rows[1:], np.diff(rows))
        patches = [embedded]
        for step in range(1, WIDTHS[-1]):  # the words after the first, none beyond the text's end
            inside = (np.arange(len(embedded)) + step < last)[:, None]
            patches.append(padded[step : step + len(embedded)] * inside)
        patches = np.concatenate(patches, axis=1)
        largest, at = _row_maximum(patches @ self.parameters["filters"], rows)
        return largest, at, patches

    def logits(self, found: Features) -> np.ndarray:
        largest = self.pooled(found)[0]
        return np.maximum(largest + self.parameters["bias"], 0) @ self.parameters["dense"] + self.parameters["offset"][0]

    def language(self, found: Features) -> np.ndarray:
        """The likeliest language of each text by its words."""
        buckets, rows = found
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[buckets[:, 0]], axis=0)])
        return (sums[rows[1:]] - sums[rows[:-1]]).argmax(axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = features(texts)
        shifted = self.logits(found) - self.thresholds[self.language(found)]
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))


def _threshold(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The middle of the widest gap among the cuts with the fewest errors."""
    if len(set(toxic.tolist())) < 2:
        return default
    order = np.argsort(logits)
    cuts = logits[order]
    errors = np.cumsum(toxic[order])[:-1] + (1 - toxic[order])[::-1].cumsum()[::-1][1:]
    gaps = np.where(errors == errors.min(), np.diff(cuts), -1)
    best = int(gaps.argmax())
    return float((cuts[best] + cuts[best + 1]) / 2)


def train(texts: list[str], toxic: list[int], languages: list[str | None], epochs: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit the network, then one threshold for each language."""
    random, labels = np.random.default_rng(seed), np.array(toxic, np.float32)
    buckets, rows = found = features(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(rows))
    # Start each bucket's first dimension at its log-odds: how much likelier toxic texts are to contain it.
    tables = random.normal(0, 0.05, (len(PREFIXES), BUCKETS, EMBEDDING)).astype(np.float32)
    positive = max(1.0, float(labels.sum()))
    negative = max(1.0, len(labels) - positive)
    for i in range(len(PREFIXES)):
        pairs = np.unique(owner * BUCKETS + buckets[:, i])
        inside, counts = pairs % BUCKETS, labels[pairs // BUCKETS]
        toxic_texts = np.bincount(inside, counts, BUCKETS)
        other_texts = np.bincount(inside, 1 - counts, BUCKETS)
        odds = np.log((toxic_texts + 1) / (positive + 2)) - np.log((other_texts + 1) / (negative + 2))
        tables[i, :, 0] = np.where(toxic_texts + other_texts >= 3, odds, 0) / 4
    mask = np.concatenate([np.repeat(np.arange(WIDTHS[-1]) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1)
    filters = (random.normal(0, 0.2, mask.shape) * mask).astype(np.float32)
    filters[0] = np.abs(filters[0]) + 0.5
    parameters = {
        "words": tables, "filters": filters, "bias": np.full(mask.shape[1], -0.3, np.float32),
        "dense": np.full(mask.shape[1], 0.5, np.float32), "offset": np.array([-1.0], np.float32),
    }
    model = ToxicityModel(parameters)
    adam = Adam({k: v for k, v in parameters.items() if k != "words"}, rate=0.02)
    weight = np.where(labels == 1, len(labels) / 2 / positive, len(labels) / 2 / negative)
    for _ in range(epochs if texts else 0):
        for batch in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 128)):
            words = np.concatenate([np.arange(rows[i], rows[i + 1]) for i in batch])
            part = (buckets[words], np.append(0, np.cumsum(np.diff(rows)[batch])))
            largest, at, patches = model.pooled(part)
            has_words = (np.diff(part[1]) > 0)[:, None]
            active = np.maximum(largest + parameters["bias"], 0)
            probability = 1 / (1 + np.exp(-(active @ parameters["dense"] + parameters["offset"][0])))
            error = ((probability - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * parameters["dense"] * (active > 0) * has_words
            chosen = patches[np.minimum(at, len(patches) - 1)] if len(patches) else np.zeros((*at.shape, mask.shape[0]), np.float32)
            adam.update({
                "dense": active.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(axis=0),
                "filters": np.einsum("nf,nfk->kf", back, chosen) * mask,
            })
            if len(patches):  # embeddings take plain steps, only where a filter responded most
                step = -2.0 * (back[:, :, None] * parameters["filters"].T).reshape(*at.shape, WIDTHS[-1], EMBEDDING)
                for shift in range(WIDTHS[-1]):
                    there = np.minimum(at + shift, len(words) - 1)
                    inside = at + shift < part[1][1:, None]
                    for i in range(len(PREFIXES)):
                        np.add.at(tables[i], part[0][there, i][inside], step[:, :, shift][inside])
    names = sorted({x for x in languages if x}) or [""]
    code = np.array([names.index(x) if x else -1 for x in languages])
    counts = np.stack([np.bincount(buckets[code[owner] == i, 0], minlength=BUCKETS) for i in range(len(names))], axis=1)
    model.languages = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32)
    logits, spoken = model.logits(found), model.language(found)
    overall = _threshold(logits, labels, 0.0)
    model.thresholds = np.array([_threshold(logits[spoken == i], labels[spoken == i], overall) for i in range(len(names))])
    return model


def train_on(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", language: str = "lang",
    sample_rows: int = 2_000, longest_text: int = 20_000,
) -> ToxicityModel:
    """Train on the texts of at most ``sample_rows`` toxic and as many other rows of ``labels``, picked by the hash of
    their key; texts of more than ``longest_text`` characters are left out."""

    def sample(label: int) -> DataFrame:
        rows = labels.where(F.col(toxic) == label).select(key, F.lit(label).alias("toxic"))
        return rows.orderBy(F.xxhash64(key), key).limit(sample_rows)

    chosen = sample(1).union(sample(0))  # bounded, so it can be sent to every task
    texts = docs.where(F.length(text) <= longest_text).select(key, F.col(text).alias("text"), F.col(language).alias("lang"))
    rows = texts.join(F.broadcast(chosen), key).orderBy(key).collect()
    return train([r.text for r in rows], [r.toxic for r in rows], [r.lang for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` from 0 to 1 for every whole text; null and wordless texts get the score of an empty one."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)), pa.float64())], names=[key, "score"])

    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.select(key, text)
    return map_batches(columns, score, f"`{key}` {columns.schema[0].dataType.simpleString()}, score double")
