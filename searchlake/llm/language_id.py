"""Language identification by a small byte convolutional network.

A text is cut into windows of fixed length. Filters of several widths slide over
a window's bytes, each keeps its strongest response, and a softmax turns these
into probabilities; a text's are the mean of its windows'. Training and use need
numpy only."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlake.llm.text_arrays import blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
DOCS_A_LANGUAGE = 400
WINDOWS_A_DOC = 6
EPOCHS = 14
BATCH = 128
STEP = 0.01
PAD = b" "
UNKNOWN = "und"


class Model(NamedTuple):
    """``taps[w][k]`` holds every filter's weight for each byte at place ``k`` of
    the filters of width ``w``."""

    languages: list[str]
    taps: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows as rows of bytes, the last of a text filled up, and each
    text's number of windows (at least one)."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, PAD) for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], seed: int = 0) -> Model:
    """Fit the network to labelled texts by Adam on the softmax's cross entropy."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    rows, counts = windows_of(texts)
    first = np.cumsum(counts) - counts
    chosen = np.concatenate([f + random.permutation(n)[:WINDOWS_A_DOC] for f, n in zip(first, counts)])
    labels = np.repeat([names.index(x) for x in languages], np.minimum(counts, WINDOWS_A_DOC))
    rows = rows[chosen].copy()
    cut = random.random(len(rows)) < 0.25  # short texts are asked for too
    rows[cut] = np.where(np.arange(WINDOW) < random.integers(12, WINDOW, (cut.sum(), 1)), rows[cut], ord(PAD))

    n = FILTERS * len(WIDTHS)
    weights = {f"taps{w}": random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights |= {"bias": np.zeros(n, np.float32), "dense_bias": np.zeros(len(names), np.float32),
                "dense": random.normal(0, 0.3, (n, len(names))).astype(np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            x, y = rows[order[at:at + BATCH]], labels[order[at:at + BATCH]]
            pooled, places = [], []
            for w in WIDTHS:
                taps = weights[f"taps{w}"]
                response = sum(taps[k][x[:, k:WINDOW - w + 1 + k]] for k in range(w))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            raw = np.concatenate(pooled, axis=1) + weights["bias"]
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ weights["dense"] + weights["dense_bias"])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights["dense"].T) * (raw > 0)
            slopes = {"dense": hidden.T @ error, "dense_bias": error.sum(axis=0), "bias": back.sum(axis=0)}
            for i, w in enumerate(WIDTHS):
                slope, own = np.zeros_like(weights[f"taps{w}"]), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(w):
                    seen = np.take_along_axis(x, places[i] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), own)
                slopes[f"taps{w}"] = slope
            step += 1
            for k, slope in slopes.items():
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weights[k] -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(names, {w: weights[f"taps{w}"] for w in WIDTHS}, weights["bias"], weights["dense"],
                 weights["dense_bias"])


class Reader:
    """Applies a model. Two neighbouring places of a filter become one table over
    pairs of bytes, which halves the lookups."""

    def __init__(self, model: Model):
        self.model = model
        self.tables = {w: [(k, (taps[k][:, None] + taps[k + 1][None]).reshape(1 << 16, FILTERS) if k + 1 < w else taps[k])
                           for k in range(0, w, 2)] for w, taps in model.taps.items()}

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        rows, counts = windows_of(texts)
        found = np.concatenate([self._windows(rows[i:i + 512]) for i in range(0, len(rows), 512)])
        return np.add.reduceat(found, np.cumsum(counts) - counts, axis=0) / counts[:, None]

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        columns = rows.T.astype(np.intp)  # place by place, so that pooling runs over whole rows
        pairs = columns[:-1] * 256 + columns[1:]
        pooled = []
        for w, tables in self.tables.items():
            places = WINDOW - w + 1
            response = None
            for k, table in tables:
                part = table.take((pairs if len(table) > 256 else columns)[k:k + places], axis=0)
                response = part if response is None else np.add(response, part, out=response)
            pooled.append(response.max(axis=0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.model.bias, 0)
        return _softmax(hidden @ self.model.dense + self.model.dense_bias)


def held_out() -> Column:
    """True for the quarter of documents never learned from, by doc_id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, docs_a_language: int = DOCS_A_LANGUAGE) -> Model | None:
    """Train on labelled ``docs`` (``doc_id``, ``text``, ``lang``) that aren't held
    out. At most ``docs_a_language`` documents of each language are fetched: doc_ids
    are hashed into so many buckets, and the least hash of each is taken, with its
    first ``4 * WINDOW * WINDOWS_A_DOC`` characters. The bounds hold for training
    only. None without labelled documents."""
    key = F.xxhash64(F.lit("train"), "doc_id")
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = (known.groupBy("lang", F.pmod(key, F.lit(docs_a_language)).alias("bucket"))
              .agg(F.min(key).alias("key")).select("lang", "key"))
    rows = (known.select("lang", key.alias("key"), "text").where("text is not null")
            .join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
            .orderBy("lang", "key").select("lang", F.substring("text", 1, 4 * WINDOW * WINDOWS_A_DOC).alias("text"))
            .collect())
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: Model | None, label: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """``docs`` with its language, named ``label``, and that language's probability,
    named ``score``; own columns of those names are replaced. The whole text counts.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text where there is no model. All rows are kept."""
    docs = docs.drop(label, score)
    kept = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        reader = sent.value and Reader(sent.value)
        for block in blocks(batches):
            has_letter = np.array(block.rows.column("has_letter_").to_pylist(), bool) & bool(reader)
            names, scores = np.full(len(has_letter), UNKNOWN, object), np.zeros(len(has_letter))
            if at := np.flatnonzero(has_letter).tolist():
                found = reader.probabilities([block.text(i) for i in at])
                best = found.argmax(axis=1)
                names[at] = np.array(sent.value.languages, object)[best]
                scores[at] = np.minimum(found[np.arange(len(at)), best], 1)
            columns = [block.rows.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*kept, label, score])

    marked = docs.withColumn("has_letter_", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = [T.StructField(label, T.StringType()), T.StructField(score, T.DoubleType())]
    return marked.mapInArrow(run, T.StructType(docs.schema.fields + found))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that have no language, judged by a network that
    learned from the labels of ``docs``. With or without labels, these are the null
    texts and those without a letter."""
    model = learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, "found_language_", "found_score_")
    return found.where(F.col("found_language_") != UNKNOWN).drop("found_language_", "found_score_")
