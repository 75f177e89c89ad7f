"""Language of a text, by sparse multinomial logistic regression on character n-grams.

A text's letters are lower-cased, everything else becomes a space, and its n-grams of one
to three characters are hashed into a fixed number of buckets and weighted by
TF-IDF. Weights are learned by follow-the-regularised-leader steps with an
elastic-net penalty, which leaves most of them zero. A temperature fitted on
texts that were not trained on turns scores into honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch.session import sized_broadcast

BUCKETS = 1 << 16
LONGEST = 3

#: Prediction for texts without a letter.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Mask of the code points that are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text's n-grams, and how often each occurs. None without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[32], np.where(is_letter, points, 32), [32]]).astype(np.uint32)
    blank = points == 32
    points = points[~blank | np.append(True, ~blank[:-1])]
    found, name = [], np.zeros(len(points), np.uint32)
    for size in range(1, LONGEST + 1):
        name = (name[:len(points) - size + 1] + points[size - 1:]) * np.uint32(2654435769)
        found.append(name >> np.uint32(16))
        name = name ^ name >> np.uint32(15)
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, a weight for each bucket and language, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[buckets]
        return values / np.sqrt((values ** 2).sum())

    def probabilities(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _follow_the_leader(model: LanguageModel, rows: list[tuple], passes: int, rate: float, lasso: float, ridge: float) -> None:
    """Fit the weights to (language index, buckets, features), one text at a time."""
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(passes):
        for language, buckets, values in rows:
            z, n = pull[buckets], squares[buckets]
            w = np.where(np.abs(z) <= lasso, 0.0, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / rate + ridge))
            error = _softmax(values @ w)
            error[language] -= 1
            slope = values[:, None] * error
            pull[buckets] += slope - (np.sqrt(n + slope ** 2) - np.sqrt(n)) / rate * w
            squares[buckets] += slope ** 2
    model.weights = np.where(np.abs(pull) <= lasso, 0.0, (np.sign(pull) * lasso - pull) / ((1 + np.sqrt(squares)) / rate + ridge))


def train(docs: DataFrame, rows_per_language: int = 800, passes: int = 3, rate: float = 5.0, lasso: float = 0.02, ridge: float = 0.001) -> LanguageModel:
    """A model of the languages in column ``lang``, learned from whole texts.

    Document frequencies cover all rows with a language. Weights are fitted to
    at most ``rows_per_language`` texts of each language, chosen by a hash of
    the text; every fifth of them sets the temperature instead. Rows
    without a language or a letter teach nothing; without any others the model
    knows no language and answers ``und``.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang")

    def frequencies(batches):
        seen = np.zeros(BUCKETS, np.int64)
        texts = 0
        for batch in batches:
            for text in batch["text"]:
                buckets, _ = ngrams(text.as_py())
                seen[buckets] += 1
                texts += len(buckets) > 0
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(held, -1), "texts": np.append(seen[held], texts)})

    def counted(batches):
        for batch in batches:
            rows = [ngrams(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "buckets": pa.array([b.astype(np.int32).tobytes() for b, _ in rows], pa.binary()),
                                              "counts": pa.array([c.astype(np.int32).tobytes() for _, c in rows], pa.binary())})

    found = docs.select("text").mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[found["bucket"].to_numpy(np.int64)] = found["texts"]
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    # Texts are chosen by their hashes first, so that only the chosen ones move.
    keyed = docs.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= rows_per_language)
    texts = keyed.join(sized_broadcast(chosen.select("lang", "key")), ["lang", "key"]).groupBy("lang", "key").agg(F.first("text").alias("text"))
    sample = texts.select("lang", "text").mapInArrow(counted, "lang string, buckets binary, counts binary").orderBy("lang", "buckets", "counts").collect()
    languages = sorted({r["lang"] for r in sample if r["buckets"]})
    model = LanguageModel(languages, rarity, np.zeros((BUCKETS, len(languages))))
    rows = []
    for r in sample:
        if r["buckets"]:
            buckets = np.frombuffer(r["buckets"], np.int32)
            rows.append((languages.index(r["lang"]), buckets, model.features(buckets, np.frombuffer(r["counts"], np.int32))))
    np.random.default_rng(0).shuffle(rows)
    if not rows:
        return model
    _follow_the_leader(model, [r for k, r in enumerate(rows) if k % 5] or rows, passes, rate, lasso, ridge)
    kept = rows[::5]
    scores, true = np.array([values @ model.weights[buckets] for _, buckets, values in kept]), np.array([language for language, *_ in kept])
    loss = {t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(true)), true], 1e-12)).mean() for t in np.geomspace(0.1, 10, 100)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language; only ``text`` is looked at.

    A text that is null or has no letter gets ``und`` and 0. Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def answer(batches):
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch["text"]:
                buckets, counts = ngrams(text.as_py())
                chance = model.probabilities(buckets, counts) if len(buckets) and model.languages else np.zeros(1)
                best = int(chance.argmax())
                names.append(model.languages[best] if chance[best] else UNKNOWN)
                scores.append(float(chance[best]))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(answer, schema)
