"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams weighted by TF-IDF, with document frequencies counted over all training
documents. The weights are trained with follow-the-regularised-leader and an elastic-net penalty on
a sample with rows of every language, and a temperature fitted on held-back rows turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.common import unused

FEATURE_BITS = 16
SIZES = (2, 3)
SAMPLE_DOCUMENTS = 6000
# A language with fewer rows than this in the sample's share gets this many, or all that it has.
LANGUAGE_DOCUMENTS = 200
NO_LANGUAGE = "und"
PIECE = 1 << 20
SCALE = 10.0


def gram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of the lower-cased text, a piece of it at a time; none is left out."""
    text = f" {text.lower()} "
    longest = max(SIZES)
    for at in range(0, len(text), PIECE):
        # Pieces overlap so that each n-gram lies in one: those of the longest size start before PIECE.
        piece = text[at:at + PIECE + longest - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        last = at + PIECE >= len(text)
        for n in SIZES:
            starts = max(0, len(codes) - n + 1) if last else PIECE
            h = codes[:starts] * np.uint32(0x9E3779B1)
            for i in range(1, n):
                h = (h ^ codes[i:starts + i]) * np.uint32(0x85EBCA6B + 2 * i)
            yield (h >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights per feature and language (inverse document frequencies included), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return NO_LANGUAGE, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for grams in gram_features(text):
            total += np.bincount(grams, minlength=len(self.weights)) @ self.weights if len(grams) > len(self.weights) else self.weights[grams].sum(axis=0)
            n += len(grams)
        p = softmax((total / n + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    """Probabilities of scores along the last axis."""
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts and, per feature, in how many it occurs; summed on the executors."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                seen = np.zeros(1 << FEATURE_BITS, bool)
                for grams in gram_features(text):
                    seen[grams] = True
                total += seen
                n += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.r_[-1, held], "n": np.r_[n, total[held]]})

    rows = texts.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    # Feature -1 counts the texts; it goes to the last place.
    counts = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    counts[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, epochs: int = 3, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader with per-coordinate rates and l1 and l2 penalties.

    ``rows`` holds (features, values); returns weights per feature and class, and biases.
    """
    size = (1 << FEATURE_BITS) + 1  # the last feature is the bias
    z, n = np.zeros((size, n_classes)), np.zeros((size, n_classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], size - 1), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, of a fixed grid, under which held-back labels are most probable."""
    def loss(t: float) -> float:
        return -np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()

    return float(min(np.geomspace(0.02, 5, 60), key=loss))


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text with a letter and a language.

    Document frequencies cover all of these. The classifier itself is fitted on a random sample: of
    each language its share of ``sample_documents``, but at least about ``LANGUAGE_DOCUMENTS`` rows,
    or all if it has fewer. So every language can be predicted, however rare it is; the biases make
    up for the different sampling rates. A fifth of each language's rows is held back for the
    temperature. Without any labelled row, the model predicts ``und`` for every text.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    n_docs, frequencies = document_frequencies(labelled)
    if not n_docs:
        return LanguageModel([], np.zeros((1, 0), np.float32), np.zeros(0), 1.0)
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 1

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, lang in zip(frame["text"], frame["lang"]):
                tf = sum(np.bincount(g, minlength=1 << FEATURE_BITS) for g in gram_features(text))
                held = np.flatnonzero(tf)
                rows.append((lang, held.astype("<i4").tobytes(), (tf[held] / tf.sum()).astype("<f4").tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "features", "shares"])

    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    rates = {lang: min(1.0, max(sample_documents / n_docs, LANGUAGE_DOCUMENTS / n)) for lang, n in sizes.items()}
    chosen = labelled.sampleBy("lang", rates, seed=7)
    sample = chosen.mapInPandas(features, "lang string, features binary, shares binary").toArrow().to_pydict()
    languages = sorted(set(sample["lang"]))
    labels = np.searchsorted(languages, sample["lang"])
    # Scaled so that a text's TF-IDF values have a norm near 1, which suits the learner's rates.
    rows = [(f, SCALE * s * idf[f]) for f, s in zip((np.frombuffer(b, "<i4") for b in sample["features"]),
                                                    (np.frombuffer(b, "<f4") for b in sample["shares"]))]
    held = np.zeros(len(rows), bool)
    for k in range(len(languages)):
        held[np.flatnonzero(labels == k)[4::5]] = True
    weights, bias = train_ftrl([r for r, h in zip(rows, held) if not h], labels[~held], len(languages))
    scores = np.array([x @ weights[f] + bias for (f, x), h in zip(rows, held) if h]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, labels[held]) if held.any() else 1.0
    # Languages sampled at a higher rate are that much rarer among all documents.
    bias = bias - temperature * np.log([rates[lang] for lang in languages])
    return LanguageModel(languages, (SCALE * idf[:, None] * weights).astype(np.float32), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; columns with these names are replaced.

    Whole texts are judged. Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    both = unused(docs, "_lang")
    found = docs.withColumn(both, predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col(both)["lang_pred"], "score": F.col(both)["score"]}).drop(both)


def with_known_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is told with at least ``min_score``; columns as they were.

    Learns from the documents' own ``lang``. If none has one, all documents stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    judged = identify(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text"), model)
    return judged.filter((F.col("lang_pred") != NO_LANGUAGE) & (F.col("score") >= min_score)).select("_doc.*")


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents, by id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
