"""Language identification: the family first, then the language within it.

Languages are grouped into families by how alike their texts are. Linear
support vector machines tell the families apart, and one machine per pair of
languages decides within the family. Features are the relative frequencies of
hashed letter pairs and triples over the whole text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

N_FEATURES = 4096
UNDETERMINED = "und"
RESULT = "doc_id long, lang_pred string, score double"

# Lower-case letters and the bytes of non-ASCII characters stay; everything else is a space.
_SYMBOLS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_TEXTS_AT_ONCE = 128


@dataclass
class Machine:
    """One linear support vector machine: positive margins speak for ``first``."""
    first: int
    second: int
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    """Languages, the families they fall into, and the machines of both levels."""
    languages: list[str]
    families: list[list[int]]
    between: list[Machine] = field(default_factory=list)
    within: list[list[Machine]] = field(default_factory=list)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def text_features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the relative frequencies of letter pairs and triples, a row per text."""
    # Three spaces apart, no counted pair or triple reaches into the next text.
    joined = np.frombuffer(b"".join(b" " + t + b"  " for t in texts) + b"  ", np.uint8)
    s = _SYMBOLS[joined].astype(np.uint32)
    a, b, c = s[:-2], s[1:-1], s[2:]
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * N_FEATURES, [len(t) + 3 for t in texts])
    counted = (a != 32) | (b != 32)
    pair = a * np.uint32(2654435761) + b * np.uint32(2246822519)
    out = np.zeros(len(texts) * N_FEATURES)
    for code in (pair, pair * np.uint32(3) + c * np.uint32(3266489917)):
        code = (code ^ (code >> np.uint32(15))) * np.uint32(668265263)
        out += np.bincount((row + (code >> np.uint32(20)))[counted], minlength=len(out))
    out = out.reshape(len(texts), N_FEATURES)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit a model to ``docs(doc_id, text, lang)``.

    At most ``per_language`` rows of each language are used, chosen by a hash of
    ``doc_id``; their features, not their texts, reach the driver. Rows without
    text, letters or language are left out. Without any usable row the model
    knows no language.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).drop("n"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, text) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) if has_letter(text)]
            for lang, text in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([text_features([text.encode()]).tobytes()], pa.binary())], ["lang", "x"])

    # The chosen ids are few by construction: per_language for each language.
    rows = (usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
            .select("lang", "text").mapInArrow(features, "lang string, x binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], [])
    rows.sort(key=lambda r: (r["lang"], r["x"]))
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows])
    y = np.array([languages.index(r["lang"]) for r in rows])
    families = _families(np.stack([x[y == k].mean(axis=0) for k in range(len(languages))]))
    family = np.array([next(f for f, members in enumerate(families) if k in members) for k in y])
    pairs = lambda labels, of: [_machine(x, labels, i, j) for i, j in itertools.combinations(of, 2)]
    return LanguageModel(languages, families, pairs(family, range(len(families))), [pairs(y, f) for f in families])


def _families(centres: np.ndarray) -> list[list[int]]:
    """Merge the two most alike groups of languages until about the square root of their number is left."""
    centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    alike = centres @ centres.T
    groups = [[k] for k in range(len(centres))]
    while len(groups) > round(len(centres) ** 0.5):
        i, j = max(itertools.combinations(range(len(groups)), 2),
                   key=lambda p: alike[np.ix_(groups[p[0]], groups[p[1]])].mean())
        groups[i] = sorted(groups[i] + groups.pop(j))
    return groups


def _machine(x: np.ndarray, labels: np.ndarray, first: int, second: int, cost: float = 10.0, steps: int = 150) -> Machine:
    """Minimise the squared hinge loss, both sides weighing the same, by accelerated gradient steps."""
    own = (labels == first) | (labels == second)
    x, t = x[own], np.where(labels[own] == first, 1.0, -1.0).astype(np.float32)
    weight = np.where(t > 0, 0.5 / (t > 0).sum(), 0.5 / (t < 0).sum()).astype(np.float32) * cost
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rate = 1 / (1 + 4 * cost)  # rows have length sqrt(2), so this is below the inverse curvature
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        gap = np.maximum(0, 1 - t * (x @ ahead))
        last, w = w, ahead - rate * (ahead - 2 * ((weight * gap * t) @ x))
        ahead = w + k / (k + 3) * (w - last)
    return Machine(first, second, w[:-1], float(w[-1]))


def _winner(machines: list[Machine], of: list[int], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The member of ``of`` that the machines favour for each row, and its mean support from 0 to 1."""
    if len(of) == 1:
        return np.full(len(x), of[0]), np.ones(len(x))
    support = np.zeros((len(x), max(of) + 1))
    support[:, [k for k in range(max(of) + 1) if k not in of]] = -1
    for m in machines:
        p = 1 / (1 + np.exp(-3 * np.clip(x @ m.weights + m.bias, -20, 20)))
        support[:, m.first] += p / (len(of) - 1)
        support[:, m.second] += (1 - p) / (len(of) - 1)
    best = support.argmax(axis=1)
    return best, support[np.arange(len(x)), best]


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text; ``und`` and 0 for null, for texts without a letter, or without a model."""
    langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    usable = [i for i, t in enumerate(texts) if t and model.languages and has_letter(t)]
    if usable:
        x = text_features([texts[i].encode() for i in usable])
        family, sure = _winner(model.between, list(range(len(model.families))), x)
        for f in np.unique(family):
            own = np.flatnonzero(family == f)
            best, support = _winner(model.within[f], model.families[f], x[own])
            for k, lang, score in zip(own, best, sure[own] * support):
                langs[usable[k]], scores[usable[k]] = model.languages[lang], float(min(1.0, score))
    return langs, scores


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for each row of ``docs(doc_id, text)``, from the whole text alone.

    Null texts and texts without a letter get ``und`` with score 0. Rows are
    never moved: the model travels to them. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                langs, scores = classify(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, RESULT)


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; null texts and texts without a letter go.

    A model that knows no language, as after fitting to documents without any
    ``lang``, rejects no other text either.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                texts = part.column(part.schema.get_field_index("text")).to_pylist()
                if model.languages:
                    kept = [lang != UNDETERMINED for lang in classify(model, texts)[0]]
                else:
                    kept = [bool(t and has_letter(t)) for t in texts]
                yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
