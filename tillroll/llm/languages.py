"""Predict the language of texts: the family first, then the language within it.

A text is described by hashed three-byte sequences. Linear support vector
machines, one for each pair of families, vote on the family; those for each
pair of its languages vote on the language.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import TextFunction, bounded_sample, column, map_texts, written

#: Languages by family, as ISO 639-1 codes. A language that is missing here forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "malayo-polynesian": "id jv mg mi ms su tl",
}
FAMILY_OF = {language: family for family, codes in FAMILIES.items() for language in codes.split()}
SIZE = 4096


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences; ASCII letters count in lower case."""
    data = np.frombuffer(b" " + b" ".join((text or b"").lower().split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(SIZE, np.float32)
    mixed = (data[:-2] * 65536 + data[1:-1] * 256 + data[2:]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> np.uint32(20), minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


@dataclass
class Machines:
    """One machine for each pair of classes; its margin is positive for the second class."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class index with the most votes (the sum of margins breaks ties) and a confidence from 0 to 1."""
        votes = np.zeros((len(rows), len(self.classes)))
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        chance = 1 / (1 + np.exp(-2 * np.clip(rows @ self.weights.T + self.bias, -30, 30)))
        for k, (a, b) in enumerate(self.pairs):
            second = chance[:, k]
            votes[:, a] += (second < 0.5) + 1e-3 * (1 - second)
            votes[:, b] += (second >= 0.5) + 1e-3 * second
        best = votes.argmax(axis=1)
        against = [[chance[i, k] if b == c else 1 - chance[i, k] for k, (a, b) in enumerate(self.pairs) if c in (a, b)] for i, c in enumerate(best)]
        return best, np.array([min(x) for x in against])


@dataclass
class LanguageModel:
    families: Machines
    languages: list[Machines]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        with_letters = [i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t.decode("utf-8", "replace"))]
        for start in range(0, len(with_letters), 1024):
            part = np.array(with_letters[start : start + 1024])
            rows = np.stack([features(texts[i]) for i in part])
            family, sure = self.families.predict(rows)
            for f in np.unique(family):
                chosen = np.flatnonzero(family == f)
                language, surer = self.languages[f].predict(rows[chosen])
                for i, c, s in zip(part[chosen], language, sure[chosen] * surer, strict=True):
                    names[i], scores[i] = self.languages[f].classes[c], float(s)
        return names, scores


def fit_machines(rows: DataFrame, label: str, classes: list[str]) -> Machines:
    """Fit a linear support vector machine for each pair of classes of the rows (features, label)."""
    pairs = list(combinations(range(len(classes)), 2))
    fitted = []
    for a, b in pairs:
        two = rows.where(F.col(label).isin(classes[a], classes[b]))
        two = two.select("features", (F.col(label) == classes[b]).cast("double").alias("label"))
        model = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(two)
        fitted.append((model.coefficients.toArray(), model.intercept))
    return Machines(classes, pairs, np.array([w for w, _ in fitted], np.float32), np.array([b for _, b in fitted]))


def fit(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", sample: int = 1000
) -> LanguageModel | None:
    """Fit on a sample of about ``sample`` documents of each language; None without labelled texts."""
    known = docs.where(column(text).isNotNull() & column(language).isNotNull())
    known = known.select(column(doc_id).alias("_id"), column(text).alias("_text"), column(language).alias("_language"))
    made = [T.StructField("values", T.ArrayType(T.FloatType()))]
    rows = map_texts(
        bounded_sample(known, "_language", "_id", sample), "_text", lambda: lambda ts: [[features(t) for t in ts]], made, ["_language"]
    )
    rows = written(rows, "language_sample")
    members = defaultdict(list)
    for r in sorted(r[0] for r in rows.select("_language").distinct().collect()):
        members[FAMILY_OF.get(r, r)].append(r)
    if not members:
        return None
    family_of = F.create_map(*[F.lit(x) for f, codes in members.items() for c in codes for x in (c, f)])
    rows = rows.select(
        array_to_vector("values").alias("features"), "_language", F.element_at(family_of, F.col("_language")).alias("_family")
    )
    families = fit_machines(rows, "_family", list(members))
    return LanguageModel(families, [fit_machines(rows, "_language", codes) for codes in members.values()])


def _predictor(model: LanguageModel | None) -> TextFunction:
    return lambda texts: model.predict(texts) if model else (["und"] * len(texts), [0.0] * len(texts))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, the predicted language, and ``score``, the model's confidence from 0 to 1.

    Null texts and texts without letters get ``und`` and 0, as does every text
    without a model. Equal texts get equal results. Input columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs, text, lambda: _predictor(model), made, keep)
