"""Language identification in two steps: the family first, then the language within it.

One linear scorer per family picks the family. Its languages, which resemble each other, are separated by
one linear support vector machine for every two of them, and the language with most votes wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.linear import features, fit, matrix, sample, sigmoid, trigrams

#: ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}
UNKNOWN = "und"
#: Rows of each language that the classifier is fitted on, about.
SAMPLE_PER_LANGUAGE = 1000


@dataclass
class LanguageModel:
    """Scorers of every family, and of every two languages within one."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 for a text without letters."""
        if not any(map(str.isalpha, text)) or not self.families:
            return UNKNOWN, 0.0
        x = np.append(trigrams(_plain(text.encode())), 1.0)
        chances = sigmoid(4 * (self.family_weights @ x))
        best = int(np.argmax(chances))
        languages = sorted(self.families)[best]
        members = self.families[languages]
        votes = dict.fromkeys(members, 0.0)
        margins: dict[str, list[float]] = {m: [1.0] for m in members}
        for (a, b), weights in self.pair_weights.items():
            if a in votes:
                chance = float(sigmoid(4 * (weights @ x)))
                votes[a] += (chance > 0.5) + chance / 1000
                votes[b] += (chance <= 0.5) + (1 - chance) / 1000
                margins[a].append(chance)
                margins[b].append(1 - chance)
        language = max(members, key=lambda m: votes[m])
        return language, float(chances[best]) * min(margins[language])


def _plain(text: bytes) -> bytes:
    """Lower case, and one space for every run of digits, signs and white space, so that only words speak."""
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.decode().lower().encode())


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the scorers on about ``per_language`` rows of each language of ``labelled`` (text, lang).

    Rows with a null text or language are left out, as are texts without letters.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = sample(known, F.col("text"), "lang", per_language).select("lang", features(F.col("text"), _plain).alias("x")).toArrow()
    if not rows.num_rows:
        return LanguageModel({}, np.empty((0, 0)), {})
    languages = np.array(rows.column("lang").to_pylist())
    x = matrix(rows.column("x"))
    del rows
    of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(of.get(language, language), []).append(str(language))
    family_weights = np.array([fit(x, np.where(np.isin(languages, families[f]), 1, -1), hinge=True) for f in sorted(families)])
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            both = np.isin(languages, [a, b])
            pairs[a, b] = fit(x, np.where(languages == a, 1, -1), hinge=True, rows=both)
    return LanguageModel(families, family_weights, pairs)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for every whole text; a null text is ``und`` with score 0."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(column: pa.Array) -> pa.Array:
        found = [model.predict(value.as_py() or "") for value in column]
        return pa.array([{"lang": a, "score": b} for a, b in found], pa.struct({"lang": pa.string(), "score": pa.float64()}))

    return of(text)
