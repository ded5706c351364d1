"""Language identification in two steps: first the family, then the language within it.

Texts become counts of hashed letter triples. A linear support vector machine separates the
families; within a family, one machine for each pair of languages votes. The machines are fitted
on the mean vectors of groups that hold all labelled texts, prediction reads every whole text.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.llm.columns import vector_sums
from teachload.llm.word_hashes import text_buffers

# Families of the language codes; a code that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "pl", "cs", "uk", "bg", "sk"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
BITS = 12
LETTER = re.compile(r"[^\W\d_]")

# Letters of ASCII in lower case, all bytes of other characters as they are, anything else a gap.
_CLASS = np.zeros(256, np.uint32)
_CLASS[128:] = np.arange(128, 256)
for _c in range(26):
    _CLASS[97 + _c] = _CLASS[65 + _c] = 1 + _c


def features(data: np.ndarray) -> np.ndarray:
    """Length-one vector of the square roots of triple counts in UTF-8 bytes; runs of gaps are one."""
    counts = np.zeros(1 << BITS)
    for at in range(0, max(len(data), 1), 1 << 20):
        c = _CLASS[data[at : at + (1 << 20) + 2]]
        if len(c) > 1:
            c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
        c = np.concatenate([[0], c, [0]]).astype(np.uint32)
        triples = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
        counts += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    v = np.sqrt(counts)
    return v / max(np.linalg.norm(v), 1e-9)


def fit_separator(x: np.ndarray, positive: np.ndarray, rounds: int = 60, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last is the offset) of a linear machine with squared hinge loss, classes balanced."""
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w = np.zeros(x.shape[1])
    momentum = w
    for k in range(rounds):  # accelerated gradient descent; each row has length sqrt(2)
        slack = np.maximum(0, 1 - y * (x @ momentum))
        step = momentum - 0.25 * (penalty * momentum - 2 * x.T @ (share * y * slack))
        momentum = step + k / (k + 3) * (step - w)
        w = step
    return w


class LanguageModel:
    """Fitted machines: one per family against the others, one per pair of languages in a family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        labels = np.array(langs)
        family = np.array([FAMILY_OF.get(l, l) for l in langs])
        self.families = sorted(set(family))
        self.members = {f: sorted(set(labels[family == f])) for f in self.families}
        self.by_family = np.array([fit_separator(x, family == f) for f in self.families]) if len(self.families) > 1 else None
        self.by_pair = {}
        for f in self.families:
            for a, b in combinations(self.members[f], 2):
                rows = (labels == a) | (labels == b)
                self.by_pair[a, b] = fit_separator(x[rows], labels[rows] == a)

    def predict(self, v: np.ndarray) -> tuple[str, float]:
        """The language of a feature vector and a confidence from 0 to 1."""
        v = np.append(v, 1.0)
        family, score = self.families[0], 1.0
        if self.by_family is not None:
            margins = self.by_family @ v
            best = int(np.argmax(margins))
            family = self.families[best]
            score = 1 / (1 + np.exp(-4 * (margins[best] - np.delete(margins, best).max()) / 2))
        votes = dict.fromkeys(self.members[family], 0.0)
        for a, b in combinations(self.members[family], 2):
            p = 1 / (1 + np.exp(-4 * float(self.by_pair[a, b] @ v)))
            votes[a] += p
            votes[b] += 1 - p
        lang = max(sorted(votes), key=votes.get)
        return lang, float(score * (votes[lang] / (len(votes) - 1) if len(votes) > 1 else 1.0))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", groups: int = 16) -> LanguageModel | None:
    """Fit on all rows with a language and a text.

    The texts of each language are dealt into ``groups`` by a hash, and the machines separate the mean
    vectors of these groups. So every text counts, while only vectors of fixed size reach the driver.
    With no labelled rows at all there is nothing to learn and the result is None.
    """

    def sums(batches):
        found = {}
        for batch in batches:
            data, at = text_buffers(batch.column(2))
            for lang, part, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), at, at[1:]):
                if (lang, part) not in found:
                    found[lang, part] = np.zeros(1 << BITS)
                found[lang, part] += features(data[a:b])
        for (lang, part), v in found.items():
            values = pa.array([v.astype(np.float32).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part], pa.int64()), values], ["lang", "part", "values"])

    part = F.pmod(F.xxhash64(text_col), F.lit(groups)).cast("long")
    rows = labelled.select(F.col(lang_col).alias("lang"), part.alias("part"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and length(text) > 0")
    found = vector_sums(rows.mapInArrow(sums, "lang string, part long, values binary"), "lang", "part")
    if not found.num_rows:
        return None
    x = np.array([np.frombuffer(v.as_buffer()) for v in found["values"]])
    return LanguageModel(x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9), found["lang"].to_pylist())


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as \u00bd and \u2167 are none."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def predict(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    Null, empty and letterless texts give ``und`` with score 0, and so does every text without a model.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def languages(texts: pa.Array) -> pa.Array:
        data, at = text_buffers(texts)
        langs, scores = [], []
        for t, a, b in zip(texts, at, at[1:]):
            if model is None or not has_letter(t.as_py() or ""):
                lang, score = "und", 0.0
            else:
                lang, score = model.predict(features(data[a:b]))
            langs.append(lang)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs), pa.array(scores)], names=["lang", "score"])

    return languages.asNondeterministic()(text)
