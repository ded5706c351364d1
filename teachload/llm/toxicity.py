"""Toxicity of texts by a small convolutional network over hashed words.

A word is embedded as the sum of three vectors, found by hashes of the whole word and of its first
four and six bytes, so inflected forms of a stem resemble each other. Filters of one to three words
slide over the text, each keeps its highest value, and a logistic unit weighs those values. The
network is fitted on all labelled texts, by tasks whose changes are averaged; scoring reads every whole text.
Which value counts as toxic is calibrated for each language, recognised from the text itself.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.llm import language
from teachload.llm.columns import stored, vector_sums
from teachload.llm.segments import in_groups
from teachload.llm.word_hashes import BLOCK, LOWER, Hasher, text_buffers

BITS = 15
STEMS = (4, 6)
IDS = 1 + len(STEMS)
WIDTHS = (1, 2, 3)
PAD = 1 << BITS  # the id of no word; its vector is zero
GAP = max(WIDTHS) - 1
TOXIC_AT = 0.7

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_ids(data: np.ndarray) -> np.ndarray:
    """Three ids for each word of one text in UTF-8; words are runs of letters and digits."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = _LETTER[data]
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    found, i = [np.zeros((0, IDS), np.uint16)], 0
    while i < len(start):  # a very long text in blocks
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        a, b = start[i:j] - start[i], end[i:j] - start[i]
        h = Hasher(data[start[i] : end[j - 1]], LOWER)
        ends = [b, *(np.minimum(b, a + n) for n in STEMS)]
        # The place is mixed in, so that a short word and its own stem are different ids.
        ids = [(h(a, e) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS) for k, e in enumerate(ends)]
        found.append(np.stack(ids, 1).astype(np.uint16))
        i = j
    return np.concatenate(found)


def padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with gaps between them, and where each text starts and ends.

    A text without words holds one pad.
    """
    n = np.array([max(len(t), 1) for t in texts])
    start = np.cumsum(n + GAP) - n - GAP
    out = np.full((int((n + GAP).sum()), IDS), PAD, np.uint16)
    for t, s in zip(texts, start):
        out[s : s + len(t)] = t
    return out, start, start + n


@dataclass
class ToxicityModel:
    """Embedding, filters (one matrix for each width and place) and weights of the network."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, dimension, filters)
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    languages: language.LanguageModel | None = None
    limits: dict[str, float] = field(default_factory=dict)  # language -> network output that counts as toxic
    limit: float = 0.0  # for all other languages

    @functools.cached_property
    def tables(self) -> list[np.ndarray]:
        """For each place in a filter, what each word id adds to all filters that reach that far."""
        return [
            np.hstack([self.vectors @ self.filters[w][k] for w in WIDTHS if w > k]).astype(np.float32) for k in range(max(WIDTHS))
        ]

    def output(self, ids: np.ndarray, block: int = 1 << 15) -> float:
        """The network's output for the word ids of one whole text, as log odds."""
        tables = self.tables
        ids, _, _ = padded([ids])
        n = len(ids) - GAP
        highest = np.zeros(len(self.offsets), np.float32)  # filters give nothing below zero
        for a in range(0, n, block):
            b = min(n, a + block)
            total = tables[0][ids[a:b]].sum(1)
            for k in range(1, max(WIDTHS)):
                part = tables[k][ids[a + k : b + k]].sum(1)
                total[:, total.shape[1] - part.shape[1] :] += part
            np.maximum(highest, total.max(0) + self.offsets, out=highest)
        return float(highest @ self.weights + self.bias)

    def language_of(self, data: np.ndarray) -> str | None:
        return self.languages.predict(language.features(data))[0] if self.languages else None

    def calibrate(self, clean: DataFrame, share: float = 0.99, prior: int = 50) -> None:
        """Set the limits so that about ``share`` of the clean texts stay below them in every language.

        ``clean`` holds the ``words`` and the recognised ``lang`` of each text. A language's own limit
        counts by its number of texts, the common one as ``prior`` texts. No limit lies below even odds.
        """

        @F.arrow_udf("double")
        def outputs(words: pa.Array) -> pa.Array:
            return pa.array([self.output(w) for w in _words(words)], pa.float64())

        # Rounded, so that there are few different values to keep.
        found = clean.select("lang", F.round(outputs.asNondeterministic()("words"), 3).alias("x"))
        found = found.groupBy("lang", "x").agg(F.count(F.lit(1)).alias("n"))
        found = found.rollup("lang").agg(
            F.grouping("lang").alias("all"), F.sum("n").alias("n"), F.percentile("x", F.lit(share), F.col("n")).alias("limit")
        ).where("limit is not null").orderBy(F.desc("all"), "lang").collect()
        for r in found:
            if r["all"]:
                self.limit = max(0.0, r["limit"])
            elif r["lang"] is not None:
                self.limits[r["lang"]] = (r["n"] * max(0.0, r["limit"]) + prior * self.limit) / (r["n"] + prior)

    def score(self, data: np.ndarray) -> float:
        """From 0 to 1 for one whole text in UTF-8; the limit of its language becomes 0.7."""
        odds = self.output(word_ids(data)) - self.limits.get(self.language_of(data), self.limit)
        return float(1 / (1 + np.exp(-np.clip(odds + np.log(TOXIC_AT / (1 - TOXIC_AT)), -50, 50))))


@dataclass
class Fitting:
    """A network while it is fitted, with the sums of squared gradients that shorten its later steps."""

    vectors: np.ndarray
    seen_vectors: np.ndarray
    dense: list[np.ndarray]  # the filters of each width, offsets, weights, bias
    seen: list[np.ndarray]

    @classmethod
    def begin(cls, known: np.ndarray, dimension: int, n_filters: int, r: np.random.Generator) -> Fitting:
        """Random parameters; words that are not ``known`` keep a zero vector."""
        vectors = np.where(known[:, None], r.normal(0, 0.1, (PAD + 1, dimension)), 0).astype(np.float32)
        vectors[PAD] = 0
        filters = [r.normal(0, 0.5, (w, dimension, n_filters)).astype(np.float32) for w in WIDTHS]
        total = n_filters * len(WIDTHS)
        dense = [*filters, np.zeros(total), r.normal(0, 0.5, total), np.zeros(1)]
        return cls(vectors, np.full(PAD + 1, 1e-2), dense, [np.full(p.shape, 1e-2) for p in dense])

    def model(self) -> ToxicityModel:
        *filters, offsets, weights, bias = self.dense
        return ToxicityModel(self.vectors, dict(zip(WIDTHS, filters)), offsets, weights, float(bias[0]))

    def _peaks(self, ids: np.ndarray, a: int, b: int, block: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
        """The highest value of each filter on the text from ``a`` to ``b``, and where it is; long texts in blocks."""
        *filters, offsets, _, _ = self.dense
        highest, place = np.full(len(offsets), -np.inf), np.zeros(len(offsets), int)
        for at in range(a, b, block):
            x = self.vectors[ids[at : min(b, at + block) + GAP]].sum(1)
            n = len(x) - GAP
            y = np.hstack([sum(x[k : n + k] @ f[k] for k in range(w)) for w, f in zip(WIDTHS, filters)])
            best = y.argmax(0)
            value = y[best, np.arange(len(best))] + offsets
            place = np.where(value > highest, at + best, place)
            highest = np.maximum(highest, value)
        return highest, place

    def learn(
        self, texts: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, toxic_share: float, r: np.random.Generator,
        batch: int = 32, rate: float = 0.07, dropout: float = 0.5,
    ) -> None:
        """Go through the texts once, in steps on batches; words are dropped at random so that no single one decides.

        ``toxic_share`` is the share of toxic texts in all that are learned from; both labels weigh the same.
        """
        *filters, _, weights, bias = self.dense
        n_filters, dimension = filters[0].shape[2], self.vectors.shape[1]
        share = np.where(toxic, 0.5 / max(toxic_share, 1e-9), 0.5 / max(1 - toxic_share, 1e-9))
        order, done = r.permutation(len(texts)), 0
        for group in in_groups((texts[i] for i in order), batch):
            chosen = order[done : done + len(group)]
            done += len(group)
            ids, start, end = padded(group)
            ids[~known[ids]] = PAD
            ids[r.random(len(ids)) < dropout] = PAD
            highest, place = map(np.array, zip(*(self._peaks(ids, a, b) for a, b in zip(start, end))))
            value = np.maximum(highest, 0)
            p = 1 / (1 + np.exp(-np.clip(value @ weights + bias, -30, 30)))
            error = (p - toxic[chosen]) * share[chosen] / len(chosen)
            back = error[:, None] * weights * (highest > 0)
            grads, places, steps = [], [], []
            for j, (w, f) in enumerate(zip(WIDTHS, filters)):
                g, where = back[:, j * n_filters : (j + 1) * n_filters], place[:, j * n_filters : (j + 1) * n_filters]
                grads.append(np.stack([np.einsum("if,ifd->df", g, self.vectors[ids[where + k]].sum(2)) for k in range(w)]))
                for k in range(w):
                    places.append((where + k).ravel())
                    steps.append((g[:, :, None] * f[k].T).reshape(-1, dimension))
            grads += [back.sum(0), value.T @ error, error.sum(keepdims=True)]
            rows = ids[np.concatenate(places)].ravel()
            step = np.repeat(np.concatenate(steps), IDS, 0)
            touched, inverse = np.unique(rows, return_inverse=True)
            sums = np.zeros((len(touched), dimension))
            np.add.at(sums, inverse, step)
            self.seen_vectors[touched] += (sums**2).mean(1)
            self.vectors[touched] -= rate * sums / np.sqrt(self.seen_vectors[touched])[:, None]
            self.vectors[PAD] = 0
            for q, g, s in zip(self.dense, grads, self.seen):
                s += g**2
                q -= rate * g / np.sqrt(s)

    def flat(self) -> np.ndarray:
        """All numbers in one array: a row for each word id, then the rest."""
        words = np.hstack([self.vectors, self.seen_vectors[:, None]])
        return np.concatenate([words.ravel(), *(p.ravel() for p in (*self.dense, *self.seen))])

    def moved(self, by: np.ndarray) -> Fitting:
        """This network with ``by``, laid out as in ``flat``, added to it."""
        at = self.vectors.size + len(self.seen_vectors)
        words = by[:at].reshape(PAD + 1, -1)
        rest = []
        for p in (*self.dense, *self.seen):
            rest.append((p + by[at : at + p.size].reshape(p.shape)).astype(p.dtype))
            at += p.size
        vectors = (self.vectors + words[:, :-1]).astype(np.float32)
        return Fitting(vectors, self.seen_vectors + words[:, -1], rest[: len(self.dense)], rest[len(self.dense) :])


def texts_with(texts, counts: np.ndarray | None = None) -> np.ndarray:
    """In how many of the texts each word id occurs, added to ``counts`` if given."""
    counts = np.zeros(PAD + 1) if counts is None else counts
    for t in texts:
        counts[np.unique(t)] += 1
    return counts


def fit_network(
    texts: list[np.ndarray], toxic: np.ndarray, dimension: int = 8, n_filters: int = 6, passes: int = 12, least_texts: int = 5,
    seed: int = 7, known: np.ndarray | None = None,
) -> ToxicityModel:
    """Fit on texts in memory. Ids found in fewer than ``least_texts`` texts keep a zero vector, as one of them says nothing."""
    known = texts_with(texts) >= least_texts if known is None else known
    return _first_steps(texts, toxic, known, dimension, n_filters, passes, seed).model()


def _first_steps(texts, toxic, known, dimension=8, n_filters=6, passes=12, seed=7) -> Fitting:
    r = np.random.default_rng(seed)
    fitting = Fitting.begin(known, dimension, n_filters, r)
    for _ in range(passes):
        fitting.learn(texts, toxic, known, toxic.mean(), r)
    return fitting


def _words(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w.as_buffer(), np.uint16).reshape(-1, IDS) for w in column]


def _slices(values: np.ndarray, size: int = 1 << 13):
    """Rows for ``vector_sums``, so that no task adds up whole networks."""
    for at in range(0, len(values), size):
        part = pa.array([values[at : at + size].astype(np.float32).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), part], ["at", "values"])


def _summed(rows: DataFrame) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(np.frombuffer(v.as_buffer()) for v in vector_sums(rows, "at")["values"])])


def known_words(texts: DataFrame, least_texts: int = 5) -> np.ndarray:
    """Which word ids occur in at least ``least_texts`` of all texts."""

    def count(batches):
        counts = None
        for batch in batches:
            counts = texts_with(_words(batch.column(0)), counts)
        if counts is not None:
            yield from _slices(counts)

    return _summed(texts.select("words").mapInArrow(count, "at long, values binary")) >= least_texts


def learn_from_all(fitting: Fitting, texts: DataFrame, known: np.ndarray, toxic_share: float, rounds: int = 2) -> Fitting:
    """Take the network through all texts ``rounds`` times.

    In each round every task starts from the same network and goes through its own texts. Then the
    changes are averaged: those of a word over the tasks that met it, all others by number of texts.
    """
    for number in range(rounds):
        start, n_words = fitting.flat(), PAD + 1

        def go(batches):
            own, n = fitting.moved(np.zeros(len(start))), 0
            r = np.random.default_rng(number)
            for batch in batches:
                own.learn(_words(batch.column(0)), batch.column(1).to_numpy().astype(float), known, toxic_share, r)
                n += batch.num_rows
            if n:
                change = own.flat() - start
                met = own.seen_vectors > fitting.seen_vectors
                change[n_words * (own.vectors.shape[1] + 1) :] *= n
                yield from _slices(np.concatenate([change, met, [n]]))

        sums = _summed(texts.select("words", "toxic").mapInArrow(go, "at long, values binary"))
        change, met, n = sums[: len(start)], sums[len(start) : -1], sums[-1]
        words = n_words * (fitting.vectors.shape[1] + 1)
        change[:words] /= np.repeat(np.maximum(met, 1), words // n_words)
        change[words:] /= n
        fitting = fitting.moved(change)
    return fitting


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    label_col: str = "toxic", first_texts: int = 1500,
) -> ToxicityModel | None:
    """Fit on all labelled texts; only word ids are stored, and only parameters and counts reach the driver.

    About ``first_texts`` toxic texts and twice as many clean ones give the network to start from. If there
    are more, it is then taken through all of them. Every third clean text, by its hash, is left out of
    the fit, and all of these calibrate the limits. Labels other than 0 and 1 and rows without an id are
    not used. Without texts of both labels there is nothing to learn and the result is None.
    """
    languages = language.fit(docs, text_col, lang_col)

    @F.arrow_udf("struct<words:binary,lang:string>")
    def read(texts: pa.Array) -> pa.Array:
        data, at = text_buffers(texts)
        out = []
        for a, b in zip(at, at[1:]):
            lang = languages.predict(language.features(data[a:b]))[0] if languages else None
            out.append({"words": word_ids(data[a:b]).tobytes(), "lang": lang})
        return pa.array(out, pa.struct([("words", pa.binary()), ("lang", pa.string())]))

    keys = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    keys = keys.where("id is not null and toxic in (0, 1)").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(keys, "id")
    spare = (F.col("toxic") == 0) & (F.pmod(F.xxhash64("text"), F.lit(3)) == 2)
    rows = rows.select("toxic", spare.alias("spare"), F.xxhash64("id").alias("h"), read.asNondeterministic()("text").alias("f"))
    texts = stored(docs.sparkSession, rows.select("toxic", "spare", "h", "f.*"), "toxicity-texts")
    counts = {(r.toxic, r.spare): r["count"] for r in texts.groupBy("toxic", "spare").count().collect()}
    clean, toxic = counts.get((0, False), 0), counts.get((1, False), 0)
    learned = texts.where("not spare")
    if not clean:  # too few to leave any out
        clean, learned = counts.get((0, True), 0), texts
    if not clean or not toxic:
        return None
    known = known_words(learned)
    within = lambda n, of: F.pmod("h", F.lit(1 << 20)) < F.lit(n * (1 << 20) // of)
    first = learned.where(F.when(F.col("toxic") == 1, within(first_texts, toxic)).otherwise(within(2 * first_texts, clean)))
    first = first.select("toxic", "h", "words").toArrow().sort_by([(c, "ascending") for c in ("toxic", "h", "words")])
    fitting = _first_steps(_words(first["words"]), first["toxic"].to_numpy().astype(float), known)
    if first.num_rows < clean + toxic:
        fitting = learn_from_all(fitting, learned, known, toxic / (clean + toxic))
    model = fitting.model()
    model.languages = languages
    model.calibrate(texts.where("spare"))
    return model


def score(text: Column, model: ToxicityModel | None) -> Column:
    """The toxicity of each whole text, from 0 to 1; at 0.7 and above it counts as toxic.

    Null is the empty text, which has the score of a text without any known word. Without a model
    every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        data, at = text_buffers(texts)
        return pa.array([model.score(data[a:b]) for a, b in zip(at, at[1:])], pa.float64())

    return scores.asNondeterministic()(text)
