"""Quality rules for documents: fixed base rules, then limits learned from each language and source.

Everything here is DataFrame and SQL functions. Measures of a text are expressions; the limits
come from quantile sketches that count values in logarithmic bins. Such sketches merge by adding, and
the same texts always give the same limits. The fewer documents a source has, the more its whole
language counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teachload.llm.columns import fresh_name, let, stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeat_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more, the first time included."""

    def covered(windows: Column) -> Column:
        """Words under the windows whose value occurs again; ``windows`` are hashes by position."""
        by_value = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda a, b: F.coalesce(F.get(s, a)["h"] == F.get(s, b)["h"], F.lit(False))
            kept = F.filter(s, lambda x, j: same(j, j - 1) | same(j, j + 1))
            return F.sort_array(F.transform(kept, lambda x: x["i"]))

        def add(acc, i):
            return F.struct(
                (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")
            )

        begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(let(by_value, repeated), begin, add, lambda acc: acc["n"])

    hashes = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW)])
    )
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    return let(words, lambda w: F.when(F.size(w) < WINDOW + 1, 0).otherwise(let(hashes(w), repeats)))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word on them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def traits(text: Column) -> Column:
    """What is compared with the learned limits, from whole texts.

    ``symbols`` is the share of symbols among the characters of words, ``length`` the characters of
    words for each stretch of white space. Both are null for texts without words.
    """
    return let(
        F.coalesce(text, F.lit("")),
        lambda t: let(
            F.length(F.regexp_replace(t, SPACE + "+", "")),
            lambda chars: F.struct(
                F.try_divide(n_symbols(t), chars).alias("symbols"),
                F.when(chars > 0, chars / (F.length(t) - chars + 1)).alias("length"),
            ),
        ),
    )


def n_symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))


def measures(text: Column) -> Column:
    """Counts of words, their characters, symbols and repetition; null counts as the empty text."""

    def counted(t: Column, w: Column) -> Column:
        counts = {
            "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")), "n_symbols": n_symbols(t),
            "n_dup_lines": duplicate_lines(t), "n_repeat_words": repeat_words(w), "n_chars": F.length(t),
        }
        return F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])

    return let(F.coalesce(text, F.lit("")), lambda t: let(words_of(t), lambda w: counted(t, w)))


SLACK = {"symbols": 0.02, "length": 1.5}


def _bin(value: Column) -> Column:
    """The sketch bin of a value from 0 up; bins are about 1% wide, narrower below 0.001."""
    return F.round(F.log1p(value * 1000) * 100).cast("int")


def _quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The number of values and the first and third quartile of each trait, from bin counts by key."""
    group = Window.partitionBy(*keys, "trait")
    counts = counts.groupBy(*keys, "trait", "bin").agg(F.sum("n").alias("n"))
    placed = counts.withColumn("total", F.sum("n").over(group)).withColumn("up_to", F.sum("n").over(group.orderBy("bin")))
    quartile = lambda k, q: F.expm1(F.min(F.when((F.col("trait") == k) & (F.col("up_to") >= q * F.col("total")), F.col("bin"))) / 100) / 1000
    return placed.groupBy(*keys).agg(
        F.max("total").alias("n"),
        *[F.struct(quartile(k, 0.25).alias("low"), quartile(k, 0.75).alias("high")).alias(k) for k in SLACK],
    )


def learn_limits(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    reach: float = 6.0, prior: int = 200,
) -> DataFrame:
    """One row per language and source with the range of normal values of each trait.

    The range goes ``reach`` interquartile ranges beyond the quartiles, plus a small slack, so only
    far outliers fall outside. The range of a source's whole language counts as much as ``prior``
    documents of the source, so that limits change gradually with its size. Texts without words are
    left out. Nulls form a language or source of their own.
    """
    rows = df.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), traits(F.col(text_col)).alias("s"))
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("trait"), _bin(F.col("s")[k]).alias("bin")) for k in SLACK]))
    counts = rows.where("s.length is not null").select("lang", "source", values.alias("v")).groupBy("lang", "source", "v.trait", "v.bin").agg(
        F.count("*").alias("n")
    )
    counts = stored(df.sparkSession, counts, "quality-sketches")
    by_source = _quartiles(counts, ["lang", "source"])
    by_lang = _quartiles(counts, ["lang"]).select(F.col("lang").alias("l"), *[F.col(k).alias(f"{k}_all") for k in SLACK])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
    limits = []
    for k, slack in SLACK.items():
        ends = lambda c: (c["low"] - reach * (c["high"] - c["low"]), c["high"] + reach * (c["high"] - c["low"]))
        low, high = (
            (F.col("n") * own + prior * common) / (F.col("n") + prior) for own, common in zip(ends(F.col(k)), ends(F.col(f"{k}_all")))
        )
        limits += [(low - slack).alias(f"{k}_min"), (high + slack).alias(f"{k}_max")]
    return both.select("lang", "source", *limits)


def judge(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    into: str = "quality", min_words: int = 10, max_repeat_pct: int = 20,
) -> DataFrame:
    """``df`` with a struct column ``into``: the measures, ``base_failed`` and the verdict ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeat_pct`` percent of its words in repeated windows. Those that pass are kept unless
    a trait lies outside the limits of their language and source. Null and empty texts have no
    words and fail. Every row comes back once; a column named as ``into`` is replaced.
    """
    spark = df.sparkSession
    limits = stored(spark, learn_limits(df, text_col, lang_col, source_col), "quality-limits")
    limits = limits.select(F.struct("*").alias(limit := fresh_name(df, "limits")))
    rows = df.withColumn(into, measures(df[text_col])).join(
        limits,
        F.col(lang_col).eqNullSafe(F.col(f"{limit}.lang")) & F.col(source_col).eqNullSafe(F.col(f"{limit}.source")), "left"
    )
    m = F.col(into)
    found = {
        "symbols": F.try_divide(m["n_symbols"], m["word_chars"]),
        "length": m["word_chars"] / (m["n_chars"] - m["word_chars"] + 1),
    }
    normal = F.lit(True)
    for k, value in found.items():
        normal &= F.coalesce(value.between(F.col(f"{limit}.{k}_min"), F.col(f"{limit}.{k}_max")), F.lit(True))
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_pct * m["n_words"])
    verdict = F.struct(F.col(f"{into}.*"), failed.alias("base_failed"), (~failed & normal).alias("kept"))
    return rows.withColumn(into, verdict).drop(limit)
