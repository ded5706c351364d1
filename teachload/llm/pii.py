"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them.

Everything here is a Spark SQL expression. Offsets are code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from teachload.llm.columns import let

BLOCK = 128
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


def digits_of(match: Column) -> Column:
    return F.translate(match, "+ ().-", "")


def luhn_valid(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check (every second digit from the right doubled)."""

    def total(padded: Column) -> Column:
        def add(acc, i):
            digit = F.ascii(F.substring(padded, i, F.lit(1))) - 48
            doubled = let(digit * 2, lambda d: F.when(d > 9, d - 9).otherwise(d))
            return acc + F.when(i % 2 == 0, doubled).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.lit(19)), F.lit(0), add)

    return let(F.lpad(digits, 19, "0"), total) % 10 == 0


def iban_valid(match: Column) -> Column:
    """Whether an account number passes the mod-97 check: country and check digits moved last."""

    def remainder(moved: Column) -> Column:
        def add(acc, i):
            code = F.ascii(F.substring(moved, i, F.lit(1)))
            return F.when(code < 58, (acc * 10 + code - 48) % 97).otherwise((acc * 100 + code - 55) % 97)

        return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add)

    compact = F.translate(match, " ", "")
    return let(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), remainder) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match counts if ``valid``. Its score is ``score``, plus 0.3 if one of the ``context`` words
    stands near it; matches that score below ``needed`` are dropped.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    marker: str = ""
    needed: float = 0.0


# Possessive quantifiers and the look-behinds keep long runs of letters or digits linear; they
# match what the plain patterns would, since no earlier end of a run can complete a match.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"), 0.6, "ip|host|server|addr", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: let(digits_of(m), lambda d: F.length(d).between(14, 19) & luhn_valid(d)), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits_of(m)).between(10, 15), 0.6, "phone|tel|call|mobile|fax", "+"),
)
ADDED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         iban_valid, 0.7, "iban|account|konto|cuenta|compte", needed=0.7),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social|security", "-", needed=0.7),
)
BASE_NAMES = [k.name for k in BASE_KINDS]


def _in_blocks(n: Column, begin: Column, step, found_type: str) -> Column:
    """The struct (at, found) after ``step`` was applied to 0 up to ``n`` - 1, for ``n`` above 0.

    ``step`` adds to the end of ``found``, which copies it. Blocks keep the copied arrays short, so
    the time grows about in proportion to ``n``.
    """

    def block(acc, first):
        numbers = F.sequence(first, F.least(first + BLOCK - 1, n - 1))
        start = F.struct(acc["at"].alias("at"), F.array().cast(found_type).alias("found"))
        return let(
            F.aggregate(numbers, start, step),
            lambda x: F.struct(x["at"].alias("at"), F.concat(acc["found"], F.array(x["found"])).alias("found")),
        )

    start = F.struct(begin.alias("at"), F.array().cast(f"array<{found_type}>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(0), n - 1, F.lit(BLOCK)), start, block,
        lambda acc: F.struct(acc["at"].alias("at"), F.flatten(acc["found"]).alias("found")),
    )


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind: matches and the text between them come in turn, so lengths add up."""
    none = F.array().cast(SPAN)

    def located(matches: Column, gaps: Column) -> Column:
        def step(acc, i):
            match = matches[i]
            start = acc["at"] + F.length(gaps[i])

            def extended(s):
                near = F.lower(F.concat(F.right(gaps[i], F.lit(CONTEXT_BEFORE)), F.lit(" "),
                                        F.left(gaps[i + 1], F.lit(CONTEXT_AFTER))))
                score = F.when(near.rlike(kind.context), kind.score + 0.3).otherwise(F.lit(kind.score))
                span = F.struct(s.alias("start"), F.lit(rank).alias("rank"), (s + F.length(match)).alias("end"),
                                F.lit(kind.name).alias("kind"), score.alias("score"))
                found = F.when(kind.valid(match), F.concat(acc["found"], F.array(span).cast(SPAN))).otherwise(acc["found"])
                return F.struct((s + F.length(match)).alias("at"), found.alias("found"))

            return let(start, extended)

        return _in_blocks(F.size(matches), F.lit(0), step, SPAN)["found"]

    pattern = F.lit(kind.pattern)
    found = let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda m: F.when(F.size(m) == 0, none).otherwise(let(F.split(text, kind.pattern, -1), lambda g: located(m, g))),
    )
    if kind.needed:
        found = F.filter(found, lambda s: s["score"] >= kind.needed)
    return F.when(F.contains(text, F.lit(kind.marker)), found).otherwise(none) if kind.marker else found


def find_pii(text: Column, kinds: tuple[Kind, ...] = BASE_KINDS + ADDED_KINDS) -> Column:
    """All spans of a text as an array of (start, rank, end, kind, score), in order of start.

    ``rank`` is the kind's place in ``kinds`` and orders spans that start together. Within a kind,
    matches are taken from the left and never overlap; different kinds may. Null and empty texts
    have no spans.
    """
    return let(
        F.coalesce(text, F.lit("")),
        lambda t: F.sort_array(F.concat(*[_spans(t, k, i) for i, k in enumerate(kinds)])),
    )


def joined(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one.

    ``spans`` must be a stored column, in order of start. A null text stays null.
    """

    marks = "array<struct<from:int,to:int,kind:string>>"

    def step(acc, i):
        s = spans[i]
        mark = F.struct(acc["at"].alias("from"), s["start"].alias("to"), s["kind"].alias("kind"))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["found"]).otherwise(F.concat(acc["found"], F.array(mark).cast(marks))).alias("found"),
        )

    def rebuilt(m: Column) -> Column:
        """The stretches before each mark, cut out of blocks of the text, since a cut reads up to its place."""

        def block(first):
            part = F.slice(m["found"], first + 1, F.lit(BLOCK))

            def cut(p: Column) -> Column:
                begin = p[0]["from"]
                stretch = F.substring(text, begin + 1, F.element_at(p, -1)["to"] - begin)
                return let(stretch, lambda t: F.array_join(F.transform(p, lambda x: F.concat(
                    F.substring(t, x["from"] - begin + 1, x["to"] - x["from"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))), ""))

            return let(part, cut)

        blocks = F.transform(F.sequence(F.lit(0), F.size(m["found"]) - 1, F.lit(BLOCK)), block)
        return F.concat(F.array_join(blocks, ""), F.substr(text, m["at"] + 1))

    return F.when(F.size(spans) > 0, let(_in_blocks(F.size(spans), F.lit(0), step, marks), rebuilt)).otherwise(text)
