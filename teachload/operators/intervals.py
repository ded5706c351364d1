"""Interval self-join: pairs of one key's rows whose date ranges overlap.

Overlap is strict: ``a.start < b.end and b.start < a.end``, so touching ranges do not conflict.
Each unordered pair of rows with different ids is returned once, oriented so that ``a.id < b.id``
(text order); rows with equal ids never pair, and repeated rows repeat their pairs.

Spark has no range join, and a plain equi-join on the key compares every pair of a key's rows.
Instead the time line is cut into bins of ``bin_days`` days, and again into bins 64 and 4096 times
as long:

* side X holds every row once per bin its range touches, in the smallest size of which it touches
  at most 64 bins, so an open-ended range stays a few dozen rows;
* side Y holds every row in the bin of its start day, and also in its larger bins. Where tables are
  read whole, only rows of keys that have a range of such a size take part in the larger ones.

Of two overlapping rows, the one starting later (ties broken by id) starts inside the other's
range, so the pair meets exactly once: X = the earlier row, Y = the later row, in the later row's
start bin of X's size. The join is an equi-join on (key, bin) with a cheap residual, so a person's sections
are compared only with sections active at the same time rather than with all of them, and a
hot key is spread over its bins (adaptive execution further splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_DAYS = 91
SIZES, GROWTH = 3, 64


def _day(c: Column) -> Column:
    # Days since the epoch for a date; timestamps are truncated to their date.
    return F.unix_date(c.cast("date"))


def interval_bin_sides(
    df: DataFrame,
    key: Column,
    id_col: str,
    start_col: str,
    end_col: str,
    carry: tuple[str, ...] = (),
    bin_days: int = DEFAULT_BIN_DAYS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """The two sides of the binned join: X (a row per touched bin) and Y (a row per bin size)."""
    if bin_days < 1:
        raise ValueError("bin_days must be at least 1")
    cols = list(dict.fromkeys([id_col, start_col, end_col, *carry]))
    base = df.select(key.alias("_k"), *[F.col(c) for c in cols])
    # A range [start, end) touches the bins of its first day through the day before its end;
    # for timestamps the end day itself may be touched, so include it.
    first_day = _day(F.col(start_col))
    last_day = F.greatest(first_day, _day(F.col(end_col)) - (1 if dict(df.dtypes)[end_col] == "date" else 0))
    sizes = [bin_days * GROWTH**i for i in range(SIZES)]
    first, last = ([F.floor(day / F.lit(size)) for size in sizes] for day in (first_day, last_day))
    # The size's number is part of the bin's.
    numbered = lambda size: lambda n: n * SIZES + size
    touched = F.when(F.lit(False), F.array().cast("array<bigint>"))
    for i in range(SIZES):
        fits = last[i] - first[i] < GROWTH if i + 1 < SIZES else F.lit(True)
        touched = touched.when(fits, F.transform(F.sequence(first[i], last[i]), numbered(i)))
    x = base.select(F.col("_k").alias("x__k"), F.explode(touched).alias("x__bin"), *[F.col(c).alias(f"x_{c}") for c in cols])
    starts = F.explode(F.array(*[numbered(i)(first[i]) for i in range(SIZES)]))
    y = base.select(F.col("_k").alias("y__k"), starts.alias("y__bin"), *[F.col(c).alias(f"y_{c}") for c in cols])
    return x, y, cols


def _without_idle_bins(x: DataFrame, y: DataFrame) -> DataFrame:
    """``y`` without rows in larger bins whose key has no range of that size.

    Nearly all data has no such range at all, which a look at the dates alone tells.
    """
    size = lambda bin_col: F.pmod(F.col(bin_col), F.lit(SIZES))
    small = y.where(size("y__bin") == 0)
    long_keys = x.where(size("x__bin") > 0).select(F.col("x__k").alias("k"), size("x__bin").alias("size")).distinct()
    if long_keys.isEmpty():
        return small
    larger = y.where(size("y__bin") > 0)
    return small.union(larger.join(long_keys, (F.col("y__k") == F.col("k")) & (size("y__bin") == F.col("size")), "left_semi"))


def meets_later(id_col: str, start_col: str, end_col: str) -> Column:
    """Whether row ``y`` starts inside the range of row ``x``; of equal starts the greater id is the later one."""
    xs, ys = F.col(f"x_{start_col}"), F.col(f"y_{start_col}")
    xid, yid = F.col(f"x_{id_col}"), F.col(f"y_{id_col}")
    return ((ys > xs) | ((ys == xs) & (xid < yid))) & (xid != yid) & (ys < F.col(f"x_{end_col}"))


def oriented(pairs: DataFrame, key: Column, cols: list[str], id_col: str) -> DataFrame:
    """Pairs of rows ``x`` and ``y`` as ``a`` and ``b`` with a.id < b.id."""
    x_first = F.col(f"x_{id_col}") < F.col(f"y_{id_col}")
    out = [key.alias("_k")]
    for c in cols:
        out.append(F.when(x_first, F.col(f"x_{c}")).otherwise(F.col(f"y_{c}")).alias(f"a_{c}"))
        out.append(F.when(x_first, F.col(f"y_{c}")).otherwise(F.col(f"x_{c}")).alias(f"b_{c}"))
    return pairs.select(*out)


def join_bin_sides(
    x: DataFrame, y: DataFrame, cols: list[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Join the sides on (key, bin); each overlapping pair meets once, oriented a.id < b.id."""
    same_bin = (F.col("x__k") == F.col("y__k")) & (F.col("x__bin") == F.col("y__bin"))
    # Both sides are fact-sized; never let a compressed-file estimate broadcast one of them.
    pairs = x.hint("merge").join(y, same_bin & meets_later(id_col, start_col, end_col), "inner")
    return oriented(pairs, F.col("x__k"), cols, id_col)


def overlap_pairs(
    df: DataFrame,
    key: Column,
    id_col: str,
    start_col: str,
    end_col: str,
    carry: tuple[str, ...] = (),
    bin_days: int = DEFAULT_BIN_DAYS,
) -> DataFrame:
    """Overlapping pairs of rows sharing ``key``.

    ``df`` must hold only usable rows (non-null key, id and dates, start < end). Returns
    ``_k`` (the key) plus, for each side ``a`` and ``b``, the id, start, end and the ``carry``
    columns, named ``a_<col>`` and ``b_<col>``. Ranges are compared at day granularity on dates
    and exactly on timestamps.
    """
    x, y, cols = interval_bin_sides(df, key, id_col, start_col, end_col, carry, bin_days)
    return join_bin_sides(x, _without_idle_bins(x, y), cols, id_col, start_col, end_col)


def changed_overlap_pairs(
    df: DataFrame, key: Column, id_col: str, start_col: str, end_col: str, side_col: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Overlapping pairs gained and lost when rows come and go, without listing pairs of rows that stay.

    ``side_col`` is 1 for rows that came, -1 for rows that went and 0 for rows that stayed. Returns
    ``overlap_pairs`` of those with ``side``: 1 for a gained pair, -1 for a lost one.
    """
    x, y, cols = interval_bin_sides(df, key, id_col, start_col, end_col, (*carry, side_col))
    join = lambda a, b: join_bin_sides(a, b, cols, id_col, start_col, end_col)
    moved = lambda side: F.col(f"{side}_{side_col}") != 0
    pairs = join(x.where(moved("x")), y).union(join(x.where(~moved("x")), y.where(moved("y"))))
    a, b = F.col(f"a_{side_col}"), F.col(f"b_{side_col}")
    return pairs.where(a * b != -1).withColumn("side", F.when(a == 0, b).otherwise(a))  # came and went: never met
