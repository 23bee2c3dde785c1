"""Column-level building blocks shared by every layer.

Everything here returns a ``Column`` (or a lazily-built ``DataFrame``) made of
Spark built-ins, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time text: date, 'T' or space, time, optional fraction, optional
# 'Z' or numeric offset.  Anything else (day-first dates, junk) becomes null.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ladder(*branches: tuple[Column, object], otherwise: object = None) -> Column:
    """First-match CASE ladder: ``ladder((cond, value), ..., otherwise=x)``.

    A null condition does not match, so null inputs fall through to the next
    branch and finally to ``otherwise``; every band in the library is built
    with this one helper.
    """
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    o = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return expr.otherwise(o)


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to timestamp; other text (or an impossible date) is null."""
    s = col_of(c)
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), s.try_cast("timestamp"))


def iso_date(c: str | Column) -> Column:
    """``yyyy-mm-dd`` text to date; impossible dates and other shapes are null."""
    s = col_of(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def record_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the non-null parts joined by ``'||'``."""
    return F.sha2(F.concat_ws("||", *[col_of(c).cast("string") for c in cols]), 256)


def passes(pred: Column) -> Column:
    """A rule outcome where a null comparison counts as a failure."""
    return F.coalesce(pred, F.lit(False))


def is_severe(c: str | Column) -> Column:
    """Lower-cased band is ``high`` or ``critical``; null reads as empty."""
    return F.lower(F.coalesce(col_of(c), F.lit(""))).isin("high", "critical")


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str] | None = None,
    greatest: bool = True,
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (or least).

    Written as a ``max``/``min`` over a struct so Spark runs a partial
    aggregation before the shuffle: a hot key (one product holding a tenth of
    the rows, a null id) is collapsed map-side instead of landing whole in one
    task.  Struct ordering puts nulls first, so a null ordering value loses to
    any non-null one when ``greatest`` is set.

    A key that is also in ``keep`` is taken from the picked row.  Spark then
    cannot move a filter on it below the aggregate, which pays off where the key is
    costly to compute and would be computed once more for the filter.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordering, F.struct(*[F.col(c) for c in keep]).alias("__row"))
    agg = F.max(packed) if greatest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__pick")).select(
        *[k for k in keys if k not in keep], *[F.col(f"__pick.__row.{c}").alias(c) for c in keep]
    )


def text_order(cols: Iterable[str]) -> list[Column]:
    """Columns cast to text, for a left-to-right textual tie-break."""
    return [F.col(c).cast("string") for c in cols]


def sum_if(pred: Column) -> Column:
    """Count of rows meeting ``pred`` as a bigint sum (null when no rows)."""
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def utc_text(when: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC with microseconds, whatever the session's time zone."""
    micros = F.unix_micros(when)
    wall = F.timestamp_add("SECOND", F.floor(micros / 1_000_000), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
    return F.concat(F.translate(wall.cast("string"), " ", "T"), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("Z"))
