"""Column expressions shared by the jobs: calendars, parsing, fee rules, formatting.

All are native ``Column`` expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far-future date that stands for an open-ended tariff validity.
OPEN_END_DATE = _dt.date(2050, 12, 31)
# Spellings of an open end date in tariff files, matched exactly as written.
OPEN_END_SPELLINGS = ("inf", "infinity", "Inf", "Infinity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(ts: Column | str, grain: str) -> Column:
    """Day (``yyyy-MM-dd``) or month (``yyyy-MM``) label of a timestamp or date."""
    pattern = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[grain]
    return F.date_format(_col(ts), pattern)


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """``yyyy-MM-dd`` text to a date.

    Lenient mode gives NULL for anything that is not exactly four-two-two
    digits naming a real day; strict mode raises on bad text.
    """
    c = _col(text)
    if strict:
        return F.to_date(c, "yyyy-MM-dd")
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))


def open_ended_date(text: Column | str, spellings: Sequence[str] = OPEN_END_SPELLINGS,
                    open_end: _dt.date = OPEN_END_DATE) -> Column:
    """End date text where the listed infinity spellings become a far-future date."""
    c = _col(text)
    return F.when(c.isin(*spellings), F.lit(open_end)).otherwise(parse_date(c))


def ntz_literal(value: _dt.date | _dt.datetime):
    """A wall-clock timestamp literal that does not depend on any time zone setting."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def weekday_monday0(d: Column | str) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(_col(d))


def billing_sunday(d: Column | str) -> Column:
    """Sunday on or after the date; a Sunday maps to itself."""
    c = _col(d)
    return F.date_add(c, F.lit(6) - weekday_monday0(c))


def billing_after_cutoff(d: Column | str) -> Column:
    """Sunday after the Thursday on or after the date (Friday to Sunday roll a week)."""
    c = _col(d)
    return F.date_add(c, F.pmod(F.lit(3) - weekday_monday0(c), F.lit(7)) + F.lit(3))


def issuer_nationality(issuer: Column | str, foreign_issuers: Iterable[str]) -> Column:
    """``Internacional`` for listed issuers, ``Nacional`` otherwise (NULL too)."""
    return F.when(_col(issuer).isin(*list(foreign_issuers)), F.lit("Internacional")).otherwise(F.lit("Nacional"))


def is_reversal(transaction_type: Column | str, prefix: str = "ANULACION") -> Column:
    """True for types starting with the reversal prefix; NULL type is not a reversal."""
    return F.coalesce(_col(transaction_type).startswith(prefix), F.lit(False))


def resolve_origin(brand: Column | str, issuer: Column | str, origin: Column | str, origin_fix: Column | str,
                   amex_brand: str = "AMEX", foreign_issuer: str = "999999-BCO_GENERICO") -> Column:
    """Origin of a card operation.

    AMEX takes its origin from the issuer; other brands use the fact origin. A
    resulting ``'-'`` (unknown, but not NULL) takes the repaired origin.
    """
    raw = (
        F.when(_col(brand) == F.lit(amex_brand),
               F.when(_col(issuer) == F.lit(foreign_issuer), F.lit("Internacional")).otherwise(F.lit("Nacional")))
        .otherwise(_col(origin))
    )
    return F.when(raw == F.lit("-"), _col(origin_fix)).otherwise(raw)


def category_for_origin(origin: Column | str, product_category: Column | str) -> Column:
    """``INTERNACIONAL`` for international origin, otherwise the product category."""
    return F.when(_col(origin) == F.lit("Internacional"), F.lit("INTERNACIONAL")).otherwise(_col(product_category))


def strip_suffix(text: Column | str, n: int) -> Column:
    """Text without its last ``n`` characters (empty when shorter)."""
    c = _col(text)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def tariff_key(*parts: Column | str, sep: str = "-") -> Column:
    """Key of parts joined by ``sep``; NULL when any part is NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def true_or_false(cond: Column) -> Column:
    """Two-valued boolean: a NULL comparison counts as false."""
    return F.coalesce(cond, F.lit(False))


def format_thousands(c: Column | str) -> Column:
    """Half-even whole number with ``.`` thousands separators; NULL stays NULL."""
    return F.translate(F.format_number(_col(c).cast("decimal(38,10)"), 0), ",", ".")
