"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property, the no-break space included.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; inner spaces are kept."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def plain_name(c: str | Column) -> Column:
    """A name in lower case with single spaces, for comparing spellings."""
    return F.regexp_replace(strip_ws(F.lower(col_(c))), r"(?U)\s+", " ")


def empty_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def completed_years(born: str | Column, on: str | Column) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts.

    A 29 February birthday completes on 1 March in common years, because the
    month-day comparison treats (2, 29) as later than (2, 28).
    """
    born, on = col_(born), col_(on)
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(born) * 100 + F.dayofmonth(born))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def season_of(date: str | Column) -> Column:
    """Season start year: seasons run from July to June."""
    d = col_(date)
    return F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def round_half_away(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact ``round(total / count, scale)``, half away from zero.

    ``total`` must be a decimal with at most ``scale`` places.  The mean is
    computed in integer units of 10**-scale, so no intermediate rounding can
    move a value across a half.
    """
    units = (total * (10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(units) * 2 + n, n * 2)
    signed = F.when(units < 0, -mag).otherwise(mag)
    return F.when(count > 0, (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})"))


# Minute text: "b+e" is stoppage time after base b; a plain integer is regular time.
_STOPPAGE = r"^(\d+)\+(\d+)$"
_PLAIN = r"^(\d+)$"


def minute_parts(raw: str | Column) -> tuple[Column, Column, Column]:
    """(base, extra, total) of a raw minute text; nulls when it is neither form.

    ``extra`` is null for a plain minute.
    """
    t = strip_ws(raw)
    is_stoppage = t.rlike(_STOPPAGE)
    is_plain = t.rlike(_PLAIN)
    base = (
        F.when(is_stoppage, F.regexp_extract(t, _STOPPAGE, 1))
        .when(is_plain, t)
        .try_cast("int")
    )
    extra = F.when(is_stoppage, F.regexp_extract(t, _STOPPAGE, 2)).try_cast("int")
    total = F.when(is_stoppage, base + extra).when(is_plain, base)
    return base, extra, total


def half_of_base(base: Column) -> Column:
    """First half when the base minute is at most 45, else second half."""
    return F.when(base <= 45, F.lit(1)).when(base.isNotNull(), F.lit(2))


def match_points(goals_for: Column, goals_against: Column, win: int = 3, draw: int = 1) -> Column:
    return (
        F.when(goals_for > goals_against, F.lit(win))
        .when(goals_for == goals_against, F.lit(draw))
        .when(goals_for < goals_against, F.lit(0))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
