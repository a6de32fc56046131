"""Exact decimal parsing of wire prices and quantities.

A wire value is accepted only when it is a plain ASCII decimal (digits,
optionally a point and digits) whose exact value fits ``decimal(18,8)``: at
most 10 significant integer digits and at most 8 fraction digits before any
trailing zeros.  Spark's cast alone would round extra fraction digits and
accept full-width digits, which could merge two price levels into one, so the
text is checked first with one regular expression and then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlake.settings import PRICE_TYPE

# Plain decimals whose exact value fits decimal(18,8), unsigned and signed.
FITS_PLAIN = r"0*[0-9]{1,10}(\.[0-9]{1,8}0*)?"
FITS_SIGNED = r"-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_pattern(signed: bool = False) -> str:
    return FITS_SIGNED if signed else FITS_PLAIN


def fits_decimal(text: Column | str, signed: bool = False) -> Column:
    """True when ``text`` is a plain decimal whose exact value fits decimal(18,8); never null."""
    return F.coalesce(_col(text).rlike(rf"\A{decimal_pattern(signed)}\z"), F.lit(False))


def plain_decimal(text: Column | str, signed: bool = False) -> Column:
    """``text`` as decimal(18,8) when it fits exactly (see :func:`fits_decimal`), else null.

    ``signed`` also accepts a leading minus sign (wire messages may carry one).
    """
    t = _col(text)
    return F.when(fits_decimal(t, signed), t.try_cast(PRICE_TYPE))


def ladder_fits(ladder: Column, signed: bool = True) -> Column:
    """True when every entry of a ``[[price, quantity], ...]`` ladder is a pair of fitting decimals.

    An empty ladder is valid, a null one is not.
    """
    pair_ok = lambda x: (F.size(x) == 2) & fits_decimal(F.get(x, 0), signed) & fits_decimal(F.get(x, 1), signed)
    return F.coalesce(F.forall(ladder, pair_ok), F.lit(False))


def to_double(text: Column | str) -> Column:
    """A plain decimal string as a double, null for any other text (``NaN``, ``1e5``, white space)."""
    return F.when(_col(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), _col(text).try_cast("double"))
