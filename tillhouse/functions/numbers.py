"""Decimal price parsing and arithmetic that avoids double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null, full_match_or_null

PRICE_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(38,2)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_ROUNDS_TO_ZERO = 1e-7


def strict_price(text: Column | str) -> Column:
    """Parse a number with optional sign and exponent; currency symbols, commas or NaN give null."""
    plain = full_match_or_null(text, _MANTISSA)
    scientific = full_match_or_null(text, _MANTISSA + _EXPONENT)
    # Rescaling something like 1e-999999999 as a decimal would stall the task.
    rounds_to_zero = F.abs(scientific.try_cast("double")) < _ROUNDS_TO_ZERO
    return F.coalesce(
        plain, F.when(rounds_to_zero, "0").otherwise(scientific)
    ).try_cast(PRICE_TYPE)


def lenient_price(text: Column | str, keep_sign: bool = False) -> Column:
    """Parse a price after stripping everything but digits and dots: '462.99 BRL' gives 462.99.

    This also strips decimal commas and, unless ``keep_sign`` is set, a minus sign before the
    digits. ``quality.findings.find_misparsed_prices`` lists the affected staged prices.
    """
    price = empty_to_null(F.regexp_replace(text, "[^0-9.]", "")).try_cast(PRICE_TYPE)
    return _apply_sign(price, text) if keep_sign else price


def has_decimal_comma(text: Column | str) -> Column:
    """Check whether the text ends in a comma and two digits, as Brazilian amounts do."""
    return F.rlike(text, F.lit(r",\d\d\z"))


def localized_price(text: Column | str, keep_sign: bool = False) -> Column:
    """Parse a price like ``lenient_price``, but support decimal commas, as in 'R$ 2.480,15'."""
    normalized = F.translate(F.regexp_replace(text, "[^0-9,]", ""), ",", ".")
    price = F.when(has_decimal_comma(text), normalized.try_cast(PRICE_TYPE)).otherwise(
        lenient_price(text)
    )
    return _apply_sign(price, text) if keep_sign else price


def _apply_sign(price: Column, text: Column | str) -> Column:
    return F.when(F.rlike(text, F.lit(r"^\D*-")), -price).otherwise(price)


def line_amount() -> Column:
    """Return quantity times unit price for an item or order, without rounding."""
    return F.expr("quantity * unit_price")


def round_money(amount: Column | str) -> Column:
    """Round a decimal amount to cents, half away from zero."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def round_money_or_zero(amount: Column | str) -> Column:
    """Round like ``round_money``, treating null (such as a sum over no rows) as zero."""
    return round_money(F.coalesce(amount, F.lit(0)))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` (at most 5); a zero divisor gives null.

    Spark implicitly rounds a high-precision decimal quotient to six places, so 1.0049996 would end
    up as 1.01. Truncating the quotient to ``scale + 1`` places first avoids this double rounding.
    """
    step = denominator * F.lit(Decimal(1).scaleb(-scale - 1))
    return F.round(
        F.try_divide(numerator - F.try_mod(numerator, step), denominator), scale
    )


def gap_percent(value: Column, baseline: Column) -> Column:
    """Return the percentage difference from ``baseline`` to 2 places; null for a zero baseline."""
    return F.round(F.try_divide((value - baseline) * 100, baseline), 2)
