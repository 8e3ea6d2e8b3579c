"""Extract prices and stock status from the free text of a web page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a price: digit groups separated by dots or commas, with two decimal places.
PRICE_PATTERN = r"[0-9]{1,3}(?:[.,][0-9]{3})*[.,][0-9]{2}"

# Matches a price with its full integer part, even without thousands separators.
AMOUNT_PATTERN = r"(?<![0-9])[0-9]++(?:[.,][0-9]{3})*+[.,][0-9]{2}(?![0-9])"

# Stock keywords on Portuguese-language pages, and the two statuses they map to.
OUT_OF_STOCK_WORDS = ("indispon", "esgotad", "sem estoque")
IN_STOCK_WORDS = ("em estoque", "dispon")
OUT_OF_STOCK = "indisponivel"
IN_STOCK = "em_estoque"
MAX_STOCK_WORDS_LENGTH = max(map(len, OUT_OF_STOCK_WORDS + IN_STOCK_WORDS))


def price_count(text: Column | str) -> Column:
    """Count the prices in the text."""
    return F.regexp_count(text, F.lit(PRICE_PATTERN))


def first_price(text: Column | str, strict: bool = False) -> Column:
    """Parse the first price in the text. If it has a comma, treat dots as thousands separators.

    By default, '2480.15' parses as 480.15 and '2,480.15' as 2.48015. With ``strict``, the full
    amount is matched and its last separator is the decimal point, so both give 2480.15.
    """
    if strict:
        cents = F.translate(F.regexp_substr(text, F.lit(AMOUNT_PATTERN)), ",.", "")
        return cents.try_cast("double") / 100
    price = F.regexp_substr(text, F.lit(PRICE_PATTERN))
    normalized = F.when(price.contains(","), F.translate(price, ",.", ".")).otherwise(
        price
    )
    return normalized.try_cast("double")


def stock_status(text: Column | str) -> Column:
    """Extract the stock status, checking out-of-stock first: 'sem estoque' contains 'em estoque'."""

    def contains_any(keywords: tuple[str, ...]) -> Column:
        return F.rlike(text, F.lit("(?i)" + "|".join(keywords)))

    return F.when(contains_any(OUT_OF_STOCK_WORDS), OUT_OF_STOCK).when(
        contains_any(IN_STOCK_WORDS), IN_STOCK
    )


def may_end_in_partial_stock_phrase(text: Column) -> Column:
    """Check whether a stock phrase might start in the text and continue after a following space."""
    phrases = (keyword.split() for keyword in OUT_OF_STOCK_WORDS + IN_STOCK_WORDS)
    last_chars = "".join(word[-1] for phrase in phrases for word in phrase[:-1])
    return text.substr(-1, 1).isin(sorted({*last_chars, *last_chars.upper()}))
