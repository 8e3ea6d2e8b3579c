"""String helpers for trimming, boolean parsing, name tokenization and URL host extraction."""

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches zero or more Unicode whitespace characters.
PADDING = r"\p{IsWhite_Space}*+"

# Boolean representations used by the source systems.
TRUE_WORDS = ("1", "s", "sim", "true")
FALSE_WORDS = ("0", "n", "nao", "não", "false")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming a set of characters is slow, and most strings start and end in visible ASCII.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return empty_to_null(trim_whitespace(text))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    return empty_to_null(
        F.regexp_extract(text, rf"^{PADDING}({pattern}){PADDING}\z", 1)
    )


def flag(text: Column | str) -> Column:
    """Parse a boolean, ignoring case and surrounding whitespace; unrecognized values give null."""
    normalized = F.lower(trim_whitespace(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents."""
    # Spark has no Unicode normalization, so this step runs as a vectorized Arrow kernel. It is
    # marked non-deterministic only so that the optimizer doesn't copy the call into filters.
    nfd_udf = F.arrow_udf(lambda batch: pc.utf8_normalize(batch, "NFD"), "string")
    return F.lower(F.regexp_replace(nfd_udf.asNondeterministic()(text), r"\p{M}+", ""))


def name_tokens(name: Column | str) -> Column:
    """Return a name's sorted, distinct alphanumeric tokens, lowercased and without accents."""
    tokens = F.regexp_extract_all(fold_case_and_accents(name), F.lit("[a-z0-9]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def url_host(url: Column | str) -> Column:
    """Extract the lowercased text between a URL's first '://' and its path; null without '://'."""
    hosts = F.regexp_extract_all(url, F.lit("://([^/?#]*)"), 1)
    return F.lower(F.get(hosts, 0))
