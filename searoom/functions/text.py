"""Text normalization and keyword matching for vessel names and ship types."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, btrim, coalesce, expr, lit, lower, when

# English and Danish keywords for towing, pilotage and rescue work.
TUG_WORDS = (
    "tug",
    "tow",
    "push",
    "slæb",
    "slaeb",
    "bugser",
    "pilot",
    "lods",
    "assist",
    "rescue",
    "sar",
)
# Keywords for scheduled passenger traffic; "hsc" (high-speed craft) only matches as a whole word.
PASSENGER_WORDS = ("passenger", "ferry")
_HSC_WORD_PATTERN = r"(?<![\p{L}\p{Nd}_])hsc(?![\p{L}\p{Nd}_])"
# Placeholder strings that senders use for missing values.
NULL_PLACEHOLDERS = ("", "nan", "none", "null")
UNKNOWN_LABEL = "N/A"
UNDEFINED_CLASS = "undefined"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def normalize_text(text: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return expr(f"lower(trim({text}))")


def null_if_blank(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings and null placeholders to null."""
    stripped = strip_whitespace(text)
    return when(~lower(stripped).isin(*NULL_PLACEHOLDERS), stripped)


def to_display_label(text: Column | str) -> Column:
    """Strip a name or ship type for display, using "N/A" for missing values."""
    return coalesce(null_if_blank(text), lit(UNKNOWN_LABEL))


def ship_class(ship_type: str) -> Column:
    """Trim and lowercase a ship type, defaulting to "undefined" if it is null or empty."""
    return expr(f"coalesce(nullif(lower(trim({ship_type})), ''), '{UNDEFINED_CLASS}')")


def concat_lowercase(*columns: str) -> Column:
    """Join columns with spaces and lowercase them for keyword matching, treating null as empty."""
    parts = ", ".join(f"coalesce({column}, '')" for column in columns)
    return expr(f"lower(concat_ws(' ', {parts}))")


def is_passenger_like(text: Column) -> Column:
    """Check whether lowercase text contains a ferry, passenger or high-speed craft keyword."""
    # This runs on every close pair, so a cheap substring check guards the regex.
    is_hsc = text.contains("hsc") & text.rlike(_HSC_WORD_PATTERN)
    return reduce(or_, map(text.contains, PASSENGER_WORDS), is_hsc)


def is_tug_like(text: Column) -> Column:
    """Check whether lowercase text contains a tug keyword, even inside a longer word."""
    return text.rlike("|".join(TUG_WORDS))


def has_tug_word_prefix(text: Column) -> Column:
    """Check whether text contains a tug keyword that is not immediately preceded by a letter."""
    return text.rlike(rf"(?<!\p{{L}})({'|'.join(TUG_WORDS)})")


def extract_tug_words(text: Column) -> Column:
    """Return the tug keywords found in lowercase text as a comma-separated string."""
    return array_join(
        F.filter(lit(list(TUG_WORDS)), lambda word: text.contains(word)), ","
    )
