"""Standardize codes, addresses and free text. Only U+0020 is trimmed; nulls are preserved."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    java_method,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    trim,
    upper,
    when,
)

# Maps each decomposable accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x180))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def lower_code(text: Column | str) -> Column:
    """Trim and lowercase a status, type or category, returning null if blank."""
    return lower(empty_to_null(trim(text)))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a state code or similar abbreviation, returning null if blank."""
    return upper(empty_to_null(trim(text)))


def null_to_unknown(code: Column | str, label: str = "unknown") -> Column:
    """Replace a null code with `label`, so that missing values get their own row in reports."""
    return coalesce(code, lit(label))


def zip_prefix(text: Column | str) -> Column:
    """Zero-pad a zip prefix to five digits and drop any `-suffix`, returning null if invalid."""
    digits = regexp_extract(trim(text), r"\A([0-9]{1,5})(?:-|\z)", 1)
    # Fast path: most prefixes are already valid, and matching is far cheaper than extracting.
    is_standard = rlike(text, lit(r"\A[0-9]{5}\z"))
    return when(is_standard, trim(text)).otherwise(lpad(empty_to_null(digits), 5, "0"))


def strip_accents(text: Column) -> Column:
    """Strip accents by applying canonical decomposition (NFD) and removing nonspacing marks."""
    text = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    # Spark has no normalization function, so the few values still non-ASCII use its bundled ICU.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    has_non_ascii = octet_length(text) != length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{Mn}+", "")).otherwise(
        text
    )


def city_name(column: str) -> Column:
    """Lowercase a city name and strip accents and extra spaces, returning null if blank."""
    normalized = lower(strip_accents(col(column)))
    return empty_to_null(trim(regexp_replace(normalized, " {2,}", " ")))


def single_line(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks into one space, returning null if blank."""
    return empty_to_null(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def whole_number(text: Column | str) -> Column:
    """Parse an integer of up to nine digits, such as `350` or `350.0`; otherwise return null."""
    digits = regexp_extract(trim(text), r"\A([0-9]{1,9})(?:\.0+)?\z", 1)
    return digits.try_cast("int")
