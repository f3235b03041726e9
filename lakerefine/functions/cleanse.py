"""Cleansing and masking of contact fields as native Column expressions.

Every function maps null to null and stays inside whole-stage code generation;
none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed e-mail, checked after lower-casing.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"

# Leading or trailing Unicode white space and the separators U+001C-U+001F:
# the characters that Python's str.strip() removes.
OUTER_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Anything that is not a decimal digit in the Unicode sense.
NON_DIGIT_PATTERN = r"(?U)\D"

# Street-word abbreviations, applied in this order. A word matches after a
# space with no boundary required after it, so " DRIVEWAY" becomes " DRWAY".
ADDRESS_ABBREVIATIONS = [
    (" STREET", " ST"),
    (" AVENUE", " AVE"),
    (" ROAD", " RD"),
    (" BOULEVARD", " BLVD"),
    (" DRIVE", " DR"),
    (" LANE", " LN"),
    (" COURT", " CT"),
    (" PLACE", " PL"),
    (" APARTMENT", " APT"),
    (" SUITE", " STE"),
    (" UNIT", " UNIT"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode-aware."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def standardize(c: Column | str) -> Column:
    """Upper-case, then trim spaces (U+0020 only); tabs and inner runs stay."""
    return F.trim(F.upper(_col(c)))


def clean_email(c: Column | str) -> Column:
    """Lower-case and strip; keep the value only if it is a well-formed address."""
    lowered = strip_outer(F.lower(_col(c)))
    return F.when(lowered.rlike(EMAIL_PATTERN), lowered)


def phone_digits(c: Column | str) -> Column:
    """The ten North American digits of a phone, or null.

    Ten digits are taken as they are; eleven starting with ``1`` lose the
    country code. Digits of other scripts count as digits and are kept.
    """
    digits = F.regexp_replace(_col(c), NON_DIGIT_PATTERN, "")
    n = F.length(digits)
    return (F.when(n == 10, digits)
            .when((n == 11) & digits.startswith("1"), F.substring(digits, 2, 10)))


def format_phone(digits: Column) -> Column:
    """Ten digits as ``(AAA) BBB-CCCC``."""
    return F.concat(F.lit("("), F.substring(digits, 1, 3), F.lit(") "),
                    F.substring(digits, 4, 3), F.lit("-"), F.substring(digits, 7, 4))


def clean_phone(c: Column | str) -> Column:
    """Phone in the form ``(AAA) BBB-CCCC``, or null when it has no valid number."""
    return format_phone(phone_digits(c))


def normalize_address(c: Column | str, whole_words: bool = False) -> Column:
    """Upper-case, strip, and abbreviate street words in a fixed order.

    With ``whole_words=True`` a word must end at a word boundary, so
    ``DRIVEWAY`` stays as it is.
    """
    out = strip_outer(F.upper(_col(c)))
    for word, short in ADDRESS_ABBREVIATIONS:
        if whole_words:
            out = F.regexp_replace(out, word + r"\b", short)
        else:
            out = F.replace(out, F.lit(word), F.lit(short))
    return out


def mask_email(cleaned: Column | str) -> Column:
    """Pseudonym ``user_<8 hex of SHA-256>@masked.com`` of a cleaned address.

    This is an unsalted 32-bit prefix: a stable pseudonym for reporting, not a
    join key and not a secret.
    """
    c = _col(cleaned)
    return F.when(c.isNotNull(), F.concat(
        F.lit("user_"), F.substring(F.sha2(c, 256), 1, 8), F.lit("@masked.com")))


def mask_phone(c: Column | str) -> Column:
    """First 3 + ``***`` + last 4 characters; shorter values become ``***-***-****``."""
    v = _col(c)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.length(v) >= 7,
                  F.concat(F.substring(v, 1, 3), F.lit("***"), F.substring(v, -4, 4)))
            .otherwise(F.lit("***-***-****")))
