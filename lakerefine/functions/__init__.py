"""Column expressions used by the operators. All are native Spark expressions."""

from lakerefine.functions.cleanse import (
    clean_email, clean_phone, mask_email, mask_phone, normalize_address,
    phone_digits, standardize,
)
from lakerefine.functions.parse import cast_amount, parse_date

__all__ = [
    "cast_amount", "clean_email", "clean_phone", "mask_email", "mask_phone",
    "normalize_address", "parse_date", "phone_digits", "standardize",
]
