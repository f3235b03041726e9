"""Reading fields out of JSON held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(col: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    The parser stops at the end of the first value. As the only element of an array
    and as the only field of an object, text with a second value fails one of the two.
    """
    return (F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull())


def json_field(c: Column | str, field: str) -> Column:
    """Text of a top-level field; null when absent, JSON null or invalid JSON."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_json(col), F.get_json_object(col, f"$.{field}"))


def error_message(c: Column | str) -> Column:
    """The ``message`` of an error document, or '' when absent or unparsable."""
    return F.coalesce(json_field(c, "message"), F.lit(""))


def present(c: Column) -> Column:
    """Not null and not empty text."""
    return c.isNotNull() & (c != "")

