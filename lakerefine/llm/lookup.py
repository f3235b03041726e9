"""Small lookup tables inside column expressions.

Spark's map values are searched entry by entry. These helpers give constant-time
lookups in native expressions: an array with one element per hash slot, built
with Spark, folded by the optimiser to one literal and sent out with the tasks.
Use them only for tables with a checked, small size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 16


def evaluated_once(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row however often it is used."""
    return F.transform(F.array(value), body)[0]


def slots_for(entries: int) -> int:
    """Slots for a table of about ``entries`` keys. Empty slots cost memory too, in every copy of the plan."""
    return min(_SLOTS, 1 << max(0, entries - 1).bit_length())


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def constant_table(entries: DataFrame, key: str, value: str, slots: int = _SLOTS) -> Column:
    """A constant array whose element ``slot`` lists the ``value``s with that slot of ``key``."""
    filled = entries.groupBy(_slot(F.col(key), slots).alias("slot")).agg(F.collect_list(value).alias("held"))
    slots = entries.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    row = slots.join(filled, "slot", "left").agg(F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("slot", "held"))),
        lambda s: F.coalesce(s["held"], F.array()))).alias("table")).first()
    kind = entries.schema[value].dataType.simpleString()
    return F.from_json(F.lit(row["table"]), f"array<array<{kind}>>")


def held_at(table: Column, key: Column, slots: int = _SLOTS) -> Column:
    """The values in the slot of ``key``; compare them with it, as other keys may share the slot.

    ``slots`` is what the table was made with.
    """
    return F.get(table, _slot(key, slots))
