"""Which columns of a table determine others.

Sets of columns are tried by size, from the empty one up. Most sets need no look at the data: whatever a
set determines, its supersets do too, and a set of which one part determines another finds nothing
that the set without that other column does not. The rest are first held against some rows, which
disprove most dependencies cheaply, and what survives is checked on all rows that can disprove it: where a
set has a column with hardly any value twice, only the few rows that share theirs with a different row.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.session import checkpoint_root

SOME_ROWS = 100_000


def _holding(hashed: DataFrame, tried: dict[tuple[str, ...], set[str]]) -> dict[tuple[str, ...], set[str]]:
    """Of the columns tried with each set, those that never differ between rows equal in the whole set."""
    if not tried:
        return {}
    sets = list(tried)
    # 128 bits stand for a row's values in a set.
    keys = F.inline(F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(F.lit(1), *part).alias("a"),
                                       F.xxhash64(F.lit(2), *part).alias("b")) for i, part in enumerate(sets)]))
    wanted = sorted(set().union(*tried.values()))
    broken = (hashed.select(*wanted, keys).groupBy("set", "a", "b")
              .agg(*[(F.min(c) != F.max(c)).alias(c) for c in wanted])
              .groupBy("set").agg(*[F.max(c).alias(c) for c in wanted]).collect())
    left = {part: set(columns) for part, columns in tried.items()}
    for row in broken:
        left[sets[row["set"]]] -= {c for c in wanted if row[c]}
    return {part: columns for part, columns in left.items() if columns}


def _proven(hashed: DataFrame, tried: dict[tuple[str, ...], set[str]]) -> dict[tuple[str, ...], set[str]]:
    """``_holding`` for columns that most likely hold, with two numbers a row and set.

    One hash stands for a set and one for all columns tried with it. Hashes that meet by chance can only
    make a dependency look broken, and what looks broken is looked at column by column.
    """
    proven = {}
    for part, columns in tried.items():
        pairs = hashed.select(F.xxhash64(F.lit(1), *part).alias("a"), F.xxhash64(*sorted(columns)).alias("all"))
        broken = pairs.groupBy("a").agg((F.min("all") != F.max("all")).alias("broken")).agg(F.max("broken")).first()[0]
        proven |= _holding(hashed, {part: columns}) if broken else {part: columns}
    return proven


def _sharing(hashed: DataFrame, column: str) -> DataFrame:
    """The rows that share their value in the column with a different row."""
    row = F.xxhash64(*hashed.columns)
    shared = hashed.groupBy(column).agg(F.min(row).alias("least"), F.max(row).alias("most")).where("least != most")
    return hashed.join(shared.select(column), column, "left_semi").checkpoint(eager=True)


def column_dependencies(table: DataFrame, most: int = 3, some_rows: int = SOME_ROWS) -> DataFrame:
    """``determinant, dependent``: all minimal dependencies with up to ``most`` determining columns.

    A set of columns determines another column if no two rows agree in the whole set but differ in that column;
    null equals only null. Sets list their columns in table order; the empty set determines what is the same in
    all rows. Only one row per set comes to the driver, so the table may have any number of rows.
    """
    names = {f"c{i}": name for i, name in enumerate(table.columns)}
    # A hash of its own per column: a null would otherwise leave no trace in a set's hash.
    hashed = table.select(*[F.xxhash64(F.lit(i), F.col(f"`{name}`")).alias(c) for i, (c, name) in enumerate(names.items())])
    some = hashed.limit(some_rows)
    counts = hashed.agg(F.count(F.lit(1)).alias("rows"), *[F.approx_count_distinct(c).alias(c) for c in names]).first()
    checkpoint_root(table.sparkSession)
    sharing: dict[str, DataFrame] = {}
    found: list[tuple[tuple[str, ...], str]] = []
    for size in range(most + 1):
        tried = {}
        for part in combinations(names, size):
            known = {column for smaller, column in found if set(smaller) <= set(part)}
            left = set(names) - set(part) - known
            if left and not known & set(part):
                tried[part] = left
        by_column: dict[str | None, dict] = {}
        for part, columns in _holding(some, tried).items():
            finest = max(part, key=lambda c: counts[c], default=None)
            rare = finest is not None and counts[finest] > counts["rows"] / 2
            by_column.setdefault(finest if rare else None, {})[part] = columns
        holding = _proven(hashed, by_column.pop(None, {}))
        for column, parts in by_column.items():
            if column not in sharing:
                sharing[column] = _sharing(hashed, column)
            holding |= _holding(sharing[column], parts)
        found += [(part, column) for part, columns in holding.items() for column in sorted(columns)]
    return table.sparkSession.createDataFrame(
        [([names[c] for c in part], names[column]) for part, column in found], "determinant array<string>, dependent string")
