"""Change application: latest state per key (type 1), version history (type 2) and diffs.

Latest-state selection is a grouped `max` over a struct whose leading fields are the
ordering (sequence, then tie-breakers) and whose last field is the row itself. That is a
plain aggregate, so every map task pre-reduces its rows before the shuffle and a hot key
costs one row per task, not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per key: the row that is greatest by `order_by`, then by all its columns.

    `order_by` lists the sequence column first and then tie-breakers, each meaning "greater
    wins". Nulls compare lowest. Rows with a null key part are dropped.
    """
    others = [c for c in df.columns if c not in keys]
    ranking = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order_by))]
    best = F.max(F.struct(*ranking, F.struct(*others).alias("_row"))).alias("_best")
    src = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    out = src.groupBy(*keys).agg(best).select(*keys, "_best._row.*")
    return out.select(*df.columns)


def version_history(df: DataFrame, keys: Sequence[str], sequence: str = "last_updated") -> DataFrame:
    """Type 2 history: one row per key and distinct sequence value, with validity columns.

    Rows with a null key part or sequence are ignored. Rows sharing key and sequence keep the
    one with the greatest remaining columns in table order (nulls lowest), so exact repeats
    collapse and arrival order never matters. `__START_AT` is the sequence value and
    `__END_AT` the next greater one of the same key (null for the open version): intervals are
    half-open and never overlap.
    """
    others = [c for c in df.columns if c not in keys and c != sequence]
    dated = df.filter(F.col(sequence).isNotNull())
    if others:
        versions = latest_by_key(dated, [*keys, sequence], [])
    else:
        versions = dated.select(*keys, sequence).distinct()
    w = Window.partitionBy(*keys).orderBy(sequence)
    return versions.select(*df.columns).withColumns(
        {START: F.col(sequence), END: F.lead(sequence).over(w)}
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a type 2 history."""
    return history.filter(F.col(END).isNull())


def with_version_at(df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, columns: Mapping[str, str]) -> DataFrame:
    """Add columns of the version that a type 2 history had of the row's key at the time in `at`.

    `columns` maps names of the history to names in the result. Versions never overlap, so every row
    stays single; where none was valid, the columns are null.
    """
    version = history.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col(START).alias("_from"), F.col(END).alias("_to"), *[F.col(c).alias(n) for c, n in columns.items()]
    )
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{k}") for k in keys])
    valid = (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col("_to") > F.col(at)))
    return df.join(version, same & valid, "left").drop("_from", "_to", *[f"_{k}" for k in keys])


def snapshot_at(df: DataFrame, keys: Sequence[str], sequence: str, as_of, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Latest version per key among rows whose sequence is at or before `as_of`."""
    cut = df.filter(F.col(sequence) <= F.lit(as_of))
    return latest_by_key(cut, keys, [F.col(sequence), *order_by])


def changed_since(df: DataFrame, keys: Sequence[str], sequence: str, since) -> DataFrame:
    """Latest version of every key that has a version strictly after `since`.

    That version is itself after `since`, so older rows need not be read.
    """
    return latest_by_key(df.filter(F.col(sequence) > F.lit(since)), keys, [F.col(sequence)])


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes between two snapshots keyed by `keys`.

    Values compare null-safely and exactly. Output: keys, `change`, then `old_<c>` and `new_<c>`
    for each compared column; the absent side is null.
    """
    b = before.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compare], F.lit(True).alias("_in_before"))
    a = after.select(*keys, *[F.col(c).alias(f"new_{c}") for c in compare], F.lit(True).alias("_in_after"))
    joined = b.join(a, list(keys), "full_outer")
    differs = None
    for c in compare:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else (differs | d)
    change = (
        F.when(F.col("_in_before").isNull(), "insert")
        .when(F.col("_in_after").isNull(), "delete")
        .when(differs, "update")
    )
    cols = [c for pair in ((f"old_{c}", f"new_{c}") for c in compare) for c in pair]
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(*keys, "change", *cols)
