"""Generic aggregation, ranking and reshaping operators over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def half_up_percent(part: Column, whole: Column, scale: int, precision: int = 5) -> Column:
    """100 * part / whole rounded half up at ``scale`` decimals, computed exactly in decimals.

    A zero or null divisor gives null.
    """
    exact = F.try_divide(part.cast("decimal(20,0)") * 100, whole.cast("decimal(20,0)"))
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def conditional_rate(df: DataFrame, by: Sequence[str], predicate: Column, total: str, matched: str,
                     rate: str, scale: int = 1) -> DataFrame:
    """Row count, count of rows matching ``predicate`` and their percentage per group."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias(total), F.count_if(predicate).alias(matched))
    return agg.withColumn(rate, half_up_percent(F.col(matched), F.col(total), scale))


def top_n(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Sort by ``order`` (add a final unique tie-break for a repeatable cut) and keep ``n`` rows.

    With a limit Spark plans a per-partition top-n followed by one small merge.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def best_per_group(df: DataFrame, group: Sequence[str], value: str, nulls_first: bool = False) -> DataFrame:
    """Rows holding the lowest ``value`` of their group, keeping ties.

    The group minimum is computed with a partial aggregation and joined back, so a large
    group is never gathered into one task.
    """
    if nulls_first:
        marks = df.groupBy(*group).agg(
            F.max(F.col(value).isNull().cast("int")).alias("_has_null"), F.min(value).alias("_best"))
        joined = df.join(marks, list(group))
        keep = F.when(F.col("_has_null") == 1, F.col(value).isNull()).otherwise(F.col(value) == F.col("_best"))
        return joined.where(keep).drop("_has_null", "_best")
    best = df.groupBy(*group).agg(F.min(value).alias("_best"))
    return df.join(best, list(group)).where(F.col(value) == F.col("_best")).drop("_best")


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """SQL rank (ties share a rank) within each group of an already aggregated frame."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*group).orderBy(*order)))


def pivot_measure(df: DataFrame, rows: Sequence[str], column: str, values: Sequence, measure: Column,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Cross-tab on a fixed value list: null where a cell has no rows, the measure otherwise."""
    out = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    if names:
        for value, name in zip(values, names):
            out = out.withColumnRenamed(str(value), name)
    return out


def share_of_parent(df: DataFrame, parent: Sequence[str], child: Sequence[str], count: str, share: str,
                    scale: int = 2) -> DataFrame:
    """Rows per (parent, child) and their percentage of the parent's rows."""
    per_child = df.groupBy(*parent, *child).agg(F.count(F.lit(1)).alias(count))
    per_parent = per_child.groupBy(*parent).agg(F.sum(count).alias("_parent_rows"))
    joined = per_child.join(per_parent, list(parent))
    return joined.withColumn(share, half_up_percent(F.col(count), F.col("_parent_rows"), scale)).drop("_parent_rows")


def drill_across(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Measures of several facts, each aggregated alone, side by side on shared attributes.

    Aggregates are combined with null-safe full outer joins, so a member present in any fact is
    kept (a null member once) and raw facts are never joined to each other.
    """
    combined = frames[0]
    for frame in frames[1:]:
        right = frame.select(*[F.col(c).alias(f"_right_{c}") for c in on],
                             *[c for c in frame.columns if c not in on])
        cond = [combined[c].eqNullSafe(right[f"_right_{c}"]) for c in on]
        joined = combined.join(right, cond, "full_outer")
        keys = [F.coalesce(combined[c], right[f"_right_{c}"]).alias(c) for c in on]
        rest = [c for c in joined.columns if c not in on and not c.startswith("_right_")]
        combined = joined.select(*keys, *rest)
    return combined
