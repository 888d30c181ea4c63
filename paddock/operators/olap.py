"""OLAP operators: hierarchy roll-ups, attribute cubes, members, drill-down and slicing.

A model here is plain DataFrames: a fact with its dimension attributes already attached and
aggregate ``Column``s as measures. Roll-ups and cubes use Spark's ``rollup``/``cube`` (one
Expand plus a partial aggregation), so every level is computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_hierarchy(df: DataFrame, levels: Sequence[str], measures: Sequence[Column],
                     level_names: Sequence[str] | None = None, total_name: str = "total") -> DataFrame:
    """Measures at every level of a hierarchy, top to leaf, plus the grand total.

    ``level`` names the deepest level a row fills; ``grouping_id`` separates a subtotal from a
    null member, so null members stay distinct rows.
    """
    names = list(level_names or levels)
    gid = F.grouping_id(*levels)
    out = df.rollup(*levels).agg(gid.alias("_gid"), *measures)
    n = len(levels)
    # A row grouped by the first k levels has its last n - k bits set.
    label = F.lit(total_name)
    for k in range(1, n + 1):
        label = F.when(F.col("_gid") == (1 << (n - k)) - 1, F.lit(names[k - 1])).otherwise(label)
    return out.withColumn("level", label).drop("_gid")


def cube_attributes(df: DataFrame, attributes: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Measures for every subset of the attributes, with ``grouping_id`` marking left-out ones."""
    out = df.cube(*attributes).agg(F.grouping_id(*attributes).cast("int").alias("grouping_id"), *measures)
    return out


def level_members(members: DataFrame, facts: DataFrame, key: str, measures: Sequence[Column],
                  non_empty: bool = False) -> DataFrame:
    """Every member of a level with its measures; empty members keep null measures unless
    ``non_empty`` drops them."""
    agg = facts.groupBy(key).agg(*measures)
    return members.join(agg, key, "inner" if non_empty else "left")


def drill_down(members: DataFrame, facts: DataFrame, parent_filter: Column, child_key: str,
               measures: Sequence[Column]) -> DataFrame:
    """Children of one member: the child level's members under the parent, with measures."""
    return level_members(members.where(parent_filter), facts, child_key, measures)


def slice_dice(facts: DataFrame, where: Column, by: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Fix members with ``where`` (even of a grouped dimension) and aggregate the rest."""
    return facts.where(where).groupBy(*by).agg(*measures)


def top_members(members: DataFrame, facts: DataFrame, key: str, measure: Column, name: str, n: int | None,
                tie_break: Sequence[Column] = ()) -> DataFrame:
    """Members ordered by one measure, most first and empty members last; optionally the first n."""
    agg = facts.groupBy(key).agg(measure.alias(name))
    ranked = members.join(agg, key, "left").orderBy(F.desc_nulls_last(name), *tie_break, F.asc(key))
    return ranked if n is None else ranked.limit(n)


def select_range(members: DataFrame, level: str, first, last) -> DataFrame:
    """Members of a level between two members inclusive, in level order."""
    return members.where(F.col(level).between(first, last))


def crosstab(facts: DataFrame, rows: Sequence[str], column: str, values: Sequence, measure: Column,
             names: Sequence[str] | None = None) -> DataFrame:
    """Members on both axes for one measure; a cell without rows is null."""
    out = facts.groupBy(*rows).pivot(column, list(values)).agg(measure)
    for value, label in zip(values, names or []):
        out = out.withColumnRenamed(str(value), label)
    return out
