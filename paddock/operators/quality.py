"""Data-quality checks that return violations as rows (Parquet enforces no constraints).

Every check is one or two aggregations over the whole table: keys are grouped with a partial
aggregation first, so a hot key costs one row per task before the shuffle, and references are
pre-aggregated to distinct values before the anti-join with the parent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or containing a null (each such value once)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    bad = counted.where((F.col("rows") > 1) | has_null)
    value = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    return bad.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                      value.alias("key_value"), "rows")


def check_references(tables: Callable[[str], DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Non-null child values absent from the parent key, with the rows holding each.

    ``references`` lists (child table, column, parent table, parent key). Each table is read once as a
    child and once as a parent, however many references it has.
    """
    children, parents = defaultdict(list), sorted({(parent, key) for _, _, parent, key in references})
    for child, column, parent, _ in references:
        children[child].append(F.struct(F.lit(column).alias("child_column"), F.lit(parent).alias("parent"),
                                        F.col(column).cast("long").alias("orphan_value")))
    values = [tables(child).select(F.explode(F.array(*columns)).alias("value")).select(F.lit(child).alias("child_table"), "value.*")
              for child, columns in children.items()]
    counted = reduce(DataFrame.union, values).where("orphan_value is not null").groupBy(
        "child_table", "child_column", "parent", "orphan_value").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.union, [tables(parent).select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("orphan_value"))
                                     for parent, key in parents])
    return counted.join(known, ["parent", "orphan_value"], "left_anti").select("child_table", "child_column", "orphan_value", "rows")


@dataclass(frozen=True)
class ColumnRule:
    """A rule on one column: ``not_null``, ``min``, ``max`` or ``max_length`` with a bound."""

    table: str
    column: str
    rule: str
    limit: int | None = None

    def violated(self, value: Column) -> Column:
        if self.rule == "not_null":
            return value.isNull()
        if self.rule == "min":
            return value < F.lit(self.limit)
        if self.rule == "max":
            return value > F.lit(self.limit)
        if self.rule == "max_length":
            return F.length(value) > F.lit(self.limit)
        raise ValueError(f"unknown rule {self.rule}")


def check_columns(df: DataFrame, table: str, rules: Sequence[ColumnRule], clean) -> DataFrame:
    """Violations per rule of one table in a single aggregation, one output row per rule
    (rules without violations included). ``clean`` maps a column name to its cleaned value."""
    counts = df.agg(*[F.count_if(F.coalesce(r.violated(clean(r.column)), F.lit(False))).alias(f"_r{i}")
                      for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                     F.lit("" if r.limit is None else str(r.limit)).alias("limit"),
                     F.col(f"_r{i}").cast("long").alias("violations")) for i, r in enumerate(rules)]
    out = counts.select(F.explode(F.array(*rows)).alias("r"))
    return out.select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.limit", "r.violations")


def check_single_parent(dim: DataFrame, hierarchy: str, child: str, parent: str) -> DataFrame:
    """Members whose rows carry more than one distinct parent."""
    per_child = dim.groupBy(child).agg(F.count_distinct(parent).alias("parents"))
    return per_child.where(F.col("parents") > 1).select(
        F.lit(hierarchy).alias("hierarchy"), F.col(child).cast("string").alias("member"),
        F.lit("several_parents").alias("problem"), F.col("parents").cast("long"))


def check_captions(dim: DataFrame, hierarchy: str, key: str, caption: str) -> DataFrame:
    """Members without a usable caption."""
    return dim.where(F.col(caption).isNull()).select(
        F.lit(hierarchy).alias("hierarchy"), F.col(key).cast("string").alias("member"),
        F.lit("null_caption").alias("problem"), F.lit(None).cast("long").alias("parents"))
