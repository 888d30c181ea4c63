"""Incremental loading: change detection, Type 1 and Type 2 merges, append-if-absent, upserts.

Merges are pure functions from the stored table and a source batch to the new table; the
caller writes the result as a new version. Load and change times are arguments, never the
clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import assign_keys

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)
CURRENT, EXPIRED = "Current", "Expired"


def differs(left: DataFrame | None, right: DataFrame | None, cols: Sequence[str],
            left_prefix: str = "", right_prefix: str = "") -> Column:
    """True when any compared column differs, treating two nulls as equal."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return cond


def reject_repeated_keys(src: DataFrame, keys: Sequence[str]) -> None:
    """Raise if a key occurs twice in a source batch (checked with one aggregation)."""
    repeated = src.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"source holds a repeated key {tuple(repeated[0])[:len(keys)]}")


def missing_rows(src: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (null-safe anti-join)."""
    if target is None:
        return src
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = [src[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]
    return src.join(t, cond, "left_anti")


def reload_members(stored: DataFrame | None, src: DataFrame, key: str, surrogate: str | None = None,
                   order: Sequence[str | Column] | None = None) -> DataFrame:
    """Reload a dimension: known ids take the new attributes and keep their surrogate key, new ones
    get keys after the highest, in ``order``; ids missing from the source stay as they are."""
    added = missing_rows(src, stored, [key])
    if surrogate:
        added = assign_keys(added, list(order or [key]), surrogate, start_after=_max_key(stored, surrogate))
        added = added.select(F.col(surrogate).cast("int"), *src.columns)
    if stored is None:
        return added
    known = src.join(stored.select(key, *([surrogate] if surrogate else [])), key).select(added.columns)
    return known.unionByName(added).unionByName(missing_rows(stored, src, [key]))


def _max_key(df: DataFrame | None, key: str) -> int:
    if df is None:
        return 0
    value = df.agg(F.max(key)).collect()[0][0]
    return int(value) if value is not None and value > 0 else 0


def scd1_merge(dim: DataFrame | None, src: DataFrame, key: str, attrs: Sequence[str], now: dt.datetime,
               surrogate: str | None = None, inserted: str = "row_inserted_at",
               updated: str = "row_updated_at", order: Sequence[str | Column] | None = None) -> DataFrame:
    """Type 1 merge: insert new ids, overwrite changed attributes, never delete.

    Surrogate keys and insert times stay; the update time moves only when an attribute
    changes (compared null-safely). New members get keys after the highest existing one, in
    ``order`` (by default that of their ids).
    """
    order = list(order or [key])
    ts = F.lit(now).cast("timestamp")
    new = src.select(key, *attrs)
    if dim is None:
        rows = new.withColumn(inserted, ts).withColumn(updated, ts)
        if surrogate:
            rows = assign_keys(rows, order, surrogate)
        return rows
    s = new.select(key, *[F.col(c).alias(f"_new_{c}") for c in attrs]).withColumn("_in_src", F.lit(True))
    joined = dim.join(s, key, "left")
    changed = F.col("_in_src") & differs(None, None, attrs, "", "_new_")
    kept = joined.select(
        *[c for c in dim.columns if c not in attrs and c != updated],
        *[F.when(F.col("_in_src"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in attrs],
        F.when(changed, ts).otherwise(F.col(updated)).alias(updated),
    ).select(*dim.columns)
    added = missing_rows(new, dim, [key]).withColumn(inserted, ts).withColumn(updated, ts)
    if surrogate:
        added = assign_keys(added, order, surrogate, start_after=_max_key(dim, surrogate))
    return kept.unionByName(added, allowMissingColumns=True).select(*dim.columns)


def scd2_merge(dim: DataFrame | None, src: DataFrame, key: str, type1: Sequence[str], type2: Sequence[str],
               now: dt.datetime, surrogate: str | None = None, effective: str = "effective_date",
               expiration: str = "expiration_date", current: str = "is_current") -> DataFrame:
    """Type 1 and Type 2 merge of a versioned dimension.

    In order: Type 1 changes overwrite every version of the id; a Type 2 change ends the
    current version the day before ``now`` ('Expired') and adds a 'Current' version from
    ``now``; a new id gets one version from 1900-01-01. All open versions end 9999-12-31. Ids
    missing from the source stay current. A source with a repeated id is rejected.
    """
    reject_repeated_keys(src, [key])
    today = F.lit(now.date() if isinstance(now, dt.datetime) else now)
    attrs = [*type1, *type2]
    new = src.select(key, *attrs)

    def open_version(rows: DataFrame, start) -> DataFrame:
        return rows.select(key, F.lit(start).cast("date").alias(effective), F.lit(OPEN_END).alias(expiration),
                           F.lit(CURRENT).alias(current), *attrs)

    if dim is None:
        out = open_version(new, OPEN_START)
        return assign_keys(out, [key, effective], surrogate) if surrogate else out
    s = new.select(key, *[F.col(c).alias(f"_new_{c}") for c in attrs]).withColumn("_in_src", F.lit(True))
    joined = dim.join(s, key, "left")
    is_current = F.col(current) == CURRENT
    changed2 = F.coalesce(F.col("_in_src"), F.lit(False)) & is_current & differs(None, None, type2, "", "_new_")
    overwrite1 = [F.when(F.col("_in_src"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in type1]
    old_versions = joined.select(
        *[c for c in dim.columns if c not in (*type1, expiration, current)],
        *overwrite1,
        F.when(changed2, F.date_sub(today, 1)).otherwise(F.col(expiration)).alias(expiration),
        F.when(changed2, F.lit(EXPIRED)).otherwise(F.col(current)).alias(current),
    ).select(*dim.columns)
    successors = joined.where(changed2).select(key, *[F.col(f"_new_{c}").alias(c) for c in attrs])
    added = open_version(successors, today).unionByName(open_version(missing_rows(new, dim, [key]), OPEN_START))
    if surrogate:
        added = assign_keys(added, [key, effective], surrogate, start_after=_max_key(dim, surrogate))
    return old_versions.unionByName(added, allowMissingColumns=True).select(*dim.columns)


def lookup_as_of(facts: DataFrame, versions: DataFrame, key: str, on_date: str,
                 columns: Sequence[str], effective: str = "effective_date",
                 expiration: str = "expiration_date") -> DataFrame:
    """Attach the version whose inclusive [effective, expiration] range holds ``on_date``.

    Planned as an equi-join on the natural key with a range condition (no nested loop).
    Rows without a matching version keep nulls.
    """
    v = versions.select(F.col(key).alias("_v_key"), F.col(effective).alias("_v_from"),
                        F.col(expiration).alias("_v_to"), *columns)
    cond = ((facts[key] == v["_v_key"]) & (v["_v_from"] <= facts[on_date]) & (facts[on_date] <= v["_v_to"]))
    return facts.join(v, cond, "left").drop("_v_key", "_v_from", "_v_to")


def append_new(target_rows: DataFrame | None, src: DataFrame, grain: Sequence[str], append: Callable[[DataFrame], int]) -> int:
    """Append source rows whose grain is absent from the target; return how many were added.

    ``append`` writes the new rows and counts them. The target's keys are compared where a shuffle puts
    them: they grow with every load, so they are never gathered and sent to all executors.
    """
    return append(missing_rows(src, None if target_rows is None else target_rows.hint("merge"), grain))


def upsert_changed(target: DataFrame | None, src: DataFrame, key: Sequence[str], compare: Sequence[str],
                   stamp: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Keyed upsert: insert absent keys, replace rows whose compared values differ.

    Returns (new table, inserted-or-updated rows). ``stamp`` columns (such as the audit key)
    are set on inserted and updated rows only; unchanged rows keep theirs.
    """
    stamped = src
    for name, value in stamp.items():
        stamped = stamped.withColumn(name, value)
    if target is None:
        return stamped, stamped
    cols = target.columns
    s = stamped.select(*cols).withColumn("_src", F.lit(True))
    t = target.select(*[F.col(c).alias(f"_old_{c}") for c in cols]).withColumn("_old", F.lit(True))
    joined = s.join(t, [s[k].eqNullSafe(t[f"_old_{k}"]) for k in key], "full_outer")
    use_new = F.coalesce(F.col("_src"), F.lit(False)) & (
        F.col("_old").isNull() | differs(None, None, compare, "", "_old_"))
    new_table = joined.select(*[F.when(use_new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in cols])
    delta = joined.where(use_new).select(*cols)
    return new_table, delta
