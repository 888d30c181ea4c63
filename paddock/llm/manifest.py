"""A Merkle manifest of a table: digests that prove each row to be part of one published root.

The rows of each group are the leaves of a tree in which every run of eight nodes has one digest; the
groups' roots are the leaves of a last such tree. Every run knows the digests it was made from and the
run above it. Joined with itself, the table of runs doubles the distance to the known ancestor and puts
both stretches of the way together, until every leaf reaches the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import assign_keys

RUN = 8


def row_digest(columns: dict[str, Column | str]) -> Column:
    """SHA-256 of a row: each value in turn as ``-`` if null, else its UTF-8 length, ``:`` and text."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def prove_rows(leaves: DataFrame, group: str, order: str, leaf: str, work: str) -> DataFrame:
    """``leaves`` with the digests ``subroot`` (of the row's group) and ``root``, and the row's ``proof``.

    A proof lists, from the leaf up, the concatenated digests ``before`` and ``after`` the row's own at
    each step. Leaves stand in the order of ``order`` (null first), then of their digest; groups in that
    of their name (null first). A lone leaf is its group's root as it is. Repeated rows are leaves of
    their own; an empty table gives an empty result. ``work`` is a new shared folder.
    """
    spark = leaves.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def levels(nodes: DataFrame, most: int, name: str) -> list[DataFrame]:
        """The runs of each level of the trees in ``nodes (tree, place, nodes, digest, row)``."""
        made = []
        while not made or most > 1:
            runs = nodes.groupBy("tree", "nodes", F.floor(F.col("place") / RUN).alias("place")).agg(
                F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
            alone, digests = F.col("nodes") == 1, F.col("members.digest")
            runs = table(runs.select(
                F.struct("tree", F.lit(len(made)).alias("level"), "place").alias("run"), "nodes",
                F.when(alone, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
                F.when(alone, F.array().cast("array<string>")).otherwise(digests).alias("digests"),
                F.col("members.row").alias("rows")), f"{name}-{len(made)}")
            made.append(runs)
            most = -(-most // RUN)
            nodes = runs.filter(F.col("nodes") > RUN).select(
                "run.tree", "run.place", F.ceil(F.col("nodes") / RUN).alias("nodes"), "digest", F.lit(None).cast(row).alias("row"))
        return made

    row = leaves.schema
    member, key = F.col("row")[group], F.col("row")[order]
    # Written first, so that the rows aren't digested again for the bounds of the sort.
    packed = table(leaves.select(F.struct(*[F.col(c) for c in leaves.columns]).alias("row")), "leaves")
    numbered = assign_keys(packed, [member.asc_nulls_first(), key.asc_nulls_first(), F.col("row")[leaf]], "number")
    groups = numbered.groupBy(member.alias("group")).agg(F.count("*").alias("nodes"), F.min("number").alias("least"))
    groups = table(assign_keys(groups, [F.col("group").asc_nulls_first()], "tree"), "groups")
    n_groups, most = groups.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()
    below = levels(numbered.join(groups, member.eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("least")).alias("place"), "nodes", F.col("row")[leaf].alias("digest"), "row"),
        most, "rows-level")
    tops = reduce(DataFrame.union, below).filter(F.col("nodes") <= RUN)
    above = levels(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("run.tree") - 1).alias("place"),
                               F.lit(n_groups).cast("long").alias("nodes"), "digest", F.lit(None).cast(row).alias("row")),
                   n_groups, "groups-level")

    top, grouped = F.col("nodes") <= RUN, F.col("run.tree") > 0
    place = F.when(top, F.col("run.tree") - 1).otherwise(F.col("run.place"))
    up = F.struct(F.when(top, 0).otherwise(F.col("run.tree")).cast("long").alias("tree"),
                  F.when(top, 0).otherwise(F.col("run.level") + 1).alias("level"),
                  F.floor(place / RUN).alias("place"))
    ways = reduce(DataFrame.union, below + above).select(
        "run", F.when(grouped | ~top, up).alias("up"), F.array("digests").alias("runs"),
        F.when(grouped | ~top, F.array(place % RUN)).otherwise(F.array().cast("array<long>")).alias("places"),
        F.when(grouped & top, F.col("digest")).alias("subroot"), F.when(~grouped & top, F.col("digest")).alias("root"), "rows")
    reach, number = 1, 0
    while reach < len(below) + len(above):
        further = ways.filter("run.tree = 0 or run.level > 0").select(
            F.col("run").alias("up"), F.col("up").alias("_up"), F.col("runs").alias("_runs"), F.col("places").alias("_places"),
            F.col("subroot").alias("_subroot"), F.col("root").alias("_root"))
        ways = table(ways.join(further, "up", "left").select(
            "run", F.col("_up").alias("up"), F.concat("runs", F.coalesce("_runs", F.array().cast("array<array<string>>"))).alias("runs"),
            F.concat("places", F.coalesce("_places", F.array().cast("array<long>"))).alias("places"),
            F.coalesce("subroot", "_subroot").alias("subroot"), F.coalesce("root", "_root").alias("root"), "rows"), f"ways-{number}")
        reach, number = 2 * reach, number + 1

    found = ways.filter("run.tree > 0 and run.level = 0").select(
        F.posexplode("rows").alias("_at", "_row"), "subroot", "root", "runs", "places")
    steps = F.arrays_zip(F.concat(F.array(F.col("_at").cast("long")), "places").alias("at"), F.col("runs").alias("run"))
    proof = F.transform(F.filter(steps, lambda s: F.size(s.run) > 0), lambda s: F.struct(
        F.array_join(F.slice(s.run, 1, s["at"].cast("int")), "").alias("before"),
        F.array_join(F.slice(s.run, s["at"].cast("int") + 2, RUN), "").alias("after")))
    return found.select(*[F.col("_row")[c].alias(c) for c in leaves.columns], "subroot", "root", proof.alias("proof"))
