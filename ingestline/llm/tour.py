"""Ordered work on rows that are too many for one task: running totals in parts, and the ranking of linked lists."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

#: A list this short is followed from end to end in one task.
LAST_LINKS = 50_000


def running_totals(rows: DataFrame, group: list[str], part: Column, order: list[Column], totals: dict[str, Column], *, xor: bool = False) -> DataFrame:
    """Add, for each name in ``totals``, the total of its column over a row and those before it in its group.

    ``part`` must rise with ``order``.  Each part is summed by itself and then takes on the total of those before it,
    so a group spreads over as many tasks as it has parts.  ``xor`` combines whole numbers by exclusive or instead.
    """
    add = F.bit_xor if xor else F.sum
    valued = rows.withColumns({"_part": part} | {f"_{name}": column for name, column in totals.items()})
    inside = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = valued.groupBy(*group, "_part").agg(*(add(f"_{name}").alias(f"_{name}") for name in totals))
    before = parts.select(*group, "_part", *(F.coalesce(add(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_before") for name in totals))
    summed = valued.withColumns({f"_{name}": add(f"_{name}").over(inside) for name in totals}).join(before, [*group, "_part"])
    found = {name: F.col(f"_{name}").bitwiseXOR(F.col(f"_{name}_before")) if xor else F.col(f"_{name}") + F.col(f"_{name}_before") for name in totals}
    return summed.select(*(F.col(c) for c in rows.columns if c not in found), *(column.alias(name) for name, column in found.items()))


def _follow(links: pa.Table) -> pa.Table:
    """The position of each item of a short list."""
    steps = {str(i): (str(n), length) for i, n, length in zip(*(links.column(c).to_pylist() for c in ("id", "next", "length")))}
    at, here = {}, next(iter(steps.keys() - {following for following, _ in steps.values()}), None)
    position = 0
    while here in steps:
        at[here] = position
        here, length = steps[here]
        position += length
    return pa.table({"id": links.column("id"), "position": pa.array([at[str(i)] for i in links.column("id").to_pylist()], pa.int64())})


def rank_list(links: DataFrame, folder: str, *, last_links: int = LAST_LINKS) -> DataFrame:
    """``id``, ``position``: the place, from 0, of each item of a linked list with columns ``id`` and ``next``.

    The last item's ``next`` is null.  In each round a hash deals the items in two halves, and each item of the first half
    takes out its successor if that is of the second.  So a quarter leaves, and a join a round serves lists of any length.
    Once few are left they get their positions, and the others come back in reverse order, each behind the item that
    took it out.  Every round is written to ``folder``, so a lost executor costs part of one round.
    """
    spark, schema = links.sparkSession, links.schema["id"].dataType.simpleString()
    links.select("id", "next", F.lit(1).cast("long").alias("length")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    rounds: list[DataFrame] = []
    while links.count() > last_links:
        stays = F.pmod(F.xxhash64("id", F.lit(len(rounds))), F.lit(2)) == 0
        one = links.where(stays).select(F.struct("*").alias("one"))
        two = links.where(~stays).select(F.struct("*").alias("two"))
        path = f"{folder}/round-{len(rounds)}"
        one.join(two, F.col("one.next") == F.col("two.id"), "full").select(
            F.coalesce("one.id", "two.id").alias("id"), F.when(F.col("two").isNotNull(), F.col("two.next")).otherwise(F.col("one.next")).alias("next"),
            (F.coalesce("one.length", F.lit(0)) + F.coalesce("two.length", F.lit(0))).alias("length"),
            F.when(F.col("one").isNotNull(), F.col("two.id")).alias("taken"), F.col("one.length").alias("behind")).write.parquet(path)
        rounds.append(spark.read.parquet(path))
        links = rounds[-1].select("id", "next", "length")
    places = links.withColumn("list", F.lit(0)).groupBy("list").applyInArrow(_follow, f"id {schema}, position long")
    for number, table in reversed(list(enumerate(rounds))):
        both = F.array(F.struct("id", "position"), F.struct(F.col("taken").alias("id"), (F.col("position") + F.col("behind")).alias("position")))
        table.join(places, "id").select(F.inline(both)).where("id is not null").write.parquet(f"{folder}/places-{number}")
        places = spark.read.parquet(f"{folder}/places-{number}")
    return places
