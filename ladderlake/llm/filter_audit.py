"""How filters interact: what each one removes in every order in which they can be applied.

The filters applied so far form a state, so n filters have 2**n states, and applying one more is an edge between
two.  What an edge removes doesn't depend on the order before it.  Counting the orders that reach an edge's start
(forward) and that lead on from its end (backward) tells how many orders use the edge.  Weighted by that, an edge's
removals add up to the filter's Shapley value, and every order's steps are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import beside, stored

#: There are n! orders, so this many filters already give 322,560 rows for each part.
MOST_FILTERS = 8


def path_counts(n: int) -> list[tuple[int, int, int]]:
    """Every edge of the states of ``n`` filters: state before, filter, and the number of orders that use the edge."""
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for f in range(n):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in range(full, -1, -1):
        for f in range(n):
            if state >> f & 1:
                leave[state ^ 1 << f] += leave[state]
    return [(s, f, reach[s] * leave[s | 1 << f]) for s in range(full + 1) for f in range(n) if not s >> f & 1]


def order_steps(names: list[str]) -> list[tuple[str, int, int, int]]:
    """Every step of every order: the order's name, the step from 1, the state before it and its filter."""
    return [("".join(names[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
            for order in permutations(range(len(names))) for i in range(len(names))]


def audit_filters(rows: DataFrame, fails: dict[str, Column], part: Column, marks: dict[str, Column]) -> DataFrame:
    """Count, for each part of ``rows``, what every step of every order of filters keeps and removes.

    ``fails`` names the filters and says which rows fail them; ``marks`` names groups of rows whose losses are counted
    apart.  A null condition counts as false, and a null part is a part of its own.  Repeated rows count each.  Every
    part that has a row gets all steps, zeros included; an empty table gives no rows.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept`` (after the step), ``removed`` (by it), ``redundant``
    (failing its filter, but removed before), ``unique_fails`` (failing its filter only), a count of removed rows for
    each mark, and ``shapley``: the filter's removals summed over all orders.
    """
    names = list(fails)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"expected 1 to {MOST_FILTERS} filters, got {len(names)}")
    spark = rows.sparkSession
    bits = [F.when(fails[name], F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(names)]
    counts = rows.select(part.alias("part"), sum(bits[1:], bits[0]).alias("failed"), *[c.alias(m) for m, c in marks.items()])
    counts = counts.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.count_if(m).alias(m) for m in marks])

    edge = counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
    edge = edge.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
    own = F.expr("shiftleft(1, filter)")
    before = F.col("failed").bitwiseAND(F.col("state")) != 0
    hit = F.col("failed").bitwiseAND(own) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    edges = edge.where(F.col("state").bitwiseAND(own) == 0).groupBy("part", "state", "filter").agg(
        total(~before & ~hit).alias("kept"), total(~before & hit).alias("removed"), total(before & hit).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"), *[total(~before & hit, m).alias(m) for m in marks])
    edges = stored(edges)

    used = spark.createDataFrame(path_counts(len(names)), "state int, filter int, orders long")
    shapley = edges.join(F.broadcast(used), ["state", "filter"]).groupBy(F.struct("part").alias("_part"), "filter").agg(
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, state int, filter int")
    return (edges.withColumn("_part", F.struct("part")).join(F.broadcast(steps), ["state", "filter"])
            .join(shapley, ["_part", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley"))


def with_earlier_copy(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """Add ``has_earlier_copy``: whether a row of smaller ``key`` has the same ``digest``.  Rows without either have none."""
    first = rows.groupBy(digest).agg(F.min(key).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return beside(rows, stored(first), digest).withColumn(
        "has_earlier_copy", F.coalesce(F.col(key) > F.col("_first"), F.lit(False))).drop("_first")
