"""Mixing of sources to target weights along a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridpanel.sources.sinks import run_folder, write_and_reload

#: A document's place in its leaf's order is a number of three digits of 12 bits.
DIGIT_BITS, DIGITS = 12, 3


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divides each parent's budget among its children by weight, none above its capacity.

    What a full child leaves goes to its siblings by weight. Children are taken in the
    order in which they fill up; ``even`` is the budget per weight that is left when all
    before are full.
    """
    fills_at = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(fills_at, "path")
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    even = (F.col("budget") - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    siblings = Window.partitionBy(*(parent or [F.lit(0)]))
    return (
        nodes.withColumn("even", even)
        .withColumn("level", F.max(F.when(fills_at > F.col("even"), F.col("even"))).over(siblings))
        .withColumn("budget", F.when(fills_at <= F.col("even"), F.col("capacity")).otherwise(F.col("level") * F.col("weight")))
        .drop("even", "level")
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], share: float, max_epochs: int) -> DataFrame:
    """Token budget of each leaf, from the root down.

    A node can take what its leaves hold times ``max_epochs``. So a leaf's shortage is
    met by its siblings first, and only a shortage of a whole subtree reaches that
    subtree's siblings. ``leaves`` has the level columns and ``tokens``.
    """
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double") * share)
    spread = None
    for depth in range(1, len(levels) + 1):
        own, parent = list(levels[:depth]), list(levels[: depth - 1])
        path = F.concat_ws("/", *own)
        nodes = leaves.groupBy(*own).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("path", path).withColumn("weight", F.coalesce(given[path], F.lit(1.0)) if weights else F.lit(1.0))
        nodes = nodes.where("weight > 0 AND capacity > 0")
        nodes = nodes.join(spread, parent) if parent else nodes.join(F.broadcast(total.toDF("budget")))  # one row
        spread = _share_out(nodes, parent).select(*own, "budget")
    return spread


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[str, float], share: float = 1.0,
    max_epochs: int = 4, seed: int = 0, key: str = "doc_id", copies: str = "copies",
) -> DataFrame:
    """Selects documents so that the tokens of all nodes of a tree follow target weights.

    ``levels`` names the tree's levels from the top and gives each document's node
    there (null: the node ''). ``weights`` maps paths such as 'prose/en' to weights
    among siblings; others weigh 1, and nodes of weight 0 get nothing. The total is
    ``share`` of all tokens. A node that is too small for its weight, even read
    ``max_epochs`` times, leaves the rest to its siblings, and only then to its
    ancestors' siblings.

    Each leaf is read in epochs, each in a seeded order of its own: whole epochs first,
    then the longest run of documents from the start of the next that stays within the
    budget. Returns the selected rows with all their columns, and in ``copies`` how
    often each is used (a column of that name is replaced). Repeated rows are chosen
    together. An empty table gives an empty result.

    The end of that run is found digit by digit from grouped sums, so no leaf is sorted
    or gathered, however large.
    """
    spark, names = docs.sparkSession, [f"level{i}" for i in range(len(levels))]
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    folder = run_folder(spark, "mixing")
    counted, _ = write_and_reload(spark, docs.select(*leaf, F.col(key).alias("key"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")), f"{folder}/counted")
    leaves, _ = write_and_reload(spark, counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), f"{folder}/leaves")
    budgets = leaf_budgets(leaves, names, weights, share, max_epochs).join(leaves, names)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    state, _ = write_and_reload(
        spark, budgets.select(*names, epochs.cast("int").alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("left"), F.lit(0).cast("long").alias("until")), f"{folder}/budgets"
    )

    def place(id_: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(id_, F.col("epochs"), F.lit(seed)), 64 - DIGIT_BITS * DIGITS)

    for digit in range(1, DIGITS + 1):
        rest = DIGIT_BITS * (DIGITS - digit)
        at = F.shiftright(place(F.col("key")), rest)
        inside = counted.join(state, names).withColumn("at", at).where(F.shiftright("at", DIGIT_BITS) == F.col("until"))
        sums = inside.groupBy(*names, "at").agg(F.sum("tokens").alias("tokens"), F.first("left").alias("left"))
        run = Window.partitionBy(*names).orderBy("at")
        # The first value whose documents no longer fit; none if the budget is not reached.
        ends = sums.withColumn("through", F.sum("tokens").over(run)).where(F.col("through") > F.col("left"))
        ends = ends.groupBy(*names).agg(F.min(F.struct("at", (F.col("through") - F.col("tokens")).alias("used"))).alias("end"))
        last = F.shiftleft(F.col("until") + 1, DIGIT_BITS) - 1
        state = state.join(ends, names, "left").select(
            *names, "epochs", (F.col("left") - F.coalesce("end.used", F.lit(0))).alias("left"), F.coalesce("end.at", last).alias("until")
        )
        state, _ = write_and_reload(spark, state, f"{folder}/digit-{digit}")

    used = F.col("epochs") + (place(F.col("row")[key]) < F.col("until")).cast("int")
    rows = docs.drop(copies).select(F.struct("*").alias("row"), *leaf).join(state, names)
    return rows.withColumn("used", F.coalesce(used, F.col("epochs"))).where("used > 0").select("row.*", F.col("used").alias(copies))
