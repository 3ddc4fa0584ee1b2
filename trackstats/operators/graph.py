"""Iterative graph algorithms over node and edge DataFrames.

Each round is a few joins and aggregates over the whole graph. Its result is written as a Parquet
table in a folder this run creates under the session's checkpoint folder, and read back, so
lineage never grows with the number of rounds and a lost executor recomputes at most one round.
A round's table is deleted as soon as the next one is written, so a run leaves only its result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackstats.sources.scratch import RunTables


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each (src, dst) edge, without self-loops or repeats."""
    forward = edges.select("src", "dst")
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node, itself included.

    Alternates two steps until the edges stop changing. The large step links every node's larger
    neighbours to the smallest node it sees; the small step does the same for the node itself and
    its smaller neighbours. Paths fold in half, so a chain of n nodes needs about log n rounds, and
    what remains is one star per component around its smallest node. Edges with a NULL end link
    nothing. A node's edges are only ever joined to its one minimum, a join that adaptive execution
    can split, so a node with very many neighbours does not end in one task.
    """
    rounds = RunTables(nodes.sparkSession, "components")
    links, path = rounds.write(
        edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct(),
        "links",
    )
    state = _checksum(links)
    while state[0]:
        folded, folded_path = rounds.write(_small_step(_large_step(links)), "links")
        rounds.remove(path)
        links, path = folded, folded_path
        previous, state = state, _checksum(links)
        if state == previous:
            break
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _large_step(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least_other"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least_other").alias("low"))
        .distinct()
    )


def _small_step(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least_low"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("least_low"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least_low").alias("low"))
        .unionByName(smallest.withColumnRenamed("least_low", "low"))
        .distinct()
    )


def _checksum(links: DataFrame) -> tuple:
    """Row count and an order-free digest of the links; equal digests mean nothing moved."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def random_walk_scores(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """(node, score): stationary damped random-walk scores on an undirected, unweighted graph.

    r(i) = (1 - d) / N + d * (sum over neighbours j of r(j) / deg(j) + D / N), where D is the
    score held by nodes without neighbours; scores sum to 1. Rounds start from scores
    proportional to degree + 1 (close to the answer on undirected graphs) and stop when no score
    moves by more than ``tolerance`` relative to itself; the remaining error is then below
    ``tolerance * damping / (1 - damping)`` relative. Each round is written as a table (a round
    reads the previous scores twice, so without a cut the plan would double every round) and runs
    one action, which also yields the next round's dangling score.
    """
    rounds = RunTables(nodes.sparkSession, "rounds")
    both, both_path = rounds.write(undirected(edges), "edges")
    degrees = both.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    graph = nodes.join(degrees.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("degree", F.lit(0)).alias("degree")
    )
    totals = graph.agg(F.count(F.lit(1)), F.sum(F.col("degree") + 1), F.count_if(F.col("degree") == 0)).first()
    n, weight, isolated = totals[0], totals[1], totals[2]
    scores, scores_path = rounds.write(
        graph.select("node", "degree", ((F.col("degree") + 1) / F.lit(float(weight))).alias("score")), "scores"
    )
    dangling = float(isolated) / float(weight)
    while True:
        shares = both.join(
            scores.where(F.col("degree") > 0).select(
                F.col("node").alias("src"), F.try_divide(F.col("score"), F.col("degree")).alias("share")
            ),
            "src",
        ).groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("incoming"))
        teleport = (1 - damping) / n + damping * dangling / n
        updated, updated_path = rounds.write(
            scores.join(shares, "node", "left").select(
                "node",
                "degree",
                (F.lit(teleport) + damping * F.coalesce("incoming", F.lit(0.0))).alias("score"),
                F.col("score").alias("_previous"),
            ),
            "scores",
        )
        rounds.remove(scores_path)
        summary = updated.agg(
            F.max(F.abs(F.col("score") - F.col("_previous")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("degree") == 0, F.col("score"))), F.lit(0.0)),
        ).first()
        scores, scores_path = updated.drop("_previous"), updated_path
        dangling = summary[1]
        if summary[0] is None or summary[0] <= tolerance:
            break
    rounds.remove(both_path)
    return scores.select("node", "score")


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, degree, core): how many neighbours each node has and the deepest core it belongs to.

    A node is in the k-core if it belongs to a set of nodes each joined to at least k others of it.
    Every node starts with its degree as its bound. A round lowers it to the greatest number h such
    that h of its neighbours have a bound of at least h; the bounds stop moving at the core numbers.
    Neighbours are counted per bound before they reach their node, no bound above the node's own being
    told apart, so a node with very many neighbours brings few rows to a task.
    """
    rounds = RunTables(nodes.sparkSession, "cores")
    links, _ = rounds.write(undirected(edges), "links")
    degrees = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    bounds, path = rounds.write(degrees.withColumn("core", F.col("degree")), "bounds")
    while True:
        theirs = bounds.select(F.col("node").alias("dst"), F.col("core").alias("their_core"))
        own = bounds.select(F.col("node").alias("src"), F.col("core").alias("own_core"))
        counted = (
            links.join(theirs, "dst")
            .join(own, "src")
            .groupBy("src", F.least("their_core", "own_core").alias("bound"))
            .agg(F.count(F.lit(1)).alias("neighbours"))
        )
        downwards = Window.partitionBy("src").orderBy(F.col("bound").desc())
        reached = counted.withColumn("at_least", F.sum("neighbours").over(downwards))
        lowered = reached.groupBy(F.col("src").alias("node")).agg(F.max(F.least("bound", "at_least")).alias("lowered"))
        moved, moved_path = rounds.write(
            bounds.join(lowered, "node").select(
                "node", "degree", F.col("lowered").alias("core"), (F.col("lowered") < F.col("core")).alias("_moved")
            ),
            "bounds",
        )
        rounds.remove(path)
        bounds, path = moved.drop("_moved"), moved_path
        if not moved.where("_moved").limit(1).count():
            break
    none = F.lit(0).cast("bigint")
    return nodes.join(bounds, "node", "left").select(
        "node", F.coalesce("degree", none).alias("degree"), F.coalesce("core", none).alias("core")
    )
