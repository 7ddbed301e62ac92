"""The money-transfer graph: connected components and PageRank.

Both are iterative DataFrame jobs. Each round is a join of the edge list with
the current vertex values plus an aggregation by vertex (combined map-side), so
a hub account adds one row per distinct partner, never its raw payments. The
vertex values of every round are stored in the session's shared folder, which
keeps the plan of round k from carrying all earlier rounds and lets a lost
executor recompute from the last round only. PageRank spreads its edges by
sender once and keeps them there, so that a round moves only ranks and sums. The
driver loop only reads one number per round (remaining edges, or the rank change).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, functions as F

from paymart.session import stored

log = logging.getLogger(__name__)

#: Weighted edges that one task of a PageRank round holds, on average.
EDGES_PER_PART = 250_000


def transfer_edges(payments: DataFrame) -> DataFrame:
    """Distinct undirected edges {u, v} (u < v) between positive accounts."""
    rows = payments.where((F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)
                          & (F.col("account_number_from") != F.col("account_number_to")))
    return (rows.select(F.least("account_number_from", "account_number_to").alias("src"),
                        F.greatest("account_number_from", "account_number_to").alias("dst"))
            .distinct())


def account_vertices(payments: DataFrame) -> DataFrame:
    """Every positive account appearing as sender or receiver."""
    return (payments.select(F.explode(F.array("account_number_from", "account_number_to"))
                            .alias("v"))
            .where(F.col("v") > 0).distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """Connected components of any graph: (v, root), where two vertices share a root
    exactly if a path joins them. ``edges`` has columns src and dst; a vertex whose only
    edges lead to itself has no row.

    Randomised contraction: every vertex joins the vertex within two edges that comes first
    in a fresh hash order, and the merged vertices form the next, smaller graph. More than
    half the vertices go in each round whatever the shape of the graph, a hub's partners at
    once, so the rounds together cost little more than the first. Each round is stored in
    the shared folder.
    """
    live = stored(_undirected(edges, "src", "dst"), "edges")
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        def ranked(c: str, seed: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(c, F.lit(seed)).alias("h"), F.col(c).alias("v"))

        ends = live.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                             F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
                           .alias("e")).select("e.u", "e.v")
        near = stored(ends.groupBy("u").agg(F.min(ranked("v")).alias("best"))
                      .select("u", F.least("best", ranked("u")).alias("best")), "near")
        beyond = near.select(F.col("u").alias("v"), "best")
        joined = stored(ends.join(beyond, "v").select("u", "best").unionByName(near)
                        .groupBy("u").agg(F.min("best")["v"].alias("parent")), "joined")
        live = stored(_undirected(
            live.join(joined.select(F.col("u").alias("a"), F.col("parent").alias("pa")), "a")
            .join(joined.select(F.col("u").alias("b"), F.col("parent").alias("pb")), "b"),
            "pa", "pb"), "edges")
        rounds.append(joined)
        log.info("components: %d rounds", len(rounds))
    if not rounds:
        return live.select(F.col("a").alias("v"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        higher = roots.select(F.col("u").alias("parent"), F.col("parent").alias("root"))
        roots = (rounds.pop().join(higher, "parent", "left")
                 .select("u", F.coalesce("root", "parent").alias("parent")))
    return stored(roots.select(F.col("u").alias("v"), F.col("parent").alias("root")), "roots")


def _undirected(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct edges (a, b) with a < b; edges from a vertex to itself are left out."""
    return (edges.where(F.col(one) != F.col(other))
            .select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct())


def connected_components(payments: DataFrame) -> DataFrame:
    """One row per account > 0: the smallest account of its component and the
    component's size. Accounts without edges are components of one."""
    roots = component_roots(transfer_edges(payments))
    members = (account_vertices(payments).join(roots, "v", "left")
               .select("v", F.coalesce("root", "v").alias("root")))
    members = stored(members, "members")
    named = stored(members.groupBy("root").agg(F.min("v").alias("component"),
                                               F.count(F.lit(1)).alias("component_size")), "named")
    return members.join(named, "root").select(
        F.col("v").alias("account_number"), "component", "component_size")


def weighted_transfers(payments: DataFrame) -> DataFrame:
    """w(u, v): distinct operations from sender u to receiver v (u, v > 0, u != v)."""
    return (payments.where((F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)
                           & (F.col("account_number_from") != F.col("account_number_to")))
            .groupBy(F.col("account_number_from").alias("src"),
                     F.col("account_number_to").alias("dst"))
            .agg(F.count_distinct("operation_id").alias("w"))
            .where(F.col("w") > 0))


def spread_by_sender(w: DataFrame) -> DataFrame:
    """The weighted edges, spread over tasks by sender and kept there until unpersisted."""
    edges = w.repartition(1 + w.count() // EDGES_PER_PART, "src").persist()
    edges.count()  # joins reuse the spread only once it is there
    return edges


def inflow(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per receiver, the rank it gets from its senders; the edges stay where they are."""
    shares = (ranks.where("out_w IS NOT NULL")
              .select(F.col("v").alias("src"), (F.col("rank") / F.col("out_w")).alias("share")))
    return (edges.join(shares.hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("share") * F.col("w")).alias("inflow")))


def pagerank(payments: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 300) -> DataFrame:
    """PageRank over the transfer graph weighted by distinct operations.

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + dangling / N), where
    dangling is the rank held by vertices without outgoing weight. Stops when
    the largest relative change of a rank falls below ``tol``; the remaining
    error is then below tol * d / (1 - d) relative.
    """
    w = stored(weighted_transfers(payments), "transfers")
    ranks = stored(w.select(F.explode(F.array(F.struct(F.col("src").alias("v"), "w"),
                                              F.struct(F.col("dst").alias("v"),
                                                       F.lit(None).cast("long").alias("w"))))
                            .alias("e"))
                   .groupBy("e.v").agg(F.sum("e.w").alias("out_w")), "vertices")
    n = ranks.count()
    if n == 0:
        return ranks.select(F.col("v").alias("account_number"), F.lit(0.0).alias("rank"))
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where("out_w IS NULL").count() / n
    edges = spread_by_sender(w)
    for round_no in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        new = stored(ranks.join(inflow(edges, ranks), "v", "left")
                     .select("v", "out_w",
                             (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                             .alias("rank"), F.col("rank").alias("old")), "ranks")
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(F.col("out_w").isNull(), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        log.info("pagerank round %d: max relative change %.3g", round_no, change)
        if change < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
    edges.unpersist()
    return ranks.select(F.col("v").alias("account_number"), "rank")
