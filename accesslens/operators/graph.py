"""Connected components, and clusters of hostile clients that share agent strings.

Components are found by alternating large-star and small-star steps: every
node hands its least neighbour to its other neighbours, first to the greater
ones, then to the lesser ones.  Edges turn into stars around the least node of
each component in a number of rounds that grows with the logarithm of the
longest path.  Each round's edges are written to the shared folder and read
back, so the plan stays short however many rounds run and a lost executor
re-reads the last round instead of replaying all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import new_run_dir, store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (around.filter("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(node, component)``, component = least node reachable.

    Only nodes with an edge to another node are returned.  Loops, repeated
    edges and edges with a NULL end add nothing.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    edges = store(edges.select("a", "b").filter("a <> b").distinct(), folder, "edges-0")
    state, step = None, 0
    while True:
        step += 1
        edges = store(_small_star(_large_star(edges)), folder, f"edges-{step}")
        # The edges are stars when a round leaves them as they were.
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = tuple(row)


def attacker_clusters(hack: DataFrame) -> DataFrame:
    """One row per hostile address: its cluster (least address) and the cluster's size.

    Addresses are linked through the first address that sent the same agent string.
    """
    pairs = (hack.select(F.col("geoip.ip").alias("ip"), F.col("user_agent").alias("agent"))
             .filter(F.col("ip").isNotNull()).distinct())
    shared = pairs.filter(F.col("agent").isNotNull())
    first = shared.groupBy("agent").agg(F.min("ip").alias("a"))
    links = shared.join(first, "agent").select("a", F.col("ip").alias("b"))
    components = connected_components(links)
    labels = (pairs.select("ip").distinct()
              .join(components.withColumnRenamed("node", "ip"), "ip", "left")
              .select("ip", F.coalesce("component", "ip").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_ips"))
    return labels.join(sizes, "cluster_id").select("ip", "cluster_id", "cluster_ips")


# Reference SQL (DuckDB): reachability by a recursive query, then the least
# reachable address.
ATTACKER_CLUSTERS_SQL_TEMPLATE = """
WITH RECURSIVE h AS ({hack}),
edges AS (SELECT DISTINCT geoip.ip AS ip, user_agent AS agent FROM h
          WHERE geoip.ip IS NOT NULL AND user_agent IS NOT NULL),
nodes AS (SELECT DISTINCT geoip.ip AS ip FROM h WHERE geoip.ip IS NOT NULL),
reach(ip, root) AS (
  SELECT ip, ip FROM nodes
  UNION
  SELECT e2.ip, r.root FROM reach r JOIN edges e1 ON e1.ip = r.ip JOIN edges e2 ON e2.agent = e1.agent),
comp AS (SELECT ip, min(root) AS cluster_id FROM reach GROUP BY ip)
SELECT ip, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_ips FROM comp
"""
