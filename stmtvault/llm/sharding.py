"""Even shards from a consistent-hash ring whose shards have a bounded load.

Each shard owns many points on a ring of 64-bit hashes; a row belongs to the next point
clockwise of its own hash. A shard takes rows up to its capacity; rows beyond it continue
clockwise to the next point whose shard has room.

Only the number of rows between neighbouring points decides how the overflow runs. That is
worked out on one count per ring point, so its size is set by `points`, not by the data.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtvault.llm.order import numbered
from stmtvault.llm.scratch import saved

DEFAULT_POINTS = 64
CELL_BITS = 12


def ring_points(spark: SparkSession, shards: int, points: int = DEFAULT_POINTS) -> list[tuple[int, int]]:
    """(place on the ring, shard) of every point, in clockwise order; a shard's points don't depend on the other shards."""
    shard, point = (F.col("id") % shards).cast("int"), F.floor(F.col("id") / shards)
    places = spark.range(shards * points).select(F.xxhash64(F.lit("ring point"), shard, point), shard)
    return sorted(tuple(r) for r in places.collect())


def overflow_plan(arcs: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which stretch of each arc's rows goes to which shard: (arc, from, to, shard, slot of the first row).

    `arcs` has the number of rows that end at each ring point, `owners` the points' shards. The
    arcs are filled in clockwise order. Every stretch but an arc's last one fills a shard up, so
    there are at most as many stretches as points and shards together.
    """
    load, plan = [0] * len(capacity), []
    for arc, rows in enumerate(arcs):
        done, point = 0, arc
        while done < rows:
            shard = owners[point % len(owners)]
            take = min(rows - done, capacity[shard] - load[shard])
            if take > 0:
                plan.append((arc, done, done + take, shard, load[shard]))
                load[shard] += take
                done += take
            point += 1
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0, points: int = DEFAULT_POINTS) -> DataFrame:
    """`rows` with `shard` (0 to shards-1) and `slot`, gapless from 0 within the shard.

    With `slack` 0 the shards' row counts differ by at most one. With a larger one a shard may
    hold that share more than the mean, and fewer rows move when the number of shards changes.
    Rows with equal keys (nulls too) lie side by side on the ring and part only at a full shard.
    All columns stay, whatever their names, but for those named `shard` and `slot`, which are replaced.
    """
    spark = rows.sparkSession
    ring = ring_points(spark, shards, points)
    places, owners = [p for p, _ in ring], [s for _, s in ring]

    # The ring is cut into cells of equal width; each knows how many points lie before it, and those inside it.
    width = 1 << (64 - CELL_BITS)
    edges = [bisect_left(places, c * width) for c in range(-(1 << CELL_BITS - 1), (1 << CELL_BITS - 1) + 1)]
    cells = [(c - (1 << CELL_BITS - 1), a, places[a:b]) for c, (a, b) in enumerate(zip(edges, edges[1:]))]
    cells = spark.createDataFrame(cells, "_cell long, _before int, _points array<long>")
    whole = rows.select(F.struct("*").dropFields("shard", "slot").alias("row"), F.col(key).alias("_key"))
    placed = whole.withColumn("_place", F.xxhash64(F.lit("row"), "_key")).withColumn("_cell", F.shiftright("_place", 64 - CELL_BITS))
    arc = F.col("_before") + F.size(F.filter("_points", lambda p: p < F.col("_place")))
    placed = placed.join(F.broadcast(cells), "_cell").withColumn("_arc", arc).drop("_cell", "_before", "_points")

    placed = saved(numbered(placed, ["_place", "_key"], "_at"), "ring")
    found = {r[0]: (r[1], r[2]) for r in placed.groupBy("_arc").agg(F.count(F.lit(1)), F.min("_at")).collect()}
    arcs = [found.get(i, (0, 0)) for i in range(len(ring) + 1)]
    total = sum(n for n, _ in arcs)
    capacity = [max(total // shards + (s < total % shards), int(total * (1 + slack) / shards)) for s in range(shards)]
    plan = overflow_plan([n for n, _ in arcs], owners, capacity)
    stretches = spark.createDataFrame(
        [(arc, arcs[arc][1] + a, arcs[arc][1] + b, shard, slot) for arc, a, b, shard, slot in plan],
        "_arc int, _from long, _to long, shard int, _slot long",
    )
    given = placed.join(F.broadcast(stretches), "_arc").where("_at >= _from and _at < _to")
    return given.withColumn("slot", F.col("_slot") + F.col("_at") - F.col("_from")).select("row.*", "shard", "slot")
