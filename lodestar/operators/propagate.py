"""Iterative vertex programs in synchronous rounds (Pregel style), as Spark jobs.

Each round sends messages from the vertices that changed in the previous round (the
frontier) along the edges, merges them per receiver with ``min`` (combined on every
map task, so a hub receiving from everyone is cheap), and keeps only receivers whose
value improves. The loop stops when a round improves nothing or at the round cap.

The state and the frontier of every round are written as Parquet to a folder on
shared storage and read back. That cuts the lineage, so round 200 plans as cheaply as
round 1, keeps size estimates honest for the join planner, and lets a lost executor
be recovered from the last written round instead of recomputing from the start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.scan import SMALL_INPUT_ROWS
from lodestar.operators.spread import spread_join
from lodestar.session import shuffle_files_dropped


class _RoundFolders:
    """Writes round data below a work folder, reusing folders to bound storage.

    A folder's first write refuses an existing path, so data the caller already had
    there is never replaced; later writes replace only folders this run created.
    """

    def __init__(self, work_path: str):
        self.work_path = work_path
        self.made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.work_path}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; its schema saves looking it up in the files."""
        mode = "overwrite" if name in self.made else "errorifexists"
        self.made.add(name)
        with shuffle_files_dropped(df.sparkSession):
            df.write.mode(mode).parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))


def min_propagation(spark: SparkSession, seeds: DataFrame, edges: DataFrame, work_path: str,
                    step: Callable[[Column], tuple[Column, Column]], max_rounds: int,
                    key: list[str] | None = None) -> tuple[DataFrame, int]:
    """Propagate minimal values from seeds along directed edges ``(src, dst)``.

    ``seeds`` has columns ``id``, the extra key columns ``key`` and ``value`` (an
    orderable column, typically a struct compared field by field); they are the
    start state and the first frontier. ``step(value)`` returns the value sent
    along an edge and a condition for sending it. A receiver takes the smallest value
    sent to it and keeps it if it beats its current value. Returns the final state
    (``id``, ``key``, ``value``) and the number of rounds that sent messages.

    ``work_path`` must be a fresh folder on shared storage; round data is written to
    two alternating sub-folders.
    """
    if max_rounds < 0:
        raise ValueError("max_rounds must be >= 0")
    key = key or []
    ids = ["id", *key]
    # the edge list is written once, so no round re-derives it from its sources
    folders = _RoundFolders(work_path)
    e = folders.write(edges.select("src", "dst"), "edges")
    state = folders.write(seeds.select(*ids, "value"), "state-0")
    frontier = state
    rounds = 0
    for r in range(1, max_rounds + 1):
        sent, ok = step(F.col("value"))
        msgs = (frontier.join(e, frontier["id"] == e["src"])
                .select(F.col("dst").alias("id"), *key, sent.alias("value"), ok.alias("_ok"))
                .where(F.col("_ok")).drop("_ok"))
        best = msgs.groupBy(*ids).agg(F.min("value").alias("value"))
        old = state.select(*ids, F.col("value").alias("_old"))
        improved = (best.join(old, ids, "left")
                    .where(F.col("_old").isNull() | (F.col("value") < F.col("_old")))
                    .select(*ids, "value"))
        slot = r % 2
        frontier = folders.write(improved, f"frontier-{slot}")
        if frontier.isEmpty():
            break
        rounds = r
        merged = (state.join(frontier.select(*ids, F.col("value").alias("_new")), ids, "full")
                  .select(*ids, F.coalesce(F.col("_new"), F.col("value")).alias("value")))
        state = folders.write(merged, f"state-{slot + 1}")
    return state, rounds


def graph_iterate(spark: SparkSession, vertices: DataFrame, edges: DataFrame, work_path: str, *,
                  cols: list[str], send: dict[str, Column], aggs: list[Column],
                  updates: dict[str, Column], active: Column | None = None,
                  where: Column | None = None, keep: Column | None = None,
                  id_col: str = "id", src: str = "src", dst: str = "dst",
                  max_rounds: int = 200, round_col: str = "round",
                  receiver_cols: list[str] | None = None,
                  scalars: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, int]:
    """Run a vertex program in synchronous rounds and return the final vertices and
    the number of rounds that changed something.

    Round ``r`` (1-based, available as column ``round_col``):

    1. along every edge whose two endpoints satisfy ``active``, a message goes each
       way, carrying ``sender_<c>`` for ``c`` in ``cols`` and ``receiver_<c>`` for ``c``
       in ``receiver_cols`` (by default the same), all read from the state at the start
       of the round. A program that needs nothing of the receiver saves a join by
       passing an empty list;
    2. messages failing ``where`` are dropped; ``send`` adds computed message columns;
    3. messages are merged per ``receiver_id`` with ``aggs`` (partial aggregation on
       every map task, so a hub receiving from everyone is cheap); merged rows
       failing ``keep`` are dropped;
    4. receivers are updated with ``updates`` (over vertex and merged columns, all
       evaluated from the old values); other vertices are unchanged.

    ``scalars``, if given, maps the start-of-round vertices to a one-row aggregate
    (for instance a global sum or the id of a chosen vertex); its columns are
    attached to every vertex for that round, so ``cols``, ``send``, ``where`` and
    ``updates`` may use them. It is evaluated once per round as a scalar subquery.

    The loop stops when a round leaves no merged message or after ``max_rounds``.
    The edges are written once, in both directions, and a round is one job: it reads
    them and the vertices and writes the new vertices to ``work_path`` (shared storage).
    So the plan stays one round deep, size estimates stay honest and a lost executor
    costs at most the current round.
    """
    from lodestar.operators.graph import graph_join_vertices

    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    receiver_cols = cols if receiver_cols is None else receiver_cols
    folders = _RoundFolders(work_path)
    ends = [F.struct(F.col(a).alias("sender_id"), F.col(b).alias("receiver_id")) for a, b in ((src, dst), (dst, src))]
    links = folders.write(edges.select(F.inline(F.array(*ends))), "links")
    state = folders.write(vertices, "state-0")
    for r in range(1, max_rounds + 1):
        base = state
        if scalars is not None:
            # a scalar subquery: evaluated once, its values inlined into the projection
            one = scalars(state)
            packed = one.select(F.struct(*one.columns).alias("_s")).scalar()
            base = state.withColumn("_s", packed).select(*state.columns, "_s.*")
        live = base if active is None else base.where(active)
        msgs = links.join(live.select(F.col(id_col).alias("sender_id"), *[F.col(c).alias(f"sender_{c}") for c in cols]), "sender_id")
        if receiver_cols or active is not None:
            msgs = msgs.join(live.select(F.col(id_col).alias("receiver_id"), *[F.col(c).alias(f"receiver_{c}") for c in receiver_cols]), "receiver_id")
        msgs = msgs.withColumn(round_col, F.lit(r))
        if where is not None:
            msgs = msgs.where(where)
        if send:
            msgs = msgs.withColumns(send)
        merged = msgs.groupBy("receiver_id").agg(*aggs)
        if keep is not None:
            merged = merged.where(keep)
        seen = Observation(f"round_{r}")
        # a null that only a vertex with a merged message changes tells how many there are
        before = base.withColumns({round_col: F.lit(r), "_hit": F.lit(None).cast("int")})
        stepped = graph_join_vertices(before, merged, id_col, "receiver_id", updates | {"_hit": F.lit(1)})
        after = folders.write(stepped.observe(seen, F.count("_hit").alias("n")).select(*state.columns), f"state-{r % 2 + 1}")
        if not seen.get.get("n"):  # Spark plans away a round over no vertices, with its count
            return state, r - 1
        state = after
    return state, max_rounds


def connected_components(spark: SparkSession, edges: DataFrame, work_path: str, *,
                         src: str = "src", dst: str = "dst") -> tuple[DataFrame, int]:
    """Label every endpoint of ``edges`` (taken as undirected) with the lowest id of
    its connected group: columns ``id, component``. Returns the labels and the
    number of rounds.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) rewire the edges until every vertex
    points straight at its group's lowest id. The number of rounds grows with the
    logarithm of the group size, not with its diameter, so long chains cost no more
    rounds than compact groups. Each step is one aggregate (a minimum, combined on
    every map task, so a vertex with millions of neighbours is cheap) and one join
    back onto the edges. The edge set never grows beyond the input's size, each
    round's edges are written to ``work_path`` and read back, and the loop stops
    when a round leaves the edge set unchanged.
    """
    folders = _RoundFolders(work_path)
    raw = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = folders.write(raw.select(F.col("a").alias("id")).union(raw.select(F.col("b").alias("id")))
                          .distinct(), "nodes")

    def oriented(df: DataFrame, a: str, b: str) -> DataFrame:
        # each edge once, from its larger to its smaller end; self-loops dropped
        return (df.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())

    def spread(e: DataFrame, low: DataFrame) -> DataFrame:
        if size <= SMALL_INPUT_ROWS:  # any task can hold all edges of a hub
            return e.join(low.drop("n"), "u")
        return spread_join(e, low.drop("n"), "u", sizes=low.select("u", "n"), total=2 * size)

    def large_star(e: DataFrame) -> DataFrame:
        # every neighbour larger than u is linked to the smallest of u and its neighbours
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
        return oriented(spread(both, low).where(F.col("v") > F.col("u")), "v", "m")

    def small_star(e: DataFrame) -> DataFrame:
        # u and its smaller neighbours are linked to the smallest of them
        low = e.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        moved = spread(e, low).select(F.col("v").alias("a"), F.col("m").alias("b"))
        return oriented(moved.union(low.select(F.col("u").alias("a"), F.col("m").alias("b"))), "a", "b")

    current = folders.write(oriented(raw, "a", "b"), "edges-0")
    size = current.count()
    rounds = 0
    while True:
        rounds += 1
        slot = rounds % 2
        seen = Observation(f"edges_{rounds}")
        starred = large_star(current)
        if size > SMALL_INPUT_ROWS:  # read several times below
            starred = folders.write(starred, "starred")
        nxt = folders.write(small_star(starred).observe(seen, F.count(F.lit(1)).alias("n")), f"edges-{slot + 1}")
        new_size = seen.get.get("n")
        # both are sets: equal sizes and nothing new means the same edges
        if new_size == size and nxt.join(current, ["u", "v"], "left_anti").isEmpty():
            break
        current, size = nxt, new_size
    labels = (nodes.join(nxt.select(F.col("u").alias("id"), F.col("v").alias("_m")), "id", "left")
              .select("id", F.coalesce("_m", "id").alias("component")))
    return labels, rounds
