"""How deep each vertex sits in a network: core numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lodestar.operators.groups import TASK_LINKS, deal_groups
from lodestar.operators.propagate import _RoundFolders
from lodestar.operators.scan import SMALL_INPUT_ROWS
from lodestar.operators.spread import spread_join


def _peel(links: pa.Table) -> pa.Table:
    """Core numbers of whole groups: the vertex with the fewest neighbours left goes first."""
    ids, ends = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("u", "v")]), return_inverse=True)
    u, v = ends[:len(links)], ends[len(links):]
    other = u != v
    u, v = np.concatenate([u[other], v[other]]), np.concatenate([v[other], u[other]])
    near, degree = v[np.argsort(u, kind="stable")].tolist(), np.bincount(u, minlength=len(ids))
    starts, left = [0, *np.cumsum(degree).tolist()], degree.tolist()
    core, waiting = [-1] * len(ids), [[] for _ in range(max(left) + 1)]
    for i, n in enumerate(left):
        waiting[n].append(i)
    for k, turn in enumerate(waiting):
        for i in turn:  # grows meanwhile
            if core[i] >= 0:
                continue
            core[i] = k
            for j in near[starts[i]:starts[i + 1]]:
                if core[j] < 0 and left[j] > k:
                    left[j] -= 1
                    waiting[left[j]].append(j)
    return pa.table({"id": ids, "degree": degree, "core": pa.array(core, pa.int32())})


def core_numbers(links: DataFrame, work_path: str, *, src: str = "src", dst: str = "dst",
                 task_links: int = TASK_LINKS) -> tuple[DataFrame, int]:
    """``id, degree, core`` of every endpoint of ``links``, and the number of rounds.

    Links have no direction, and repeated ones count once. ``core`` is the largest k for
    which the vertex is in a group whose members each have k neighbours inside it; a vertex
    linked only with itself has 0. Rows with a null end are left out.

    Connected groups of at most ``task_links`` links are worked out in one task each, the
    others in rounds over all tasks. Every vertex of these starts with its degree as an upper
    limit. In each round its limit becomes the largest k for which k neighbours have a limit
    of k or more (Lu et al., "The H-index of a network node", 2016). Limits only sink, so they
    are final once their sum stays. A dangling chain takes as many rounds as it is long, other
    networks few.

    Neighbours' limits are counted by value before they meet at a vertex, so a hub gets a
    short list, and its links are dealt over many tasks when limits are joined to them.
    """
    known = links.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    small, large = deal_groups(known.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")).distinct(), "u", "v", task_links)
    within = small.groupBy("batch").applyInArrow(_peel, "id long, degree long, core int")
    folders = _RoundFolders(work_path)
    ends = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (("u", "v"), ("v", "u"))]
    both = folders.write(large.select(F.inline(F.array(*ends))).distinct(), "links")
    size = Observation("links")
    degrees = both.groupBy(F.col("u").alias("id")).agg(F.count_if(F.col("u") != F.col("v")).alias("degree"))
    degrees = folders.write(degrees.observe(size, F.sum("degree").alias("n")), "degrees")
    total = size.get.get("n") or 0
    pairs = both.where("u != v")
    sizes = degrees.where("degree > 0").select(F.col("id").alias("u"), F.col("degree").alias("n"))

    limits, before, rounds = sizes.select("u", F.col("n").alias("core")), total, 0
    down = Window.partitionBy("v").orderBy(F.desc("core"))
    while True:
        # any task can hold all links of a hub if there are few
        sent = pairs.join(limits, "u") if total <= SMALL_INPUT_ROWS else spread_join(pairs, limits, "u", sizes=sizes, total=total)
        counted = sent.groupBy("v", "core").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(down))
        sunk = counted.groupBy(F.col("v").alias("u")).agg(F.max(F.least("core", "n")).alias("core"))
        rest = Observation(f"limits_{rounds}")
        limits = folders.write(sunk.observe(rest, F.sum("core").alias("n")), f"limits-{rounds % 2}")
        after = rest.get.get("n") or 0
        if after == before:
            break
        before, rounds = after, rounds + 1
    found = degrees.join(limits.withColumnRenamed("u", "id"), "id", "left")
    return found.select("id", "degree", F.coalesce("core", F.lit(0)).cast("int").alias("core")).union(within), rounds
