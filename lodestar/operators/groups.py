"""Connected groups of a graph, dealt to tasks whole.

A program that runs in rounds sends messages between tasks in every round. Nothing passes
between groups that aren't linked, so a task that holds whole groups runs all rounds by
itself, and the graph is shuffled once. Only groups too large for a task need rounds over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.propagate import connected_components
from lodestar.operators.scan import SMALL_INPUT_ROWS
from lodestar.operators.spread import spread_join
from lodestar.session import new_output_path, write_table

# A group of at most this many links fits one task.
TASK_LINKS = 200_000


def deal_groups(links: DataFrame, src: str, dst: str, task_links: int = TASK_LINKS) -> tuple[DataFrame, DataFrame]:
    """``links`` of the groups with at most ``task_links`` links, and those of larger groups.

    The first have a column ``batch``: small groups share one, each group is whole in its
    batch, and a batch holds about ``task_links`` links or fewer. Both ends of a link must
    be known.
    """
    spark = links.sparkSession
    links = write_table(links, "links")
    total = links.count()
    labels = connected_components(spark, links, new_output_path(spark, "link-groups"), src=src, dst=dst)[0].withColumnRenamed("id", src)
    # any task can hold all links of a hub if there are few
    labelled = links.join(labels, src) if total <= SMALL_INPUT_ROWS else spread_join(links, labels, src)
    grouped = write_table(labelled, "grouped-links")
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    large = write_table(sizes.where(F.col("n") > task_links).select("component"), "large-groups")
    if task_links:  # then they are few: each has its share of all links
        large = F.broadcast(large)
    batches = int(spark.conf.get("spark.sql.shuffle.partitions")) + total // max(task_links, 1)
    small = grouped.join(large, "component", "left_anti").withColumn("batch", F.pmod(F.xxhash64("component"), F.lit(batches)))
    return small.select("batch", src, dst), grouped.join(large, "component", "left_semi").select(src, dst)
