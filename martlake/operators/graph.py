"""PageRank over a weighted page-transition graph, iterated with DataFrame joins.

Pages without out-edges hand their rank to all pages evenly, exactly like the
teleport.  For that case the PageRank vector is the solution of the linear
system ``x = (1 - d)/n + d * P^T x`` (where dangling pages simply leak their
mass), scaled to sum to 1.  Iterating that system needs no global sum per
step, so each iteration reads the previous ranks once: one join along the
edges and one aggregation by target page.  Iterations are unrolled in blocks;
every block's result is checkpointed to the shared folder, which cuts the
lineage and makes the loop restartable after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5,
              max_iterations: int = 400, block: int = 10) -> DataFrame:
    """Stationary rank of every node in ``edges`` (src, dst, weight); ranks sum to 1.

    Stops when no node's value changes by more than ``tolerance`` (relative)
    over a block of iterations.  Every step shrinks what is left by ``damping``, so after ten
    the remaining error is a quarter of that.  Raises if ``max_iterations`` do not suffice.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    # The edges are read four times below, and finding them may take a pass over all events.
    edges = edges.select("src", "dst", "weight").checkpoint(eager=True)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = (edges.join(out_weight, "src")
             .select("src", F.col("dst").alias("page"), (F.col("weight") / F.col("_out")).alias("_p"))
             .checkpoint(eager=True))
    nodes = (edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page")))
             .distinct().checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    teleport = F.lit((1 - damping) / n)
    zero = nodes.withColumn("_c", F.lit(0.0))
    x = nodes.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    done = 0
    while done < max_iterations:
        start = x
        for _ in range(min(block, max_iterations - done)):
            contrib = (moves.join(x.withColumnRenamed("page", "src"), "src")
                       .select("page", (F.col("_p") * F.col("x")).alias("_c")))
            x = (contrib.unionByName(zero).groupBy("page")
                 .agg((teleport + F.lit(damping) * F.sum("_c")).alias("x")))
            done += 1
        x = x.checkpoint(eager=True)
        moved = (x.join(start.withColumnRenamed("x", "_old"), "page")
                 .select(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).first()[0])
        if moved is not None and moved < tolerance:
            break
    else:
        raise RuntimeError(f"page ranks still moved by more than {tolerance} after {max_iterations} iterations")
    total = x.select(F.sum("x")).scalar()
    return x.select("page", (F.col("x") / total).alias("rank"))
