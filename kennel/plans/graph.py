"""Graph jobs: customer identity resolution and co-purchase ranking.

Both iterate joins and aggregations until a fixed point, writing each
iteration's small state (a label per e-mail, a score per product) to the
checkpoint folder so lineage stays short and a lost executor recomputes one
iteration, not all of them. The only values brought to the driver are the
per-iteration change counts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.text import fold_email
from kennel.operators.components import connected_components
from kennel.session import remove_scratch, scratch_path


class _Iterations:
    """Iteration state written to scratch folders; superseded folders are removed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.live: dict[str, str] = {}

    def write(self, df: DataFrame, role: str) -> DataFrame:
        """Materialize df as the current value of `role`, dropping the previous one."""
        path = scratch_path(self.spark, role)
        df.write.parquet(path)
        if role in self.live:
            remove_scratch(self.spark, self.live[role])
        self.live[role] = path
        return self.spark.read.parquet(path)


def identity_links(staging: DataFrame) -> DataFrame:
    """(customer_email, token) edges: the folded e-mail and the name-and-postal-code triple."""
    by_email = staging.select("customer_email", F.concat(F.lit("e:"), fold_email(F.col("customer_email"))).alias("token"))
    by_person = staging.where(F.col("customer_postal_code").isNotNull()).select(
        "customer_email",
        F.concat_ws("\u001f", F.lit("p"), "customer_first_name", "customer_last_name", "customer_postal_code").alias("token"),
    )
    return by_email.unionByName(by_person).distinct()


def customer_identity_resolution(staging: DataFrame) -> DataFrame:
    """Connected components of e-mails linked by folded e-mail or by (first, last, postal code).

    Every e-mail is linked to the smallest e-mail of each of its tokens, so a
    token shared by many e-mails adds one link per e-mail, not one per pair.
    """
    tokens = identity_links(staging)
    first = tokens.groupBy("token").agg(F.min("customer_email").alias("first_email"))
    groups = connected_components(tokens.join(first, "token"), "customer_email", "first_email")
    labels = tokens.select("customer_email").distinct().join(
        groups.withColumnRenamed("node", "customer_email"), "customer_email", "left"
    ).select("customer_email", F.coalesce("component", "customer_email").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("identity_size"))
    return labels.join(sizes, "label").select(
        "customer_email", F.col("label").alias("identity_email"), F.col("identity_size").cast(T.LongType())
    )


def copurchase_rank(
    pairs: DataFrame,
    products: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    check_every: int = 5,
) -> DataFrame:
    """Random-walk (PageRank) scores on the weighted co-purchase graph.

    pairs: (a, b, baskets) with a < b. The graph is undirected: w(a,b) =
    w(b,a). Every node has at least one neighbour, so no rank leaks away.
    Iterates score(b) = (1-d)/N + d * sum_a score(a) w(a,b) / W(a) until the
    largest relative change over check_every steps is below tolerance, which
    damping < 1 guarantees to happen.
    """
    spark = pairs.sparkSession
    state = _Iterations(spark)
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "baskets").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "baskets")
    )
    out_weight = edges.groupBy("src").agg(F.sum("baskets").alias("_w"))
    edges = state.write(
        edges.join(out_weight, "src").select("src", "dst", (F.col("baskets") / F.col("_w")).alias("p")),
        "copurchase-edges",
    )
    nodes = edges.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_name string, score double")
    scores = state.write(nodes.withColumn("score", F.lit(1.0 / n)), "copurchase-scores")
    checked = scores
    for step in count(1):
        src_scores = scores.withColumnRenamed("node", "src")
        # Every node has a neighbour, so every node receives rank: no outer join needed.
        scores = (
            edges.join(src_scores, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit((1 - damping) / n) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
        )
        if step % check_every == 0:
            # Two roles in turn: the previous scores stay readable for the comparison.
            scores = state.write(scores, f"copurchase-scores-{step // check_every % 2}")
            # Largest change over the last check_every steps.
            delta = (
                scores.join(checked.withColumnRenamed("score", "_old"), "node")
                .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")))
                .first()[0]
            )
            checked = scores
            if delta is not None and delta < tolerance:
                break
    return scores.join(products.select(F.col("product_id").alias("node"), "product_name"), "node").select(
        "product_name", "score"
    )
