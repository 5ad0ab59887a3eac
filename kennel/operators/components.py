"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.session import remove_scratch, scratch_path


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest reachable node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour instead, then every node's smaller
    neighbours are. Each component shrinks to a star around its smallest node
    in a number of steps that grows with the logarithm of its diameter, so
    long chains finish too. Links stay distributed; only a count and a
    checksum reach the driver. Null ends and self-links are ignored; a node
    without links to others has no row.
    """
    spark = links.sparkSession
    links = links.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    path, state = None, None
    while True:
        new_path = scratch_path(spark, "components")
        links.distinct().write.parquet(new_path)
        if path:
            remove_scratch(spark, path)
        path = new_path
        stored = spark.read.parquet(path)
        new_state = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if new_state == state or new_state[0] == 0:
            return stored.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = new_state
        both = stored.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stored.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        links = root.select("hi", F.col("m").alias("lo")).unionByName(
            large.join(root, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        )
