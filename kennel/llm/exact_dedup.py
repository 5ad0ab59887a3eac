"""Groups of identical texts, found by merging sorted runs of digests in a tree.

Every input partition sorts the SHA-256 digests of its texts into a run, with
one row per digest: how many texts have it, and the identifier that stays. In
each round, up to `fan_in` neighbouring runs merge into one, until a single run
is left, itself spread over all tasks by digest. Equal digests combine in every
round, so a text that a third of all rows share is one row per run from the
start, and no task ever sees more than `fan_in` rows of it. Digests merge only
if the lengths of their texts agree as well.

Everything is made of built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.session import scratch_path

#: A group is large from one in so many of all rows, so there are never more large groups than this.
_LARGE_GROUPS = 1000


def merge_runs(digests: DataFrame, fan_in: int = 16, keep: str = "smallest") -> DataFrame:
    """(digest, length, stays, group_size) of every distinct digest.

    digests has columns run (a whole number from 0), digest, length, doc_id and
    row. stays is the struct (known, doc_id, row) of the row that is kept.
    """
    best = F.max if keep == "largest" else F.min
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    runs = digests.select("run", "digest", "length", F.struct(known.alias("known"), "doc_id", "row").alias("stays"), F.lit(1).cast("bigint").alias("n"))
    left = int(digests.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]) + 1
    while True:
        left = -(-left // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest", "length")
            .agg(best("stays").alias("stays"), F.sum("n").alias("n"))
        )
        if left == 1:
            return runs.select("digest", "length", "stays", F.col("n").alias("group_size"))


def duplicate_groups(documents: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of documents.

    documents needs doc_id and text; other columns are ignored. Texts are equal
    when all their characters are; a null text counts as empty. keep names which
    doc_id of a group stays, "smallest" or "largest". Exactly one row of each
    group has kept = true: if the same doc_id occurs several times with one
    text, it is one of these rows. Rows without doc_id stay only if no row of
    their group has one; keep_id is then null. An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = scratch_path(spark, "text-digests")
    documents.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(folder)
    digests = spark.read.parquet(folder)

    groups_folder = scratch_path(spark, "text-groups")
    merge_runs(digests, fan_in, keep).where("group_size > 1").write.parquet(groups_folder)
    groups = spark.read.parquet(groups_folder)
    # Large groups are few by their definition and travel to all tasks, so that
    # their many rows need not meet in one.
    rows = digests.count()
    large = F.broadcast(groups.where(F.col("group_size") * _LARGE_GROUPS >= rows))
    small = groups.where(F.col("group_size") * _LARGE_GROUPS < rows)
    key = ["digest", "length"]
    found = digests.join(large, key).unionByName(
        digests.join(large.select(*key), key, "left_anti").join(small, key, "left").select(*digests.columns, "stays", "group_size"),
        allowMissingColumns=False,
    )
    single = F.col("stays").isNull()
    return found.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("row") == F.col("stays.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text: the largest doc_id."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
