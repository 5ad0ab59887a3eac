"""Names that are probably spellings of one name.

Two names within `edits` edits are found without comparing all names: one of
them cut into `edits` + 1 pieces has at least one piece that the edits left
whole, and the other name holds that piece at most `edits` places away. Names
that share such a piece are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.text import strip_space


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column) -> Column:
    """The characters of a text where a name of some length has its piece of this number, moved by shift."""
    start = F.floor(length * number / pieces)
    size = F.floor(length * (number + 1) / pieces) - start
    return F.struct(length.cast("int").alias("length"), number.alias("number"), F.substring(text, (start + shift + 1).cast("int"), size.cast("int")).alias("piece"))


def similar_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """(entity, name_a, name_b, edits, rows_a, rows_b) for names of one entity at most so many edits apart.

    names has entity, name and rows. Letter case and outer white space do not
    matter; an edit inserts, deletes or replaces one character. name_a sorts
    before name_b. Null names pair with nothing.
    """
    plain = names.where("name IS NOT NULL").withColumn("plain", F.lower(strip_space(F.col("name"))))
    length, pieces = F.char_length("plain"), F.sequence(F.lit(0), F.lit(edits))
    cut = F.transform(pieces, lambda i: _piece(F.col("plain"), length, i, edits + 1, F.lit(0)))
    # Places where the pieces of a name up to `edits` characters shorter may stand.
    lengths = F.sequence(F.greatest(length - edits, F.lit(0)), length)
    shifts = F.sequence(F.lit(-edits), F.lit(edits))

    def at_any_shift(size: Column, i: Column) -> Column:
        fits = F.filter(shifts, lambda d: F.floor(size * i / (edits + 1)) + d >= 0)
        return F.transform(fits, lambda d: _piece(F.col("plain"), size, i, edits + 1, d))

    held = F.flatten(F.transform(lengths, lambda size: F.flatten(F.transform(pieces, lambda i: at_any_shift(size, i)))))
    short = plain.select("entity", F.col("name").alias("name_a"), F.col("plain").alias("plain_a"), F.col("rows").alias("rows_a"), F.explode(cut).alias("piece"))
    long = plain.select("entity", F.col("name").alias("name_b"), F.col("plain").alias("plain_b"), F.col("rows").alias("rows_b"), F.explode(F.array_distinct(held)).alias("piece"))
    pairs = short.join(long, ["entity", "piece"]).where("name_a != name_b").withColumn("edits", F.levenshtein("plain_a", "plain_b"))
    ordered = F.col("name_a") < F.col("name_b")
    return (
        pairs.where(F.col("edits") <= edits)
        .select(
            "entity",
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            "edits",
            F.when(ordered, F.col("rows_a")).otherwise(F.col("rows_b")).alias("rows_a"),
            F.when(ordered, F.col("rows_b")).otherwise(F.col("rows_a")).alias("rows_b"),
        )
        .distinct()
    )


def misspelt_name_pairs(staging: DataFrame) -> DataFrame:
    """Supplier and store names at most two edits apart, with how many staged sales have each."""
    entities = [
        staging.groupBy(F.col(f"{entity}_name").alias("name")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(entity).alias("entity"), "name", "rows")
        for entity in ("supplier", "store")
    ]
    return similar_names(entities[0].unionByName(entities[1]))
