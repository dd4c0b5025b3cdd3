"""Represent duplicate reports as a single row with a count.

Partial aggregation reduces any number of duplicates to one row per task before the first shuffle,
and joins avoid the row explosion of matching duplicates against duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

COPIES_PER_CHUNK = 10_000


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns``, with each one's row count in ``copies``."""
    return df.groupBy(*columns).count().withColumnRenamed("count", "copies")


def expand_duplicates(df: DataFrame, lot_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the duplicates from 1 in ``copy_no``.

    Rows with more than ``lot_size`` copies are first split into chunks and repartitioned to avoid
    skew. ``df`` is read twice.
    """
    spark = df.sparkSession
    first_chunks = df.withColumn("_done", lit(0).cast("long"))
    remaining_chunks = (
        df.filter(f"copies > {lot_size}")
        .selectExpr(
            "*", f"explode(sequence({lot_size}L, copies - 1, {lot_size}L)) AS _done"
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    copy_numbers = f"sequence(_done + 1, least(_done + {lot_size}, copies))"
    chunks = first_chunks.unionByName(remaining_chunks)
    return chunks.selectExpr("*", f"explode({copy_numbers}) AS copy_no").drop("_done")
