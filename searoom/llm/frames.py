"""Spark helpers shared by the operators: result columns, text UDFs and sampling."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    create_map,
    inline,
    lit,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from searoom.llm.arrays import text_chunk_slices

CHUNK_BYTES = 2 << 20
MAX_LABELS = 1_000

TextKernel = Callable[[pa.Array], tuple]

_HASH_RANGE = 1 << 53


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a later filter references its fields.
    """
    fields = inline(array(struct))
    new_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in new_names), fields
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_texts(
    text: Column | str,
    make_kernel: Callable[[], TextKernel],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct with the given DDL ``schema`` from a text column in Arrow batches.

    ``make_kernel`` runs once per task. The kernel receives whole texts in chunks of about
    ``portion_bytes`` and returns one sequence per field.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(spark_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk in text_chunk_slices(texts, portion_bytes):
                results = zip(kernel(texts[chunk]), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        # Workers are reused and would otherwise hold their peak memory during the next operator.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_kernel, spark_type)(text)


def text_hash_fraction() -> Column:
    """Hash the ``text`` column to a deterministic value in [0, 1), aliased as ``draw``."""
    return (pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE).alias("draw")


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` distinct rows with equal ``label`` quotas.

    Rows with the lowest ``draw`` are selected, so the sample is independent of row order and
    duplicate texts count once. Rows without a label are dropped.
    """
    labelled = df.dropna(subset="label")
    counts = (
        labelled.groupBy("label")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LABELS + 1)
    )
    if len(counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_LABELS, max_rows)} different labels"
        )
    if not counts:
        return labelled
    quota = max_rows // len(counts)
    # Downsample first so that only slightly more than each label's quota is shuffled and ranked.
    rates = [
        lit(value)
        for label, size in counts
        for value in (label, (1.3 * quota + 20) / size)
    ]
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    downsampled = labelled.where(
        col("draw") < create_map(*rates)[col("label")]
    ).distinct()
    return (
        downsampled.withColumn("place", row_number)
        .where(f"place <= {quota}")
        .drop("place")
    )
