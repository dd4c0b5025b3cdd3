"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are found first using 128-bit hashes, so only distinct lines enter the
edit-distance join. The allowed edit distance grows with line length.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
)

from searoom.functions.planning import prefilter_by_keys
from searoom.llm.edit_join import find_earliest_near_duplicates
from searoom.llm.frames import unique_column_name, let, named, with_struct_fields
from searoom.llm.groups import (
    BLOCK_ROWS,
    NULL_ID_SENTINEL,
    document_key,
    with_group_minimum,
)
from searoom.llm.segments import LineMatchRule
from searoom.sources.scratch import materialize, materialize_steps

PADDING = " \t\r"

# Lines are keyed by ``doc`` and ``place`` (high bits: document text hash, low bits: line number).
_LINE_BITS = 32
_VARIANT_SQL = f"int(shiftright(place, {_LINE_BITS}))"
_LINE_NO_SQL = f"int(place & {(1 << _LINE_BITS) - 1})"


def deduplicate_lines(
    docs: DataFrame, rule: LineMatchRule = LineMatchRule(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Remove lines from each ``text`` that match an earlier line in the corpus under ``rule``.

    Lines are ordered by ``doc_id`` (nulls last), then by line number; the first occurrence is kept
    unchanged. Adds or replaces ``n_exact_lines`` and ``n_near_lines`` (counts of removed lines) and
    ``source_ids`` (the documents containing their earliest matches).

    All rows are returned, with an empty text if no lines remain; null text stays null. Lines are
    compared in full, regardless of length. Rows with the same id and text count as one document
    and get the same result. Different texts that share an id are ordered by their hash.
    """
    deduped_docs, duplicates_col = _strip_duplicate_lines(docs, rule, block_rows)
    duplicate_info = col(duplicates_col)
    stats = struct(
        coalesce(duplicate_info["n_exact"], lit(0)).alias("n_exact_lines"),
        coalesce(duplicate_info["n_near"], lit(0)).alias("n_near_lines"),
        coalesce(duplicate_info["sources"], array()).alias("source_ids"),
    )
    return with_struct_fields(deduped_docs, stats).drop(duplicates_col)


def drop_duplicate_lines(
    docs: DataFrame, rule: LineMatchRule = LineMatchRule(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Like ``deduplicate_lines``, but add no columns and drop rows left blank by deduplication."""
    deduped_docs, duplicates_col = _strip_duplicate_lines(docs, rule, block_rows)
    updated_docs = with_struct_fields(deduped_docs, struct("text"))
    filtered_docs = updated_docs.filter(
        col(duplicates_col).isNull() | col("text").rlike(r"\S")
    )
    return filtered_docs.select(*map(named, docs.columns))


def _strip_duplicate_lines(
    docs: DataFrame, rule: LineMatchRule, block_rows: int
) -> tuple[DataFrame, str]:
    """Return deduplicated documents with a struct describing removed lines, and its column name."""
    spark = docs.sparkSession
    exact_duplicates = materialize_steps(
        spark, lambda: _find_exact_duplicates(docs), "repeats"
    )
    near_duplicates = materialize_steps(
        spark,
        lambda: _find_near_duplicates(docs, exact_duplicates, rule, block_rows),
        "near",
    )
    duplicates = exact_duplicates.selectExpr("*", "true AS is_exact").union(
        near_duplicates.selectExpr("*", "false")
    )
    duplicates_col = unique_column_name(docs, "repeats")
    annotated_docs = _join_per_document(
        docs,
        duplicates,
        duplicates_col,
        "left",
        line_nos=f"collect_list({_LINE_NO_SQL})",
        n_exact="count_if(is_exact)",
        n_near="count_if(NOT is_exact)",
        sources=f"sort_array(collect_set(nullif(source, {NULL_ID_SENTINEL})))",
    )
    duplicate_info = col(duplicates_col)

    def remove_duplicates(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), duplicate_info["line_nos"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = when(
        duplicate_info.isNotNull(), let(split("text", "\n"), remove_duplicates)
    )
    return (
        annotated_docs.withColumn("text", coalesce(deduped_text, "text")),
        duplicates_col,
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    doc, variant = document_key()
    first_place = shiftleft(variant.cast("long"), _LINE_BITS)
    return docs.select(doc.alias("doc"), first_place.alias("first_place"), "text")


def _join_per_document(
    docs: DataFrame, lines: DataFrame, output_col: str, how: str, **aggregates: str
) -> DataFrame:
    """Aggregate ``lines`` per document and join the result to ``docs`` as struct ``output_col``."""
    fields = (expr(sql).alias(field) for field, sql in aggregates.items())
    aggregated = lines.groupBy("doc", expr(_VARIANT_SQL)).agg(struct(*fields))
    join_keys = [unique_column_name(docs, key) for key in ("doc", "variant")]
    join_condition = [
        doc_key == col(key)
        for doc_key, key in zip(document_key(), join_keys, strict=True)
    ]
    return docs.join(
        aggregated.toDF(*join_keys, output_col).hint("shuffle_hash"),
        join_condition,
        how,
    ).drop(*join_keys)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the trimmed ``line`` and its ``position``."""
    line = col("line")
    # Trimming scans the whole line, so only trim lines with leading or trailing whitespace.
    is_padded = reduce(
        or_, (line.startswith(pad) | line.endswith(pad) for pad in PADDING)
    )
    return (
        _with_document_keys(docs)
        .select(
            "doc",
            "first_place",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", when(is_padded, btrim(line, lit(PADDING))).otherwise(line))
        .filter("line <> ''")
        .selectExpr("struct(doc, first_place + line_no AS place) AS position", "line")
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicate lines, with the first occurrence's document as ``source``."""
    hash_exprs = "xxhash64(line) AS high", "xxhash64(1, line) AS low"
    digests = materialize(
        _explode_lines(docs).selectExpr("position", *hash_exprs), "digests"
    )
    duplicate_keys = materialize(
        digests.groupBy("high").count().filter("count > 1"), "repeated"
    )
    return (
        prefilter_by_keys(digests, duplicate_keys, ["high"])
        .transform(with_group_minimum, ["high", "low"], "position", "first")
        .filter("position <> first")
        .selectExpr("position.doc", "position.place", "first.doc AS source")
    )


def _find_near_duplicates(
    docs: DataFrame, exact_duplicates: DataFrame, rule: LineMatchRule, block_rows: int
) -> DataFrame:
    """Find near duplicates among distinct lines; ``source`` is the earliest match's document."""
    distinct_lines = (
        _explode_lines(docs)
        .select("position.*", "line")
        .join(exact_duplicates.hint("shuffle_hash"), ["doc", "place"], "anti")
        .selectExpr("(doc, place) AS member", "line")
    )
    matches = find_earliest_near_duplicates(distinct_lines, rule, block_rows)
    return matches.selectExpr("member.doc", "member.place", "match.doc AS source")
