"""Queries that run the operators on full tables in a data directory, given ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from searoom.llm.decontamination import mark_contamination
from searoom.llm.html_extraction import extract_main_text
from searoom.llm.language_id import fit_language_model, identify_language
from searoom.llm.lattice import Vocabulary
from searoom.llm.line_dedup import deduplicate_lines
from searoom.llm.lm_scoring import score_documents
from searoom.llm.packing import tokenize_and_split, pack_pieces
from searoom.llm.pii import pseudonymise
from searoom.llm.quality import apply_quality_rules
from searoom.llm.simhash import group_near_duplicates
from searoom.llm.tokenizing import get_vocabulary_path
from searoom.llm.toxicity import fit_toxicity_model, score_toxicity
from searoom.sources.tables import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
DEMO_KEY = "public, and so for made-up data only"


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matching benchmark item IDs."""
    marked = mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, failed quality rules and ``kept`` flag."""
    return apply_quality_rules(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "array_join(failed, ',') AS failed_rules",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the documents' lines, keeping the first occurrence of each."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ID checksum."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir),
        get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    return group_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pii_pseudonyms(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Pseudonymise the PII in each document. Real data requires a secret ``key``."""
    return pseudonymise(_read_documents(spark, data_dir), key).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pii)) AS n_pseudonyms",
        "array_join(array_sort(array_distinct(pii.kind)), ',') AS kinds",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_toxicity_model(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    vocabulary = Vocabulary.load(get_vocabulary_path(SCORING_VOCABULARY, tokenizer_dir))
    return score_documents(
        _read_documents(spark, data_dir), vocabulary, held_out=_in_fold(0, of=10)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes deterministically to ``fold``. Null IDs match every fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % of == fold, lit(True))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
