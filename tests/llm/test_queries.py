"""Test built-in queries on sample data against reference SQL and labels, and check their plans."""

import zlib

import pyarrow as pa
import pytest

from searoom.llm import queries, sql
from searoom.sources.tables import read_table
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.01")


def in_fold(doc_ids, fold, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (queries.decontamination, sql.CONTAMINATION_SQL),
        (queries.quality_rules, sql.REPETITION_COUNTS),
        (queries.lm_scoring, sql.WORD_UNIGRAM_SCORES),
    ],
    ids=["decontamination", "quality_rules", "lm_scoring"],
)
def test_query_matches_reference_sql(session, sample, run, statement):
    with connect_duckdb(sample) as connection:
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": in_fold(doc_ids, 0, 10)})
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(run(session, sample).select(*expected.column_names), expected)


@pytest.mark.parametrize("run", [queries.quality_rules, queries.pii_pseudonyms])
def test_native_queries_use_no_python_udfs_or_shuffles(session, sample, run, capsys):
    run(session, sample).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_language_id_accuracy_on_held_out_documents(session, sample):
    labels_df = read_table(session, sample, "documents").select("doc_id", "lang")
    result_pdf = (
        queries.language_id(session, sample).join(labels_df, "doc_id").toPandas()
    )
    assert result_pdf.held_out.tolist() == in_fold(result_pdf.doc_id, 1, 3)
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98


def test_held_out_toxic_documents_are_flagged(session, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels_df = read_table(session, data_dir, "labels")
    result_pdf = (
        queries.toxicity(session, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert result_pdf.held_out.tolist() == in_fold(result_pdf.doc_id, 2, 4)
    positive_rate_by_label = (
        result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.02


def test_html_extraction_removes_markup_and_footers(session, sample):
    result_pdf = queries.html_extraction(session, sample).toPandas()
    assert len(result_pdf) == read_table(session, sample, "pages").count()
    assert (result_pdf.n_chars == result_pdf.text.str.len()).all() and (
        result_pdf.n_chars > 0
    ).all()
    assert not result_pdf.text.str.contains(r"<p>|©|track\(|margin:|  ").any()


def test_emails_phone_numbers_and_ip_addresses_are_pseudonymised(session, sample):
    pii_pattern = r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    docs_df = read_table(session, sample, "documents")
    matches_before, matches_after = (
        df.orderBy("doc_id").toPandas().text.str.findall(pii_pattern).explode().dropna()
        for df in (docs_df, queries.pii_pseudonyms(session, sample))
    )
    assert len(matches_before) > 20 and matches_before.index.equals(matches_after.index)
    assert set(matches_before).isdisjoint(matches_after)
