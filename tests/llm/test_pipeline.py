import random
import textwrap

import pytest

import corpus_pipeline
from searoom.sources.scratch import materialize
from searoom.sources.tables import create_local_df, read_table, table_path
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, generate_text, with_conflicting_columns


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs, benchmark_text):
        docs_df = create_local_df(spark, docs, "doc_id long, text string").selectExpr(
            "*",
            "if(doc_id < 900, 'aa', NULL) AS lang",
            "bigint(length(text)) AS n_chars",
        )
        with_conflicting_columns(docs_df).coalesce(2).write.parquet(
            table_path(tmp_path, "documents")
        )
        benchmark_df = create_local_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        )
        benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    rng = random.Random(15)
    first, second, third, footer, benchmark_text = (
        generate_text(rng, n) for n in (3_000, 80, 80, 12, 20)
    )
    input_rows = [
        (1, f"{first}\n{footer}"),
        (2, f"{second}\n{footer}!"),
        (3, f"{first}\n{footer}"),
        (4, textwrap.fill(f"{first} with an afterthought", len(first) // 2)),
        (5, f"{third} {benchmark_text}"),
        (6, "12345 67890"),
        (7, f"{first} with an afterthought"),
    ]
    data_dir = write_corpus([*input_rows, *EDGE_CASE_ROWS], benchmark_text)
    docs_df = read_table(spark, data_dir, "documents")
    schema = docs_df.schema
    expected_ids_by_stage = {
        "language_id": [None, 1, 2, 3, 4, 5, 7, 903, 904, 904, 905, 905],
        "line_dedup": [None, 1, 2, 4, 5, 903, 904, 904, 905, 905],
        "simhash_near_dedup": [None, 1, 2, 5, 903, 904, 905, 905],
        "decontamination": [None, 1, 2, 903, 904, 905, 905],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filter_stages, expected_ids_by_stage.items(), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.schema == schema
        assert (
            name,
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")],
        ) == expected
    assert collect_sorted_rows(docs_df.filter("doc_id = 2"), "text", "n_chars") == [
        (second, len(second))
    ]
    assert collect_sorted_rows(
        pack(spark, docs_df, data_dir).filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_duplicate_with_short_lines_is_fully_removed(spark, write_corpus):
    rng = random.Random(16)
    first, second, third, benchmark_text = (
        generate_text(rng, n) for n in (80, 80, 80, 20)
    )
    original = f"{first}\nKami ta.\n\n{second}\n}}"
    data_dir = write_corpus(
        [(1, original), (2, original), (3, f"{third}\nKami ta.")], benchmark_text
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir).filter("piece = 0"), "doc_id"
    ) == [(1,), (3,)]


def test_pipeline_handles_empty_corpus(spark, write_corpus):
    packed_df = corpus_pipeline.run(spark, write_corpus([], None))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
