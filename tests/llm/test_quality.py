import random

import pytest

from searoom.llm.quality import QualityRule, apply_quality_rules
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "A",
        "#<",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        " ",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    docs += [
        (200, generate_text(rng, 200_000)),
        (201, "a a a a"),
        (202, "x" * 300_000),
        *EDGE_CASE_ROWS,
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    assert collect_sorted_rows(
        result_df, "doc_id", *COUNT_COLUMNS, "words"
    ) == sort_rows(
        (doc_id, *brute_force.count_repetitions(text), "mine") for doc_id, text in docs
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(3)
    lines = [
        f"The {generate_text(rng, 6)} of {generate_text(rng, 5)}." for _ in range(10)
    ]
    clean_text = "\n".join(lines)
    # Synthetic low-quality texts, keyed by the metric each one should fail.
    low_quality_texts = {
        "n_words": lines[0],
        "mean_word_length": clean_text + " " + "x" * 2_000,
        "symbols_per_word": clean_text.replace(" ", " | "),
        "letter_share": clean_text.replace("a", "1234"),
        "capital_share": clean_text.upper(),
        "stop_word_share": generate_text(rng, 100),
        "repeated_word_share": clean_text + " buy it now" * 60,
        "repeated_line_share": clean_text + "\nOk" * 15,
        "repeated_line_char_share": "\n".join(lines + lines[:6]),
        "bullet_line_share": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_share": clean_text.replace(".", "..."),
    }
    result_df = apply_quality_rules(
        create_docs_df(spark, enumerate([clean_text, *low_quality_texts.values()]))
    )
    (_, *clean_result), *low_quality_rows = collect_sorted_rows(
        result_df, "doc_id", "kept", "failed"
    )
    assert clean_result == [True, []]
    for metric, (_, is_kept, failed_metrics) in zip(
        low_quality_texts, low_quality_rows, strict=True
    ):
        assert not is_kept and metric in failed_metrics


def test_custom_thresholds_are_inclusive(spark):
    docs_df = create_docs_df(spark, [(n, "word " * n) for n in range(5)])
    result_df = apply_quality_rules(docs_df, [QualityRule("n_words", 2, 3)])
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id") == [(2,), (3,)]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 5
    assert apply_quality_rules(docs_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs_df, [QualityRule("beauty", 1)])
