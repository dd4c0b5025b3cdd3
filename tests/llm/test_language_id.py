import random

import numpy as np
import pyarrow as pa
import pytest

from searoom.llm.byte_cnn import ByteCnn, byte_windows
from searoom.llm.frames import balanced_sample, text_hash_fraction
from searoom.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    labelled = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    edge_cases = [(None, "xx"), ("123", "yy"), ("words", None)]
    train_df = create_local_df(spark, labelled + edge_cases, "text string, lang string")
    return fit_language_model(with_conflicting_columns(train_df), n_steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_network = ByteCnn.untrained(3, (2, 3), per_width=3, depth=2, seed=0)
    network = ByteCnn(
        *(param.astype(float) for param in base_network.parameters), base_network.reach
    )
    windows = rng.integers(0, 6, (5, 9)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    gradients = network.gradients(windows, labels)
    for param, gradient in zip(network.parameters, gradients, strict=True):
        mask = network.reach if param is network.filters else 1
        perturbation = 1e-7 * rng.normal(size=param.shape) * mask
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_cover_each_text_without_crossing_boundaries():
    windows, text_indices = byte_windows(
        pa.array(["ABCDEFG", None, "", "h"]), size=4, overlap=1
    )
    assert [bytes(window) for window in windows] == [b"abcd", b"defg", b"g   ", b"h   "]
    assert text_indices.tolist() == [0, 0, 0, 3]


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 10
    texts = [generate_text(rng, 12, language) for language in languages]
    mixed_language_text = (
        generate_text(rng, 10_000, "aa") + " " + generate_text(rng, 30_000, "cc")
    )
    result_df = identify_language(
        create_docs_df(spark, enumerate([*texts, mixed_language_text])), model
    )
    _, predicted, scores = zip(
        *collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    )
    assert model.languages == list(SYLLABLES) and list(predicted) == [*languages, "cc"]
    assert min(scores[:-1]) > 0.8 and 0.7 < scores[-1] < 0.9


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(906, "12 + 3 = 15 € 😀"), *EDGE_CASE_ROWS])
    )
    result_df = identify_language(docs_df, model)
    undetermined = collect_sorted_rows(
        result_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(900, 0), (901, 0), (902, 0), (906, 0)]
    assert result_df.filter("score > 0 AND score <= 1").count() == 6
    filtered_df = filter_by_language_score(docs_df, model, min_score=0)
    assert filtered_df.schema == docs_df.schema and filtered_df.count() == 6
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "string(NULL) AS lang"
    )
    untrained_model = fit_language_model(docs_df)
    assert set(
        collect_sorted_rows(
            identify_language(docs_df, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert filter_by_language_score(docs_df, untrained_model).count() == 6


def test_sample_is_bounded_balanced_deduplicated_and_order_independent(spark):
    texts_df = spark.range(9_000).selectExpr(
        "string(if(id < 3000, 0, id)) text", "id > 8990 label"
    )
    texts_df = texts_df.select("*", text_hash_fraction())
    sample = collect_sorted_rows(balanced_sample(texts_df, 100), "label", "text")
    assert [label for label, _ in sample] == [False] * 50 + [True] * 9 and len(
        set(sample)
    ) == 59
    assert (
        collect_sorted_rows(
            balanced_sample(texts_df.repartition(3), 100), "label", "text"
        )
        == sample
    )
