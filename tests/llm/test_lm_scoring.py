import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from searoom.llm.lattice import Lattice, Vocabulary
from searoom.llm.lm_scoring import score_documents
from tests.building import collect_sorted_rows
from tests.llm.brute_force import tokenize_lowercase, enumerate_segmentations
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SCORES = {
    b"a": -1.0,
    b"k": -2.5,
    b" ": -3.0,
    b"ka": -2.0,
    b" ka": -4.0,
    b"aka": -3.5,
    b"mi": -9.0,
}
PIECE_IDS = {
    piece: n
    for n, piece in enumerate({bytes([byte]): 0 for byte in range(256)} | SCORES)
}
VOCABULARY = Vocabulary.of(SCORES)
LOG_PROBABILITIES = VOCABULARY.log_probabilities


def build_lattice(words):
    return Lattice(
        VOCABULARY, pa.array([f" {word}".encode() for word in words], pa.large_binary())
    )


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.text("akaké", max_size=9), min_size=1, max_size=5))
def test_forward_backward_matches_brute_force(words):
    likelihoods = []
    expected_counts = np.zeros(len(LOG_PROBABILITIES))
    for count, word in enumerate(words, start=1):
        segmentations = enumerate_segmentations(f" {word}".encode(), PIECE_IDS)
        path_probs = {
            path: math.exp(LOG_PROBABILITIES[list(path)].sum())
            for path in segmentations
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(
                expected_counts, list(path), count * probability / likelihoods[-1]
            )
    lattice = build_lattice(words)
    np.testing.assert_allclose(
        lattice.log_likelihoods(LOG_PROBABILITIES), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(LOG_PROBABILITIES, np.arange(len(words)) + 1),
        expected_counts,
    )


@pytest.mark.parametrize(
    ("held_out", "n_bytes"),
    [("doc_id % 3 = 0", 10**6), ("doc_id % 3 = 0", 2_000), ("true", 0)],
)
def test_scores_match_reference_regardless_of_common_word_budget(
    spark, held_out, n_bytes
):
    rng = random.Random(13)
    docs = [
        *((n, generate_text(rng, 5 * n).title()) for n in range(30)),
        (31, "ka" * 3_000),
        *EDGE_CASE_ROWS,
    ]
    tokenized_docs = [
        (
            doc_id,
            doc_id is None or doc_id % 3 == 0 or held_out == "true",
            [*tokenize_lowercase(text), None],
        )
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for _, is_held_out, tokens in tokenized_docs
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            (
                build_lattice(tokens[:-1]).log_likelihoods(LOG_PROBABILITIES).sum()
                + LOG_PROBABILITIES[-1]
            )
            / math.log(10),
        )
        for doc_id, is_held_out, tokens in tokenized_docs
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    scored_df = score_documents(
        docs_df, VOCABULARY, expr(held_out), 0, common_word_bytes=n_bytes
    )
    assert collect_sorted_rows(scored_df, "*") == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_em_improves_held_out_likelihood_without_data_leakage(spark):
    rng = random.Random(14)
    docs = [(n, generate_text(rng, 300)) for n in range(30)]

    def score_first_doc(extra_docs, em_steps):
        docs_df = create_docs_df(spark, docs + extra_docs)
        scored_df = score_documents(docs_df, VOCABULARY, expr("doc_id < 1"), em_steps)
        return scored_df.filter("doc_id = 0").first().score

    trained_score = score_first_doc([], 2)
    assert trained_score > 0.8 * score_first_doc([], 0)
    assert score_first_doc([(-1, "zzz " * 50_000)], 2) == pytest.approx(trained_score)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    scored_df = score_documents(
        create_docs_df(spark, docs), VOCABULARY, lit(False), em_steps=1
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens", "score < 0") == [
        (1, 1, True)
    ] * len(docs)
