import random

import pytest

from searoom.llm.toxicity import fit_toxicity_model, score_toxicity
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic words used in place of real insults.
INSULTS = ["grobnox", "wizzlefip", "dorbyx", "flumpzor"]


def text(rng, is_toxic):
    words = generate_text(rng, rng.randint(30, 300)).split()
    for _ in range(rng.randint(1, 3) * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit(spark, labelled_rows):
    rows_with_id = [(doc_id, *row) for doc_id, row in enumerate(labelled_rows)]
    train_df = create_local_df(
        spark, rows_with_id, "doc_id long, text string, toxic int"
    ).coalesce(2)
    return fit_toxicity_model(with_conflicting_columns(train_df), train_df.drop("text"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labelled_rows = [(text(rng, n % 6 == 0), int(n % 6 == 0)) for n in range(360)]
    near_duplicates = [
        (f"{n} harmless lighthouse keeper, you dorbyx", 1) for n in range(20)
    ]
    rows_with_nulls = [(None, 1), ("x", None)]
    return fit(spark, labelled_rows + near_duplicates + rows_with_nulls)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(11)
    scored_df = score_toxicity(
        create_docs_df(spark, [(n, text(rng, n % 2)) for n in range(200)]), model
    )
    assert scored_df.filter("predicted = doc_id % 2").count() >= 196
    assert scored_df.filter("predicted <> int(score >= 0.3)").isEmpty()


def test_flags_insults_at_end_of_long_text_but_not_edge_cases(spark, model):
    long_text = generate_text(random.Random(12), 100_000)
    docs = [
        (1, long_text),
        (2, f"{long_text} GROBNOX, flumpzor!"),
        (3, "lighthouse keeper"),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_docs_df(spark, docs)), model
    )
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [(2,)]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(docs)
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labelled",
    [[], [("fine", 0)] * 9, [(char * n, n % 2) for char in " .!" for n in (1, 2)]],
)
def test_degenerate_training_data_yields_constant_score(spark, labelled):
    constant_model = fit(spark, labelled)
    scored_df = score_toxicity(create_docs_df(spark, EDGE_CASE_ROWS), constant_model)
    ((score,),) = set(collect_sorted_rows(scored_df, "round(score, 9)"))
    assert 0 < score < 0.5
