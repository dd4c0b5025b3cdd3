import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm.arrays import NOT_ALPHANUMERIC, Words
from searoom.llm.decontamination import (
    ItemSearcher,
    drop_contaminated,
    mark_contamination,
)
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

# A small vocabulary makes matches frequent. Two of the words differ only after the eighth byte.
phrases = st.lists(
    st.sampled_from(["a", "B", "é", "samebytesx", "samebytesy", ", ", "\n"])
)
texts = st.one_of(st.none(), phrases.map(" ".join), st.text(max_size=8))


def create_items_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(st.lists(texts, min_size=1), st.lists(texts), st.integers(1, 7))
def test_search_matches_brute_force(docs, item_texts, ngram_size):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    words = Words.of(pa.array(item_texts, pa.string()), NOT_ALPHANUMERIC)
    searcher = ItemSearcher(words, [item_id for item_id, _ in items], ngram_size)
    word_counts, hits, matched_ids = searcher.search(pa.array(docs, pa.string()))
    assert list(zip(word_counts, hits.to_pylist(), map(sorted, matched_ids))) == [
        brute_force.find_contamination(text, items, ngram_size) for text in docs
    ]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 250])
def test_marks_contamination_with_edge_cases_and_multiple_passes(spark, bytes_per_pass):
    rng = random.Random(1)
    long_item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 20)
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (None, null_id_item),
        (3, "Stored, twice!"),
    ]
    items += [(4, None), (5, "?!")]
    docs = [
        (1, f"{generate_text(rng, 60_000)} {long_item.upper()}"),
        (2, " - ".join(null_id_item.split()[3:16])),
        (3, " ".join(long_item.split()[:12])),
        (4, " ".join(long_item.split()[12:24])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    marked_df = mark_contamination(
        docs_df, create_items_df(spark, items), bytes_per_pass=bytes_per_pass
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "n_words", "hit_words", "item_ids", "found"
    ) == sort_rows(
        (doc_id, *brute_force.find_contamination(text, items, 13), "mine")
        for doc_id, text in docs
    )


def test_drops_documents_at_five_percent_contamination(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(n, "quote" + " x" * n) for n in (19, 20)])
    )
    clean_df = drop_contaminated(docs_df, create_items_df(spark, [(1, "quote")]))
    assert clean_df.schema == docs_df.schema and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(20,)]


def test_handles_empty_inputs(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    items_df = create_items_df(spark, [(1, "text")])
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert mark_contamination(docs_df.limit(0), items_df).collect() == []
