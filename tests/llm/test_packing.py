import json
import random
from collections import Counter
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searoom.llm import tokenizing
from searoom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from searoom.llm.packing_plan import plan_packing, solve_relaxation
from searoom.llm.queries import PACKING_VOCABULARY
from searoom.llm.tokenizing import Encoder, get_vocabulary_path
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
edge_case_words = st.sampled_from(
    [*"Café it's end. A, <|endoftext|> ΣΑΣ \u0301".split(), " ", "\n"]
)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = get_vocabulary_path(request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_covered_pieces(plan):
    piece_counts = Counter()
    for pattern, n in plan.items():
        piece_counts.update({length: n * copies for length, copies in pattern})
    return piece_counts


@deterministic_settings
@given(
    st.lists(st.lists(edge_case_words | st.text(max_size=6)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids.as_py(), "<u4").tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_same_ids(encoder, tokenizer_json, texts):
    actual = [
        np.frombuffer(ids.as_py(), "<u4").tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == [encoding.ids for encoding in expected]


def test_simple_words_bypass_tokenizer_normalization(monkeypatch):
    tokenizer_json = get_vocabulary_path(PACKING_VOCABULARY).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    monkeypatch.setattr(
        encoder, "_tokenizer", tokenizer_spy := Mock(wraps=encoder._tokenizer)
    )
    # These words are synthetic.
    stems = map("".join, product("aéßtÖ", repeat=4))
    assert_same_ids(
        encoder, tokenizer_json, [f"{s} {s.title()}, {s.upper()}!!" for s in stems]
    )
    tokenizer_inputs = [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert tokenizer_inputs == ["!!"]


@pytest.mark.parametrize("variant", ["given", "cased", "added word"])
def test_token_ids_are_unchanged_when_word_cache_overflows(monkeypatch, variant):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 300)
    base_config = json.loads(get_vocabulary_path(PACKING_VOCABULARY).read_text("utf-8"))
    overrides = {"normalizer": None} if variant == "cased" else {}
    tokenizer = Tokenizer.from_str(json.dumps(base_config | overrides))
    tokenizer.add_tokens(["at!"] if variant == "added word" else [])
    tokenizer_json = tokenizer.to_str()
    rng = random.Random(8)
    encoder = Encoder(tokenizer_json)
    for _ in range(3):
        # These texts are synthetic.
        texts = [
            "".join(rng.choices("aaattÉßİΣ.!)'1   \xa0", k=n)) for n in (0, 5, 2_000)
        ]
        assert_same_ids(encoder, tokenizer_json, texts)


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(1, 32), st.integers(1, 5) | st.integers(1, 10**10), max_size=12
    )
)
def test_plan_covers_every_piece_exactly_once(histogram):
    plan = plan_packing(histogram, 32)
    assert get_covered_pieces(plan) == histogram
    assert all(
        sum(length * copies for length, copies in pattern) <= 32 for pattern in plan
    )


def test_linear_program_outperforms_best_fit_decreasing():
    # Classic worst case for best-fit decreasing: longest-first placement needs 11,000 sequences.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    relaxed_plan = solve_relaxation(histogram, 100)
    assert dict(get_covered_pieces(relaxed_plan)) == pytest.approx(histogram, rel=0.02)
    assert 9_000 <= plan_packing(histogram, 100).total() <= 9_020


def test_padding_overhead_is_negligible_on_large_corpus():
    lengths = np.random.default_rng(0).lognormal(5, 1, 100_000).astype(int) % 512 + 1
    histogram = {length: 10**6 * n for length, n in Counter(lengths.tolist()).items()}
    assert plan_packing(histogram, 512).total() <= 1.001 * 10**6 * lengths.sum() / 512


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(7)
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY)
    docs = [
        *((n, generate_text(rng, n)) for n in (*range(60), 20_000)),
        (61, "a " * 63),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_path))
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            )

    pieces_df = tokenize_and_split(
        with_conflicting_columns(create_docs_df(spark, docs)),
        vocabulary_path,
        capacity=64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'old' AS offset"), 64
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == sort_rows(expected)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset : 4 * offset + len(ids)] == ids
    n_bytes = sum(len(row[-1]) for row in expected)
    assert (
        sum(map(len, sequences.values())) == n_bytes
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= n_bytes / 256 + 2


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths = [5] * 3_000 + [3] * 700 + [11] * 10
    lengths_df = create_local_df(
        spark, list(enumerate(lengths)), "doc_id long, length long"
    )
    pieces_df = lengths_df.selectExpr("*", "0 AS piece")
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(
            pack_pieces(pieces_df.repartition(n), 16),
            "sequence_id",
            "offset",
            "length",
            "doc_id",
        )
        for n in (1, 3)
    )
    assert baseline_rows == repartitioned_rows and len(baseline_rows) == len(lengths)
    for sequence_id in {row[0] for row in baseline_rows}:
        _, offsets, sizes, _ = zip(
            *(row for row in baseline_rows if row[0] == sequence_id)
        )
        assert [*offsets, sum(sizes)] == [0, *accumulate(sizes)] and sum(sizes) <= 16


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = tokenize_and_split(
        create_docs_df(spark, [(1, "a b c")]), get_vocabulary_path(PACKING_VOCABULARY)
    )
    assert pack_pieces(pieces_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="between 1 and 2"):
        pack_pieces(pieces_df, capacity=2)
