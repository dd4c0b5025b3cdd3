import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import edit_join
from searoom.llm.edit_distance import (
    character_counts,
    each_within_edits,
    first_within_edits,
    passes_qgram_filter,
    edit_distance_lower_bound,
    within_edits,
)
from searoom.llm.line_dedup import (
    LineMatchRule,
    drop_duplicate_lines,
    deduplicate_lines,
)
from searoom.llm.segments import select_segments, build_frequent_segment_bitmap
from tests.building import collect_sorted_rows
from tests.llm.brute_force import edit_distance
from tests.llm.building import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import measure_shuffle_rows, without_automatic_broadcasts

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=500
)


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def are_near_duplicates(left, right, chars_per_edit):
    max_length = max(len(left), len(right))
    max_edits = min(max(max_length // chars_per_edit, 1), max_length - 1)
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


@deterministic_settings
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_brute_force(left, right, max_edits):
    is_near = edit_distance(left, right) <= max_edits
    assert within_edits(left, right, max_edits) == is_near
    assert passes_qgram_filter(left, right, max_edits) or not is_near


@deterministic_settings
@given(
    st.integers(0, 10**6),
    st.integers(2, 700),
    st.sampled_from([2, 5, 20]),
    st.booleans(),
)
def test_near_duplicate_lines_share_a_segment(
    seed, length, chars_per_edit, evenly_spaced
):
    rng = random.Random(seed)
    rule = LineMatchRule(chars_per_edit)
    line = "".join(map(chr, rng.sample(range(0x100, 0x1000), length)))
    edited_line = apply_random_edits(
        rng, line, n_edits := max(length // chars_per_edit, 1)
    )
    if evenly_spaced:
        edit_positions = {length * (n + 1) // (n_edits + 1) for n in range(n_edits)}
        edit = rng.choice(["", "a", "a{}"])
        edited_line = "".join(
            edit.format(c) if pos in edit_positions else c for pos, c in enumerate(line)
        )
    *_, length_class = rule.length_classes(max(length, len(edited_line)))
    assert length_class.shortest <= min(length, len(edited_line))
    line_no, keys, _ = select_segments([line, edited_line], rule, length_class)
    assert set(keys[line_no == 0]) & set(keys[line_no == 1])


def test_edit_threshold_scales_with_line_length(spark):
    # The lines and their edits are synthetic.
    rng, docs, expected = random.Random(4), [], []
    for length, max_edits in [(12, 1), (39, 1), (100, 5), (661, 33), (5_000, 250)]:
        line = generate_text(rng, length)[: length - 1] + "."
        for n_edits, marker in [(0, ""), (max_edits + 1, "#"), (max_edits, "%")]:
            edit_positions = {length * (n + 1) // (n_edits + 1) for n in range(n_edits)}
            text = "".join(
                marker if pos in edit_positions else c for pos, c in enumerate(line)
            )
            expected.append(
                (len(docs), *(("", [len(docs) - 2]) if marker == "%" else (text, [])))
            )
            docs.append((len(docs), text))
    result_df = deduplicate_lines(create_docs_df(spark, docs))
    assert collect_sorted_rows(result_df, "doc_id", "text", "source_ids") == expected


@pytest.mark.parametrize(
    ("block_rows", "chars_per_edit"), [(1_000, 5), (4, 5), (1_000, 20)]
)
def test_removal_equals_comparing_all_lines(spark, block_rows, chars_per_edit):
    rng = random.Random(5)
    rule = LineMatchRule(chars_per_edit)
    base_lines = [generate_text(rng, rng.randint(1, 7)) for _ in range(12)] + ["", "}"]
    variants = (
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
        for _ in range(200)
    )
    lines_by_doc = list(batched(variants, 5))
    expected, seen_lines = [], []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        retained_lines, n_exact, source_ids = [], 0, []
        for raw_line in doc_lines:
            line = raw_line.strip(" ")
            exact_matches = [doc for doc, other in seen_lines if other == line and line]
            near_matches = (
                doc
                for doc, other in seen_lines
                if are_near_duplicates(line, other, chars_per_edit)
            )
            matches = exact_matches or list(near_matches)
            retained_lines += [] if matches else [raw_line]
            n_exact += bool(exact_matches)
            source_ids += matches[:1]
            seen_lines.append((doc_id, line))
        n_near = len(source_ids) - n_exact
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                n_exact,
                n_near,
                sorted(set(source_ids)),
            )
        )
    docs_df = create_docs_df(
        spark, reversed(list(enumerate(map("\n".join, lines_by_doc))))
    )
    result_df = deduplicate_lines(docs_df, rule, block_rows)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "text", "n_exact_lines", "n_near_lines", "source_ids"
        )
        == expected
    )
    assert sum(row[2] for row in expected) > 10 and sum(row[3] for row in expected) > 10


def test_batching_sharding_and_skewed_buckets_preserve_results(spark, monkeypatch):
    overrides = {"CHARS_PER_TURN": 2_000, "CHARS_PER_SHARD": 200, "N_LEADERS": 2}
    for name, value in overrides.items():
        monkeypatch.setattr(edit_join, name, value)
    test_removal_equals_comparing_all_lines(spark, block_rows=4, chars_per_edit=8)


def test_prefiltering_and_full_buckets_preserve_results(spark, monkeypatch):
    overrides = {
        "MAX_UNSCREENED_SHARE": 0,
        "MAX_SAMPLE_SHARE": 1.0,
        "N_NEIGHBOURS": 2,
        "N_LEADERS": 99,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(edit_join, name, value)
    test_removal_equals_comparing_all_lines(spark, block_rows=4, chars_per_edit=5)


@deterministic_settings
@given(st.lists(st.text("ab😀", max_size=70), min_size=2, max_size=5), st.booleans())
def test_batched_edit_distance_matches_brute_force(texts, reduce_limit):
    query, *candidates = texts
    distances = np.array([edit_distance(query, candidate) for candidate in candidates])
    limits = np.maximum(distances - reduce_limit, 0)
    assert (each_within_edits(query, candidates, limits) == (distances <= limits)).all()
    indices = np.arange(1, len(texts))
    assert (
        edit_distance_lower_bound(character_counts(texts), 0 * indices, indices)
        <= distances
    ).all()


def test_segment_selection_skips_frequent_phrases():
    rng, rule = random.Random(8), LineMatchRule()
    phrase, *prefixes = (
        "".join(rng.choices("abcdefgh ", k=k)) for k in [60] + [500] * 40
    )
    lines = [prefix + phrase for prefix in prefixes]
    *_, length_class = rule.length_classes(560)
    frequent_bitmap = build_frequent_segment_bitmap(pa.chunked_array([lines[:4]]), rule)
    assert select_segments(lines, rule, length_class)[2].max() >= 500
    assert select_segments(lines, rule, length_class, frequent_bitmap)[2].max() < 500


def test_similar_line_cluster_does_not_emit_a_row_per_pair(spark, monkeypatch):
    # The line and its edits are synthetic.
    rng = random.Random(7)
    row_counts = []
    original_compare = edit_join.compare_in_tiles
    line = generate_text(rng, 200)[:200]
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, line, rng.randint(5, 10)) for _ in range(150)
        )
    )

    def compare_spy(*args):
        matches_df = original_compare(*args)
        row_counts.append(matches_df.count())
        return matches_df

    def get_expected_source_ids(n):
        match_flags = (
            within_edits(lines[n], other, max(len(lines[n]), len(other)) // 20)
            for other in lines
        )
        return next(([m] for m, is_near in zip(range(n), match_flags) if is_near), [])

    monkeypatch.setattr(edit_join, "compare_in_tiles", compare_spy)
    result_df = deduplicate_lines(create_docs_df(spark, list(enumerate(lines))))
    assert collect_sorted_rows(result_df, "doc_id", "source_ids") == [
        (n, get_expected_source_ids(n)) for n in range(len(lines))
    ]
    assert 0 < sum(row_counts) < 3 * len(lines)


def test_near_duplicates_do_not_materialize_a_row_per_shared_segment(
    spark, monkeypatch
):
    # The line and its numbered copies are synthetic.
    line = generate_text(random.Random(9), 400)[:400]
    row_counts = []
    original_materialize = edit_join.materialize
    docs = [(n, f"{line} {n:03}") for n in range(300)]

    def materialize_spy(*args):
        df = original_materialize(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(edit_join, "materialize", materialize_spy)
    result_df = deduplicate_lines(create_docs_df(spark, docs))
    assert collect_sorted_rows(result_df, "doc_id", "source_ids") == [
        (n, [0] if n else []) for n, _ in docs
    ]
    assert max(row_counts) < 3 * len(docs)


@deterministic_settings
@given(
    st.integers(0, 10**6),
    st.text("abé😀", max_size=90),
    st.integers(0, 9),
    st.integers(1, 40),
)
def test_fast_paths_and_column_batching_match_brute_force(
    seed, line, n_edits, n_columns
):
    edited_line = apply_random_edits(random.Random(seed), line, n_edits)
    distance = edit_distance(line, edited_line)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("searoom.llm.edit_distance._COLUMNS_AT_ONCE", n_columns)
        for limit in range(max(distance - 1, 0), distance + 2):
            assert within_edits(line, edited_line, limit) == (distance <= limit)
            assert first_within_edits(line, [edited_line], [limit]) == (
                0 if distance <= limit else None
            )


def test_simple_near_duplicate_uses_fast_path(monkeypatch):
    line = generate_text(random.Random(10), 300)
    monkeypatch.delattr("searoom.llm.edit_distance.within_edits")
    assert first_within_edits(line, [f"#{line[1:400]}##{line[400:-1]}"], [4]) == 0


def test_unique_line_is_shuffled_once_as_digest_and_once_as_text(spark):
    spark = without_automatic_broadcasts(spark)
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(2_000)]
    texts = [*map("\n".join, batched(lines, 100)), f"\t{lines[0]} \r\n{lines[100]}!"]
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(deduplicate_lines(docs_df), "text", "source_ids"),
    )
    assert actual == [("", [0, 1]), *((text, []) for text in sorted(texts[:-1]))]
    assert n_shuffled < 2.5 * len(lines)


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = generate_text(random.Random(6), 20_000)
    retained_rows = [
        (1, long_line),
        (3, long_line + "+" * (len(long_line) // 19 + 1)),
        *EDGE_CASE_ROWS,
    ]
    duplicate_rows = [
        (2, f"X{long_line[1:]}!"),
        (4, f"\n {long_line}\r\n"),
        (5, long_line + " more"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [*retained_rows, *duplicate_rows, (None, f"Own.\n{long_line}")]
        )
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        [*retained_rows, (None, "Own.")]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_docs_df(spark, [])).collect() == []
