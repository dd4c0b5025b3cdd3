"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from searoom.llm.frames import unique_column_name, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be at this are from have not or "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de et un une du en que qui est dans pour pas au sur par avec "
    "el los las y del se por con una para no es lo su al"
).split()


class QualityRule(NamedTuple):
    """A measure of ``quality_measures`` and the closed range in which it must lie."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


QUALITY_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("letter_share", at_least=0.6),
    QualityRule("capital_share", at_most=0.5),
    QualityRule("stop_word_share", at_least=0.04),
    QualityRule("repeated_word_share", at_most=0.5),
    QualityRule("repeated_line_share", at_most=0.5),
    QualityRule("repeated_line_char_share", at_most=0.3),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def quality_measures() -> dict[str, Column]:
    """What rules can refer to, from the counts of ``apply_quality_rules``. 0 / 0 counts as 0."""

    def ratio(part: str, whole: str) -> Column:
        return col(part) / greatest(whole, lit(1))

    return {
        "n_words": col("n_words"),
        "n_lines": col("n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_line_char_share": ratio("dup_line_chars", "line_chars"),
        "bullet_line_share": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ratio("n_ellipsis_lines", "n_lines"),
    }


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts of each whole ``text``, the measures it ``failed``, and if it is ``kept``.

    Words lie between ASCII white space, and lines count if they have a word. ``n_dup_lines`` are
    equal to an earlier line; ``n_repeat_words`` lie in a run of three words that the text has twice
    or more. Repeats are found by sorting, so a very long text costs n log n. There is no shuffle
    and no Python in the plan.

    A null text is empty: all its counts are 0. Every row is judged alone, so repeated rows and
    nulls in other columns stay as they are. Columns named like the added ones are replaced.
    """
    measures = quality_measures()
    if unknown := {rule.measure for rule in rules} - set(measures):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; there are {sorted(measures)}"
        )
    text = coalesce("text", lit(""))
    words, lines, windows = (
        unique_column_name(docs, name) for name in ("words", "lines", "windows")
    )
    split = docs.withColumns(
        {
            words: regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    ).withColumn(windows, _sorted_ngrams(col(words)))
    counts = {
        **_word_counts(col(words), col(windows), stop_words),
        **_character_counts(text, col(words)),
        **_line_counts(col(lines)),
    }
    as_longs = (count.cast("long").alias(name) for name, count in counts.items())
    counted = with_struct_fields(split, struct(*as_longs)).drop(words, lines, windows)

    broken = [
        when(~measures[rule.measure].between(rule.at_least, rule.at_most), rule.measure)
        for rule in rules
    ]
    failed = array_compact(array(*broken).cast("array<string>"))
    return counted.withColumn("failed", failed).withColumn("kept", size("failed") == 0)


def _sorted_ngrams(words: Column) -> Column:
    """Every run of three words with its position, sorted so that equal runs are neighbours."""
    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [
        F.slice(words, at + 1, n_windows).alias(f"w{at}") for at in range(REPEAT_WINDOW)
    ]
    positions = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("position")
    return sort_array(arrays_zip(*shifted, positions))


def _word_counts(
    words: Column, windows: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def equals_next(at: Column) -> Column:
        this = get(windows, at)
        following = get(windows, at + 1)
        same = lit(True)
        for word in reversed(range(REPEAT_WINDOW)):
            same &= this[f"w{word}"] == following[f"w{word}"]
        return same

    def covered(at: Column) -> Column:
        starts = (windows[at + step]["position"] for step in (0, 1))
        return array(
            *(start + word for start in starts for word in range(REPEAT_WINDOW))
        )

    repeats = F.filter(sequence(lit(0), size(windows)), equals_next)
    return {
        "n_words": size(words),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(_case_variants(stop_words)))
        ),
        "n_repeat_words": size(array_distinct(flatten(transform(repeats, covered)))),
    }


def _case_variants(words: Sequence[str]) -> list[str]:
    """The words as they stand in a sentence, at its start, and in capitals."""
    return sorted(
        {form for word in words for form in (word, word.capitalize(), word.upper())}
    )


def _character_counts(text: Column, words: Column) -> dict[str, Column]:
    def count(character_class: str) -> Column:
        return length(regexp_replace(text, f"[^{character_class}]+", ""))

    return {
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count("#*$%&|<>"),
        "n_letters": count(r"\p{L}"),
        "n_capitals": count(r"\p{Lu}"),
    }


def _line_counts(lines: Column) -> dict[str, Column]:
    def matching(pattern: str, start: int) -> Column:
        return size(
            F.filter(lines, lambda line: trim(line).substr(start, 4).rlike(pattern))
        )

    distinct = array_distinct(lines)
    line_chars = length(concat_ws("", lines))
    return {
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(distinct),
        "line_chars": line_chars,
        "dup_line_chars": line_chars - length(concat_ws("", distinct)),
        "n_bullet_lines": matching(r"^\s*[-*•‣◦▪]\s", start=1),
        "n_ellipsis_lines": matching(r"(\.\.\.|…)\s*$", start=-4),
    }
