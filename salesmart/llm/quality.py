"""Rule-based quality filtering: a table of thresholds becomes one projection of built-ins."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# The look-behind keeps a long run of capitals from being tried again at each of them.
_CAPITALS = r"\p{Lu}(?<!\p{Lu}{2})\p{Lu}++(?!\p{Ll})"
_BULLET_LINE = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*+$"

# A power of two, because windows are hashed by doubling.
_WINDOW_WORDS = 8

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de des du en est et la le les par pour que qui sur un une
    con de del el en es la las lo los no para por que se un una y
    """.split())

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_stop_words",
    "n_capital_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """The range, ends included, in which one of the ``COUNTS`` or ``RATIOS`` has to lie."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


# Too short or too repetitive for any use.
BASE_THRESHOLDS = (
    Threshold("n_words", at_least=20),
    Threshold("repeat_word_share", at_most=0.3),
)

DEFAULT_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", at_least=3, at_most=12),
    Threshold("symbols_per_word", at_most=0.1),
    Threshold("echo_word_share", at_most=0.3),
    Threshold("stop_word_share", at_least=0.04),
    Threshold("capital_word_share", at_most=0.4),
    Threshold("dup_line_share", at_most=0.5),
    Threshold("bullet_line_share", at_most=0.9),
    Threshold("ellipsis_line_share", at_most=0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return transform(array(value), lambda bound: use(bound))[0]


def _count(items: Column, condition: Callable[..., Column]) -> Column:
    return size(F.filter(items, condition))


def _window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` words."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def join_halves(halves: Column) -> Column:
        count = greatest(size(halves) - width // 2, lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width // 2 + 1, count)
        return zip_with(left, right, lambda first, second: xxhash64(first, second))

    return _let(_window_hashes(words, width // 2), join_halves)


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window.hash.isin(
                get(ordered, at - 1).hash, get(ordered, at + 1).hash
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        def up_to_next(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, up_to_next), lit(0), lambda total, n: total + n
        )

    placed = transform(
        windows, lambda each, at: struct(each.alias("hash"), at.alias("start"))
    )
    in_repeats = _let(_let(sort_array(placed), starts_of_repeats), covered)
    return when(size(array_distinct(windows)) < size(windows), in_repeats).otherwise(0)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    """A struct of the ``COUNTS``. Lines end at a line feed, and only those with a word count."""

    def of(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let(
                _window_hashes(words, _WINDOW_WORDS), _words_in_repeats
            ),
            "n_echo_words": _count(words, lambda word, at: word == get(words, at - 1)),
            "n_stop_words": _count(words, lambda word: word.isin(*spellings)),
            "n_capital_words": regexp_count(text, lit(_CAPITALS)),
            "n_lines": size(lines),
            "n_bullet_lines": _count(lines, lambda line: line.rlike(_BULLET_LINE)),
            "n_ellipsis_lines": _count(lines, lambda line: line.rlike(_ELLIPSIS_LINE)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    spellings = sorted(
        {case(word) for word in stop_words for case in (str, str.title, str.upper)}
    )
    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        all_words, lambda words: _let(all_lines, lambda lines: of(words, lines))
    )


def compile_thresholds(
    text: Column,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """One expression: a struct of all ``COUNTS`` and ``RATIOS`` and the measures that ``failed``.

    A null text is an empty one. A ratio over zero is null and fails no threshold.
    """
    if unknown := {threshold.measure for threshold in thresholds} - {*COUNTS, *RATIOS}:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")

    def judge(counts: Column) -> Column:
        measures = {name: counts[name] for name in COUNTS} | {
            name: try_divide(counts[above], counts[below])
            for name, (above, below) in RATIOS.items()
        }
        failures = [
            when(~measures[name].between(at_least, at_most), name)
            for name, at_least, at_most in thresholds
        ]
        measures["failed"] = array_compact(array(*failures).cast("ARRAY<STRING>"))
        return struct(*(measure.alias(name) for name, measure in measures.items()))

    return _let(_compute_counts(ifnull(text, lit("")), stop_words), judge)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row its ``doc_id``, the fields of ``compile_thresholds``, and whether it is ``kept``.

    Rows are judged one by one, without a shuffle, so repeats, null ids and empty tables need no
    care. Time per text grows as n log n at worst. Other columns are ignored.
    """
    verdict = compile_thresholds(col("text"), thresholds, stop_words)
    judged = documents.select("doc_id", verdict.alias("verdict"))
    return judged.selectExpr("doc_id", "verdict.*", "size(verdict.failed) = 0 AS kept")
