"""Judge documents by a table of thresholds on their length, symbols, stop words and lines.

The table is compiled into one projection over counts that built-in functions take from each text.
There is no shuffle, and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.arrays import with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    au avec dans de des du en est et la le les ou par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las los no para por se su una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_capital_runs",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """``count``, or ``count`` divided by ``per``, must lie between ``low`` and ``high``.

    Both bounds pass, and so does a ratio of nothing. A rule that needs some text to mean anything
    applies only to documents of at least ``from_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = float("inf")
    from_words: int = 0

    def is_broken(self) -> Column:
        """The rule as a condition on the columns of ``COUNTS``; never null."""
        if unknown := {self.count, self.per or self.count}.difference(COUNT_COLUMNS):
            raise ValueError(f"rule {self.name} uses unknown counts: {sorted(unknown)}")
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        outside = coalesce(~value.between(self.low, self.high), lit(False))
        return outside & (col("n_words") >= self.from_words)


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2, high=14),
    Rule("symbols", "n_symbols", per="n_words", high=0.2),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.03, from_words=50),
    Rule("shouting", "n_capital_runs", per="n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, from_words=50),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3, from_words=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _starts_with_bullet(line: Column) -> Column:
    return ltrim(line).substr(1, 1).isin("-", "*", "•")


def _ends_in_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _repeated_window_starts(windows: Column) -> Column:
    """The positions of the windows that occur twice or more, in order."""
    numbered = transform(
        windows, lambda text, at: struct(text.alias("text"), at.alias("at"))
    )

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, place: (window["text"] == get(ordered, place - 1)["text"])
            | (window["text"] == get(ordered, place + 1)["text"]),
        )

    return sort_array(_let(sort_array(numbered), beside_an_equal)["at"])


def _count_covered_words(starts: Column) -> Column:
    fresh = transform(
        starts, lambda at, place: least(at - get(starts, place - 1), lit(WINDOW_WORDS))
    )
    return aggregate(fresh, lit(0), lambda total, more: total + more)


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur twice or more."""

    def window(first: Column, at: Column) -> Column:
        return concat_ws(
            " ", first, *(get(words, at + n) for n in range(1, WINDOW_WORDS))
        )

    def count(windows: Column) -> Column:
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            _let(_repeated_window_starts(windows), _count_covered_words)
        )

    firsts = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return _let(transform(firsts, window), count)


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of the ``COUNTS`` of a text. Only lines that hold a word count as lines."""
    text = coalesce(text, lit(""))
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_all(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": _count_matching(words, lambda word: word.isin(spellings)),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(lines, _starts_with_bullet),
            "n_ellipsis_lines": _count_matching(lines, _ends_in_ellipsis),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words, lambda words: _let(all_lines, lambda lines: count_all(words, lines))
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS``, the names of the ``broken_rules``, and ``kept`` if there are none.

    Each row is judged by its whole text alone, so repeated rows get the same verdict and no other
    column matters. A null or empty text has counts of zero. Columns of these names are replaced.
    """
    names = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    broken = array_compact(names.cast("array<string>"))
    counted = with_struct_fields(docs, compute_text_counts(col("text"), stop_words))
    return counted.withColumns({"broken_rules": broken, "kept": size(broken) == 0})
