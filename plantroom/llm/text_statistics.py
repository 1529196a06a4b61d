"""Counts that describe a text, from SQL functions alone and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null.

    ``word_chars`` are the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier line. ``n_repeat_words`` counts the words
    that lie in a window of `REPEAT_WINDOW` words which the text has more than once.
    """

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
            "n_digits": _count_chars(text, "0-9"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _bind_once(
        all_words,
        lambda words: _bind_once(all_lines, lambda lines: counts(words, lines)),
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a variable. An expression inside a lambda would be computed per element."""
    return transform(array(value), use)[0]


def _count_chars(text: Column, characters: str) -> Column:
    return length(regexp_replace(text, f"[^{characters}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones meet, and measure the union of those that do.

    Most texts have no repeated window, which the windows' hashes show at less cost.
    """
    windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), windows)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def placed(start: Column) -> Column:
        return struct(
            concat_ws(" ", window(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["words"].isin(
                [get(ordered, at + step)["words"] for step in (-1, 1)]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(firsts: Column) -> Column:
        def newly(start: Column, at: Column) -> Column:
            return least(start - get(firsts, at - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(firsts, newly), lit(0), lambda total, new: total + new
        )

    hashes = transform(starts, lambda start: xxhash64(window(start)))
    exact = _bind_once(
        _bind_once(sort_array(transform(starts, placed)), repeated_starts), covered
    )
    return (
        when(windows < 2, 0)
        .when(size(array_distinct(hashes)) == windows, 0)
        .otherwise(exact)
    )
