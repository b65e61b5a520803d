"""Line-level document cleaning and repetition statistics.

All logic uses built-in, per-row column expressions, so it needs no Python workers and no shuffle,
and costs at most O(n log n) per text.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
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
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.texts import WORD_PATTERN, sanitize_text, split_words
from tillroll.plans.evaluation import let, unique_column_name, with_column_once

RULES = ("boilerplate", "navigation", "punctuation")

# Boilerplate phrases from the legal, licence and browser notices that sites put on every page.
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Common navigation link labels.
LINK_LABELS = (
    "back to top",
    "home",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)

_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = "|>»›•·"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""

# An n-gram's sort key is packed into one long: hash in the high bits, start index in the low bits.
_START_BITS = 31


@dataclass(frozen=True)
class LineRules:
    """Rules for rejecting lines. The first match, in `RULES` order, is the rejection reason.

    - boilerplate: the line has at most `max_notice_chars` characters and contains one of `notices`.
    - navigation: the line is one of `link_labels`, or separators split it into three or more items
      averaging at most `max_menu_item_chars` characters.
    - punctuation: the line has no sentence terminator, or has three or more symbols and
      exclamation marks that make up more than `max_mark_share` of its characters.
    """

    notices: tuple[str, ...] = NOTICES
    max_notice_chars: int = 200
    link_labels: tuple[str, ...] = LINK_LABELS
    max_menu_item_chars: int = 30
    max_mark_share: float = 0.15

    def reason(self, line: Column) -> Column:
        """Return the name of the first rule that `line` fails, or null if it passes or is blank."""
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(self._is_boilerplate(line), "boilerplate")
            .when(self._is_navigation(line), "navigation")
            .when(self._is_badly_punctuated(line), "punctuation")
        )

    def _is_boilerplate(self, line: Column) -> Column:
        return (length(line) <= self.max_notice_chars) & line.rlike(
            _build_alternation_pattern(self.notices)
        )

    def _is_navigation(self, line: Column) -> Column:
        return line.rlike(
            rf"^[\s\p{{P}}]*+{_build_alternation_pattern(self.link_labels)}[\s\p{{P}}]*+$"
        ) | let(
            _count_characters(line, _MENU_SEPARATORS) + 1,
            lambda num_items: (num_items >= 3)
            & (length(line) <= num_items * self.max_menu_item_chars),
        )

    def _is_badly_punctuated(self, line: Column) -> Column:
        allowed_marks = greatest(length(line) * self.max_mark_share, lit(2))
        return ~line.rlike(_SENTENCE_END) | (
            _count_characters(line, _SYMBOLS + "!") > allowed_marks
        )


def clean_lines(
    docs: DataFrame,
    text_col: str = "text",
    rules: LineRules = LineRules(),
    max_lost_share: float = 0.5,
) -> DataFrame:
    """Remove lines that fail `rules`, and mark documents that lose too much text as rejected.

    Adds `clean_text`, `n_<rule>_lines` (lines removed by each rule), `lost_share` (fraction of
    characters removed) and `kept`. Text is split on line feeds, and blank lines are preserved. A
    document is kept if at least one word remains and `lost_share` is at most `max_lost_share`. Null
    text is treated as empty: it has a `lost_share` of 0 and is not kept. Each row is evaluated
    independently, including duplicates.
    """
    text = sanitize_text(text_col)
    lines_col = unique_column_name(docs, "lines")
    classified_lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("text"), rules.reason(line).alias("reason")),
    )

    def filter_lines(reason: str | None) -> Column:
        return F.filter(lines_col, lambda line: line["reason"].eqNullSafe(reason))

    clean_text = array_join(filter_lines(None)["text"], "\n")
    lost_share = (length(text) - length(clean_text)) / greatest(length(text), lit(1))
    should_keep = (col("lost_share") <= max_lost_share) & col("clean_text").rlike(
        WORD_PATTERN
    )
    return (
        with_column_once(docs, lines_col, classified_lines)
        .withColumns({"clean_text": clean_text, "lost_share": lost_share})
        .withColumns(
            {f"n_{rule}_lines": size(filter_lines(rule)).cast("long") for rule in RULES}
        )
        .withColumn("kept", should_keep)
        .drop(lines_col)
    )


def with_text_statistics(
    docs: DataFrame, text_col: str = "text", window: int = 5
) -> DataFrame:
    """Add document-level text statistics. All counts are 0 for null or empty text.

    - `n_words` and `word_chars`: the number of words and their total length in code points
    - `n_symbols`: characters among `#*$%&|<>`
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words covered by any n-gram of `window` words that occurs more than once
    """
    text = sanitize_text(text_col)
    words_col = unique_column_name(docs, "words")
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": _count_characters(text, _SYMBOLS),
        "n_dup_lines": _count_duplicates(lines_with_words),
        "n_repeat_words": _count_words_in_repeated_ngrams(col(words_col), window),
    }
    return (
        with_column_once(docs, words_col, split_words(text))
        .withColumns({column: count.cast("long") for column, count in counts.items()})
        .drop(words_col)
    )


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by their text, which is only built for those with a duplicate hash.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def decode_key(key: Column) -> Column:
        start = pmod(key, lit(2**_START_BITS)).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        gaps = transform(
            sorted_starts, lambda start, index: get(sorted_starts, index + 1) - start
        )
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(ngram_size))
        )

    def count_repeated_words(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda hash_, start: shiftleft(hash_, _START_BITS) + start
        )
        candidates = _filter_duplicates_by_key(
            keys, lambda key: shiftright(key, _START_BITS)
        )
        repeated = _filter_duplicates_by_key(
            transform(candidates, decode_key), lambda ngram: ngram["words"]
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(sort_array(repeated["start"]), count_covered_words),
        )

    starts = sequence(lit(0), size(words) - ngram_size)
    ngram_hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return coalesce(
        when(size(words) > ngram_size, let(ngram_hashes, count_repeated_words)), lit(0)
    )


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep values whose key occurs more than once. The key must be a prefix of their sort order."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return key_fn(value).isin(
                *(key_fn(get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), filter_adjacent_duplicates)


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def _count_characters(text: Column, characters: str) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]")).cast("long")


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
