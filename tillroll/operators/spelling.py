"""Fuzzy matching of names at edit distance 1, without pairwise comparison.

Each name is expanded into *patterns*: the name with a wildcard replacing one character, or with a
wildcard inserted. Names share a pattern if and only if one insertion, deletion or substitution
turns one into the other. Only hashes of the patterns are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    sequence,
    sha2,
    substr,
    unhex,
)

# Names are processed in segments of this many characters. The text outside a segment is hashed
# once for all of that segment's patterns, which keeps very long names cheap.
_STRETCH = 256


def build_one_edit_edges(names: DataFrame, scope: str, name: str) -> DataFrame:
    """Build edges (`a`, `b`) between the `id`s of non-empty names one edit apart within a `scope`.

    Each name is linked only to the lowest id with the same pattern, which gives the same connected
    components as linking all pairs. A pattern is shared by at most one name per Unicode character.
    """
    segment = col("stretch")
    position = col("at")
    wildcard_width = col("covers")
    pattern_hash = _digest(
        col("outside"), position, _remove_substring(segment, position, wildcard_width)
    )
    return (
        _build_wildcard_segments(names, col(scope), col(name))
        .withColumn("at", explode(sequence(lit(0), F.length(segment) - wildcard_width)))
        .select("id", unhex(pattern_hash).alias("pattern"))
        .select(
            F.min("id").over(Window.partitionBy("pattern")).alias("a"),
            col("id").alias("b"),
        )
        .filter(col("a") != col("b"))
    )


def _build_wildcard_segments(
    names: DataFrame, scope: Column, text: Column
) -> DataFrame:
    """Split `text` into segments (`stretch`), each with a hash of its context (`outside`).

    Segments are emitted for both wildcard widths (`covers`): zero characters and one.
    """
    wildcard_width = col("covers")
    start = col("start")
    # An inserted wildcard takes one position, so its segment needs one character fewer.
    segment_length = _STRETCH - 1 + wildcard_width
    segment_starts = sequence(lit(0), F.length(text) - wildcard_width, lit(_STRETCH))
    return (
        names.withColumn("covers", explode(lit([0, 1])))
        .withColumn("start", explode(segment_starts))
        .select(
            "id",
            "covers",
            substr(text, start + 1, segment_length).alias("stretch"),
            _digest(
                F.length(scope),
                scope,
                start,
                _remove_substring(text, start, segment_length),
            ).alias("outside"),
        )
    )


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    return concat(left(text, start), substr(text, start + length + 1))


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws(":", *parts), 256)
