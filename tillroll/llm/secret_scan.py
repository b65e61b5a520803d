"""Detect credentials and distinguish leaks from examples by how widely they occur.

An example key from vendor documentation appears under many unrelated owners, whereas a leaked key
appears under one. Candidates are therefore hashed, and distinct owners and repositories are counted
per hash across the corpus. A regex prefilter selects the few rows that may contain a candidate.
Only those are materialized, scanned and joined; the rest of the corpus is never shuffled.
"""

import codecs
import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillroll.llm.tasks import with_computed_columns
from tillroll.llm.texts import sanitize_text
from tillroll.plans.evaluation import let, unique_column_name
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A credential detection rule. The secret is the last capture group, or the full match if none.

    Patterns must be valid in both Python and RE2. Matches are leftmost and non-overlapping; those
    whose secret is shorter than `min_chars` are then dropped. If `always_reported` is set, a match
    is a finding regardless of its verdict; otherwise only `live` matches are.
    """

    name: str
    pattern: str
    min_chars: int = 1
    always_reported: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        always_reported=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", always_reported=True),
    SecretRule("hex", r"[0-9a-f]{24,}", always_reported=True),
    # Documented token prefixes of well-known services.
    SecretRule(
        "vendor",
        r"\b(?:AIza|gh[opsu]_|github_pat_|glpat-|npm_|[rs]k_live_|xox[abp]-)[\w-]{20,}",
    ),
    SecretRule("web_token", r"\beyJ[\w.-]{40,}"),
    SecretRule("bearer", r"\bBearer +([\w.~+/=-]{20,})"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", min_chars=6),
    SecretRule(
        "private_key", r"PRIVATE KEY-----([A-Za-z0-9+/=\t-\r ]+)-----END", min_chars=40
    ),
)

_PLACEHOLDER = re.compile(
    r"changeme|dummy|example|password|redacted|xxxx|your|[<{$]\w+[>}]", re.I
)
_MIN_ENTROPY_PER_CHAR = 2.0

# A fixed-width encoding allows indexing by code point without scanning the preceding text.
_WIDE, _WIDE_BYTES = "UTF-32", 4

_CANDIDATES_SCHEMA = (
    "candidates array<struct<start int, precedence int, end int, kind string, "
    "fingerprint string, looks_real boolean, always_reported boolean, "
    "match_start int, match_end int>>"
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner_col: str,
    repository_col: str,
    text_col: str = "text",
    rules: Sequence[SecretRule] = SECRET_RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add `secrets`, an array of all candidates in each text, sorted by start and then rule order.

    Each has a `kind`, `start` and `end` (zero-based code point offsets, end exclusive), the
    secret's SHA-256 `fingerprint`, its `n_owners` and `n_repositories`, a `reported` flag
    (see `SecretRule`), and a `verdict`:

    - `example`: its counts reach both `min_example_owners` and `min_example_repositories`
    - `placeholder`: it has low entropy or matches a known placeholder pattern
    - `live`: neither of the above

    `start` and `end` delimit the secret itself. `match_start` and `match_end` delimit the full
    regex match, which for an assignment begins at the key name.

    Null and empty texts get an empty array. A null owner counts as one owner, and a null repository
    as one repository of its owner. Duplicate rows get identical arrays and are counted once.
    """
    text = sanitize_text(text_col)
    flag_col = unique_column_name(docs, "is_suspect")
    key_col = unique_column_name(docs, "text_key")
    prefilter = "|".join(f"(?:{rule.pattern})" for rule in rules)
    flagged_df = with_computed_columns(
        docs,
        text,
        f"{flag_col} boolean",
        lambda texts: [pc.match_substring_regex(texts, prefilter)],
    ).drop("secrets")
    matched_df = materialize(
        flagged_df.filter(flag_col).withColumn(key_col, unhex(sha2(text, 256)))
    )

    texts_df = matched_df.select(owner_col, repository_col, key_col, text)
    candidates = _extract_candidates(
        texts_df.toDF("owner", "repository", "text_key", "text"), rules
    )
    secrets_df = _group_secrets_by_text(
        _classify_candidates(candidates, min_example_owners, min_example_repositories)
    )
    joined_df = lookup_join(
        matched_df,
        materialize(secrets_df).withColumnRenamed("text_key", key_col),
        [key_col],
    )
    return (
        flagged_df.filter(~col(flag_col))
        .unionByName(joined_df, allowMissingColumns=True)
        .withColumn("secrets", coalesce("secrets", array()))
        .drop(flag_col, key_col)
    )


def filter_findings(secrets_col: str = "secrets") -> Column:
    """Filter the candidates from `scan_secrets` to those marked `reported`."""
    return F.filter(secrets_col, lambda secret: secret["reported"])


def redact(
    docs: DataFrame, spans: Column, text_col: str = "text", marker: str = "<redacted>"
) -> DataFrame:
    """Replace the `spans` (an array of structs with `start` and `end`) in each text with `marker`.

    Overlapping or adjacent spans share one marker. A text without spans is unchanged, even if null.
    """

    def mask_spans(encoded: Column) -> Column:
        n_chars = (F.length(encoded) / _WIDE_BYTES).cast("int")
        # With starts and ends sorted independently, each gap runs from an end to the next start.
        gaps = arrays_zip(
            array_prepend(sort_array(spans["end"]), 0).alias("start"),
            array_append(sort_array(spans["start"]), n_chars).alias("end"),
        )

        def extract_gap_text(gap: Column) -> Column:
            length = gap["end"] - gap["start"]
            keep_gap = (length > 0) | (gap["start"] == 0) | (gap["end"] == n_chars)
            gap_bytes = substring(
                encoded, gap["start"] * _WIDE_BYTES + 1, length * _WIDE_BYTES
            )
            return when(
                keep_gap, decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), _WIDE)
            )

        return concat_ws(marker, transform(gaps, extract_gap_text))

    redacted = when(
        size(spans) > 0, let(encode(sanitize_text(text_col), _WIDE), mask_spans)
    )
    return docs.withColumn(text_col, redacted.otherwise(col(text_col)))


def _extract_candidates(texts_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    def scan_batch(texts: pa.Array) -> list:
        return [
            [list(_find_candidates_in_text(text, rules)) for text in texts.to_pylist()]
        ]

    scanned_df = with_computed_columns(
        texts_df, col("text"), _CANDIDATES_SCHEMA, scan_batch
    )
    return materialize(
        scanned_df.select("owner", "repository", "text_key", inline("candidates"))
    )


def _find_candidates_in_text(text: str, rules: Sequence[SecretRule]) -> Iterator[tuple]:
    for precedence, rule in enumerate(rules):
        pattern = re.compile(rule.pattern, re.ASCII)
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= rule.min_chars:
                secret, match_span = text[start:end], match.span()
                attrs = hashlib.sha256(
                    secret.encode()
                ).hexdigest(), _is_plausible_secret(secret)
                yield start, precedence, end, rule.name, *attrs, rule.always_reported, *match_span


def _is_plausible_secret(secret: str) -> bool:
    probabilities = (count / len(secret) for count in Counter(secret).values())
    bits_per_char = -sum(p * math.log2(p) for p in probabilities)
    return bits_per_char >= _MIN_ENTROPY_PER_CHAR and not _PLACEHOLDER.search(secret)


def _classify_candidates(
    candidates: DataFrame, min_example_owners: int, min_example_repositories: int
) -> DataFrame:
    many_owners = col("n_owners") >= min_example_owners
    many_repositories = col("n_repositories") >= min_example_repositories
    verdict = when(many_owners & many_repositories, "example").when(
        col("looks_real"), "live"
    )
    return (
        lookup_join(
            candidates.drop("owner", "repository").distinct(),
            _count_owners_and_repositories(candidates),
            ["fingerprint"],
        )
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .withColumn("reported", col("always_reported") | (col("verdict") == "live"))
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per fingerprint.

    Each stage aggregates map-side before shuffling, because a common example can be a hot key.
    """
    return materialize(
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _group_secrets_by_text(classified_df: DataFrame) -> DataFrame:
    verdict_cols = ("fingerprint", "n_owners", "n_repositories", "verdict", "reported")
    secret = struct("kind", "start", "end", *verdict_cols, "match_start", "match_end")
    ordered = sort_array(
        collect_list(struct("start", "precedence", secret.alias("secret")))
    )
    return classified_df.groupBy("text_key").agg(ordered["secret"].alias("secrets"))
