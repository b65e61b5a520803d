"""Load a byte-level BPE vocabulary from a `tokenizer.json` file."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.llm.tokens.splitting import SPACED_PATTERN, PreTokenizer
from tillroll.storage.files import read_text

# This byte never occurs in UTF-8, so it is safe to use as the end-of-word marker.
WORD_END = b"\xff"

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE tokenizer.

    `tokens` maps the bytes of each non-special token to its id; word-final tokens end in
    `word_end`. `merges` holds (left, right, merged) ids, highest priority first. `spellings` holds
    the decoded bytes of every id, and `separator` is inserted between decoded tokens.
    """

    tokens: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]
    word_end: bytes
    spellings: list[bytes]
    separator: bytes
    splitter: PreTokenizer


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a local path or any URI that Spark can read."""
    if "://" in path:
        return parse_vocabulary(read_text(spark, path))
    with open(path, encoding="utf-8") as file:
        return parse_vocabulary(file.read())


def parse_vocabulary(content: str) -> Vocabulary:
    """Parse a byte-level BPE vocabulary, with or without an end-of-word suffix.

    Raises `ValueError` if the tokenizer is not supported.
    """
    spec = json.loads(content)
    _validate_supported_options(spec)
    model = spec["model"]
    token_ids = spec["model"]["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte_decoder = _build_byte_decoder()

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    def to_lookup_key(token: str) -> bytes:
        stem = token.removesuffix(suffix)
        return to_bytes(token) if stem == token else to_bytes(stem) + WORD_END

    decoded_tokens = {
        id_: to_bytes(token) if spec["decoder"] else token.encode()
        for token, id_ in token_ids.items()
    }
    decoded_tokens |= {id_: token.encode() for token, id_ in special_tokens.items()}
    regular_tokens = (
        token
        for token in token_ids
        if token not in special_tokens and WORD_END not in to_bytes(token)
    )
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        tokens={to_lookup_key(token): token_ids[token] for token in regular_tokens},
        merges=[
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merge_pairs
        ],
        specials=special_tokens,
        word_end=WORD_END if suffix else b"",
        spellings=[decoded_tokens[id_] for id_ in range(len(decoded_tokens))],
        separator=b"" if spec["decoder"] else b" ",
        splitter=PreTokenizer(
            _get_steps(spec["normalizer"], "normalizers"),
            _get_split_pattern(spec),
            list(special_tokens),
        ),
    )


def _validate_supported_options(spec: dict) -> None:
    model = spec["model"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        ]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


def _get_split_pattern(spec: dict) -> str:
    match _get_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACED_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer does not split by one pattern into bytes")


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_byte_decoder() -> dict[int, int]:
    """Build the table that maps token characters to bytes. Non-printable bytes start at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=0x100)
    )
