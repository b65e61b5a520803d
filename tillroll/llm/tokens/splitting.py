"""Normalise and pre-tokenize text into the pieces within which BPE merges apply."""

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import tokenizers

# Supported split patterns: the first drops whitespace, the second attaches it to the next piece.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# In both patterns, a space before a visible character starts a new piece regardless of context.
_SAFE_SPLIT_PATTERN = re.compile(r" [!-~]")
_SEGMENT_CHARS = 8192

# Latin letters and general punctuation do not compose under NFC, and their case and category are
# stable across recent Unicode versions. Other characters are version-dependent.
_LATIN_CHARS = "".join(map(chr, [*range(0x300), *range(0x2002, 0x2065)]))
_LATIN_TEXT_PATTERN = re.compile(f"[{re.escape(_LATIN_CHARS)}]*+")

_NFC_NORMALIZER = {"type": "NFC"}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Supported normalizers for each pattern. Only lowercasing affects the pieces of Latin text.
_NORMALIZERS = {
    WORD_PATTERN: [_NFC_NORMALIZER, _LOWERCASE_NORMALIZER, _WHITESPACE_NORMALIZER],
    SPACED_PATTERN: [_NFC_NORMALIZER, _LOWERCASE_NORMALIZER],
}


@dataclass(frozen=True)
class PreTokenizer:
    """Applies the normalisation and splitting steps that precede BPE merging.

    Latin text is split with Python's `re`. Other text is normalised and split by the `tokenizers`
    package, because Python uses a different Unicode version and would produce different pieces.
    """

    normalizers: list[dict]
    pattern: str
    specials: list[str]

    def __post_init__(self):
        if self.pattern not in _NORMALIZERS:
            raise ValueError(f"the split pattern {self.pattern} is not supported")
        for normalizer in self.normalizers:
            if normalizer not in _NORMALIZERS[self.pattern]:
                raise ValueError(f"the normalizer {normalizer} is not supported")

    def pieces(self, text: str, special_as: str | None = None) -> Iterator[list[str]]:
        """Yield the pieces of `text` in batches of a few thousand.

        Each special token is a single piece, replaced with `special_as` if given.
        """
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield [special_as or part]
            else:
                yield from map(self._split, _split_segments(part))

    def _split(self, segment: str) -> list[str]:
        if _LATIN_TEXT_PATTERN.fullmatch(segment):
            lowercase = _LOWERCASE_NORMALIZER in self.normalizers
            return self._latin_piece.findall(segment.lower() if lowercase else segment)
        normalizer, splitter = self._unicode_steps
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(segment))
        ]

    @cached_property
    def _special(self) -> re.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _latin_piece(self) -> re.Pattern:
        """The split pattern with its Unicode classes expanded to explicit Latin character sets."""
        return re.compile(
            self.pattern.replace(r"\p{L}", _build_latin_char_class("L"))
            .replace(r"\p{N}", _build_latin_char_class("N"))
            .replace(r"\s", r"\t-\r\x85" + _build_latin_char_class("Z"))
        )

    @cached_property
    def _unicode_steps(self) -> tuple:
        tokenizer_config = {
            "normalizer": {"type": "Sequence", "normalizers": self.normalizers},
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return (
            tokenizers.Tokenizer.from_str(json.dumps(tokenizer_config)).normalizer,
            tokenizers.pre_tokenizers.Split(
                tokenizers.Regex(self.pattern), "removed", invert=True
            ),
        )


def _split_segments(text: str) -> Iterator[str]:
    """Split `text` into contiguous segments that can be normalised and split independently."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_latin_char_class(category: str) -> str:
    """Return the Latin characters in a Unicode `category`.

    Includes lowercase forms, because two Latin capitals lowercase into another Unicode block.
    """
    characters = sorted({*_LATIN_CHARS, *_LATIN_CHARS.lower()})
    return "".join(
        char for char in characters if unicodedata.category(char).startswith(category)
    )
