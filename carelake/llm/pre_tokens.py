"""Split text into pre-tokens at exactly the same boundaries as tiktoken.

tiktoken does not expose its pre-tokenizer, and other regex engines use different Unicode versions
whose letter classes differ by thousands of characters. This module probes tiktoken once for the
members of each character class in the pattern, then expands them into explicit ranges for ``re``.
"""

import functools
import itertools
import re
from collections.abc import Callable, Iterable, Mapping

import tiktoken

# Unicode planes that contain letters, numbers and spaces, excluding surrogates.
CODE_POINTS = (range(0xD800), range(0xE000, 0x40000), range(0xE0000, 0xE1000))
UNICODE_PROPERTY_PATTERN = re.compile(r"\\p\{\w+\}")
ESCAPE_OR_BRACKET_PATTERN = re.compile(
    rf"{UNICODE_PROPERTY_PATTERN.pattern}|\\.|[\[\]]"
)
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into the matches of ``pattern``."""
    characters = "".join(map(chr, itertools.chain(*CODE_POINTS)))
    char_classes = {
        name: _filter_by_char_class(name, characters)
        for name in {r"\s", *UNICODE_PROPERTY_PATTERN.findall(pattern)}
    }
    # Only BMP character classes compile to fast bitmaps, and few texts need the other planes.
    bmp_classes = {
        name: NON_BMP_PATTERN.sub("", members) for name, members in char_classes.items()
    }
    bmp_pattern = _expand_char_classes(pattern, bmp_classes)
    full_pattern = _expand_char_classes(pattern, char_classes)
    any_class_pattern = f"[{_format_code_point_ranges(''.join(char_classes.values()))}]"

    def split(text: str) -> list[str]:
        non_bmp_chars = "".join(NON_BMP_PATTERN.findall(text))
        return re.findall(
            (
                full_pattern
                if non_bmp_chars and re.search(any_class_pattern, non_bmp_chars)
                else bmp_pattern
            ),
            text,
        )

    return split


def _filter_by_char_class(char_class: str, characters: str) -> str:
    """Return the characters in ``char_class``, relying on tiktoken to skip unmatched input."""
    ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(characters)).decode()


def _expand_char_classes(pattern: str, char_classes: Mapping[str, str]) -> str:
    bare_ranges = {
        name: _format_code_point_ranges(members)
        for name, members in char_classes.items()
    }
    bracketed_ranges = {name: f"[{ranges}]" for name, ranges in bare_ranges.items()}
    bracketed_ranges[r"\S"] = f"[^{bare_ranges[r'\s']}]"
    replacements = bracketed_ranges

    def expand_token(match: re.Match) -> str:
        nonlocal replacements
        replacements = {"[": bare_ranges, "]": bracketed_ranges}.get(
            match[0], replacements
        )
        return replacements.get(match[0], match[0])

    return ESCAPE_OR_BRACKET_PATTERN.sub(expand_token, pattern)


def _format_code_point_ranges(characters: Iterable[str]) -> str:
    code_points = set(map(ord, characters))
    starts = sorted(point for point in code_points if point - 1 not in code_points)
    ends = sorted(point for point in code_points if point + 1 not in code_points)
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(starts, ends, strict=True))
