"""Transducers that deobfuscate identifiers while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһ", "aeopcyxijsdh")),
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
}


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``pattern`` with ``output(match)``."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class NormalisedText:
    """Normalised text and the edits made by each transducer, in the order they were applied."""

    text: str
    layers: tuple[list[_Edit], ...]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the original text."""
        for edits in reversed(self.layers):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    layers = []
    for transducer in TRANSDUCERS:
        text, edits = _transduce(transducer, text)
        layers.append(edits)
    return NormalisedText(text, tuple(layers))


def _transduce(transducer: Transducer, text: str) -> tuple[str, list[_Edit]]:
    parts = []
    edits = []
    input_offset = 0
    output_offset = 0
    for match in transducer.pattern.finditer(text):
        replacement = transducer.output(match)
        if replacement != match[0]:
            start = output_offset + match.start() - input_offset
            parts += [text[input_offset : match.start()], replacement]
            input_offset = match.end()
            output_offset = start + len(replacement)
            edits.append(_Edit(start, output_offset, *match.span()))
    return "".join([*parts, text[input_offset:]]), edits


def _find_source_span(edits: list[_Edit], offset: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``offset``."""
    n_prior_edits = bisect_right(edits, offset, key=lambda edit: edit.start)
    if n_prior_edits:
        edit = edits[n_prior_edits - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


def _normalise_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else HOMOGLYPHS.get(character, character)


def _bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{alternatives}) ?[\])}}>] {{0,3}}"


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


_DIGIT_NAME_PATTERN = "|".join(DIGIT_NAMES)
_DOT_PATTERN = _bracketed_pattern(r"dot|\.") + r"| dot |_dot_"
# Treat a bare "at" as ordinary prose unless the domain after it is also obfuscated.
_AT_PATTERN = (
    _bracketed_pattern("at|@")
    + rf"| @ |_at_| at (?=[a-z0-9.-]{{1,253}}(?:{_DOT_PATTERN}))"
)
_SYMBOLS_BY_NAME = {"at": "@", "dot": ".", "plus": "+"}

# Pre-filter: if the lower-cased text does not match this pattern, no transducer will change it.
OBFUSCATION_HINT_PATTERN = rf"[^\x00-\x7F\xC0-\xFF]|[\[({{<@]|_(?:at|dot)_|\b(?:{_DIGIT_NAME_PATTERN}|dot|plus)\b"

TRANSDUCERS = (
    # Skip accented Latin letters: they are common and are not homoglyphs.
    Transducer(re.compile(r"[^\x00-\x7F\xC0-\xFF]"), _normalise_character),
    Transducer(
        _compile_ignore_case(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: str(DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(
        _compile_ignore_case(
            rf"(?=[ \[({{<_p])(?:(?P<at>{_AT_PATTERN})|(?P<dot>{_DOT_PATTERN})|(?P<plus>\bplus (?=[0-9])))"
        ),
        lambda match: _SYMBOLS_BY_NAME[match.lastgroup],
    ),
)
