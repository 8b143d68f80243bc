"""Normalise obfuscated identifiers while tracking character offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

# Maps Cyrillic and Greek letters to their Latin lookalikes.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("аекморсухѕіјһӏԁԛԝ", "aekmopcyxsijhldqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("αικνορυ", "aikvopu")),
}
_IDEOGRAPHIC_FULL_STOP = "。"

# The soft hyphen, zero-width characters and direction marks, and the byte-order mark.
_INVISIBLE_CHARS = "\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff"

_DIGIT_NAMES = (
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

# Provider names that indicate an email address when they follow "at".
_EMAIL_PROVIDERS = (
    "gmail",
    "hotmail",
    "icloud",
    "outlook",
    "proton",
    "protonmail",
    "yahoo",
)

_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fÀ-ÿ]")


class Edit(NamedTuple):
    """A replacement of input span `source_start:source_end` by output span `start:end`."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Replaces case-insensitive regex matches and records each edit.

    `prefilter` is a much cheaper regex that must match any lowercased text containing a match.
    """

    def __init__(self, prefilter: str, pattern: str, output: Callable[[re.Match], str]):
        self._cues = re.compile(prefilter)
        self._pattern = re.compile(pattern, re.IGNORECASE)
        self._output = output

    def rewrite(self, text: str, lowercase_text: str) -> tuple[str, list[Edit]]:
        if not self._cues.search(lowercase_text):
            return text, []
        parts, edits = [], []
        input_pos = output_pos = 0
        for match in self._pattern.finditer(text):
            replacement = self._output(match)
            parts += text[input_pos : match.start()], replacement
            start = output_pos + match.start() - input_pos
            input_pos = match.end()
            output_pos = start + len(replacement)
            edits.append(Edit(start, output_pos, *match.span()))
        return "".join(parts) + text[input_pos:], edits


class DeobfuscatedText(NamedTuple):
    """Deobfuscated text and the edits that each transducer applied to produce it."""

    text: str
    edits: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` back to its span in the original text."""
        for edits in reversed(self.edits):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def _bracketed_pattern(word: str) -> str:
    return " {0,3}".join(["", r"[\[({<]", f"(?:{word})", r"[\])}>]", ""])


_DOT_PATTERN = (
    rf"{_bracketed_pattern('dot|[.]')}|(?<=\w)(?: dot |_dot_|-dot-| [.] )(?=\w)"
)
_DOT_PREFILTER = r"dot|\. {0,3}[\])}>]| \. "

# A bare "at" is a common word, so it only matches before an obfuscated dot or an email provider.
_PROVIDER_PATTERN = rf"(?:{'|'.join(_EMAIL_PROVIDERS)})\."
_BARE_AT_PATTERN = (
    rf"(?<=\w) at (?=[\w.-]{{1,63}}(?:{_DOT_PATTERN})|{_PROVIDER_PATTERN})"
)
_AT_PATTERN = (
    rf"{_bracketed_pattern('at|@')}|(?<=\w)(?: @ |_at_|-at-)(?=\w)|{_BARE_AT_PATTERN}"
)
_AT_PREFILTER = rf"@|at(?: {{0,3}}[\])}}>_-]| {_PROVIDER_PATTERN})|{_DOT_PREFILTER}"

# Spelled-out digit n is capture group n + 1. A match also consumes the separator to the next digit.
_DIGIT_PREFILTER = rf"\b(?:{'|'.join(_DIGIT_NAMES)})\b"
_DIGIT_GROUPS = "|".join(f"({name})" for name in _DIGIT_NAMES)
_DIGIT_PATTERN = rf"\b(?:{_DIGIT_GROUPS})\b(?:[ ,-]{{1,2}}(?={_DIGIT_PREFILTER}))?"

_TRANSDUCERS = (
    Transducer(f"[{_INVISIBLE_CHARS}]", f"[{_INVISIBLE_CHARS}]+", lambda _: ""),
    Transducer(
        _DIGIT_PREFILTER, _DIGIT_PATTERN, lambda match: str(match.lastindex - 1)
    ),
    Transducer(
        "oh",
        r"(?<=[0-9])(?:[ -]oh)+[ -](?=[0-9])",
        lambda match: "0" * (len(match[0]) // 3),
    ),
    Transducer("plus", r"\bplus ?(?=[0-9])", lambda _: "+"),
    Transducer(_AT_PREFILTER, _AT_PATTERN, lambda _: "@"),
    Transducer(_DOT_PREFILTER, _DOT_PATTERN, lambda _: "."),
)


class _AsciiTranslationTable(dict):
    """Maps a code point to its ASCII lookalike, or to the original character if it has none."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        normalised = unicodedata.normalize("NFKC", char)
        if char.isdecimal():
            normalised = str(unicodedata.decimal(char))
        elif unicodedata.category(char) == "Pd":
            normalised = "-"
        elif normalised == _IDEOGRAPHIC_FULL_STOP:
            normalised = "."
        normalised = _HOMOGLYPHS.get(normalised, normalised)
        self[code_point] = (
            normalised if len(normalised) == 1 and normalised.isascii() else char
        )
        return self[code_point]


_ASCII_TRANSLATION_TABLE = _AsciiTranslationTable()


def deobfuscate(text: str) -> DeobfuscatedText:
    """Replace homoglyphs, drop invisible characters, and decode spelled-out digits, "at" and "dot".

    Homoglyphs are replaced one for one, which preserves character offsets.
    """
    if not text.isascii() and _NON_LATIN_PATTERN.search(text):
        text = text.translate(_ASCII_TRANSLATION_TABLE)
    edit_history = []
    lowercase_text = text.lower()
    for transducer in _TRANSDUCERS:
        text, edits = transducer.rewrite(text, lowercase_text)
        if edits:
            edit_history.append(edits)
            lowercase_text = text.lower()
    return DeobfuscatedText(text, edit_history)


def _find_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at `position`."""
    index = bisect_right(edits, position, key=attrgetter("start"))
    if not index:
        return position, position + 1
    edit = edits[index - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_pos = edit.source_end + position - edit.end
    return source_pos, source_pos + 1
