"""Whole-text statistics of documents: the measurements behind quality rules and quality scores."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper_words", "n_exclaims", "n_digits", "n_stops",
)
RULE_MEASURES = (*MEASURES, "n_dup_line_words", "n_stretch_distinct")
REPEAT_WINDOW = 5
STRETCH_WORDS = 5_000
"""Words among which distinct ones are counted for the rules, as their share falls in longer texts."""

_POWERS = np.array([0x9E3779B97F4A7C15**k % 2**64 for k in range(REPEAT_WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more in the text, its first place included."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(codes[k : k + n] * _POWERS[k] for k in range(REPEAT_WINDOW))
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.concatenate((order[1:][equal], order[:-1][equal]))
    again = np.unique(again)
    np.add.at(starts, again, 1)
    np.add.at(starts, again + REPEAT_WINDOW, -1)
    return int((np.cumsum(starts) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a text; words are what lies between ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(lines), len(set(words)), sum(map(bytes.isupper, words)), raw.count(b"!"), without(b"0123456789"), raw.count(b"."),
    )


def rule_measures(text: str) -> tuple[int, ...]:
    """The values of ``RULE_MEASURES``: those of ``MEASURES``, the words in lines that repeat an earlier
    line, and the distinct words of each stretch of ``STRETCH_WORDS``, summed over the whole text."""
    values = measure(text)
    again, distinct = 0, values[MEASURES.index("n_distinct_words")]
    if values[MEASURES.index("n_dup_lines")]:
        again = values[0] - sum(len(line.split()) for line in set(text.encode().split(b"\n")))
    if values[0] > STRETCH_WORDS:
        words = text.encode().split()
        distinct = sum(len(set(words[i : i + STRETCH_WORDS])) for i in range(0, len(words), STRETCH_WORDS))
    return *values, again, distinct
