"""Statistics of a text that quality rules look at."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.text import SPACE, Texts, mix

# Characters that fill markup, tables and junk rather than prose.
SYMBOLS = "#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def mark_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: does it occur twice or more; does it have an equal key before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text."""
    starts, ends, owner = texts.lines()
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    _, again = mark_repeats(texts.range_hashes(starts, ends) ^ mix(owner.astype(np.uint64)))
    return np.bincount(owner[again], minlength=len(texts))


def repeated_words(texts: Texts, window: int = 3) -> np.ndarray:
    """Words lying in a ``window``-word sequence that its text holds twice or more."""
    hashes, owner = texts.word_hashes, texts.text_of_word
    covered = np.zeros(len(hashes), bool)
    n = len(hashes) - window + 1
    if n > 0:
        keys = owner[:n].astype(np.uint64)
        for i in range(window):
            keys = mix(keys + hashes[i: n + i])
        whole = np.flatnonzero(owner[:n] == owner[window - 1:])
        twice, _ = mark_repeats(keys[whole])
        found = whole[twice]
        for i in range(window):
            covered[found + i] = True
    return texts.per_text_words(covered)


def rule_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The columns of ``STATISTICS`` for each text; an empty text has zeros."""
    data = texts.data
    characters = (data & 0xC0) != 0x80  # all but the continuation bytes of UTF-8
    return {
        "n_words": texts.n_words,
        "word_chars": texts.per_text(characters) - texts.per_text(SPACE[data]),
        "n_symbols": texts.per_text(_IS_SYMBOL[data]),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }
