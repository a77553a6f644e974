"""Count byte-pair tokens without making them.

A word starts as one symbol per byte, and every merge takes one away, so its
number of tokens is its bytes less its merges.  The symbols form a linked
list; a heap holds the adjacent pairs that can merge, and the pair of lowest
rank, leftmost first, merges next.  A merge only touches its two neighbours.
"""

from __future__ import annotations

import json
import os
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import text_columns

# Words whose counts a worker remembers.
REMEMBERED_WORDS = 500_000

# How byte-level tokenizers split texts unless their file says otherwise.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself
    if Latin-1 prints it, else the next one from code point 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in printed else next(hidden)) for byte in range(256)]


class TokenCounter(dict):
    """Tokens per text for a byte-level tokenizer file of the ``tokenizers`` library.

    As a dictionary it maps words to their counts, working out missing ones.
    Special tokens written in a text count one each, as that library reads them.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as source:
            config = json.load(source)
        model = config["model"]
        steps = self._parts(config.get("normalizer"), "normalizers")
        self._compose = any(step["type"] == "NFC" for step in steps)
        self._lower = any(step["type"] == "Lowercase" for step in steps)
        known = {"NFC", "Lowercase", "Replace"}
        splits = self._parts(config.get("pre_tokenizer"), "pretokenizers")
        if (model["type"] != "BPE" or {step["type"] for step in steps} - known
                or {step["type"] for step in splits} - {"Split", "ByteLevel"} or "ByteLevel" not in {s["type"] for s in splits}):
            raise ValueError(f"{path} is no byte-level byte-pair tokenizer of a known form")
        pattern = next((s["pattern"]["Regex"] for s in splits if s["type"] == "Split"), _BYTE_LEVEL_SPLIT)
        self._words = regex.compile(pattern).findall
        # White space that a Replace step turns into spaces; only splits that keep spaces see it.
        self._blanks = [(regex.compile(s["pattern"]["Regex"]), s["content"]) for s in steps if s["type"] == "Replace"
                        and not all(part.get("invert") for part in splits if part["type"] == "Split")]
        special = [regex.escape(token["content"]) for token in config.get("added_tokens", [])]
        self._special = regex.compile("|".join(special)) if special else None

        # Symbols are numbered; a pair of numbers is one key.
        ends = model.get("end_of_word_suffix") or ""
        number: dict[str, int] = {}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self._inner = [number.setdefault(c, len(number)) for c in byte_symbols()]
        self._last = [number.setdefault(c + ends, len(number)) for c in byte_symbols()]
        self._merges = {}
        for rank, (a, b) in enumerate(merges):
            x, y, z = (number.setdefault(symbol, len(number)) for symbol in (a, b, a + b))
            self._merges.setdefault(x << 32 | y, (rank, z))

    @staticmethod
    def _parts(step: dict | None, inner: str) -> list[dict]:
        return [] if step is None else step[inner] if step["type"] == "Sequence" else [step]

    def __missing__(self, word: str) -> int:
        found = self[word] = self.tokens_of_word(word.encode())
        return found

    def tokens_of_word(self, word: bytes) -> int:
        symbols = [self._inner[byte] for byte in word]
        symbols[-1] = self._last[word[-1]]
        merges = self._merges
        count = end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(merges[pair][0], i, pair) for i in range(end - 1) if (pair := symbols[i] << 32 | symbols[i + 1]) in merges]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j == end or symbols[i] << 32 | symbols[j] != pair:
                continue  # one of the two has merged with another neighbour
            symbols[i], symbols[j] = merges[pair][1], -1
            count -= 1
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (pair := symbols[i] << 32 | symbols[j]) in merges:
                    heappush(heap, (merges[pair][0], i, pair))
            if (j := before[i]) >= 0 and (pair := symbols[j] << 32 | symbols[i]) in merges:
                heappush(heap, (merges[pair][0], j, pair))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null."""
        if not text:
            return 0
        if self._special and (special := len(self._special.findall(text))):
            return special + sum(map(self._count, self._special.split(text)))
        return self._count(text)

    def _count(self, text: str) -> int:
        if self._compose:
            text = unicodedata.normalize("NFC", text)
        for blanks, content in self._blanks:
            text = blanks.sub(content, text)
        if self._lower:
            # Letter by letter: a capital sigma becomes the same letter at a word's end, too.
            text = text.replace("Σ", "σ").lower()
        found = sum(map(self.__getitem__, self._words(text)))
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return found


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The counter for a file, kept for the worker's next task."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.  No begin
    or end tokens are added.  A null text counts as an empty one.
    """

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        count = counter(tokenizer).count
        found = np.fromiter((count(value.as_py()) for value in column), np.int64, len(column))
        return {"n_tokens": found, "over_limit": found > limit}

    sized = documents.select(F.col(f"`{id_column}`"), F.coalesce(F.octet_length(f"`{text}`"), F.lit(0)).cast("long")
                             .alias("n_bytes"), F.col(f"`{text}`").alias("whole text"))
    return text_columns(sized, [id_column, "n_bytes"], "whole text", {"n_tokens": "long", "over_limit": "boolean"}, compute)


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
