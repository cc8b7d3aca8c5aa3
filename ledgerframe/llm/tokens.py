"""Whole-text token ids, computed once per distinct word.

A tokenizer whose pre-tokenizer drops white space encodes a text as the
joined encodings of its space-separated parts, so each distinct part is
encoded once per worker.  Arrow finds the distinct parts of many texts and puts
their ids in the order of the texts.  Other tokenizers encode each text whole.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerframe.llm.common import Memo

WORD_BPE = "word_bpe_49k.json"

# Words whose ids a worker remembers: half of them recent ones, half those from before.
MEMO_WORDS = 500_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's text, read where the caller runs; tasks get the text, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Characters of text that are encoded together.
GROUP_CHARS = 1 << 22

# ASCII marks that may follow a word.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~"
# Below this character, lower-casing is the same everywhere and one to one.
PLAIN_CASE = "\u0130"
# Latin, Greek, Cyrillic, Armenian, Hebrew and Arabic letters: none of them combines with a letter before it.
LETTERS = [c for c in map(chr, range(0x700)) if c.isalpha()]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.model._resize_cache(0)  # a word comes only once
        self.by_word = self._ids("a b") == self._ids("a") + self._ids("b") and self._ids(" ") == b""
        self.marks = MARKS if self._ids("a.") == self._ids("a") + self._ids(".") else ""
        self.by_case = self._ids("Aé É") != self._ids("aé é")
        self.symbols = self._letter_symbols() if self.by_word else {}
        self.plain = frozenset(map(chr, self.symbols))
        self.words = Memo(self._word_ids, MEMO_WORDS)

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letter_symbols(self) -> dict[int, str]:
        """The model's symbols for letters that reach it as they are; empty if words of them don't reach it whole."""
        normalizer, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [c for c in LETTERS if normalizer is None or normalizer.normalize_str(c) == c]
        symbols = {ord(c): "".join(part for part, _ in split(c)) for c in letters}
        word = "".join(letters)
        whole = (normalizer is None or normalizer.normalize_str(word) == word) and [p for p, _ in split(word)] == [word.translate(symbols)]
        named = any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        return symbols if whole and not named else {}

    def _word_ids(self, word: str) -> bytes:
        """The ids of a new word, from those of its letters in lower case and of its marks where that is the same."""
        letters = word.rstrip(self.marks) if self.marks else word
        marks = word[len(letters):]
        if not self.by_case and (letters.isascii() or max(letters) < PLAIN_CASE):
            letters = letters.lower()
        if not letters or not self.plain.issuperset(letters):
            return self._ids(word)
        if marks:
            return self.words[letters] + self.words[marks]
        if letters != word:
            return self.words[letters]
        # No need to normalise and split it.
        return _packed([t.id for t in self.model.tokenize(word.translate(self.symbols))])

    def encode_all(self, texts):
        """The ids of each text, in order; NULL and empty texts have none."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(held)
                held, size = [], 0
        yield from self._encode_group(held)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [self._ids(t) if t else b"" for t in texts]
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        parts = split.flatten().dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(list(map(self.words.__getitem__, words)), pa.large_binary()).take(parts.indices)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and tokenizer, so that its memo outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
