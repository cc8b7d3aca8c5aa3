"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A piece of text starts as one symbol per byte.  The leaves of the tree hold the
merge rank of each adjacent pair, and every inner node the smaller of its two
children.  So the root is the lowest rank, and the leftmost one among equals.
A merge changes at most three leaves, each in logarithmic time, until no
pair can be merged.  A word of a million letters thus takes n log n steps.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.common import Memo, read_table
from ledgerframe.llm.tokens import MEMO_WORDS, tokenizer_json

BYTE_BPE = "byte_bpe_50k.json"

# How this vocabulary's texts are split before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

_NONE = 1 << 62


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merge_symbols(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges in order of rank, leftmost first; ``pairs`` maps two symbols to (rank, merged symbol)."""
    n = len(symbols)
    if n < 2:
        return symbols
    symbols, last = list(symbols), n - 1
    size = 1 << (last - 1).bit_length()
    # A leaf is rank * n + position, so that the smallest is also the leftmost.
    tree = [_NONE] * (2 * size)
    for i in range(last):
        if found := pairs.get((symbols[i], symbols[i + 1])):
            tree[size + i] = found[0] * n + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            i >>= 1
            value = value if value < other else other
            if tree[i] == value:
                break
            tree[i] = value

    def rank(i: int, j: int) -> int:
        found = pairs.get((symbols[i], symbols[j]))
        return found[0] * n + i if found else _NONE

    while tree[1] != _NONE:
        i = tree[1] % n
        j = after[i]
        symbols[i] = pairs[symbols[i], symbols[j]][1]
        symbols[j] = -1
        after[i] = end = after[j]
        if j < last:
            put(j, _NONE)
        if end < n:
            before[end] = i
            put(i, rank(i, end))
        else:
            put(i, _NONE)
        if before[i] >= 0:
            put(before[i], rank(before[i], i))
    return [s for s in symbols if s >= 0]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE definition in the tokenizers JSON format.

    The strings of special tokens become those tokens.  Truncation, padding and post-processing in the definition are not used.
    """

    def __init__(self, definition: str):
        made = json.loads(definition)
        vocab, letters = made["model"]["vocab"], byte_letters()
        self.first = [vocab[letters[b]] for b in range(256)]
        self.pairs = {}
        for rank, pair in enumerate(made["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs[vocab[a], vocab[b]] = (rank, vocab[a + b])
        values = {c: b for b, c in letters.items()}
        self.bytes = {i: bytes(map(values.__getitem__, token)) for token, i in vocab.items() if values.keys() >= set(token)}
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode_piece(self, piece: str) -> list[int]:
        return merge_symbols([self.first[b] for b in piece.encode()], self.pairs)

    def pieces(self, text: str) -> list[str]:
        """What is merged on its own, special tokens among it."""
        if self.split is None or not any(name in text for name in self.special):
            return PIECE.findall(text)
        out = []
        for part in self.split.split(text):
            out += [part] if part in self.special else PIECE.findall(part)
        return out

    def encode_part(self, piece: str) -> list[int]:
        return [self.special[piece]] if piece in self.special else self.encode_piece(piece)

    def encode(self, text: str | None) -> list[int]:
        return [i for piece in self.pieces(text or "") for i in self.encode_part(piece)]

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _memo(definition: str) -> tuple[ByteBpe, Memo]:
    """Of each distinct piece its ids in decimal, their number, and what they decode to; kept between tasks."""
    bpe = ByteBpe(definition)

    def make(piece: str) -> tuple[bytes, int, bytes]:
        ids = bpe.encode_part(piece)
        return ",".join(map(str, ids)).encode(), len(ids), bpe.decode_bytes(ids)

    return bpe, Memo(make, MEMO_WORDS)


def bpe_digests(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row.

    The first digest is of the decimal ids joined by commas, the second of the text decoded from them.
    NULL and empty texts have no tokens.  Rows that repeat are encoded each.
    """

    def encode(batches):
        bpe, memo = _memo(definition)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                found = list(map(memo.__getitem__, bpe.pieces(text.as_py() or "")))
                counts.append(sum(f[1] for f in found))
                ids_sha.append(hashlib.sha256(b",".join([f[0] for f in found])).hexdigest())
                decoded = b"".join([f[2] for f in found]).decode("utf-8", "replace")
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def document_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    return bpe_digests(read_table(spark, folder, "documents"), tokenizer_json(BYTE_BPE))
