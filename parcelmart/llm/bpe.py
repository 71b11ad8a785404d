"""Byte-level BPE encoding and decoding with a given vocabulary.

Two bytes that stand side by side inside no token of the vocabulary can never end up in one token,
so the place between them is a certain cut. A text is split at its certain cuts, the fragments are
encoded on their own, and their ids are concatenated. Fragments are short and recur, so most are
looked up instead of merged again.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelmart.llm.texts import bound_batches

# White space as Unicode defines it: within ASCII, and beyond.
ASCII_SPACE = "\t\n\x0b\x0c\r\x20"
OTHER_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_S = ASCII_SPACE + OTHER_SPACE
# The pattern that splits a text into words before byte pairs are merged.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
_MEMO = 400_000


def _printable_bytes() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable Latin-1 ones stand for
    themselves, the others for consecutive characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for the text of a ``tokenizers`` JSON file with a byte-level BPE model
    whose ids follow the order of its merges."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        byte = _printable_bytes()
        ids = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.cut = self._certain_cuts(ids)
        self.merger = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.other_space = regex.compile(f"[{OTHER_SPACE}]")
        self.other_space_bytes = regex.compile(b"|".join(c.encode() for c in OTHER_SPACE))
        self.memo: dict[bytes, bytes] = {}

    @staticmethod
    def _certain_cuts(tokens) -> np.ndarray:
        """Flags of byte pairs ``256 * left + right`` between which a text may be cut.

        Left out are the few places where the words themselves depend on what lies across the cut:
        after white space, before an apostrophe, and inside a character.
        """
        cut = np.ones((256, 256), bool)
        for token in tokens:
            for left, right in pairwise(token):
                cut[left, right] = False
        cut[[ord(c) for c in ASCII_SPACE]] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        return cut.reshape(-1)

    def fragments(self, text: str) -> list[bytes]:
        data = text.encode("utf-8", "replace")
        if len(data) < 2:
            return [data] if data else []
        codes = np.frombuffer(data, np.uint8)
        pairs = (codes[:-1].astype(np.uint16) << 8) | codes[1:]
        cuts = (np.flatnonzero(self.cut[pairs]) + 1).tolist()
        if self.other_space.search(text):
            after_space = {m.end() for m in self.other_space_bytes.finditer(data)}
            cuts = [c for c in cuts if c not in after_space]
        return [data[a:b] for a, b in pairwise([0, *cuts, len(data)])]

    def _merge(self, fragment: bytes) -> bytes:
        if len(self.memo) >= _MEMO:
            self.memo.clear()
        ids = array("I", self.merger.encode_ordinary(fragment.decode())).tobytes()
        if len(fragment) <= 64:
            self.memo[fragment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, out = self.memo.get, []
        for piece in self.splits.split(text) if self.splits else [text]:
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
            else:
                out += [known(f) or self._merge(f) for f in self.fragments(piece)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of ``ids``; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> ByteBpe:
    """One encoder per vocabulary and Python worker, so its memo lasts over batches and tasks."""
    return ByteBpe(tokenizer_json)


def bpe_round_trip(docs: DataFrame, key: str, text: str, tokenizer_json: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``key, n_tokens, ids_sha256, decoded_sha256`` for each row, and with ``keep_ids`` also
    ``ids`` (little-endian unsigned 32-bit integers). A null text counts as empty: no tokens.
    ``tokenizer_json`` is the content of the vocabulary file, which travels with the tasks.
    """
    names = [key, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
    schema = StructType([docs.schema[key]])
    schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    if keep_ids:
        schema.add("ids", "binary")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(tokenizer_json)
        for batch in batches:
            n, coded, decoded, kept = [], [], [], []
            for value in batch[1]:
                ids = bpe.encode(value.as_py() or "")
                n.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch[0], pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * keep_ids, names)

    return bound_batches(docs).select(key, text).mapInArrow(code, schema)
