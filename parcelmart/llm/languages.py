"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of the byte 4-grams that are common in it. The filters lie side by
side, one bit a language in every slot, so looking an n-gram up once returns the set of all
languages that contain it. A text is in the language that contains most of its n-grams, after
taking off those its filter would report by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.texts import bound_batches

UNKNOWN = "und"
GRAM = 4
SLOTS = 1 << 18
HASHES = (2654435761, 2246822519, 3266489917)
LETTER = regex.compile(r"\p{L}")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PART = 4 << 20


def byte_grams(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data.translate(_LOWER), np.uint8).astype(np.uint32)
    n = max(0, len(codes) - GRAM + 1)
    grams = codes[:n].copy()
    for i in range(1, GRAM):
        grams |= codes[i : n + i] << np.uint32(8 * i)
    return grams


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for h in HASHES:
        mixed = grams * np.uint32(h)
        yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(668265263) >> np.uint32(32 - SLOTS.bit_length() + 1)


@dataclass
class LanguageFilters:
    """``languages``: most frequent first. ``bits``: per slot one bit a language, in words of 8."""

    languages: list[str]
    bits: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        bits = np.zeros((max(1, -(-len(grams) // 8)), SLOTS), np.uint8)
        for i, found in enumerate(grams.values()):
            for slots in _slots(found.astype(np.uint32)):
                bits[i // 8, slots] |= np.uint8(1 << i % 8)
        return cls(list(grams), bits)

    def mistaken(self) -> np.ndarray:
        """Share of absent n-grams that each language's filter reports as present."""
        filled = [np.mean(self.bits[i // 8] >> i % 8 & 1) for i in range(len(self.languages))]
        return np.array(filled) ** len(HASHES)

    def contained(self, data: bytes) -> tuple[np.ndarray, int]:
        """Per language the number of n-grams of ``data`` its filter contains, and the number of all."""
        counts, n = np.zeros(len(self.languages)), max(0, len(data) - GRAM + 1)
        for at in range(0, n, _PART):
            slots = list(_slots(byte_grams(data[at : at + _PART + GRAM - 1])))
            for word, row in enumerate(self.bits):
                sets = row[slots[0]]
                for s in slots[1:]:
                    sets &= row[s]
                by_set = np.bincount(sets, minlength=256)
                for i in range(8 * word, min(8 * word + 8, len(counts))):
                    counts[i] += by_set[np.arange(256) >> i % 8 & 1 == 1].sum()
        return counts, n

    def identify(self, text: str | None, mistaken: np.ndarray) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        counts, n = self.contained(f" {text} ".encode("utf-8", "replace"))
        true = np.maximum(0.0, (counts - n * mistaken) / (1 - mistaken))
        best = int(np.argmax(true))
        other = max(np.delete(true, best), default=0.0)
        return self.languages[best], float((true[best] + 1) / (true[best] + other + 2)) if len(true) > 1 else 1.0


def learn_languages(labelled: DataFrame, key: str, text: str, lang: str, most: int = 2000, share: float = 0.05) -> LanguageFilters:
    """Filters from about ``most`` texts a language, chosen by the hash of their key.

    An n-gram belongs to a language if at least ``share`` of its texts (and two) hold it, so stray
    passages in another language don't count. That also bounds what reaches the driver: at most
    1 / ``share`` times the n-grams of an average text. Rows with a null text or language are left out.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()}
    if not sizes:
        return LanguageFilters.build({})
    part = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, most / n))])
    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < part[F.col(lang)] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"lang": batch[lang].to_pylist(), "text": batch[text].to_pylist()})
            for name, texts in frame.groupby("lang")["text"]:
                grams = np.concatenate([np.unique(byte_grams(f" {t} ".encode("utf-8", "replace"))) for t in texts])
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(found), pa.string()), "gram": pa.array(found.astype(np.int64)), "n": pa.array(n.astype(np.int64))
                })

    counted = bound_batches(sample).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, max(2.0, share * min(n, most)))])
    common = counted.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toPandas()
    grams = {name: g.to_numpy() for name, g in common.groupby("lang")["gram"]}
    return LanguageFilters.build({name: grams.get(name, np.zeros(0, np.int64)) for name in sizes})


def language_column(text: Column, filters: LanguageFilters) -> Column:
    """Struct ``lang, score`` of a text column.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter. The score compares the
    best language with the second: 0.5 is a tie (the more frequent language wins), 1 no doubt.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        mistaken = filters.mistaken()
        for texts in batches:
            yield pd.DataFrame([filters.identify(t, mistaken) for t in texts], columns=["lang", "score"])

    return identify(text)
