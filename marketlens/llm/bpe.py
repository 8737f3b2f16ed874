"""BPE encoding and decoding with a contiguous array of ranks per word.

A word is held as a row of parts and a row with the merge rank of every
neighbouring pair. The smallest rank is found by a scan, its pair becomes one
part, and only the two ranks beside it are looked up again. Words are short, so
scanning beats any queue, and the rows of many words are scanned together. The
rare very long run of characters uses a heap.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases,
drops white space and marks word ends. A word is encoded once per worker and
remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import prepare_workers

NO_MERGE = np.iinfo("int64").max
# Bytes from which a word is merged with a heap; shorter ones are scanned in rows of these widths.
WIDTHS = (8, 16, 32, 64)
# Bytes of memory for remembered words per worker, and what a word takes besides its characters; before the
# limit is passed, the memory starts afresh.
REMEMBERED_BYTES, WORD_BYTES = 64_000_000, 220
# Words merged side by side.
MERGED_TOGETHER = 8_192
# Texts encoded together: this many characters at least, or one text.
BATCH_CHARS = 1_000_000
# Beyond these letters and symbols, Unicode versions differ on letters and cases, so the tokenizers library decides.
OTHER_SCRIPTS = re.compile(r"[^\x00-\u052f\u2010-\u2060\u20a0-\u20bf\U0001f300-\U0001faff]")


class WordBpe:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        rules = Tokenizer.from_str(vocabulary)
        self._normalise, self._cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        byte_names = _byte_names()
        self._bytes = {name: byte for byte, name in enumerate(byte_names)}
        self._first = np.array([ids[name] for name in byte_names])
        self._last = np.array([ids[name + end] for name in byte_names])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._shift = max(ids.values()).bit_length()
        pairs = np.array([(ids[a] << self._shift) | ids[b] for a, b in merges])
        self._rank_of = np.argsort(pairs)
        self._pairs = pairs[self._rank_of]
        self._merged = np.array([ids[a + b] for a, b in merges])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_text = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        names = ids | self._special
        self._names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self._names[i] = name
        self._words: dict[str, bytes] = {}
        self._held = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of parts; -1 stands for no part."""
        pairs = (left << self._shift) | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        known = (self._pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(known, self._rank_of[at], NO_MERGE)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, all merged side by side."""
        sizes = np.array([len(w) for w in words])
        held = np.arange(width) < sizes[:, None]
        parts = np.full((len(words), width), -1)
        flat = np.frombuffer(b"".join(words), "u1")
        parts[held] = self._first[flat]
        rows = np.arange(len(words))
        parts[rows, sizes - 1] = self._last[flat[np.cumsum(sizes) - 1]]
        ranks = np.full((len(words), width), NO_MERGE)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        done, columns = parts.copy(), np.arange(width)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            more = best < NO_MERGE
            done[rows[~more]] = parts[~more]
            rows, parts, ranks, at, best = rows[more], parts[more], ranks[more], at[more], best[more]
            row = np.arange(len(rows))
            # Delete the boundary after the merged part: what stands to its right moves up by one.
            parts = np.take_along_axis(np.pad(parts, ((0, 0), (0, 1)), constant_values=-1),
                                       columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_MERGE),
                                       columns + (columns >= at[:, None]), 1)
            parts[row, at] = self._merged[best]
            after = np.where(at + 1 < width, parts[row, np.minimum(at + 1, width - 1)], -1)
            ranks[row, at] = self._ranks(parts[row, at], after)
            inner = at > 0
            row, before = row[inner], at[inner] - 1
            ranks[row, before] = self._ranks(parts[row, before], parts[row, before + 1])
        return [ids[ids >= 0].astype("<u4").tobytes() for ids in done]

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges in the same order, with a heap of pairs instead of scans."""
        data = np.frombuffer(word, "u1")
        parts, n = self._first[data].tolist(), len(word)
        parts[-1] = int(self._last[data[-1]])
        rank = lambda a, b: int(self._ranks(np.array(parts[a]), np.array(parts[b])))
        first = self._ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        before, after, alive = list(range(-1, n - 1)), list(range(1, n + 1)), [True] * n
        heap = [(r, i) for i, r in enumerate(first) if r < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= n or rank(i, j) != best:
                continue
            parts[i], alive[j], after[i] = int(self._merged[best]), False, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (new := rank(left, after[left])) < NO_MERGE:
                    heapq.heappush(heap, (new, left))
        return np.array([p for p, keep in zip(parts, alive) if keep], "<u4").tobytes()

    def _cut_words(self, text: str) -> list[str]:
        """The words of a text after normalisation."""
        if OTHER_SCRIPTS.search(text):
            return [bytes(map(self._bytes.__getitem__, w)).decode() for w, _ in self._cut(self._normalise(text))]
        # A capital sigma becomes the same small letter everywhere in a word.
        return self._pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not remembered yet."""
        by_width: dict[int, list[str]] = {}
        data = {word: word.encode() for word in words}
        for word, its in data.items():
            by_width.setdefault(next((x for x in WIDTHS if len(its) <= x), 0), []).append(word)
        for width, group in by_width.items():
            for i in range(0, len(group), MERGED_TOGETHER):
                some = group[i:i + MERGED_TOGETHER]
                packed = [data[word] for word in some]
                self._words.update(zip(some, self._merge_rows(packed, width) if width else map(self._merge_long, packed)))

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        found = [self._cut_words(text) for text in texts]
        used = {w for words in found for w in words}
        new = used.difference(self._words)
        size = _held_bytes(new)
        if self._held + size > REMEMBERED_BYTES:
            self._words.clear()
            new, self._held, size = used, 0, _held_bytes(used)
        self._held += size
        self._learn(list(new))
        get = self._words.__getitem__
        return [b"".join(map(get, words)) for words in found]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        batch: list[str] = []
        size = 0
        for text in texts:
            if "<" in text and self._special and self._special_text.search(text):
                pieces = self._special_text.split(text)
                plain = self._encode_batch(pieces[::2])
                marks = [np.array([self._special[p]], "<u4").tobytes() for p in pieces[1::2]]
                out += self._encode_batch(batch)
                out.append(b"".join([x for pair in zip(plain, marks + [b""]) for x in pair]))
                batch, size = [], 0
                continue
            batch.append(text)
            size += len(text)
            if size >= BATCH_CHARS:
                out += self._encode_batch(batch)
                batch, size = [], 0
        return out + self._encode_batch(batch)

    def decode(self, ids: list[int]) -> str:
        """The names of the ids, joined by spaces, as this kind of vocabulary decodes."""
        names = self._names
        return " ".join([names[i] for i in ids])


def _held_bytes(words: set[str]) -> int:
    # Characters, and up to four bytes for the id of each.
    return sum(map(len, words)) * 5 + WORD_BYTES * len(words)


def _byte_names() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next free one."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


class BpeColumns:
    """Column expressions that encode and decode with the vocabulary in a file.

    The driver reads the file (a few MB) and sends it to the workers, so only
    the driver needs the path.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        with open(path, encoding="utf-8") as f:
            self._vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text, an array of int; a null or blank text has none."""
        vocabulary = self._vocabulary

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def encode_texts(texts: pa.Array) -> pa.Array:
            packed = _loaded(vocabulary.value).encode(t.as_py() or "" for t in texts)
            ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype="int32")
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

        # Spark would run a deterministic function again for every use of its result.
        return encode_texts.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """``ids``, each as a little-endian unsigned 32-bit integer, and ``decoded``, the text that they stand for.

        Doing both in one function spares a second set of workers with the vocabulary.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf(T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]))
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            words = _loaded(vocabulary.value)
            packed = words.encode(t.as_py() or "" for t in texts)
            decoded = (words.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed)
            return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], names=["ids", "decoded"])

        return encode_and_decode.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text that the ids stand for; no ids give an empty text, null ids null."""
        vocabulary = self._vocabulary

        @F.arrow_udf(T.StringType())
        def decode_ids(rows: pa.Array) -> pa.Array:
            decode = _loaded(vocabulary.value).decode
            return pa.array((decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in rows), pa.string())

        return decode_ids(ids)


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
