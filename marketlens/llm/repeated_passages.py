"""Removal of passages that occur more than once in a corpus, by sampled and induced suffixes.

Sorting all suffixes of a corpus takes many times its size on disk. As in
induced sorting, only sampled suffixes are compared at first: every stretch of
text as long as a repeat holds a sampled one, at the same place wherever the
stretch occurs. The suffixes around a sample are induced from it: where whole
neighbourhoods are equal they are settled together, and only where they differ
are they compared one by one. Since the only question is whether two suffixes
agree in their first bytes, suffixes are named by hashes of those bytes, and
Spark's shuffles, which spill to disk, take the place of priority queues.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bit_filter import rows_with_keys
from marketlens.llm.common import prepare_workers, join_groups, stored
from marketlens.llm.rolling_hash import PrefixHash

# Bytes of a repeat, and of the shorter stretch whose hash decides which suffix is sampled.
REPEAT = 200
SAMPLE = 100
# Low bits of a sampled hash that give way to its position.
POSITION_BITS = 28

RUNS = "name long, content long, id long, start int, size int"


@lru_cache(maxsize=1)
def _hasher() -> PrefixHash:
    return PrefixHash()


def _hashes(data: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    return _hasher().stretches(data, starts, starts + size)


def _lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima within blocks."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo("u8").max, "u8")]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, 1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def runs_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes that share one sample: its name, a hash of all their first bytes, start and number."""
    if len(data) < REPEAT:
        return (np.empty(0, "i8"),) * 4
    grams = _hashes(data, np.arange(len(data) - SAMPLE + 1), SAMPLE)
    placed = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(grams), dtype="u8")
    sample = (_lowest_in_window(placed, REPEAT - SAMPLE + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype("i8")
    starts = np.concatenate([[0], np.flatnonzero(np.diff(sample)) + 1])
    sizes = np.diff(starts, append=len(sample))
    return grams[sample[starts]].view("i8"), _hashes(data, starts, sizes + REPEAT - 1).view("i8"), starts, sizes


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), "u1")


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs_of(_bytes(text)) for text in batch.column(1)]
        columns = [np.concatenate([r[i] for r in found] or [np.empty(0, "i8")]) for i in range(4)]
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(r[0]) for r in found])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), ids, pa.array(columns[2].astype("i4")), pa.array(columns[3].astype("i4"))],
            names=["name", "content", "id", "start", "size"])


def _find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the given runs: a hash of its first bytes, its place, and whether its run occurs once."""
    for batch in batches:
        for doc_id, text, runs in zip(*batch.columns):
            data = _bytes(text)
            start, size, alone = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in ("start", "size", "alone"))
            first = np.repeat(start, size)
            place = first + np.arange(len(first)) - np.repeat(np.cumsum(size) - size, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(data, place, REPEAT).view("i8")), pa.array(np.full(len(place), doc_id.as_py())),
                 pa.array(place.astype("i4")), pa.array(np.repeat(alone, size))], names=["suffix", "id", "start", "alone"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by repeated suffixes' first bytes and describe what is left."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, "i4")
            if runs.is_valid:
                start, size = (runs.values.field(k).to_numpy().astype("i8") for k in ("start", "size"))
                np.add.at(change, start, 1)
                np.add.at(change, start + size + REPEAT - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype("i1"), prepend=0) == 1).sum()),
                         hashlib.sha256(data[~gone].tobytes()).hexdigest(), data[~gone].tobytes()))
        columns = zip(*rows) if rows else ((),) * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``id, start, size``: runs of suffixes whose first 200 bytes also start elsewhere; ``texts`` has ``id, text``."""
    runs = stored(texts.mapInArrow(_find_runs, RUNS), "suffix-runs")
    names = stored(runs.groupBy("name").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"))
                   .filter("n > 1"), "sample-names")
    shared = stored(join_groups(runs, names, "name", "n").drop("n").withColumn("run", F.xxhash64("name", "content")), "shared-runs")
    kinds = stored(shared.groupBy("run").agg(F.count("*").alias("n"), F.first("differ").alias("differ"),
                                             F.min(F.struct("id", "start", "size")).alias("one")), "run-kinds")
    whole = join_groups(shared.select("run", "id", "start", "size"), kinds.filter("n > 1").select("run", "n"), "run", "n")
    # Where neighbourhoods of a sample differ, one of each kind shows its suffixes.
    mixed = (kinds.filter("differ").select("one.*", (F.col("n") == 1).alias("alone"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "size", "alone")).alias("runs")))
    mixed = stored(mixed, "mixed-runs")
    keys = mixed.select("id")
    suffixes = stored(rows_with_keys(texts, keys, "id", keys.count()).join(mixed, "id").select("id", "text", "runs")
                      .mapInArrow(_find_suffixes, "suffix long, id long, start int, alone boolean"), "suffixes")
    twice = stored(suffixes.groupBy("suffix").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-suffixes")
    single = join_groups(suffixes.filter("alone"), twice, "suffix", "n").select("id", "start", F.lit(1).alias("size"))
    return whole.select("id", "start", "size").unionByName(single)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that belong to a repeated stretch of 200 bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_bytes``.
    Stretches are compared as they stand in the input, all their occurrences
    go, and overlapping ones count. A null text is empty. Ids are unique
    integers; rows without an id are compared and cut like all others.
    What is left of a text may start or end within a character.
    """
    prepare_workers(docs.sparkSession)
    # A row without an id goes by the hash of its text; rows that share it have the same passages.
    doc_id = F.col(id_col).cast("long")
    texts = docs.select(F.coalesce(doc_id, F.xxhash64(F.col(text_col))).alias("id"), F.col(text_col).alias("text"), doc_id.alias("doc_id"))
    found = stored(repeated_stretches(texts.select("id", "text")).groupBy("id")
                   .agg(F.collect_list(F.struct("start", "size")).alias("runs")), "repeats")
    keys, n = found.select("id"), found.count()
    hit = rows_with_keys(texts, keys, "id", n).join(found, "id").select("doc_id", "text", "runs")
    rest = rows_with_keys(texts, keys, "id", n, "left_anti").select(
        "doc_id", "text", F.lit(None).cast(found.schema["runs"].dataType).alias("runs"))
    return hit.unionByName(rest).mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
