"""Near-duplicate detection with circulant MinHash and exact verification.

One permutation scatters a document's shingles over a circle; the second one
orders the circle's places. Turning the circle by one place gives the next
coordinate of the signature, so two permutations give them all. Documents that
agree in a band of coordinates are candidates.

Candidates are not compared pair by pair. In every bucket the document that
shares most bands with others stands in the middle, and the rest are compared
with it. What that leaves apart within a family, the documents compared with
the same middle, is then compared in blocks, so that no link is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.bit_filter import rows_with_keys
from marketlens.llm.common import prepare_workers, join_groups, stored
from marketlens.llm.components import connected_components
from marketlens.llm.rolling_hash import PrefixHash, mixed

# Words per shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS = 5
PERCENT = 80
# With 40 bands of 6 coordinates, two documents of similarity 0.8 share no band once in 200,000 times.
BANDS, ROWS = 40, 6
PLACES = 1 << 20
# Documents compared in one block, and comparisons with one middle that go to one task.
BLOCK = 256
SEED = 20_080

SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", T.BinaryType()),
                          T.StructField("bands", T.ArrayType(T.LongType()))])


@lru_cache(maxsize=1)
def _circle() -> np.ndarray:
    """The order of the circle's places, continued past its end so that every turn is one slice."""
    order = np.random.default_rng(SEED).permutation(PLACES).astype("i4")
    return np.concatenate([order, order[:BANDS * ROWS]])


@lru_cache(maxsize=1)
def _hasher() -> PrefixHash:
    return PrefixHash()


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    A-Z count as a-z. A text with fewer words than a shingle has its whole word
    sequence as one; a text without words has none.
    """
    # Splitting bytes splits at exactly the six ASCII white-space characters, and lower() changes only A-Z.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, "u8")
    sizes = np.fromiter(map(len, words), "i8", len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = max(1, len(words) - words_each + 1)
    data = np.frombuffer(b" ".join(words), "u1")
    return np.unique(_hasher().stretches(data, starts[:n], ends[-n:]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of hashes."""
    width = BANDS * ROWS
    turns = np.lib.stride_tricks.sliding_window_view(_circle(), width)
    places = np.unique(shingles >> np.uint64(44)).astype("i8")
    lowest = np.full(width, PLACES, "i4")
    for i in range(0, len(places), 512):
        np.minimum(lowest, turns[places[i:i + 512]].min(0), out=lowest)
    return lowest


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).reshape(BANDS, ROWS).astype("u8")
    keys = np.arange(BANDS, dtype="u8")
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view("i8")


def _signatures(text: Column, words_each: int) -> Column:
    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        sizes, hashes, bands = [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), words_each)
            sizes.append(len(shingles))
            hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(_bands(shingles) if len(shingles) else np.empty(0, "i8"))
        ends = np.cumsum([0, *map(len, bands)], dtype="i4")
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "i8"), *bands])))],
            names=["n_shingles", "set_hash", "bands"])

    return sign(text)


def _shingle_bytes(text: Column, words_each: int) -> Column:
    @F.arrow_udf(T.BinaryType())
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array((shingle_set(t.as_py(), words_each).tobytes() for t in texts), pa.binary())

    return pack(text)


def _similar(ours: Column, theirs: Column, percent: int) -> Column:
    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_py(), "u8"), np.frombuffer(y.as_py(), "u8")
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return similar(ours, theirs)


def _candidates(distinct: DataFrame) -> DataFrame:
    """Pairs ``id, middle`` of documents that share a bucket, each bucket with one middle."""
    rows = distinct.select("id", F.explode("bands").alias("band"))
    shared = stored(rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = stored(join_groups(rows, shared, "band", "n"), "bucket-members")
    central = stored(members.groupBy("id").agg(F.sum("n").alias("weight")), "bucket-weights")
    middles = stored(members.join(central, "id").groupBy("band")
                     .agg(F.max(F.struct("weight", "id"))["id"].alias("middle"), F.count("*").alias("n")), "middles")
    return stored(join_groups(members.select("id", "band"), middles, "band", "n")
                  .filter("id != middle").select("id", "middle").distinct(), "candidates")


def _compare_with_middles(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets are similar. A middle with many pairs is copied to as many tasks as they need."""
    many = stored(pairs.groupBy("middle").agg(F.count("*").alias("n")), "middle-sizes")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = join_groups(pairs, many, "middle", "n").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    copies = many.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).select("middle", "part")
    theirs = copies.join(sets.select(F.col("id").alias("middle"), F.col("shingles").alias("theirs")), "middle")
    return (dealt.join(sets, "id").join(theirs, ["middle", "part"])
            .filter(_similar(F.col("shingles"), F.col("theirs"), percent)).select("id", "middle"))


def _links_in_block(ids: list[int], parts: list[int], apart: list[bool], sets: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links between different parts (components) where one side was left apart."""
    arrays = [np.frombuffer(s, "u8") for s in sets]
    sizes, owner = np.array([len(a) for a in arrays]), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])
    everything, parts_of, found = np.concatenate(arrays), np.array(parts), []
    for i in np.flatnonzero(apart):
        at = np.minimum(np.searchsorted(arrays[i], everything), sizes[i] - 1)
        common = np.bincount(owner[arrays[i][at] == everything], minlength=len(arrays))
        close = (100 * common >= percent * (sizes + sizes[i] - common)) & (parts_of != parts_of[i])
        found += [(ids[i], ids[j]) for j in np.flatnonzero(close)]
    return found


def _compare_families(pairs: DataFrame, linked: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that were compared with the same middle but not with each other.

    Two documents linked to the middle are together already. Those left apart
    are compared with the whole family, in blocks: a block of them and a block
    of the family meet in one row.
    """
    together = linked.withColumn("joined", F.lit(True))
    members = pairs.join(together, ["id", "middle"], "left").select("id", "middle", F.col("joined").isNull().alias("apart"))
    families = stored(members.groupBy("middle").agg(F.count("*").alias("n"), F.sum(F.col("apart").cast("long")).alias("n_apart"))
                      .filter("n_apart > 0 and n > 1"), "families")
    dealt = join_groups(stored(members, "family-members"), families, "middle", "n")
    apart_blocks, all_blocks = F.ceil(F.col("n_apart") / BLOCK).cast("int"), F.ceil(F.col("n") / BLOCK).cast("int")
    place = F.xxhash64("id")
    as_apart = dealt.filter("apart").select("id", "middle", "apart", F.pmod(place, apart_blocks).cast("int").alias("i"),
                                            F.explode(F.sequence(F.lit(0), all_blocks - 1)).alias("j"))
    as_other = dealt.select("id", "middle", F.lit(False).alias("apart"), F.pmod(place, all_blocks).cast("int").alias("j"),
                            F.explode(F.sequence(F.lit(0), apart_blocks - 1)).alias("i"))
    placed = as_apart.unionByName(as_other).join(sets, "id").join(labels, "id", "left")
    blocks = placed.groupBy("middle", "i", "j").agg(F.collect_list(F.struct(
        "id", F.coalesce("component_id", "id").alias("part"), "apart", "shingles")).alias("docs"))
    link = T.StructType([T.StructField("id", T.LongType()), T.StructField("middle", T.LongType())])

    @F.arrow_udf(T.ArrayType(link))
    def compare(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            docs = row.values
            found = _links_in_block(*[docs.field(k).to_pylist() for k in ("id", "part", "apart", "shingles")], percent)
            out.append([{"id": a, "middle": b} for a, b in found])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("middle", pa.int64())])))

    return blocks.select(F.explode(compare("docs")).alias("link")).select("link.id", "link.middle")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Every document with its group of near duplicates.

    Documents are linked when their sets of shingles have ``percent`` percent
    of their union in common. Returns ``doc_id, n_shingles, component_id,
    kept``: the component is named after its smallest id, and that document
    stays. Texts without words, null ones included, are linked with nothing.
    Ids are integers; rows that repeat an id count as one document, and a row
    without an id is kept on its own. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    signed = stored(docs.select(F.col(id_col).cast("long").alias("id"), _signatures(F.col(text_col), words_each).alias("s"))
                    .select("id", "s.*"), "signatures")
    # Documents with the same set are one node, named after the smallest id.
    usable = signed.filter("n_shingles > 0 and id is not null")
    same = stored(usable.groupBy("set_hash").agg(F.min("id").alias("first"), F.count("*").alias("n")), "equal-sets")
    firsts = stored(join_groups(usable, same, "set_hash", "n").select("id", "first", "n_shingles", "bands"), "nodes")
    nodes = firsts.filter("id = first").select("id", "n_shingles", "bands")
    pairs = _candidates(nodes)
    wanted = stored(pairs.select("id").union(pairs.select("middle")).distinct(), "compared")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(rows_with_keys(texts, wanted, "id", wanted.count())
                  .select("id", _shingle_bytes(F.col("text"), words_each).alias("shingles")), "shingle-sets")
    linked = stored(_compare_with_middles(pairs, sets, percent), "links")
    labels = stored(connected_components(linked), "components")
    more = stored(_compare_families(pairs, linked, labels, sets, percent), "links")
    equal = firsts.filter("id != first").select("id", F.col("first").alias("middle"))
    found = stored(connected_components(linked.unionByName(more).unionByName(equal)), "components")
    component = F.coalesce("component_id", "id")
    return signed.join(found, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, and all others, with all their columns."""
    dropped = stored(near_duplicates(docs, id_col, text_col).filter("not kept").select(F.col("doc_id").alias(id_col)), "near-copies")
    return rows_with_keys(docs, dropped, id_col, dropped.count(), "left_anti")
