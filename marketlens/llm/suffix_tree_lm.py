"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of one to three words. A context is retained
where what follows it differs enough from what follows its own suffix. A word
is predicted by the longest retained suffix of the words before it, smoothed
with the shorter ones down to the counts of single words.

The logarithm of a text's probability is a sum over its word sequences: each
adds what it changes in the prediction of its last word, and what it leaves to
shorter contexts when it is a context itself. So the tree is a table of
sequences and their weights that grows with the corpus. Workers hold the most
frequent sequences; the others are joined to the texts that use them.
Sequences are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bit_filter import filter_words, key_filter, possible
from marketlens.llm.common import prepare_workers
from marketlens.llm.rolling_hash import BASE, PrefixHash, mixed
from marketlens.session import remove_own_folder, run_dir

MAX_DEPTH = 3
# Least occurrences of a context, and of a word after it that is counted by itself.
LEAST_CONTEXT, LEAST_SUCCESSOR = 50, 5
# A context is retained when its successors' divergence from its suffix's, times its count, reaches this many nats.
LEAST_DIVERGENCE = 20.0
# Weight of the shorter context's prediction, in occurrences.
SMOOTHING = 5.0
# Sequences that every worker holds, in about 23 bytes each; the rest are joined.
HELD_SEQUENCES = 1 << 22
# Sequences that have short numbers while longer ones are counted; the rest go by their hashes.
NUMBERED = 1 << 20
# Groups of contexts in which a worker sends its counts.
GROUPS = 1 << 10
# Bytes of text that a worker looks at together.
TOGETHER = 4_000_000
# Occurrences of sequences that a worker counts together.
COUNTED_TOGETHER = 1 << 20
# Spark deletes a query's shuffle files when it ends, not when the driver next collects its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _saved(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A table written to a new shared folder, and that folder; nothing else of its making stays on disk."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path), path


@lru_cache(maxsize=1)
def _hasher() -> PrefixHash:
    return PrefixHash()


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and the number of tokens in each text.

    Tokens are the words between ASCII white space with A-Z in lower case, and
    the end of the text, which is a single space.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), "u1")
    last = np.cumsum([len(t) + 1 for t in texts]) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first, final = ~space, ~space
    first[1:] &= space[:-1]
    final[:-1] &= space[1:]
    first[last] = final[last] = True
    starts = np.flatnonzero(first)
    return _hasher().stretches(data, starts, np.flatnonzero(final) + 1), np.diff(np.searchsorted(starts, last), prepend=-1)


def joined_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The hash of a sequence from those of the sequences without its last and without its first word."""
    return mixed(before * BASE + after)


def _longer(keys: np.ndarray) -> np.ndarray:
    """Hashes of the sequences one word longer that end at the same tokens; the first has no meaning."""
    return np.concatenate([keys[:1], joined_keys(keys[:-1], keys[1:])])


def _places(sizes: np.ndarray) -> np.ndarray:
    """The place of each token in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of a batch, a few megabytes at a time, with the number of the first."""
    start, portion, size = 0, [], 0
    for i, text in enumerate(texts):
        portion.append((text.as_py() or "").encode())
        size += len(portion[-1])
        if size >= TOGETHER:
            yield start, portion
            start, portion, size = i + 1, [], 0
    if portion:
        yield start, portion


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in _portions(batch.column(0)):
            keys, n = np.unique(token_keys(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(n)], names=["key", "n"])


def _successor_lists(before: np.ndarray, after: np.ndarray, wide: np.ndarray) -> pa.RecordBatch:
    """Counted sequences as one row per context, so that a context's key is sent once for all its successors.

    Contexts in ``wide`` have up to 256 rows, by a hash of the successor.
    """
    names = joined_keys(before, after)
    # Contexts lie together, and so do equal sequences; where hashes clash, a list or count comes in two parts.
    order = np.argsort((before & ~np.uint64((1 << 40) - 1)) | (names >> np.uint64(24)))
    before, after, names = before[order], after[order], names[order]
    one = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (before[1:] != before[:-1])])[:len(names)])
    n = np.diff(one, append=len(names))
    before, after = before[one], after[one]
    part = np.where(np.isin(before, wide), names[one] >> np.uint64(56), np.uint64(0)).astype("i4")
    first = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (part[1:] != part[:-1])])[:len(before)])
    ends = pa.array(np.append(first, len(before)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(before[first].view("i8")), pa.array(part[first]), pa.ListArray.from_arrays(ends, pa.array(after.view("i8"))),
         pa.ListArray.from_arrays(ends, pa.array(n.astype("i4")))], names=["before", "part", "after", "n"])


def _grouped_lists(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of successor lists put together in at most ``GROUPS`` rows, however many contexts there are.

    The last 16 bits of a successor stand apart from the others, which are
    mostly zero for numbered ones and so take hardly any room once compressed.
    """
    group = (mixed(lists.column(0).to_numpy().view("u8") + lists.column(1).to_numpy().astype("u8")) % np.uint64(GROUPS)).astype("i4")
    order = np.argsort(group, kind="stable")
    lists, group = lists.take(pa.array(order)), group[order]
    sizes = lists.column(2).value_lengths().to_numpy()
    first = np.flatnonzero(np.diff(group, prepend=-1))
    ends = pa.array(np.append(0, np.cumsum(sizes))[np.append(first, len(group))], pa.int32())
    after = lists.column(2).flatten().to_numpy()
    columns = [np.repeat(lists.column(0).to_numpy(), sizes), after.astype("i2"), after >> 16, lists.column(3).flatten()]
    return pa.RecordBatch.from_arrays([pa.array(group[first]), *(pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns)],
                                      names=["group", "before", "low", "high", "n"])


def _count_sequences(length: int, shared: Broadcast) -> Callable:
    """Counts of the sequences of one length whose parts are frequent enough, by the names of those parts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, frequent, wide, numbered = shared.value
        order = np.argsort(numbered)
        names = HeldSequences(numbered[order], order.astype("u8"))
        before, after, waiting = [], [], 0
        for batch in batches:
            for _, texts in _portions(batch.column(0)):
                keys, sizes = token_keys(texts)
                for _ in range(length - 2):
                    keys = _longer(keys)
                at = np.flatnonzero(_places(sizes) >= length - 1)
                at = at[possible(contexts, keys[at - 1])]
                at = at[possible(frequent, keys[at])]
                found = names.find(keys)
                keys = np.where(found < 0, keys, names.values[0][found])
                before.append(keys[at - 1])
                after.append(keys[at])
                waiting += len(at)
                if waiting >= COUNTED_TOGETHER:
                    yield _grouped_lists(_successor_lists(np.concatenate(before), np.concatenate(after), wide))
                    before, after, waiting = [], [], 0
        if waiting:
            yield _grouped_lists(_successor_lists(np.concatenate(before), np.concatenate(after), wide))

    return count


def _name_sequences(shared: Broadcast) -> Callable:
    """Hashes of counted sequences and of their parts, which may be numbered."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = shared.value[3]
        for batch in batches:
            before, after = (batch.column(i).to_numpy().view("u8").copy() for i in range(2))
            for part in (before, after):
                short = part < len(numbered)
                part[short] = numbered[part[short]]
            yield pa.RecordBatch.from_arrays([*(pa.array(k.view("i8")) for k in (joined_keys(before, after), before, after)), batch.column(2)],
                                             names=["key", "before", "after", "n"])

    return name


def _filter_of(keys: DataFrame) -> np.ndarray:
    return filter_words(key_filter(keys.select("key"), keys.count()))


def learn_tree(texts: DataFrame) -> tuple[DataFrame, int]:
    """The weights of all sequences, and the number of tokens; ``texts`` has one column.

    Returns ``key, n, single, weight``: ``single`` is the logarithm of a word's
    count plus one and 0 for longer sequences. A sequence that is also a
    context has two rows, whose values add up.
    """
    spark = texts.sparkSession
    words, _ = _saved(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    floor = size["total"] + size["distinct"] + 1
    weights = [words.select("key", "n", F.log10(F.col("n") + 1).alias("single"), F.log10(F.col("n") + 1).alias("weight"))]
    counted, counted_in = words, None
    contexts = words.filter(F.col("n") >= LEAST_CONTEXT)
    chances = words.filter(F.col("n") >= LEAST_SUCCESSOR).select("key", ((F.col("n") + 1) / floor).alias("chance"))
    for length in range(2, MAX_DEPTH + 2):
        frequent = counted.filter(F.col("n") >= LEAST_SUCCESSOR)
        numbered = frequent.filter(F.col("n") >= _held_from(frequent, NUMBERED)).select("key", "n").toArrow()
        # The most frequent have the smallest numbers.
        order = np.argsort(-numbered["n"].to_numpy(), kind="stable")
        # Contexts with over a thousandth of all words number under a thousand; their successors go to several tasks.
        wide = np.arange((numbered["n"].to_numpy() > size["total"] / 1000).sum(), dtype="u8")
        shared = spark.sparkContext.broadcast((_filter_of(counted.filter(F.col("n") >= LEAST_CONTEXT)), _filter_of(frequent), wide,
                                               numbered["key"].to_numpy().view("u8")[order]))
        lists = texts.mapInArrow(_count_sequences(length, shared),
                                 "group int, before array<long>, low array<short>, high array<long>, n array<int>")
        after = F.shiftleft("high", 16).bitwiseOR(F.col("low").cast("long").bitwiseAND(F.lit(0xFFFF).cast("long")))
        longer, longer_in = _saved(
            lists.repartition("group").select("group", F.inline(F.arrays_zip("before", "low", "high", "n")))
            .groupBy("group", "before", after.alias("after")).agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_SUCCESSOR)
            .select("before", "after", "n").mapInArrow(_name_sequences(shared), "key long, before long, after long, n long"), "sequences")
        followed, followed_in = _saved(longer.join(contexts.select(F.col("key").alias("before"), F.col("n").alias("times")), "before")
                          .join(chances.select(F.col("key").alias("after"), F.col("chance").alias("shorter")), "after"), "successors")
        shared.destroy()
        if counted_in:
            remove_own_folder(spark, counted_in)
        counted, counted_in = longer, longer_in
        states, _ = _saved(followed.groupBy("before").agg(
            F.sum("n").alias("followed"), F.first("times").alias("times"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("times") / F.col("shorter"))).alias("divergence"))
            .filter(F.col("divergence") >= LEAST_DIVERGENCE)
            .select("before", (F.col("times") - F.col("followed") + SMOOTHING).alias("rest"), "times"), "states")
        left = F.log10(F.col("rest") / (F.col("times") + SMOOTHING))
        chance = (F.col("n") + F.col("rest") * F.col("shorter")) / (F.col("times") + SMOOTHING)
        successors, _ = _saved(followed.drop("times").join(states, "before").select(
            "key", "n", chance.alias("chance"), (F.log10(chance / F.col("shorter")) - left).alias("weight")), "predictions")
        remove_own_folder(spark, followed_in)
        weights += [successors.select("key", "n", F.lit(0.0).alias("single"), "weight"),
                    states.select(F.col("before").alias("key"), F.col("times").alias("n"), F.lit(0.0).alias("single"), left.alias("weight"))]
        chances = successors.select("key", "chance")
        # A context can be retained only where its suffix is.
        contexts = counted.filter(F.col("n") >= LEAST_CONTEXT).join(states.select(F.col("before").alias("after")), "after", "left_semi")
    remove_own_folder(spark, counted_in)
    tree = weights[0]
    for more in weights[1:]:
        tree = tree.unionByName(more)
    return tree, size["total"]


class HeldSequences:
    """Sequences that a worker holds: keys in ascending order with their values, and where those with the same first bits start."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() - 1))
        # The last entry ends every search and stands for sequences that are not held.
        self.keys = np.append(keys, np.uint64((1 << 64) - 1))
        self.starts = np.searchsorted(self.keys, np.arange(1 << (64 - int(self.shift)), dtype="u8") << self.shift).astype("i4")
        self.values = [np.append(v, v.dtype.type(0)) for v in values]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the sequences, -1 for those not held."""
        found = self.starts[(keys >> self.shift).astype("i8")]
        open_ = np.flatnonzero(self.keys[found] < keys)
        while len(open_):
            found[open_] += 1
            open_ = open_[self.keys[found[open_]] < keys[open_]]
        found[self.keys[found] != keys] = -1
        return found


def _score_texts(shared: Broadcast) -> Callable:
    """Sums over the held sequences of each text, and the keys of its other ones that may have a weight."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, singles, others = shared.value
        kinds, weights = held.values
        for batch in batches:
            for start, texts in _portions(batch.column(1)):
                keys, sizes = token_keys(texts)
                text, places = np.repeat(np.arange(len(texts)), sizes), _places(sizes)
                at, sums, rest = np.arange(len(keys)), np.zeros((3, len(texts))), []
                for length in range(1, MAX_DEPTH + 2):
                    if length > 1:
                        keys = _longer(keys)
                        at = at[places[at] >= length - 1]
                    found = held.find(keys[at])
                    single = singles[kinds[found]]
                    sums += [np.bincount(text[at], v, len(texts)) for v in (single > 0, single, weights[found])]
                    open_ = found < 0
                    if length > 1:
                        open_[open_] = possible(others, keys[at[open_]])
                    rest.append(at[open_])
                    rest.append(keys[at[open_]])
                    # A sequence has a weight only if the one without its first word has.
                    at = at[(found >= 0) | open_]
                owner, names = text[np.concatenate(rest[::2])], np.concatenate(rest[1::2])
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)), pa.array(sizes), pa.array(sums[0].astype("i8")), pa.array(sums[1]),
                     pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[order].view("i8")))],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    return score


def _held_from(tree: DataFrame, most: int) -> int:
    """The least count of the sequences that workers hold, which are the most frequent ones and at most ``most``."""
    # Counts are taken together in steps of a twelfth or so, which leaves few rows to collect.
    step = F.floor(F.log2("n") * 8)
    held, least = 0, 1 << 62
    for row in sorted(tree.groupBy(step.alias("step")).agg(F.count("*").alias("sequences"), F.min("n").alias("n")).collect(), reverse=True):
        held += row["sequences"]
        if held > most:
            break
        least = row["n"]
    return least


def _hold(tree: DataFrame) -> tuple[HeldSequences, np.ndarray]:
    """Sequences for workers to hold, each with its weight and the place of its ``single`` among the different ones."""
    # The first is 0, for all sequences but single words.
    singles = np.unique(np.append(tree.select("single").distinct().toArrow()["single"].to_numpy(), 0.0))
    held = []
    # A quarter of all keys at a time takes less memory; a word's own row has the same number in both columns.
    for quarter in range(4):
        rows = tree.filter(F.shiftrightunsigned("key", 62) == quarter).select("key", "weight", (F.col("single") > 0).alias("word")).toArrow()
        keys, weight, word = (rows[c].to_numpy() for c in rows.column_names)
        order = np.argsort(keys)
        keys, weight, word = keys.view("u8")[order], weight[order], word[order].astype(bool)
        kinds = np.where(word, np.searchsorted(singles, weight), 0).astype("i4")
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        held.append((keys[first], np.add.reduceat(kinds, first, dtype="i4"), np.add.reduceat(weight, first)))
    return HeldSequences(*map(np.concatenate, zip(*held))), singles


def score_texts(docs: DataFrame, learned_from: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of whole texts under a tree learned from other texts.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` uses the counts of single words alone. A null text is empty
    and has only its end. Rows are scored one by one, repeated or without an id
    alike. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    tree, total = learn_tree(learned_from.select(F.col(text_col).alias("text")))
    least = _held_from(tree, HELD_SEQUENCES)
    others = tree.filter(F.col("n") < least)
    shared = docs.sparkSession.sparkContext.broadcast(
        (*_hold(tree.filter(F.col("n") >= least)), _filter_of(others.filter("single = 0"))))
    distinct = tree.filter("single > 0").count()
    # Ids can be missing or shared, so sums go by a number of the row; the table is stored, which fixes it.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    scored, _ = _saved(rows.mapInArrow(
        _score_texts(shared), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, others array<long>"), "scores")
    shared.destroy()
    rest = (scored.select("row", F.explode("others").alias("key")).join(others, "key")
            .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), (F.col("single") > 0).cast("long").alias("n_known"),
                    F.col("single").alias("base_score"), F.col("weight").alias("score")))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    floor = F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return (scored.drop("others").unionByName(rest).groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums).drop("row")
            .withColumn("base_score", F.col("base_score") - floor).withColumn("score", F.col("score") - floor)
            .withColumn("train_tokens", F.lit(total).cast("long")))
