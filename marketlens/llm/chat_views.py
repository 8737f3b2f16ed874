"""Chat formatting from every participant's point of view.

A dialogue between several speakers teaches a model to speak as each of them:
for every participant the whole dialogue is rendered with that speaker as the
assistant and the others as users with their names. Only the assistant's turns
are to be learned, and the mask gives their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bit_filter import rows_with_keys
from marketlens.llm.common import join_groups, stored

# Characters from which on a dialogue is cut into parts; far more than models read at once.
PART_CHARACTERS = 1 << 20
# Long dialogues are cut between blocks of so many turns (a power of two).
BLOCK_BITS = 6
# Turns from before a part that are repeated at its start.
TURNS_BEFORE = 8
SYSTEM = "system"
UNNAMED = "unknown"
ASSISTANT = "<|assistant|>\n"
END = "<|end|>\n"


def _others_head(speaker: Column) -> Column:
    return F.when(speaker == SYSTEM, F.lit("<|system|>\n")).otherwise(F.concat(F.lit("<|user|>\n"), speaker, F.lit(": ")))


def _rendered(turn: Column, view: Column) -> Column:
    return F.concat(F.when(turn["speaker"] == view, F.lit(ASSISTANT)).otherwise(_others_head(turn["speaker"])), turn["text"], F.lit(END))


def _last(turns: Column) -> Column:
    return F.slice(turns, F.greatest(F.lit(1), F.size(turns) - TURNS_BEFORE + 1), TURNS_BEFORE)


def _placed(said: DataFrame) -> DataFrame:
    """Give every turn the ``part`` of its dialogue: 0 and up, and below 0 for turns without a number."""
    first = F.when(F.col("turn").isNull(), -1).otherwise(0).cast("long")
    sizes = stored(said.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("characters")), "dialogue-sizes")
    long = stored(sizes.filter(F.col("characters") > PART_CHARACTERS).drop("characters"), "long-dialogues")
    if long.isEmpty():
        return said.withColumn("part", first)
    order = ["key", "turn", "speaker", "text"]
    # Numbers given after sorting rise by one within a partition, and partitions start at multiples of 2^33.
    cut = stored(join_groups(said, long, "key", "n").drop("n").repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "blocks")
    along = Window.partitionBy("key").orderBy("block")
    before = F.coalesce(F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = (cut.groupBy("key", "block").agg(F.sum("size").alias("size"))
              .select("key", "block", F.floor(before / PART_CHARACTERS).alias("stretch"))
              .select("key", "block", (F.dense_rank().over(Window.partitionBy("key").orderBy("stretch")) - 1).cast("long").alias("number")))
    part = F.when(F.col("turn").isNull(), -1 - F.col("number")).otherwise(F.col("number"))
    return (rows_with_keys(said, long.select("key"), "key", long.count(), "left_anti").withColumn("part", first)
            .unionByName(cut.join(blocks, ["key", "block"]).withColumn("part", part).drop("block", "number")))


def _shared(placed: DataFrame) -> DataFrame | None:
    """What the parts of a dialogue with several parts share: its participants, and turns from the parts before.

    None where there is no such dialogue.
    """
    several = stored(placed.filter("conv_id is not null").groupBy("conv_id")
                     .agg(F.count("*").alias("n"), (F.min("part") != F.max("part")).alias("several")).filter("several").drop("several"),
                     "dialogues-in-parts")
    if several.isEmpty():
        return None
    turn = F.struct("turn", "speaker", "text")
    # Only the turns that other parts may repeat are gathered with their texts.
    back = Window.partitionBy("conv_id", "part", F.col("speaker") == SYSTEM).orderBy(*[F.desc(c) for c in ("turn", "speaker", "text")])
    ends = join_groups(placed, several, "conv_id", "n").withColumn("back", F.row_number().over(back)).groupBy("conv_id", "part").agg(
        _participants().alias("participants"),
        *[F.sort_array(F.collect_list(F.when((F.col("back") <= TURNS_BEFORE) & chosen, turn))).alias(name)
          for name, chosen in (("scene", F.col("speaker") == SYSTEM), ("said", F.col("speaker") != SYSTEM))])
    # Turns without a number come last: the scene holds for them, but no turn is known to precede them.
    before = Window.partitionBy("conv_id").orderBy(F.col("part") < 0, F.abs("part"))
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    scene = F.when(F.size("scene") > 0, F.col("scene"))
    none = F.filter("scene", lambda t: F.lit(False))
    return stored(ends.select(
        "conv_id", "part", F.array_distinct(F.flatten(F.collect_list("participants").over(Window.partitionBy("conv_id")))).alias("everyone"),
        F.array_distinct(F.concat(F.coalesce(F.first(scene, True).over(earlier), none), F.coalesce(F.last(scene, True).over(earlier), none))).alias("scene"),
        F.when(F.col("part") < 0, none).otherwise(_last(F.flatten(F.collect_list("said").over(before.rowsBetween(-TURNS_BEFORE, -1))))).alias("said"))
        .select("conv_id", "part", "everyone", F.concat("scene", "said").alias("context")), "shared-by-parts")


def _participants() -> Column:
    return F.collect_set(F.when(~F.col("speaker").isin(SYSTEM, UNNAMED), F.col("speaker")))


def participant_views(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """Every whole dialogue, rendered once for each of its participants.

    Returns ``conv_id, part, participant, n_turns, text, learn``; ``learn`` has
    the ``start`` and ``end`` in characters of every stretch to learn, end mark
    included. System turns set the scene in all views and are no participant's.
    Turns are ordered by number, then speaker and text. A turn that is repeated
    exactly counts once. A null text is empty, a null speaker is called
    ``unknown`` and has no view. Marks inside a text are broken up, so that no
    text can pose as a turn.

    A dialogue is one part, 0, unless it is longer than about
    ``PART_CHARACTERS``; then parts follow each other, and every participant has
    a view of each, whether they speak in it or not. Turns without a number are
    in parts of their own, from -1 down. Every later part starts with the first
    and the latest system turns before it and the last other turns; they are not
    to be learned again and not in ``n_turns``. Rows without a dialogue id form
    one dialogue, but since they may come from many, its parts share nothing.
    """
    speaker = F.coalesce(F.col(speaker_col), F.lit(UNNAMED))
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |"))
    said = stored(turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), speaker.alias("speaker"), text.alias("text"))
                  .distinct().withColumns({
                      "key": F.xxhash64(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.col("conv_id").isNull(), F.col("turn").isNull()),
                      "size": F.length(_others_head(F.col("speaker"))) + F.length("text") + len(END)}), "turns")
    placed = _placed(said)
    # A turn starts after all turns before it; those of its own speaker have the assistant's mark instead of a name.
    part = Window.partitionBy("conv_id", "part").orderBy("turn", "speaker", "text")
    own = Window.partitionBy("conv_id", "part", "speaker").orderBy("turn", "text")
    before = F.coalesce(F.sum("size").over(part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shorter = F.length(_others_head(F.col("speaker"))) - len(ASSISTANT)
    start = before - (F.row_number().over(own) - 1) * shorter + len(ASSISTANT)
    parts = placed.withColumn("start", start.cast("int")).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "start"))).alias("turns"), _participants().alias("participants"))
    shared = _shared(placed)
    nothing = F.transform(F.filter("turns", lambda t: F.lit(False)), lambda t: t.dropFields("start"))
    if shared is None:
        parts = parts.withColumn("context", nothing)
    else:
        parts = parts.join(shared, ["conv_id", "part"], "left").withColumns({
            "context": F.coalesce("context", nothing), "participants": F.coalesce("everyone", "participants")})
    views = parts.withColumn("participant", F.explode(F.array_sort("participants")))
    view = F.col("participant")
    views = views.withColumn("opening", F.array_join(F.transform("context", lambda t: _rendered(t, view)), ""))
    learn = F.transform(F.filter("turns", lambda t: t["speaker"] == view), lambda t: F.struct(
        (F.length("opening") + t["start"]).alias("start"),
        (F.length("opening") + t["start"] + F.length(t["text"]) + len(END)).alias("end")))
    return views.select(
        "conv_id", "part", "participant", F.size("turns").alias("n_turns"),
        F.concat("opening", F.array_join(F.transform("turns", lambda t: _rendered(t, view)), "")).alias("text"), learn.alias("learn"))
