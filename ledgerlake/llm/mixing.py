"""Mixing sources to target weights, in blocks of equal length.

The words of a source form one line, cut into blocks of ``block_words``.  A
source gets as many slots of the mix as its target asks for.  Its slots fall
on the output shards by independent uniform draws, so the counts of a shard
are a multinomial draw given each source's total, and totals meet their
targets.  A source's slots run through its blocks by a pseudorandom
permutation of block indexes, over again when the source is used up, and
slots find their blocks by a join on the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it; a text's first word also has that before it.
SPACED_WORD = rf"(?:^[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"
#: Parts of a source that are summed on their own, so that no task lines up a whole source.
PARTS = 1024
#: Slots that one row unfolds to.
SLOT_RUN = 4096
#: Rounds of the permutation that deals blocks to slots.
SWAP_ROUNDS = 24


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows of source and source_size.

    Sources in code point order (null last) weigh 5, 2, 1 and so on again.
    They share 1.5 times all words by weight, but none gets more than twice
    its own size; what is over goes to the others by weight.  That is a
    common level for target / weight at which some sources are full: taken
    in order of size / weight, a source is full when the level left for it
    and those after it is above its own.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    rows = sizes.withColumn("weight", F.get(weights, (F.row_number().over(in_order) - 1)
                                            % len(WEIGHTS)))
    rows = rows.withColumn("most", F.col("source_size") * MOST_REPEATS)
    rows = rows.withColumn("room", F.col("most") / F.col("weight"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * SHARE
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    rows = rows.withColumn("level", level)
    open_level = F.when(F.col("level") <= F.col("room"), F.col("level"))
    target = F.least("most", F.col("weight") * F.coalesce(F.max(open_level).over(everything),
                                                          F.lit(float("inf"))))
    return rows.select("source", "source_size",
                       F.when(F.col("source_size") > 0, target).otherwise(0.0).alias("target"))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 takes an index.

    Each round pairs the indices whose sum is a random number modulo the
    size, and a hash of the pair decides whether its two members swap.  So
    it is a permutation for every size, and no product can overflow.
    """
    def step(at, draw):
        partner = F.pmod(draw - at, size)
        swaps = F.xxhash64(draw, F.greatest(at, partner)) % 2 == 0
        return F.when(swaps, partner).otherwise(at)

    draws = F.transform(F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)),
                        lambda n: F.pmod(F.xxhash64(key, n), size))
    return F.aggregate(draws, index.cast("long"), step)


class Mix:
    """One mix of a documents table.

    ``documents``: a row for each row of the table, with doc_id, source,
    size, source_size, target, mark (a hash of the text), part and place
    (these tell repeated rows apart) and start, its first word's place in
    the source's line.
    ``slots``: a row for each slot of the mix, with source, shard, slot and
    block.
    """

    def __init__(self, documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0):
        checkpoint_dir(documents.sparkSession)
        self.block_words, self.seed = block_words, seed
        self.documents = self._lines(documents).checkpoint()
        self.slots = self._slots()

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Lay the words of each source in one line, by sums over parts and within them."""
        size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
        rows = documents.select("doc_id", "source", size.alias("size"),
                                F.xxhash64("text").alias("mark")).withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(PARTS))).checkpoint()
        parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
        targets = source_targets(parts.groupBy("source").agg(
            F.sum("part_size").alias("source_size")))
        earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)
        parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier),
                                                          F.lit(0)))
        parts = parts.join(targets.withColumnRenamed("source", "of"),
                           F.col("source").eqNullSafe(F.col("of"))).drop("of")
        in_part = Window.partitionBy("source", "part").orderBy("doc_id", "size", "mark")
        rows = rows.select(
            "*", F.row_number().over(in_part).alias("place"),
            F.coalesce(F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("offset"))
        parts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"),
                             "part_start", "source_size", "target")
        same = F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
        return rows.join(parts, same).select(
            "doc_id", "source", "size", "mark", "source_size", "target", "part", "place",
            (F.col("part_start") + F.col("offset")).alias("start"))

    def _slots(self) -> DataFrame:
        """Deal each source's slots over the shards and through its blocks."""
        sources = self.documents.where("size > 0").groupBy("source").agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        sources = sources.withColumn(
            "blocks", F.ceil(F.col("source_size") / self.block_words)).withColumn(
            "wanted", F.round(F.col("blocks") * F.col("target") / F.col("source_size"))
            .cast("long")).where("wanted > 0")
        shards = F.ceil(F.sum("wanted").over(Window.partitionBy(F.lit(1))) / SHARD_BLOCKS)
        runs = sources.select(
            "source", "blocks", "wanted", shards.alias("shards"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("wanted") - 1,
                                 F.lit(SLOT_RUN).cast("long"))).alias("run"))
        # A run is one small row but much work, so Spark must not join partitions by their bytes.
        tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slots = runs.repartition(tasks, "source", "run").select(
            "*", F.explode(F.sequence("run", F.least(F.col("run") + SLOT_RUN, "wanted") - 1))
            .alias("slot"))
        # Each time through a source has an order of its own.
        key = F.xxhash64(F.lit(self.seed), "source", F.floor(F.col("slot") / F.col("blocks")))
        return slots.select(
            "source", "slot",
            F.pmod(F.xxhash64(F.lit(self.seed), "source", "slot"), "shards").alias("shard"),
            permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"))

    def pieces(self) -> DataFrame:
        """The part of each document in each block: first_word (from 0) and words."""
        length = self.block_words
        last = F.col("start") + F.col("size") - 1
        rows = self.documents.where("size > 0").select(
            "*", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor(last / length)))
            .alias("block"))
        begin = F.greatest(F.col("block") * length, "start")
        end = F.least((F.col("block") + 1) * length - 1, last)
        return rows.select("doc_id", "mark", "source", "part", "place", "block",
                           (begin - F.col("start")).alias("first_word"),
                           (end - begin + 1).alias("words"))

    def taken(self) -> DataFrame:
        """Words that the mix takes of each document, repeats counted.

        One row for each row of the table: doc_id, size, source_size,
        target, taken.
        """
        used = self.slots.groupBy("source", "block").agg(F.count("*").alias("uses"))
        used = used.withColumnsRenamed({"source": "of", "block": "of_block"})
        same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))
        words = self.pieces().join(used.hint("merge"), same).groupBy("source", "part", "place").agg(
            F.sum(F.col("words") * F.col("uses")).alias("taken"))
        words = words.withColumnsRenamed({"source": "of", "part": "of_part", "place": "of_place"})
        same = (F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
                & (F.col("place") == F.col("of_place")))
        return self.documents.join(words.hint("merge"), same, "left").select(
            "doc_id", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self, documents: DataFrame) -> DataFrame:
        """The mix itself: shard, source, slot, doc_id, first_word and text of each piece.

        The pieces of one slot make up one training block.  Each document's
        text moves once, with all the cuts that slots ask of it.  Each word
        keeps the white space that follows it, so a text's pieces in order
        give that text again.
        """
        slots = self.slots.withColumnsRenamed({"source": "of", "block": "of_block"})
        same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))
        cuts = self.pieces().join(slots.hint("merge"), same).groupBy("doc_id", "mark").agg(F.collect_list(
            F.struct("shard", "source", "slot", "first_word", "words")).alias("cuts"))
        bodies = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_mark"),
                                  "text").dropDuplicates(["_id", "_mark"])
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
        words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
        pieces = F.transform("cuts", lambda c: F.struct(
            c["shard"].alias("shard"), c["source"].alias("source"), c["slot"].alias("slot"),
            c["first_word"].alias("first_word"),
            F.array_join(F.slice("all_words", c["first_word"].cast("int") + 1,
                                 c["words"].cast("int")), "").alias("text")))
        return (cuts.join(bodies.hint("merge"), same).select("doc_id", "cuts", words.alias("all_words"))
                .select("doc_id", F.inline(pieces))
                .select("shard", "source", "slot", "doc_id", "first_word", "text"))
