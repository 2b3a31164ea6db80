"""Mixing of sources in given proportions.

Sources are sorted by code point, a null source last, and weigh 1, 2, 3, 1, 2, 3 and so on. They
share as many words as the corpus has by weight; no source gives more than three times its own
words, and what it cannot give is shared among the rest.

The mix is a row of slots. Slot i takes the fractional part of i times the golden ratio, and the
source in whose share of the unit interval that point falls. These points spread evenly, so every
stretch of the mix is close to the targets. A source's documents, shuffled and repeated as often as
needed, are cut into blocks of equal size, and its r-th slot takes its r-th block. Whole documents follow
the slots in which they begin.

A null or empty text has no words and is never taken. Repeated rows are documents of their own. The
shuffle depends on ids and texts alone, so a second run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasserie.llm.frames import small_side, stored, with_running_total

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 512
PART_ROWS = 50_000
STRETCH_SLOTS = 4096  # a partition of the ordered mix: about 12 MB of text
MAX_STRETCHES = 50_000
_CELLS = 4096
_GOLDEN = 2654435769  # 2**32 divided by the golden ratio
_TURN = 1 << 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add to (source, source_size) its number, `target` and where its share of the mix begins.

    With sources in order of cap by weight, the common level at which all shares end is the
    largest of the levels reached if just the sources before each one were full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weights = F.array(*map(F.lit, WEIGHTS))
    named = sizes.withColumn("source_number", F.row_number().over(by_name) - 1)
    weighed = named.withColumns({"weight": F.get(weights, F.col("source_number") % len(WEIGHTS)), "cap": MAX_REPEATS * F.col("source_size")})
    fuller = Window.orderBy(F.col("cap") / F.col("weight"), "source_number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fuller), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    targets = levels.withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
    earlier = Window.orderBy("source_number").rowsBetween(Window.unboundedPreceding, -1)
    return targets.select("source", "source_number", "source_size", "target", F.coalesce(F.sum("target").over(earlier), F.lit(0.0)).alias("begins"))


def schedule(targets: DataFrame, total: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: (slot, source_number, turn), where turn counts the source's slots from 0.

    A source whose share is too small to be hit by a point gets one slot at the end.
    """
    n = -(-total // block_words)
    slots = targets.sparkSession.range(n).select(F.col("id").alias("slot"), (F.col("id") % (_TURN // 2) * _GOLDEN % _TURN / _TURN).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * _CELLS))
    share = lambda words: words / F.lit(max(total, 1))
    reach = targets.where("target > 0").select("source_number", share(F.col("begins")).alias("low"), share(F.col("begins") + F.col("target")).alias("high"))
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))
    hit = slots.join(reach.withColumn("cell", F.explode(cells)), "cell").where("point >= low AND point < high").select("slot", "source_number")
    spare = reach.join(hit.select("source_number").distinct(), "source_number", "left_anti").select((F.lit(n) + F.col("source_number")).alias("slot"), "source_number")
    numbered = hit.union(spare).withColumn("stretch", F.floor(F.col("slot") / PART_ROWS))
    return with_running_total(numbered, "source_number", "stretch", ["slot"], F.lit(1), "turn").drop("stretch")


def pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: which words of a document lie in which slot, `taken` of them.

    `starts` says that a copy of the document begins there. `place` identifies the text by a hash, for joining
    the result to the documents. A document of which nothing is taken has one row without a slot.
    """
    sized = stored(
        docs.select(
            F.col(key).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.xxhash64(key, text).alias("place"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    slots = stored(schedule(targets, total, block_words))
    blocks = slots.groupBy("source_number").agg(F.count("*").alias("blocks"))
    sources = stored(
        targets.join(blocks, "source_number", "left").select(
            F.col("source").alias("_source"), "source_number", "source_size", "target",
            F.greatest(F.ceil(F.floor("target") / F.col("blocks")), F.lit(1)).alias("block"),
        )
    )
    parts = max(64, rows // PART_ROWS)
    placed = sized.join(small_side(sources), F.col("source").eqNullSafe(F.col("_source"))).withColumn("part", F.pmod("place", F.lit(parts)))
    placed = with_running_total(placed, "source_number", "part", ["place", "row"], F.col("size"), "begins")

    repeat = F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    begins = placed.withColumn("repeat", repeat).withColumn("begins", F.col("begins") + F.col("repeat") * F.col("source_size"))
    ends = F.least(F.col("begins") + F.col("size"), F.floor("target"))
    reached = begins.withColumn("ends", ends)
    turns = F.sequence(F.floor(F.col("begins") / F.col("block")), F.floor((F.col("ends") - 1) / F.col("block")))
    turned = reached.withColumn("turn", F.explode_outer(F.when(F.col("begins") < F.col("ends"), turns)))
    begun = F.greatest("begins", F.col("turn") * F.col("block"))
    taken = F.least("ends", (F.col("turn") + 1) * F.col("block")) - begun
    found = turned.join(slots, ["source_number", "turn"], "left")
    return found.select(
        "row", "doc_id", "place", "source", "size", "source_size", "target", "slot",
        F.when(F.col("slot").isNotNull(), taken).alias("taken"),
        (F.col("slot").isNotNull() & (begun == F.col("begins"))).alias("starts"),
    )


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: its size and its source's, the target, the words taken, and the slots in which copies of it begin."""
    return pieces(docs, key, text, source, block_words).groupBy("row", "doc_id", "place", "size", "source_size", "target").agg(
        F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list(F.when(F.col("starts"), F.col("slot")))).alias("slots"),
    ).drop("row")


def in_proportion(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, whole and in its order: each as often as the mix begins to take it.

    A partition holds one stretch of the mix, so sources keep their shares in every file written from it.
    """
    slots = stored(mixed(docs, key, text, source).select("doc_id", "place", "slots"))
    most = F.max(F.struct(F.size("slots"), "slots"))["slots"]
    begun = slots.groupBy("doc_id", "place").agg(F.slice(most, F.lit(1), F.ceil(F.avg(F.size("slots"))).cast("int")).alias("_slots"))
    begun = begun.where(F.size("_slots") > 0).select(F.col("doc_id").alias("_key"), F.col("place").alias("_place"), "_slots")
    joined = docs.join(begun, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(key, text) == F.col("_place")))
    last = slots.agg(F.coalesce(F.max(F.array_max("slots")), F.lit(0))).first()[0]
    length = max(STRETCH_SLOTS, last // MAX_STRETCHES + 1)
    ordered = joined.withColumn("_slot", F.explode("_slots"))
    return ordered.repartitionById(last // length + 1, F.floor(F.col("_slot") / length).cast("int")).sortWithinPartitions("_slot", key).select(*docs.columns)
