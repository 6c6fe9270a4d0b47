"""Documents dealt to numbered shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table
of ring positions.  The key jumps from shard to shard by its own random draws and
stays where the next jump would leave the range.  One more shard therefore only
takes rows, its fair share from each of the others, and moves nothing between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstack.llm.tables import read_table, staged

SHARDS = 40
ROW_BYTES = 16  # what a row is taken to cost besides its text
# Nearly every key lands within so many jumps; the few others go on until they do.
USUAL_JUMPS = 24


def _jump(key: Column, place: Column) -> Column:
    """Where ``key`` jumps from ``place``: past it by a factor of 1 / u, u uniform in (0, 1]."""
    draw = F.shiftrightunsigned(F.xxhash64(key, place["next"]), 33) + F.lit(1)
    return F.floor((place["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")


def with_shard(docs: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard, from 0 to ``shards - 1``, of each row's ``key`` as column ``name``.

    Equal keys share a shard, and so do all null keys.  A column of that name is replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def hop(place: Column, _: Column) -> Column:
        inside = place["next"] < shards
        reached = F.when(inside, place["next"]).otherwise(place["shard"])
        return F.struct(reached.alias("shard"), F.when(inside, _jump(F.col(key), place)).otherwise(place["next"]).alias("next"))

    moved = docs.withColumn(name, F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, hop))
    # Each jump passes a shard at least, so that as many jumps as shards always suffice.
    rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.col(name), hop)
    return moved.withColumn(name, F.when(F.col(name)["next"] < shards, rest).otherwise(F.col(name))["shard"].cast("int"))


def shard_documents(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` out shard by shard and return them with ``shard`` and ``slot``.

    ``slot`` numbers the rows of each shard from 0 without gaps.  Every other column
    is kept as it is, whatever it is called, apart from columns named ``shard`` or
    ``slot``, which are replaced.  Repeated rows and rows with a null key each get a
    slot of their own; texts of any length move as they are; no rows give no rows.

    A shard is written in blocks, each about as large as a shuffle partition, so that
    no task holds a whole shard, even if one key fills it.  Rows are dealt to blocks in
    turn, which decides their slots: another split of the input numbers them otherwise.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-4 * partitions // shards)
    rows = with_shard(docs.drop("shard", "slot"), key, shards)
    kept = [c for c in rows.columns if c != "shard"]
    packed = rows.select("shard", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"), F.struct(*kept).alias("row"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(F.col("row")[key]))
    written = staged(packed.withColumn("place", place.cast("long")), "shards")

    sizes = written.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    # Written, so that Spark knows that this side is small and leaves the texts where they are.
    first = staged(sizes.select("shard", "block", before.alias("first")), "shard-offsets")
    slot = F.col("first") + F.col("place") - 1
    return written.join(first, ["shard", "block"]).select("row.*", "shard", slot.alias("slot"))


def shards_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and text digest of the whole ``documents`` table, and each row's shard if one more is added."""
    dealt = shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return with_shard(dealt, "doc_id", SHARDS + 1, "grown_shard").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
