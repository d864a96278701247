"""Exact copies of documents, found by progressive refinement.

Texts are equal when they are identical after every run of ASCII white space
became one space.  The documents are told apart in three steps, each of which
looks only at the rows that the step before could not tell apart:

1. by length;
2. within a length, by a hash of the first :data:`PREFIX` characters;
3. by a SHA-256 of the whole text.

One scan counts the rows of every length and prefix hash.  Those that occur more
than once are marked in a bitmap of fixed size, by which a second scan finds the
rows to hash in full, so no text is ever shuffled.  A row that only shares its bit
with another is hashed needlessly, and the third step tells it apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.session import stored_once

PREFIX = 256
# Bits of the bitmap (8 MB), a multiple of the 32768 bits that one of its rows holds.
BITMAP_BITS = 1 << 26
# Groups with at least this share of all rows are joined by broadcast: no more than 1000 can exist.
LARGE_SHARE = 1000


def one_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(*shape: str) -> Column:
    return F.pmod(F.xxhash64(*shape), F.lit(BITMAP_BITS)) + 1


def _marked(bits: Column, slot: Column) -> Column:
    """Whether the bitmap row ``bits`` has the bit of ``slot`` set; a missing row has none."""
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def exact_copies(documents: DataFrame, hash_all: bool = False) -> DataFrame:
    """For every row of ``documents`` (doc_id, text) the group of equal texts that it belongs to.

    Returns ``doc_id``, ``keep_id`` (the smallest doc_id of the group), ``group_size``,
    ``kept`` (true for one row of each group) and ``text_sha256`` (lowercase hex of the
    text with single spaces; null where length or prefix sufficed, unless ``hash_all``).

    A null text is empty.  A row without doc_id stays only if no equal text has one;
    of repeated rows one stays.  Other columns are ignored; an empty table gives no rows.
    """
    text = one_spaced(F.col("text"))
    shaped = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "*", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX)).alias("prefix")
    )
    repeated = shaped.groupBy("length", "prefix").count().where("count > 1").select(_slot("length", "prefix").alias("slot"))
    bitmap = repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))

    slot = _slot("length", "prefix")
    survives = shaped.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "bucket", "left").withColumn("shared", _marked(F.col("bits"), slot))
    full = F.sha2("text", 256)
    rows = stored_once(
        survives.select(F.monotonically_increasing_id().alias("row"), "doc_id", "shared", (full if hash_all else F.when(F.col("shared"), full)).alias("text_sha256")),
        "text-hashes",
    )

    alone = rows.where(~F.col("shared")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    shared = rows.where("shared")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = shared.groupBy("text_sha256").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    # Rows of a large group stay where they are; the others meet their group in a shuffle.
    large = F.broadcast(stored_once(groups.where(F.col("group_size") * LARGE_SHARE >= rows.count()), "large-groups"))
    joined = shared.join(large, "text_sha256").unionByName(shared.join(large, "text_sha256", "left_anti").join(groups, "text_sha256"))
    return alone.unionByName(joined.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))
