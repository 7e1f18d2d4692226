"""Exact deduplication by content hash, with bytes compared inside groups.

Texts are equal when they agree after deleting ASCII white space.  Every row gets a 128-bit
hash of its normalised text.  Where rows share a hash, the texts themselves are grouped, so two
that merely collide never meet: the aggregation compares their bytes.  Copies collapse in its
map-side part, so a text that makes up a third of the table shuffles one row per task, and texts
whose hash is unique are not shuffled at all.  Only built-in functions run.

Decisions are made for rows, not ids: of each group exactly one row stays, even where ids repeat or
are missing.

Defined results for odd input: a null text counts as empty; rows that repeat an id are each reported
with their own text's decision; a null id sorts after all others; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import join_groups, staged, with_ids, with_row_keys

#: Space and the control characters 9 to 13.
ASCII_SPACE = " \t\n\x0b\f\r"

#: Spans of ids and of text lengths never overlap in ``_rank`` below.
_ID_SPAN = Decimal(1 << 64)
_NULL_ID = 2**63 - 1


def md5_hash(body: Column) -> Column:
    """128-bit hash of the normalised text."""
    return F.md5(body.cast("binary"))


def _rank() -> Column:
    """One fixed-width number that grows with the length and falls with the id.

    ``max`` over it stays a hash aggregation; over a struct it would sort the texts."""
    return F.col("length").cast("decimal(10,0)") * _ID_SPAN - F.col("id").cast("decimal(20,0)")


def _normalised(text: Column) -> Column:
    for character in ASCII_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = md5_hash) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most code points before normalisation stays,
    then the one with the smallest id (an integer column), then the first row."""
    return _decisions(docs, F.monotonically_increasing_id(), id_col, text_col, content_hash).drop("row")


def _decisions(docs: DataFrame, row_key: Column, id_col: str, text_col: str, content_hash: Callable[[Column], Column] = md5_hash) -> DataFrame:
    """``duplicate_groups`` with each row's key as ``row``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"), row_key.alias("row"))
    rows = rows.select("row", "doc_id", F.coalesce("doc_id", F.lit(_NULL_ID)).alias("id"), F.char_length("raw").alias("length"), "raw")
    digests = staged(rows.withColumn("body", _normalised(F.col("raw"))).select(
        "row", "doc_id", "id", "length", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")), "digests")
    counted = join_groups(digests, staged(digests.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")), "hash-counts"), ["hash"], "copies")
    single = counted.where("copies = 1").select(
        "row", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    members = staged(counted.where("copies > 1").drop("copies"), "hash-groups")
    texts = with_ids(rows.drop("row"), "id", members.select("id"), keep=True).withColumn("body", _normalised(F.col("raw")))
    groups = (texts.groupBy(content_hash(F.col("body")).alias("hash"), "body")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max("length").alias("longest"), F.max(_rank()).alias("best"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), "group_size", "longest",
                      (F.col("longest").cast("decimal(10,0)") * _ID_SPAN - F.col("best")).cast("long").alias("keep")))
    # rows that agree in text, length and id: the first one stands for them
    firsts = members.groupBy("hash", "text_sha256", F.col("length").alias("longest"), F.col("id").alias("keep")).agg(F.min("row").alias("keep_row"))
    groups = staged(groups.join(firsts, ["hash", "text_sha256", "longest", "keep"]), "text-groups")
    return single.unionByName(join_groups(members, groups, ["hash", "text_sha256"], "group_size").select(
        "row", "doc_id", F.when(F.col("keep") != _NULL_ID, F.col("keep")).alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another, kept row already has."""
    rows, key = with_row_keys(docs)
    dropped = _decisions(rows, F.col(key), id_col, text_col).where(~F.col("kept")).select("row")
    return with_ids(rows, key, dropped, keep=False).drop(key)
