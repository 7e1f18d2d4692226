"""Helpers that several text operators use."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir


Kept = TypeVar("Kept")

#: What this Python worker keeps for its next tasks.
_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], Kept]) -> Kept:
    """What ``make`` returns, made once in each Python worker and kept until other work begins there."""
    if key not in _kept:
        free_kept()
        _kept[key] = make()
    return _kept[key]


def free_kept() -> None:
    """Free what earlier work left in this Python worker.

    Spark uses workers again, so tables of one stage would take memory from all later ones."""
    if _kept:
        _kept.clear()
        gc.collect()  # they may refer to themselves


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared checkpoint folder and
    read it back: lineage ends there, so a lost executor costs no recomputation
    of what came before, and the table can be read several times."""
    path = f"{checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a unique number for each row, and that column's name.

    It is written once, so that every later read sees the same numbers."""
    key = free_name(df, "_row_key")
    return staged(df.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


#: Ids that a broadcast may hold: about 64 MB in an executor.
_BROADCAST_IDS = 2_000_000


def with_ids(df: DataFrame, id_col: str, ids: DataFrame, keep: bool) -> DataFrame:
    """Rows of ``df`` whose id is (``keep``) or isn't among ``ids`` (one column); null equals null.

    The ids are written and counted first.  A small number is broadcast, so the wide rows of
    ``df`` stay where they are; more are joined by a shuffle."""
    listed = free_name(df, "_listed_id")
    ids = staged(ids.toDF(listed), "ids")
    if ids.count() <= _BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, F.col(id_col).eqNullSafe(F.col(listed)), "left_semi" if keep else "left_anti")


#: A group with more than one in so many rows is large; there can't be more such groups than that.
_LARGE_GROUPS = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Each row with its group's columns; ``groups`` has one row per group and the group's number of rows as ``size``.

    Large groups are broadcast, so their rows stay spread over the tasks that read them.  ``rows`` should be
    a stored table, because it is read more than once."""
    large = F.col(size) * _LARGE_GROUPS > rows.count()
    hot = F.broadcast(groups.where(large))
    rest = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti")
    return rows.join(hot, keys).unionByName(rest.join(groups.where(~large), keys))


def held_out(id_col: str | Column) -> Column:
    """Fixed test fold: true for the third of ids whose crc32 modulo 3 is 1.

    A null id counts as the empty string (crc32 0), so it is never held out."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % 3 == 1
