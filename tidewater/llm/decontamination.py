"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item covers so little of a long document that their MinHash signatures hardly ever
agree.  So items are partitioned by size, and each partition looks at documents through
windows of its own length: items of up to ``s`` shingles meet windows of ``2 s`` shingles that
begin at every ``s``-th, so an item's copy lies whole in one window and covers a fair part of
it.  An item is a candidate when one of 32 minima agrees with the window's; then the share of its
word shingles that the document holds is counted exactly.

Items of up to four shingles have too few for minima to agree reliably.  Each of their shingles is looked
up in the document instead, so none is missed.

A longer item that is contained to 0.8 and fills half its partition's length is missed with a chance of
0.1 %; for whole copies of usual length the chance is under one in a million.

Documents are read where they lie, with no shuffle.  Items are sent to them in blocks of bounded
size, however many there are.

Defined results for odd input: words are runs without ASCII white space or punctuation, lower-cased;
items of fewer words than a shingle (null and empty ones too) match nothing, nor do such documents;
rows that repeat an item's id and text give one match; texts that share an id (null too) are items of
their own and give a match each; a document that repeats gives one for each row; empty tables give an
empty result; other columns are ignored.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import free_kept

HASHES = 32
_SMALLEST = 8
#: Items of up to so many shingles are looked up by each of them.
_TINY = 4
_FILTER = 1 << 20
_MARKS_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_MARKS_TO_SPACE).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """One 64-bit number for each run of ``length`` words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - length + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        mixed += hashes[k:k + count] * _PLACES[k]
    return mixed ^ (mixed >> np.uint64(32))


def block_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each hash function (rows) over each run of ``size`` shingles."""
    starts = np.arange(0, len(hashes), size)
    return np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS])


@dataclass
class ItemIndex:
    """Items, numbered as they come, with their ids and distinct shingles, and their minima (tiny items: all shingles' hashes) by partition."""

    length: int
    items: list[tuple[int | None, set[tuple[bytes, ...]]]] = field(default_factory=list)
    minima: dict[int, dict[int, set[int]]] = field(default_factory=lambda: defaultdict(dict))
    filters: dict[int, np.ndarray] = field(default_factory=dict)

    def add(self, item_id: int | None, text: str) -> None:
        words = words_of(text)
        hashes = shingle_hashes(words, self.length)
        if not len(hashes):
            return
        item = len(self.items)
        self.items.append((item_id, self._distinct(words)))
        if len(hashes) <= _TINY:
            size, values = _TINY, hashes
        else:
            size, values = max(_SMALLEST, 1 << int(len(hashes) - 1).bit_length()), block_minima(hashes, len(hashes))[:, 0]
        seen = self.filters.setdefault(size, np.zeros(_FILTER, dtype=bool))
        for value in values.tolist():
            self.minima[size].setdefault(value, set()).add(item)
            seen[value >> 20 & _FILTER - 1] = True

    def _distinct(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(zip(*(words[k:] for k in range(self.length))))

    def _sharing(self, size: int, values: np.ndarray) -> set[int]:
        """Items of a partition that have one of these values."""
        if size not in self.filters:
            return set()
        likely = values[self.filters[size][(values >> np.uint64(20)) & np.uint64(_FILTER - 1)]]
        return set().union(*(self.minima[size].get(value, ()) for value in set(likely.tolist())))

    def contained(self, text: str, least: float) -> list[tuple[int | None, float]]:
        """Ids of the items of which the text holds at least this share, with the share."""
        words = words_of(text)
        hashes = shingle_hashes(words, self.length)
        if not len(hashes) or not self.filters:
            return []
        candidates = self._sharing(_TINY, hashes)
        size, minima = _SMALLEST, block_minima(hashes, _SMALLEST)
        while size <= max(self.filters):
            candidates |= self._sharing(size, np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima)
            size *= 2
            if minima.shape[1] % 2:
                minima = np.concatenate([minima, minima[:, -1:]], axis=1)
            minima = np.minimum(minima[:, ::2], minima[:, 1::2])
        if not candidates:
            return []
        held = self._distinct(words)
        shares = ((item_id, len(shingles & held) / len(shingles)) for item_id, shingles in map(self.items.__getitem__, sorted(candidates)))
        return [(item_id, share) for item_id, share in shares if share >= least]


def item_indexes(items: DataFrame, item_id_col: str = "item_id", text_col: str = "text", shingle_words: int = 5,
                 block_chars: int = 8_000_000) -> Iterator[ItemIndex]:
    """All items, in indexes of about ``block_chars`` characters each."""
    wanted = items.where(F.col(text_col).isNotNull()).select(F.col(item_id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).distinct()
    blocks = -(-(wanted.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars)
    for block in range(blocks):
        index = ItemIndex(shingle_words)
        for row in wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toLocalIterator():
            index.add(row["item_id"], row["text"])
        yield index


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, **index_options) -> DataFrame:
    """``doc_id, item_id, containment`` for every item that a document contains.

    ``index_options`` are those of ``item_indexes``."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "doc_id long, item_id long, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, **index_options):
        found = found.unionByName(rows.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index), least), schema))
    return found


def _search(sent: Broadcast[ItemIndex], least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            hits = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for hit in sent.value.contained(text.as_py(), least)]
            columns = list(zip(*hits)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                                             ["doc_id", "item_id", "containment"])
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", least: float = 0.8, **index_options) -> DataFrame:
    """``docs``, all columns, without the documents that contain an item."""
    at = docs.columns.index(text_col)
    for index in item_indexes(items, **index_options):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(index), at, least), docs.schema)
    return docs


def _clean(sent: Broadcast[ItemIndex], at: int, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            yield batch.filter(pa.array([not sent.value.contained(text.as_py() or "", least) for text in batch.column(at)], pa.bool_()))
    return run
