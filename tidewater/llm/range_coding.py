"""Store token ids compressed with a static range asymmetric numeral system (rANS).

Documents are sorted by id and tokenised; each file part holds *segments*, each with one
frequency table counted over all its tokens.  A segment's blocks share that table and are
otherwise independent: any block can be decoded alone, on any executor.  In a block the
tokens are dealt to interleaved lanes that are coded together as vectors.  Checkpoints hold
the lanes' states at regular steps, so decoding can also begin inside a block, and a crc32
over the ids guards each block.

The file format is a folder of Parquet files, one row per segment (``SEGMENT_SCHEMA``),
written by Spark's own committer: a lost task leaves nothing behind.  Documents never span
blocks.

Defined results for odd input: a null text counts as empty and gives the end id alone; null
ids come first; rows that repeat an id are stored once each, in no fixed order among
themselves; an empty table gives an empty file; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import encoder

#: Frequencies of a table add up to 2**SCALE.  States stay in [2**31, 2**63) between steps.
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD, _MASK = np.uint64(32), np.uint64((1 << SCALE) - 1)

LANES = 1024
BLOCK_TOKENS = 1 << 18
SEGMENT_TOKENS = 1 << 21
CHECKPOINT_STEPS = 64

SEGMENT_SCHEMA = ("part long, before long, tokens long, symbols binary, counts binary, "
                  "blocks array<struct<doc_ids: array<long>, doc_tokens: array<long>, words: binary, states: binary, crc32: long>>")
_SEGMENT_TYPES = pa.schema([
    ("part", pa.int64()), ("before", pa.int64()), ("tokens", pa.int64()), ("symbols", pa.binary()), ("counts", pa.binary()),
    ("blocks", pa.list_(pa.struct([("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                                   ("words", pa.binary()), ("states", pa.binary()), ("crc32", pa.int64())])))])


@dataclass
class Table:
    """The distinct ids of a segment, ascending, with frequencies that add up to 2**SCALE."""

    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        seen = np.bincount(ids)
        symbols = np.flatnonzero(seen)
        if len(symbols) > 1 << (SCALE - 1):
            raise ValueError(f"a segment has {len(symbols)} distinct ids; raise SCALE")
        counts = 1 + seen[symbols] * ((1 << SCALE) - len(symbols)) // max(len(ids), 1)
        if len(counts):
            counts[np.argmax(counts)] += (1 << SCALE) - counts.sum()
        return cls(symbols.astype("<u4"), counts.astype("<u4"))

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts, dtype=np.uint64) - self.counts

    @cached_property
    def places(self) -> np.ndarray:
        """Position of each id among the symbols."""
        places = np.zeros(int(self.symbols[-1]) + 1, dtype=np.int32)
        places[self.symbols] = np.arange(len(self.symbols))
        return places

    @cached_property
    def owners(self) -> np.ndarray:
        """Position of the symbol that each of the 2**SCALE slots belongs to."""
        return np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.counts)


def encode_block(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """Code words of a block, and its checkpoints: word position and lane states each."""
    place = table.places[ids]
    count, start = table.counts.astype(np.uint64)[place], table.starts[place]
    limit = count << np.uint64(63 - SCALE)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    steps = -(-len(ids) // LANES)
    out, written, marks = [], 0, []
    for step in range(steps - 1, -1, -1):
        now = slice(step * LANES, (step + 1) * LANES)
        f, x = count[now], state[:len(count[now])]
        over = x >= limit[now]
        words = x[over]
        if len(words):
            out.append(words.astype("<u4"))
            written += len(words)
            x = np.where(over, x >> _WORD, x)
        whole = x // f
        state[:len(f)] = (whole << np.uint64(SCALE)) + (x - whole * f) + start[now]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    words = np.concatenate(out[::-1]) if out else np.empty(0, "<u4")
    states = b"".join(np.uint64(written - at).astype("<u8").tobytes() + lanes.astype("<u8").tobytes() for at, lanes in marks[::-1])
    return words.tobytes(), states


def decode_block(words: bytes, states: bytes, table: Table, tokens: int, checkpoint: int = 0) -> np.ndarray:
    """Ids of a block, from the given checkpoint to its end (``tokens``: of the whole block)."""
    if not tokens:
        return np.empty(0, "<u4")
    mark = np.frombuffer(states, "<u8").reshape(-1, LANES + 1)[checkpoint]
    stream, at, state = np.frombuffer(words, "<u4").astype(np.uint64), int(mark[0]), mark[1:].copy()
    counts, starts = table.counts.astype(np.uint64), table.starts
    first = checkpoint * CHECKPOINT_STEPS * LANES
    found = np.empty(tokens - first, dtype=np.int64)
    for begin in range(0, len(found), LANES):
        x = state[:min(LANES, len(found) - begin)]
        slot = x & _MASK
        place = table.owners[slot]
        found[begin:begin + LANES] = place
        x = counts[place] * (x >> np.uint64(SCALE)) + slot - starts[place]
        low = np.flatnonzero(x < _LOW)
        if len(low):
            x[low] = (x[low] << _WORD) | stream[at:at + len(low)]
            at += len(low)
        state[:len(x)] = x
    return table.symbols[found]


def _segment(part: int, before: int, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """One row of the file; ``before`` counts the part's earlier tokens."""
    ids = np.concatenate([ids for _, ids in docs])
    table, blocks, at = Table.of(ids), [], 0
    while at < len(docs):
        first, size = at, 0
        while at < len(docs) and size < BLOCK_TOKENS:
            size += len(docs[at][1])
            at += 1
        block = np.concatenate([ids for _, ids in docs[first:at]])
        words, states = encode_block(block, table)
        blocks.append({"doc_ids": [doc_id for doc_id, _ in docs[first:at]], "doc_tokens": [len(ids) for _, ids in docs[first:at]],
                       "words": words, "states": states, "crc32": zlib.crc32(block.astype("<u4"))})
    row = {"part": part, "before": before, "tokens": len(ids), "symbols": table.symbols.tobytes(), "counts": table.counts.tobytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_TYPES)


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to ``path`` in ascending id order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, docs, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_path).encode(texts, end_id)):
                docs.append((doc_id, ids))
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield _segment(part, before, docs)
                    before, docs, size = before + size, [], 0
        if docs:
            yield _segment(part, before, docs)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a token file.

    ``start`` counts the ids of all documents before it.  A block whose ids don't match
    their checksum raises an error."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # one row for each file part, so small enough for one task and for a broadcast
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                table = Table(*(np.frombuffer(segment[name].as_py(), "<u4") for name in ("symbols", "counts")))
                first = segment["first"].as_py() + segment["before"].as_py()
                for block in segment["blocks"]:
                    block = block.as_py()
                    sizes = np.array(block["doc_tokens"], dtype=np.int64)
                    ids = decode_block(block["words"], block["states"], table, int(sizes.sum()))
                    if zlib.crc32(ids) != block["crc32"]:
                        raise ValueError(f"{path}: the block that begins at id {first} is damaged")
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block["doc_ids"], pa.int64()), pa.array(first + ends - sizes), pa.array(sizes),
                         pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first += int(sizes.sum())

    return segments.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
