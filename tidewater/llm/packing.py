"""Pack documents into training sequences with the sum-of-squares rule.

Each document's tokens, with an end id, are first cut into full windows; the rest is
placed online.  ``N(h)`` counts the open windows filled up to level ``h``; a piece of
length ``s`` goes to the level (or a new window) after which the sum of all ``N(h)**2`` is
smallest.  That keeps every level available, so pieces keep finding windows they fill up.

At the end of a partition some windows are still open.  The pieces of the emptiest ones are
then cut to fill the fullest, and the last rest is cut into lengths that are powers of two,
which need no padding.  So sequences have no padding at all, and only the few pieces in open
windows are cut.

Each partition packs its own documents, with no shuffle; memory holds one partition's open
windows.  A sequence id is the partition's number and a counter.

Defined results for odd input: a null text counts as empty and gives the end id alone; rows
that repeat an id are packed once each; a null id is carried along; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")

#: doc_id, start in the document, ids, tokens of the whole document
Piece = tuple[int | None, int, np.ndarray, int]


class SumOfSquaresPacker:
    """Places pieces one by one; ``place`` and ``finish`` return the sequences they complete."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)  # open windows by level
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[list[Piece]]:
        doc_id, start, ids, total = piece
        full = [[(doc_id, start + at, ids[at:at + self.window], total)]
                for at in range(0, len(ids) - self.window + 1, self.window)]
        rest = ids[len(full) * self.window:]
        if len(rest):
            full += self._place_rest((doc_id, start + len(full) * self.window, rest, total))
        return full

    def _place_rest(self, piece: Piece) -> list[list[Piece]]:
        size, counts = len(piece[2]), self.counts
        levels = np.flatnonzero(counts[:self.window - size + 1])
        level = 0
        if len(levels):
            # change of the sum of squares when a window leaves its level for a higher one
            change = np.where(levels + size == self.window, 1 - 2 * counts[levels],
                              2 * (counts[levels + size] - counts[levels] + 1))
            best = len(levels) - 1 - int(np.argmin(change[::-1]))  # of equal ones, the fullest
            if change[best] <= 2 * counts[size] + 1:  # that of a new window
                level = int(levels[best])
        contents = [piece]
        if level:
            contents = self.open[level].pop() + contents
            counts[level] -= 1
        if level + size == self.window:
            return [contents]
        self.open.setdefault(level + size, []).append(contents)
        counts[level + size] += 1
        return []

    def finish(self) -> list[list[Piece]]:
        """Close the open windows: cut the emptiest to fill the fullest."""
        windows = [contents for level in sorted(self.open) for contents in self.open[level]]
        self.open, self.counts = {}, np.zeros_like(self.counts)
        done: list[list[Piece]] = []
        spare: list[Piece] = []  # pieces of emptied windows
        while windows:
            filling = windows.pop()
            room = self.window - sum(len(piece[2]) for piece in filling)
            while room and (spare or windows):
                spare = spare or windows.pop(0)
                part, spare = _cut(spare, room)
                filling += part
                room -= sum(len(piece[2]) for piece in part)
            if room:
                spare = filling
            else:
                done.append(filling)
        while spare:
            left = sum(len(piece[2]) for piece in spare)
            part, spare = _cut(spare, min(self.window, 1 << (left.bit_length() - 1)))
            done.append(part)
        return done


def _cut(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens of the pieces, and the others."""
    taken: list[Piece] = []
    for k, (doc_id, start, ids, total) in enumerate(pieces):
        if not size:
            return taken, pieces[k:]
        taken.append((doc_id, start, ids[:size], total))
        if len(ids) > size:
            return taken, [(doc_id, start + size, ids[size:], total), *pieces[k + 1:]]
        size -= len(ids)
    return taken, []


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece, in ``PIECE_SCHEMA``: which tokens of which document lie where."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquaresPacker(window), TaskContext.get().partitionId() << 40
        done = 0

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal done
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for doc_id, start, ids, total in sequence:
                    values = (doc_id, start, len(ids), ids_crc32(ids), total, first + done, offset)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(ids)
                done += 1
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            sequences: list[list[Piece]] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_path).encode(texts, end_id)):
                sequences += packer.place((doc_id, 0, ids, len(ids)))
                if len(sequences) >= 1024:
                    yield rows(sequences)
                    sequences = []
            yield rows(sequences)
        yield rows(packer.finish())

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)
