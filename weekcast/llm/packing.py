"""Pack token sequences into windows of fixed length by best-fit decreasing.

Each task packs the documents it reads, so no text or token is shuffled. It takes them in blocks,
cuts documents longer than a window into full windows and a rest, and places the pieces of a block
from long to short, each into the open window with the least room that still holds it. A segment
tree over the remaining room finds that window. Windows stay open for later blocks, and only their
remaining room is kept in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.llm.common import read_table
from weekcast.llm.tokens import shared_encoder, tokenizer_file

#: Windows of tokens that a task gathers before it places them.
BLOCK_WINDOWS = 2_000


class OpenWindows:
    """Windows by remaining room, with a segment tree that finds the tightest fit."""

    def __init__(self, window: int, first_id: int = 0):
        self.window, self.next_id = window, first_id
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)  # windows below each node of the tree
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """Least remaining room of at least ``length``."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # the last child: go on from the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece; opens a window if none has room."""
        room = self._tightest(length)
        if room is None:
            room, window = self.window, self.next_id
            self.next_id += 1
        else:
            window = self.by_room[room].pop()
            self._add(room, -1)
        if room > length:
            self.by_room[room - length].append(window)
            self._add(room - length, 1)
        return window, self.window - room


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per placed piece: id, start, length, doc_tokens, sequence_id, offset and ids.

    A document's tokens are its text's ids and ``end_id``; a null text is only ``end_id``. ``ids``
    holds the piece's tokens as little-endian unsigned 32-bit integers. Rows that repeat an id are
    packed as documents of their own. An empty table gives an empty result. The path must be readable on
    every executor.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)] + [
        T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, end_id)
        windows = OpenWindows(window, first_id=TaskContext.get().partitionId() << 32)
        pieces, waiting = [], 0
        for batch in batches:
            for row_id, ids in zip(batch.column(0), encoder.encode(batch.column(1))):
                size = len(ids) // 4
                pieces += [(min(window, size - start), row_id, start, size, ids[4 * start:4 * (start + window)])
                           for start in range(0, size, window)]
                waiting += size
                if waiting >= BLOCK_WINDOWS * window:
                    yield placed(pieces, windows, batch.schema.field(0).type)
                    pieces, waiting = [], 0
            kind = batch.schema.field(0).type
        if pieces:
            yield placed(pieces, windows, kind)

    def placed(pieces: list, windows: OpenWindows, kind: pa.DataType) -> pa.RecordBatch:
        pieces.sort(key=lambda piece: -piece[0])
        lengths, row_ids, starts, sizes, ids = zip(*pieces)
        sequence, offset = zip(*map(windows.place, lengths))
        long = [pa.array(values, pa.int64()) for values in (starts, lengths, sizes, sequence, offset)]
        return pa.RecordBatch.from_arrays([pa.array([one.as_py() for one in row_ids], kind), *long,
                                           pa.array(ids, pa.binary())], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training windows of 4,096 tokens."""
    return packed_digest(read_table(spark, data_dir, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """The packed pieces of ``docs`` with a checksum in place of their tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
