"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents, id_and_text, slices
from hackney.llm.subwords import token_ids, tokenizer_path
from hackney.session import materialize

LENGTH = 1024
# Windows that a partition keeps open.
OPEN_WINDOWS = 16
# Partitions whose unfinished windows one task merges.
FAN_IN = 32
# Where the partition and the merge round stand in a sequence's number.
PART_BITS, ROUND_BITS = 36, 32
FIELDS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "part", "open"]


class Packer:
    """Best fit with a bounded number of open windows; a window is a list of pieces.

    A piece is ``(doc_id, start, doc_tokens, ids)`` with four bytes per id. It goes to the window
    that it fills best. When none has room and no further window may be opened, the fullest one is
    topped up with the head of the piece and emitted, so only windows left at the end are short.

    Windows are numbered as they are emitted, after those of earlier partitions: a number holds the
    partition that the last piece came from, the merge round, and a count.
    """

    def __init__(self, part: int, length: int, open_windows: int, merge_round: int = 0):
        self.part, self.length, self.limit = part, length, open_windows
        self.origin, self.count = part, merge_round << ROUND_BITS
        self.windows: list[list] = []  # [free places, pieces]

    def add(self, doc_id, start: int, doc_tokens: int, ids: bytes):
        """Place a document's ids; gives the rows of every window that this fills."""
        ids = memoryview(ids)
        while len(ids):
            size = len(ids) // 4
            fitting = [w for w in self.windows if w[0] >= size]
            if fitting:
                window = min(fitting, key=lambda w: w[0])
            elif size < self.length and len(self.windows) < self.limit:
                self.windows.append(window := [self.length, []])
            elif size >= self.length:
                window = [self.length, []]
            else:
                window = min(self.windows, key=lambda w: w[0])
            took = min(size, window[0])
            window[1].append((doc_id, start, doc_tokens, bytes(ids[:4 * took])))
            window[0] -= took
            start, ids = start + took, ids[4 * took:]
            if not window[0]:
                self.windows = [w for w in self.windows if w is not window]
                yield from self.rows(window, False)

    def rows(self, window, is_open: bool):
        offset, number = 0, (self.origin << PART_BITS) + self.count
        self.count += 1
        for doc_id, start, doc_tokens, ids in window[1]:
            yield doc_id, start, len(ids) // 4, doc_tokens, number, offset, ids, self.part, is_open
            offset += len(ids) // 4

    def rest(self):
        """The rows of the windows that are still open."""
        for window in self.windows:
            yield from self.rows(window, True)


def _table(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.schema(list(zip(FIELDS, kinds)))


def pack(docs: DataFrame, path: str, end_id: int = 0, length: int = LENGTH, open_windows: int = OPEN_WINDOWS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them into sequences of ``length`` ids.

    Every partition packs its own documents and passes on at most ``open_windows`` short windows.
    These are merged for groups of partitions, then for groups of groups, until one window is left
    short. Documents are cut where a window ends; each id lies in exactly one piece. Sequences are
    numbered in the order of the partitions and of the documents within them, so sorted documents
    give sequences in about the same order; merged windows follow the partition that filled them.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it)``, length,
    doc_tokens`` (with the end id)``, sequence_id, offset`` (its place there) and ``ids`` (unsigned
    little-endian 32-bit integers). A null or empty text is its end id alone. Repeated rows are
    documents of their own; other columns are ignored; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column)
    schema = (f"doc_id {dict(texts.dtypes)['doc_id']}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary, part long, open boolean")
    end = end_id.to_bytes(4, "little")

    def first(batches):
        encoder, packer, kinds, rows = token_ids(path), Packer(TaskContext.get().partitionId(), length, open_windows), None, []
        for batch in slices(batches):
            kinds = kinds or _arrow_schema(batch.schema.field("doc_id").type)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.of(text) + end
                rows += packer.add(doc_id, 0, len(ids) // 4, ids)
                if len(rows) >= 2000:
                    yield _table(rows, kinds)
                    rows = []
        if rows := rows + list(packer.rest()):
            yield _table(rows, kinds)

    def merge_round(number: int):
        def merge(key, table):
            kinds = _arrow_schema(table.schema.field("doc_id").type)
            packer, rows = Packer(key[0].as_py(), length, 1, number), []
            for r in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                packer.origin = r["sequence_id"] >> PART_BITS
                rows += packer.add(r["doc_id"], r["start"], r["doc_tokens"], r["ids"])
            return pa.Table.from_batches([_table(rows + list(packer.rest()), kinds)])

        return merge

    packed = materialize(texts.mapInArrow(first, schema), "packed")
    parts, finished, number = (packed.agg(F.max("part")).first()[0] or 0) + 1, packed.where("not open"), 0
    while True:
        number, parts = number + 1, -(-parts // FAN_IN)
        short = packed.where("open").withColumn("group", F.expr(f"part div {FAN_IN}"))
        packed = materialize(short.groupBy("group").applyInArrow(merge_round(number), schema), "merged")
        if parts == 1:
            return finished.union(packed).drop("part", "open")
        finished = finished.union(packed.where("not open"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document lie in packed sequences of 1,024 tokens?"""
    pieces = pack(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
