"""Files of bit-packed token ids, with block offsets for vectorised unpacking and random access.

Layout, all integers little-endian: the mark ``TIDS1``, one byte with the bits per id, the number
of documents (8 bytes), each document's id (8 bytes), where each document's ids begin and where
the last ends (8 bytes each, counted in ids), then all ids back to back in that many bits each,
lowest bit first, padded to 8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import documents, id_and_text, slices, write_shared_file
from hackney.llm.subwords import token_ids, tokenizer_path
from hackney.session import work_dir

MARK = b"TIDS1"
# Ids per file, so that a reader holds one file at a time in little memory.
FILE_IDS = 4_000_000
# Ids packed or unpacked at once; a multiple of 64, so blocks begin on whole 64-bit words.
BLOCK = 1 << 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits."""
    out = []
    for start in range(0, len(ids), BLOCK):
        block = ids[start:start + BLOCK]
        rows = np.zeros((-(-len(block) // 64), 64), np.uint64)  # 64 ids fill exactly ``bits`` words
        rows.reshape(-1)[:len(block)] = block
        words = np.zeros((len(rows), bits), "<u8")
        for place in range(64):
            word, shift = divmod(place * bits, 64)
            words[:, word] |= rows[:, place] << np.uint64(shift)
            if shift + bits > 64:
                words[:, word + 1] |= rows[:, place] >> np.uint64(64 - shift)
        out.append(words.tobytes()[:8 * -(-len(block) * bits // 64)])
    return b"".join(out)


def unpack_bits(words: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Read ids ``start`` to ``stop`` from packed 64-bit words without touching those before."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    word, shift = at >> 6, (at & 63).astype(np.uint64)
    low = words[word] >> shift
    over = np.flatnonzero(shift + np.uint64(bits) > 64)
    low[over] |= words[word[over] + 1] << (np.uint64(64) - shift[over])
    return (low & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenFile:
    """One file's documents, unpacked on demand."""

    def __init__(self, data: bytes):
        if data[:5] != MARK:
            raise ValueError("not a token id file")
        self.bits, n = data[5], int.from_bytes(data[6:14], "little")
        self.doc_ids = np.frombuffer(data, "<i8", n, 14)
        self.bounds = np.frombuffer(data, "<i8", n + 1, 14 + 8 * n)
        self.words = np.frombuffer(data, "<u8", -1, 22 + 16 * n)

    def __getitem__(self, index: int) -> np.ndarray:
        return unpack_bits(self.words, self.bits, int(self.bounds[index]), int(self.bounds[index + 1]))


def file_parts(doc_ids: list[int], ids: list[bytes], bits: int) -> list[bytes]:
    """The bytes of one file; ``ids`` are unsigned 32-bit integers per document."""
    bounds = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype("<i8")
    return [MARK, bytes([bits]), len(doc_ids).to_bytes(8, "little"), np.array(doc_ids, "<i8").tobytes(), bounds.tobytes(),
            pack_bits(np.frombuffer(b"".join(ids), "<u4"), bits)]


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and write their ids to ``folder`` in ascending order of document id.

    Ranges of document ids are written by one task each, in files named in their order. Integer
    document ids only; a null id is written as the smallest integer. A null or empty text is its
    end id alone; repeated rows are written as often as they occur. Returns the list of files,
    ``name, n_tokens``, which has no rows for an empty table.
    """
    ordered = id_and_text(docs, id_column, text_column)
    ordered = ordered.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encoder, part, written = token_ids(path), TaskContext.get().partitionId(), []
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        doc_ids, ids, size = [], [], 0

        def flush():
            name = f"part-{part:06d}-{len(written):06d}.ids"
            written.append((write_shared_file(folder, name, file_parts(doc_ids, ids, bits)), size))

        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = encoder.of(text) + end
                if size and size + len(found) // 4 > FILE_IDS:
                    flush()
                    doc_ids, ids, size = [], [], 0
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(found) // 4
        if doc_ids:
            flush()
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)], ["name", "n_tokens"])

    return ordered.mapInArrow(run, "name string, n_tokens long")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: ``name, doc_id, file_start`` (ids before it in its file)``, ids``."""

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                file = TokenFile(content.as_py())
                for start in range(0, len(file.doc_ids), 200):
                    rows = range(start, min(start + 200, len(file.doc_ids)))
                    first, *ends = (4 * file.bounds[start:rows.stop + 1]).tolist()
                    ids = unpack_bits(file.words, file.bits, first // 4, ends[-1] // 4).tobytes()
                    ids = [ids[a - first:b - first] for a, b in zip([first, *ends], ends)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * len(rows)), pa.array(file.doc_ids[rows.start:rows.stop]),
                         pa.array(file.bounds[rows.start:rows.stop]), pa.array(ids, pa.binary())],
                        ["name", "doc_id", "file_start", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(
        run, "name string, doc_id long, file_start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files and report where each lies, as read back."""
    target = work_dir(spark, "token-files")
    listed = write_token_files(documents(spark, folder), target, tokenizer_path("word_bpe_49k.json"), end_id=1).collect()
    if not listed:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per file of several megabytes.
    files = spark.createDataFrame(listed, "name string, n_tokens long")
    before = F.sum("n_tokens").over(Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("name", F.coalesce(before, F.lit(0)).alias("start"))
    # Digests are taken before the join, so no ids are moved.
    found = read_token_files(spark, target).select(
        "name", "doc_id", "file_start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return found.join(starts, "name").select("doc_id", (F.col("start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")
