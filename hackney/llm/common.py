"""Helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns an operator reads, under fixed names; a null text counts as empty."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def slices(batches, rows: int = 500):
    """Cut Arrow batches so that a task holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shared_file_system(folder: str):
    """The Arrow file system of a folder and the folder's path on it."""
    from pyarrow import fs

    return (fs.FileSystem.from_uri(folder) if urlparse(folder).scheme else (fs.LocalFileSystem(), folder))


def write_shared_file(folder: str, name: str, parts: list[bytes]) -> str:
    """Write one file as a whole: a task that dies or runs twice leaves no half-written file under the final name."""
    import uuid

    files, path = shared_file_system(folder)
    files.create_dir(path, recursive=True)
    draft = posixpath.join(path, f"_{name}.{uuid.uuid4().hex}")
    with files.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    files.move(draft, posixpath.join(path, name))
    return name
