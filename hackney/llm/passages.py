"""Removing passages that repeat across documents, found with full-text indexes over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import documents, mix64, slices
from hackney.llm.word_index import WordIndex, spans
from hackney.session import materialize

# Odd factors of the rolling hashes, with their inverses modulo 2^64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Windows that one run may hold, and words that one index may hold.
RUN = 1024
INDEX_WORDS = 1 << 19
SPANS = "spans array<struct<start: int, stop: int>>"


def rolling_hash(hashed: np.ndarray, factor: int):
    """A function from word ranges to hashes of what stands there."""
    powers, back = (np.full(len(hashed) + 1, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers[:-1], dtype=np.uint64)])
    return lambda start, stop: mix64((sums[stop] - sums[start]) * back[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def anchored_runs(hashed: np.ndarray, sizes: np.ndarray, words: int, gram: int):
    """Cut the windows of some texts into runs that share an anchor: the ``gram`` words within a
    window whose hash is smallest. Equal windows have the same anchor, wherever they stand.

    Takes the hashed words of all texts one after the other and each text's number of words.
    Returns per run its text, its first word there, its windows, its anchor and a hash of all its words.
    """
    windows = np.maximum(sizes - words + 1, 0)
    text = np.repeat(np.arange(len(sizes)), windows)
    if not len(text):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[text]
    grams = np.arange(len(hashed) - gram + 1)
    anchors = sliding_minimum(rolling_hash(hashed, FACTORS[0])(grams, grams + gram), words - gram + 1)[at]
    new = np.ones(len(text), bool)
    if gram < words:
        new[1:] = (np.diff(text) != 0) | (anchors[1:] != anchors[:-1])
        first = np.flatnonzero(new)
        new |= (np.arange(len(text)) - first[np.cumsum(new) - 1]) % RUN == 0
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(text)))
    start = at[first]
    digest = rolling_hash(hashed, FACTORS[1])(start, start + count - 1 + words)
    return text[first], start - begins[text[first]], count, anchors[first], digest


def _runs(words: int, gram: int):
    def run(batches):
        from xxhash import xxh3_64_intdigest

        for batch in slices(batches, 200):
            split = [t.split() for t in batch.column("text").to_pylist()]  # bytes: ASCII white space only
            sizes = np.array([len(t) for t in split], np.int64)
            hashed = np.fromiter((xxh3_64_intdigest(w) for t in split for w in t), np.uint64, sizes.sum())
            text, start, count, anchor, digest = anchored_runs(hashed, sizes, words, gram)
            rows = batch.select(["doc_id", "text_id"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))],
                ["doc_id", "text_id", "start", "windows", "anchor", "digest"])

    return run


def _cut_out(batches):
    """The words of listed runs."""
    for batch in slices(batches, 200):
        rows = [(*run.values(), b" ".join(words[run["start"]:run["stop"]]))
                for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())
                for words in [text.split()] for run in runs]
        anchor, digest, owner, _, _, text = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(digest, pa.int64()), pa.array(owner, pa.int64()), pa.array(text, pa.binary())],
                                         ["anchor", "digest", "doc_id", "text"])


def _search(words: int):
    def search(table: pa.Table) -> pa.Table:
        owners = table.column("doc_id").to_numpy()
        index = WordIndex([t.split() for t in table.column("text").to_pylist()], owners, words)
        found = index.repeated(owners)
        starts = index.ends - index.sizes
        cut = [np.column_stack(spans(found[a:b], words)) for a, b in zip(starts, index.ends)]
        some = [i for i, c in enumerate(cut) if len(c)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return pa.table({"anchor": table.column("anchor").take(pa.array(some, pa.int64())), "digest": table.column("digest").take(pa.array(some, pa.int64())),
                         "spans": pa.array([[{"start": a, "stop": b} for a, b in cut[i].tolist()] for i in some], kind)})

    return search


def repeated_spans(texts: DataFrame, words: int, grams: tuple[int, ...], index_words: int) -> DataFrame:
    """The word spans of ``texts`` (``doc_id, text_id, text``) that also stand in a text with a smaller ``doc_id``.

    Returns ``doc_id, text_id, spans``, only texts with spans; these may overlap.
    """
    runs = materialize(texts.mapInArrow(_runs(words, grams[0]), "doc_id long, text_id long, start int, windows int, anchor long, digest long"), "runs")
    met = runs.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = materialize(runs.join(materialize(met.select("anchor"), "shared-anchors"), "anchor"), "shared-runs")

    # Equal runs are one class; all but those of its first document repeat as a whole.
    place = F.struct("doc_id", "text_id", "start")
    classes = materialize(shared.groupBy("anchor", "digest", "windows").agg(F.min(place).alias("place"), F.max("doc_id").alias("last")), "run-classes")
    size = F.col("windows") + (words - 1)
    crowds = materialize(classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(size).alias("size")).where("kinds > 1"), "anchors")
    listed = classes.join(crowds.select("anchor", "size"), "anchor").select(
        "place.doc_id", "place.text_id", "size",
        F.struct("anchor", "digest", F.col("place.doc_id").alias("owner"), F.col("place.start").alias("start"), (F.col("place.start") + size).alias("stop")).alias("run"))

    def with_words(listed: DataFrame) -> DataFrame:
        by_text = materialize(listed.groupBy("doc_id", "text_id").agg(F.collect_list("run").alias("runs")), "listed-runs")
        return texts.join(by_text, ["doc_id", "text_id"]).mapInArrow(_cut_out, "anchor long, digest long, doc_id long, text binary")

    usual = with_words(listed.where(F.col("size") <= index_words))
    shards = F.lit(max(1, -(-(crowds.where(F.col("size") <= index_words).agg(F.sum("size")).first()[0] or 0) // index_words)))
    inner = usual.withColumn("shard", F.pmod(F.xxhash64("anchor"), shards)).groupBy("shard").applyInArrow(
        _search(words), f"anchor long, digest long, {SPANS}")
    if not crowds.where(F.col("size") > index_words).isEmpty():
        # An anchor with too many surroundings for one index: its runs are texts of their own, anchored by more words.
        crowded = materialize(with_words(listed.where(F.col("size") > index_words)), "crowded-runs")
        own = crowded.select("doc_id", F.xxhash64("anchor", "digest").alias("text_id"), "anchor", "digest", "text")
        deeper = repeated_spans(own.select("doc_id", "text_id", "text"), words, grams[1:], index_words)
        inner = inner.union(own.join(deeper, ["doc_id", "text_id"]).select("anchor", "digest", "spans"))
    inner = materialize(inner, "inner-spans")

    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("stop")))
    verdicts = materialize(classes.join(inner, ["anchor", "digest"], "left").where("last > place.doc_id OR spans IS NOT NULL").select(
        "anchor", "digest", F.col("place.doc_id").alias("first"), whole.alias("whole"), "spans"), "verdicts")
    cut = shared.join(verdicts, ["anchor", "digest"]).withColumn("cut", F.when(F.col("doc_id") > F.col("first"), F.col("whole")).otherwise(F.col("spans")))
    moved = F.transform("cut", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")))
    return cut.where("cut IS NOT NULL").groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def _without_spans(batches):
    for batch in slices(batches, 200):
        counts, removed, kept = [], [], []
        for text, cut in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = text.split()
            stays = np.ones(len(words), bool)
            for span in cut or ():
                stays[span["start"]:span["stop"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if not cut else [words[i] for i in np.flatnonzero(stays)]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(docs: DataFrame, words: int = 50, grams: tuple[int, ...] = (16, 33), id_column: str = "doc_id",
                              text_column: str = "text", index_words: int = INDEX_WORDS) -> DataFrame:
    """Remove every word that lies in a window of ``words`` words which a document with a smaller id has too.

    Words are what ASCII white space separates. Windows are dealt out by an anchor within them, so that
    equal windows meet; anchors found in one document only are dropped. Equal runs of windows with one
    anchor count once. The others go, anchor by anchor, to shards that each build an FM-index over
    them, and are searched backwards for matches of ``words`` words in smaller documents. An anchor
    with more than ``index_words`` words around it is split by anchors of more words (``grams``, and last
    whole windows), which no number of copies can fill.

    Returns ``doc_id, n_words, n_removed, kept_text`` (a binary: the words left, joined by one blank),
    one row per input row. A null text has no words. Texts without an id, and texts with the same id,
    take nothing from each other. Other columns are ignored; an empty table gives an empty result.
    Equality of windows is exact; that of whole runs, and the dealing out, rest on 128 bits of hashes.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_id"),
                        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    named = texts.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long"))
    found = materialize(repeated_spans(named, words, (*(g for g in grams if g < words), words), index_words), "repeated-spans")
    return texts.join(found, ["doc_id", "text_id"], "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, n_removed long, kept_text binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones, and what remains?"""
    found = without_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
