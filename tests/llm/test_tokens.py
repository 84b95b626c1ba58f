import base64
import hashlib
import io
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hackney.llm import packing, subwords, token_counts, token_files, warc

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string"  # an extra column whose name the results use too
# Made-up fragments that meet at awkward borders.
FRAGMENTS = ["a", "The", " ", "  ", "\n", " ", "'", "'s", "'ll", "é", "日本", "<|endoftext|>", "<|end", "!!", ",", "12", " unlikelihood", "\x1c", "ß", " TARİ", "İ", " ŉ", "ǅ"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROWS = [(1, "One two, three", "x"), (2, None, "x"), (3, "", "x"), (4, "word " * 3000, None), (5, "<|endoftext|> and  more", "x"), (5, "again", "x")]


def encoded(path, text):
    return subwords.token_ids(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_pieces_give_the_ids_of_the_whole_text(text):
    for path in (BYTES, WORDS):
        assert np.frombuffer(subwords.token_ids(path).of(text), "<u4").tolist() == encoded(path, text)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_every_prefix_has_the_count_of_encoding_it(text):
    counts = token_counts.counts_of_prefixes(token_counts.prefix_counter(BYTES).of(text))
    assert counts.tolist() == [len(encoded(BYTES, text[:k])) for k in range(len(text) + 1)]


@pytest.mark.parametrize("text", ["<|endoftext|>" * 1500, "a <|endoftext|>b" * 1500, "TARİHİ, İ. Iİ!"])
def test_ids_and_counts_of_awkward_texts(text):
    for path in (BYTES, WORDS):
        assert np.frombuffer(subwords.token_ids(path).of(text), "<u4").tolist() == encoded(path, text)
    steps = token_counts.prefix_counter(BYTES).of(text)
    assert token_counts.counts_of_prefixes(steps)[-1] == len(encoded(BYTES, text))


def test_token_counts_of_documents(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = token_counts.token_prefixes(docs, BYTES, limit=10).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in found) == sorted((i, len(encoded(BYTES, t))) for i, t, _ in ROWS)
    long = next(r for r in found if r["doc_id"] == 4)
    assert len(encoded(BYTES, ROWS[3][1][:long["fitting_characters"]])) <= 10 < len(encoded(BYTES, ROWS[3][1][:long["fitting_characters"] + 2]))
    assert token_counts.token_prefixes(docs.limit(0), BYTES, limit=10).count() == 0


def test_packing_places_every_id_once_and_leaves_one_short_sequence(spark):
    rows = ROWS[:4] + [(i, f"text number {i} " * (i % 50), "x") for i in range(10, 300)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(7), BYTES, length=64, open_windows=3).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = texts.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {i: encoded(BYTES, t) + [0] for i, t, _ in rows}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) == 64 and sum(n < 64 for n in sequences.values()) <= 1
    assert packing.pack(spark.createDataFrame([], SCHEMA), BYTES).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_bits_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, token_files.BLOCK + 70, dtype=np.uint32)
    file = token_files.TokenFile(b"".join(token_files.file_parts([3, 9], [ids[:65].tobytes(), ids[65:].tobytes()], bits)))
    assert file[0].tolist() == ids[:65].tolist() and file[1].tolist() == ids[65:].tolist()


def test_token_files_hold_documents_in_order(spark, tmp_path):
    written = token_files.write_token_files(spark.createDataFrame(ROWS, SCHEMA).repartition(3), str(tmp_path), WORDS, end_id=1).collect()
    found = token_files.read_token_files(spark, str(tmp_path)).collect()
    assert sum(w["n_tokens"] for w in written) == sum(len(r["ids"]) // 4 for r in found)
    assert [r["doc_id"] for r in sorted(found, key=lambda r: (r["name"], r["file_start"]))] == [1, 2, 3, 4, 5, 5]
    assert {(r["doc_id"], r["ids"]) for r in found} == {(i, np.array(encoded(WORDS, t) + [1], "<u4").tobytes()) for i, t, _ in ROWS}


def test_archives_come_back_with_revisits(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(7, "http://b", page), (3, "http://a\r\nX: y", page), (4, None, page), (5, "u", None), (6, "u", "short"), (8, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path)).collect()
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert len(found) == 6
    assert found["<urn:page:3>"]["payload"] == page.encode() and found["<urn:page:3>"]["target_uri"] == "http://a X: y"
    for i in (4, 7):
        record = found[f"<urn:page:{i}>"]
        assert (record["record_type"], record["refers_to"], record["payload_bytes"]) == ("revisit", "<urn:page:3>", len(page.encode()))
    assert {found[f"<urn:page:{i}>"]["record_type"] for i in (5, 6, 8)} == {"response"}


def test_a_damaged_archive_is_refused():
    good = warc.record({"WARC-Type": "response", "WARC-Block-Digest": "sha256:0"}, b"text")
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(good)))
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(good[:-12])))


def test_an_archive_of_another_writer_is_read(spark, tmp_path):
    # Made up for the test: records as crawlers write them.
    page = b"<html>hello</html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    base32 = base64.b32encode(hashlib.sha1(block).digest()).decode()
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2020-01-01T00:00:00Z"}, b"software: a crawler\r\n"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:2>", "WARC-Target-URI": "<http://a/>"}, b"GET / HTTP/1.1\r\n\r\n"),
        ({"warc-type": "response", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Target-URI": "http://a/\r\n  b", "Content-Type": "application/http; msgtype=response",
          "WARC-Block-Digest": f"sha1:{base32}", "WARC-Payload-Digest": "sha1:ABC"}, block),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:4>", "WARC-Refers-To": "<urn:uuid:3>"}, b""),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(warc.record(*r) for r in records))
    found = [tuple(r) for r in warc.read_archives(spark, str(tmp_path)).orderBy("record_id").collect()]
    assert found == [
        ("<urn:uuid:1>", "warcinfo", "2020-01-01T00:00:00Z", None, None, None, 21, b"software: a crawler\r\n"),
        ("<urn:uuid:2>", "request", None, "http://a/", None, None, 18, b"GET / HTTP/1.1\r\n\r\n"),
        ("<urn:uuid:3>", "response", None, "http://a/ b", None, "sha1:ABC", len(page), page),
        ("<urn:uuid:4>", "revisit", None, None, "<urn:uuid:3>", None, None, None),
    ]
