import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.llm import personal_data
from tabclass.llm.packing import pack, tokenized_pieces
from tabclass.llm.personal_data import find_personal_data, redacted
from tabclass.llm.syncmers import fingerprint, likeness
from tabclass.llm.warc import register, with_revisits


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences(docs, texts, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = pack(tokenized_pieces(docs, file, 64), 64).collect()
    whole, places = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r["doc_id"]].append((r["start"], bytes(r["token_ids"])))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in texts:
        if i != 7:
            ids = np.frombuffer(b"".join(b for _, b in sorted(whole[i])), "<u4").tolist()
            assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    assert pack(tokenized_pieces(no_docs, file)).count() == 0


def test_personal_data_spans(spark, no_docs):
    # Made-up addresses and numbers; 4111... is a public test number that passes the Luhn check.
    rows = [
        (1, "é a@b.c+d@e.fr, 10.0.0.255 and 1.2.3.256 or 4111 1111 1111 1111"), (2, "+1 (983) 555-7102 and 4111111111111112"),
        (3, None), (4, ""), (None, "x@y.zz"), (5, "1 " * 20_000), (6, "a" * 100_000 + "@b"),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, strict int")
    found = {r["doc_id"]: r for r in find_personal_data(docs, keep=("text",)).withColumn("clean", redacted(F.col("text"), F.col("spans"))).collect()}
    spans = {i: [tuple(s) for s in r["strict"]] for i, r in found.items()}
    assert spans[1] == [("email", 2, 7), ("email", 7, 14), ("ip", 16, 26), ("card", 44, 63)]
    assert spans[2] == [("phone", 0, 17)] and spans[None] == [("email", 0, 6)]
    assert not spans[3] and not spans[4] and not spans[5] and not spans[6]
    assert found[1]["clean"] == "é [email][email], [ip] and 1.2.3.256 or [card]"
    assert find_personal_data(no_docs).count() == 0


def test_personal_data_without_the_usual_mark(spark):
    # Made-up addresses and numbers; those of the first rows are strict finds or fail a check.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or write to user{i}@mail.example.org on 2024-01-{10 + i % 20} about 4111 1111 1111 11{10 + i % 80}") for i in range(200)]
    planted = ["ring (983) 555-7102 now", "ask jo.doe (at) mail (dot) example (dot) org today", "from 10[.]0[.]0[.]255 today", "paid 4111.1111.1111.1111 today", "ring 020 7946 0958 now", "paid 3782 822463 10005 today"]
    clean = ["ring [phone] now", "ask [email] today", "from [ip] today", "paid [card] today", "ring [phone] now", "paid [card] today"]
    plain = ["it was 2024-01-15 12 or so", "thanks @jo.doe", "see @ 3.11 and 1.2.3.256", "paid 4111.1111.1111.1112 today"]
    for known in (rows, []):
        docs = spark.createDataFrame(known + [(1000 + i, t) for i, t in enumerate(planted * 50 + plain)], "doc_id long, text string")
        found = find_personal_data(docs, keep=("text",)).filter("doc_id >= 1000").orderBy("doc_id")
        assert [r[0] for r in found.select(redacted(F.col("text"), F.col("spans"))).collect()] == clean * 50 + plain


def test_personal_data_of_a_rare_kind(spark, monkeypatch):
    # Made-up numbers: far more addresses than the sample holds, and few phone numbers.
    monkeypatch.setattr(personal_data, "SAMPLE", 200)
    rows = [(i, f"host 10.{i // 250}.7.{i % 250} or 10.1.2.{300 + i % 600}") for i in range(20_000)]
    rows += [(50_000 + i, f"call +1 ({200 + i}) 555-{1000 + i} not 4111 1111 1111 1112") for i in range(40)] + [(90_000, "ring (983) 555-7102 now")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 90000 or size(spans) > size(strict)").collect()
    assert [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found] == [(90_000, [("phone", 5, 19)])]


def test_fingerprints(docs, spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(" ".join(words), " ".join(words[:200] + ["new"] * 200)), (" ".join(words), " ".join(words[::-1])), ("", None), ("one", "two"), ("same text", "same text")]
    values = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert 0.3 < values[0] < 0.7 and values[1] == 0 and values[2:] == [1.0, 0.0, 1.0]
    assert docs.select(fingerprint(F.col("text")).alias("f")).filter("length(f) > 512 or f is null").count() == 0


def test_texts_of_three_words_have_fingerprints(spark):
    texts = [f"one{i} two{i} three{i}" for i in range(30)]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint(F.col("text"))).collect()]
    assert all(prints) and len(set(prints)) == 30


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a", page, "x"), (2, "http://b\r\nX: y", page, "x"), (3, None, "short", "x"), (4, "c", "short", "x"), (5, "d", None, "x"), (None, "e", "f", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    register(spark)
    path = tempfile.mkdtemp(prefix="archive-")
    with_revisits(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    got = {r["record_id"]: (r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"]).decode(), r["payload_bytes"]) for r in read.collect()}
    name = "<urn:page:{}>".format
    assert got[name(1)] == ("revisit", name(2), None, 1800) and got[name(2)] == ("response", None, page, 1800)
    assert got[name(3)][2] == got[name(4)][2] == "short" and got[name(5)] == ("response", None, "", 0) and len(got) == 6
    assert [r["record_id"] for r in read.filter("record_type = 'revisit'").collect()] == [name(1)]
    assert spark.read.format("warc").option("payload", "false").load(path).filter("payload is not null").count() == 0
    with pytest.raises(Exception):
        pages.write.format("warc").mode("overwrite").save(path)


def test_added_tokens_end_the_text_before_them():
    from tokenizers import Tokenizer

    from tabclass.llm.packing import encode

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, draw = Tokenizer.from_str(definition), random.Random(2)
    parts = ["<|endoftext|>", "\n", " ", "  ", "text", "é", "\t", "<|end", "|>", "a"]
    texts = ["text\n\n<|endoftext|>next", *("".join(draw.choices(parts, k=12)) for _ in range(3000))]
    for text, ids in zip(texts, encode(texts, definition)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_runs_encoded_together_have_the_ids_they_have_alone():
    from tabclass.llm.packing import _encoded, _tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer, _, _, separator = _tokenizer(file.read())
    draw = random.Random(3)
    runs = ["<", "<|", "|>", "endoftext", *("".join(draw.choices("ab<|>é\n", k=5)) for _ in range(500))]
    assert separator and list(_encoded(runs, tokenizer, separator)) == list(_encoded(runs, tokenizer, None))


def test_archives_with_other_records(spark, tmp_path):
    # Made-up records like those of public crawls: a DNS answer, a page with a wrong length, a request.
    def record(kind, content, block):
        return f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\nbody"
    dns = b"20240101\r\nexample.org. 300 IN A 192.0.2.1"
    (tmp_path / "a.warc").write_bytes(
        record("response", "text/dns", dns) + record("response", "application/http; msgtype=response", page)
        + record("response", "application/http", b"HTTP/1.1 204 No Content") + record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n")
    )
    register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r["payload_bytes"], bytes(r["payload"])) for r in rows] == [(len(dns), dns), (4, b"body"), (0, b""), (0, b"")]
