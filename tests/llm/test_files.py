"""Token files, packed sequences and web archives: exact round trips on made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadline.llm import id_files, packing, tokens, warc

TEXTS = [(5, "Plain words, twice: plain words."), (2, None), (9, ""), (1, "  two  spaces \n\n and | bars|x "), (3, "ünï  x\n y"),
         (3, "ünï  x\n y"), (None, "<|endoftext|> as text"), (4, "long words " * 3000), (7, " lead"), (8, "tail ")]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    return path, lambda text: plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files(spark, name, monkeypatch):
    monkeypatch.setattr(id_files, "BLOCK", 1000)
    path, encode = tokenizer(name)
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, ids string")
    found = id_files.read_corpus(id_files.write_corpus(docs, path, end_id=1)).orderBy("start").collect()
    at, ids = 0, [r["doc_id"] for r in found]
    assert ids == [None, 1, 2, 3, 3, 4, 5, 7, 8, 9]
    texts = dict(TEXTS)
    for r in found:
        expected = [*encode(texts[r["doc_id"]]), 1]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (at, len(expected), expected)
        at += len(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_quoted_special_tokens(name):
    path, encode = tokenizer(name)
    # Made up for the test: texts that quote the tokenizers' special tokens.
    texts = ["see <|endoftext|> here", "see<|endoftext|>here", "<|endoftext|>", "a <|EndOfText|> b", "<|startoftext|> a|b <|endoftext|>",
             "x  <|endoftext|>\n<|endoftext|> y", "plain <| words |>", None]
    found = tokens.WordEncoder(path)(pa.array(texts))
    assert [ids.tolist() for ids in found] == [encode(text) for text in texts]
    assert len(found[0]) == {"word_bpe_49k.json": 3, "byte_bpe_50k.json": 4}[name]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_marks_behind_letters(name):
    path, encode = tokenizer(name)
    rng = random.Random(5)
    texts = ["".join(rng.choice("abéÉß.,'st!|-_ 1²İý\u0338\u0301<=☺&字\tµD") for _ in range(rng.randrange(30))) for _ in range(3000)]
    found = tokens.WordEncoder(path)(pa.array(texts))
    assert [ids.tolist() for ids in found] == [encode(text) for text in texts]


def test_words_with_different_marks_are_encoded_once(monkeypatch):
    encoder, seen = tokens.WordEncoder(tokenizer("word_bpe_49k.json")[0]), []
    words = encoder._words
    monkeypatch.setattr(encoder, "_words", lambda some, lead: seen.extend(some) or words(some, lead))
    encoder(pa.array(["word, Word. word", "word! it's"]))
    assert sorted(seen) == ["!", ",", ".", "it's", "word"]


def test_packing(spark):
    path, encode = tokenizer("byte_bpe_50k.json")
    rng = random.Random(1)
    rows = [(i, " ".join(["word"] * rng.randrange(1, 150))) for i in range(100, 400)] + [t for t in TEXTS if t[0] != 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = packing.pack_documents(docs, path, length=128).collect()
    pieces, room = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        room[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in rows:
        got = sorted(pieces[doc_id])
        whole = [i for _, _, ids in got for i in ids]
        assert whole == [*encode(text), 0]
        assert len(got) == -(-len(whole) // 128) and all(len(ids) == 128 for _, _, ids in got[1:])
    for places in room.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(room) <= 1.03 * sum(r["length"] for r in found) / 128 + 1


def test_fullest_sequence_closes_first():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (7, 6, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert [bins.place(n) for n in (2, 3, 2)] == [(0, 7), (1, 6), (3, 0)]


def test_web_archive(spark):
    rows = [(3, "http://a/ b?q=é", "<p>same</p>"), (1, "http://b", "<p>same</p>"), (7, None, "<p>sämé</p>"), (8, "u", None),
            (9, "u", ""), (None, "u", "<p>same</p>"), (7, None, "<p>sämé</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, sha1 string")
    index = warc.write_archives(pages)
    found = {(r["page_id"], r["record_type"], r["payload_bytes"], r["refers_to"], None if r["payload"] is None else r["payload"].decode())
             for r in warc.read_records(index).collect()}
    same = "<p>same</p>"
    assert found == {(1, "response", 11, None, same), (3, "revisit", 11, 1, None), (None, "revisit", 11, 1, None),
                     (7, "response", 13, None, "<p>sämé</p>"), (8, "response", 0, None, ""), (9, "revisit", 0, 8, None)}
    assert warc.read_records(index.where("page_id = 7")).count() == 2


def test_joined_reads():
    places = [(0, 10), (10, 5), (warc.GAP + 15, 5), (3 * warc.GAP, 1)]
    assert [(a, n, len(m)) for a, n, m in warc.joined_reads(places)] == [(0, warc.GAP + 20, 3), (3 * warc.GAP, 1, 1)]
