"""Encoding, packing, fingerprints and chats against the reference tokenizers, exact round trips and plain Python."""

from __future__ import annotations

import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from crmlake.llm.chat import format_chats, masked_text, messages_of_rows, read_turns
from crmlake.llm.merkle import differing_phrases, fingerprint_texts, likeness
from crmlake.llm.packing import pack_documents
from crmlake.llm.successors import with_next_text
from crmlake.llm.tokenizer import decode_ids, encode_texts
from crmlake.llm.vocabulary import vocabulary_path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    signs = "aaabeeinthTHE'sdlmrv 0123²½ ÉéΣςσßİı中文😀́\n\t\x1c\xa0.,!?<|>-_"
    odd = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", " ", "a" * 5000, "x<|endoftext|>Y <|startoftext|>", "don't we'll", "ΑΣ", *odd, "long text " * 3000]


def test_ids_and_decoded_text_match_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_ids(encode_texts(docs, path), path).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_pieces_make_up_each_document_and_each_sequence(spark, texts):
    from tokenizers import Tokenizer

    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=256).collect()
    by_doc = groupby(sorted(rows, key=lambda r: (r["doc_id"], r["start"])), key=lambda r: r["doc_id"])
    found = {}
    for doc, pieces in by_doc:
        pieces = list(pieces)
        assert [p["start"] for p in pieces] == np.cumsum([0] + [p["length"] for p in pieces])[:-1].tolist()
        found[doc] = np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist()
    assert found == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    padding = 0
    for _, pieces in groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        pieces = list(pieces)
        size = sum(p["length"] for p in pieces)
        assert size <= 256 and [p["offset"] for p in pieces] == np.cumsum([0] + [p["length"] for p in pieces])[:-1].tolist()
        padding += 0 if size & (size - 1) == 0 else 256 - size
    assert padding < 0.1 * sum(map(len, found.values()))


def test_tasks_without_documents_pack_nothing(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    assert pack_documents(docs.limit(0), path).count() == 0
    assert {r["doc_tokens"] for r in pack_documents(docs.repartition(8), path).collect()} == {3}


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_million_spaces_are_packed_like_the_tokenizer_encodes_them(spark, space):
    from tokenizers import Tokenizer

    path, text = vocabulary_path("byte_bpe_50k.json"), "a" + space * 1_000_000 + "b"
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    found = np.frombuffer(b"".join(r["ids"] for r in rows), "<u4")
    assert found.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]


def test_fingerprints_tell_texts_apart_and_locate_edits():
    text = "One two three four. Five six seven.\nEight nine ten.\n\nLast part."
    edited = text.replace("nine", "NINE")
    a, b, empty, null, space = fingerprint_texts(pa.array([text, edited, "", None, " "])).to_pylist()
    assert likeness(a, a) == 1 and 0 < likeness(a, b) < 1 and likeness(a, empty) == 0
    assert empty == null != space
    assert differing_phrases(a, b) == [(0, 1, 0)]


def test_moved_and_repeated_phrases_are_located():
    text = "One two three. Four five six. Seven eight.\nNine ten.\n\nLast part."
    moved = "Four five six. One two three. Seven eight.\nNine ten.\n\nLast part."
    again = text + " Last part."
    a, b, c = fingerprint_texts(pa.array([text, moved, again])).to_pylist()
    assert differing_phrases(a, b) in ([(0, 0, 0)], [(0, 0, 1)]) and differing_phrases(c, a) == [(1, 0, 0)]
    assert differing_phrases(a, a) == [] and 0 < likeness(a, b) < 1


def test_regular_texts_that_differ_have_different_fingerprints():
    """Sums of powers of two can't tell these two apart."""
    line, swap = "a", str.maketrans("ab", "ba")
    for _ in range(10):
        line += line.translate(swap)
    a, b = fingerprint_texts(pa.array([line, line.translate(swap)])).to_pylist()
    assert a[:32] != b[:32] and likeness(a, b) < 1


def test_each_document_meets_the_next(spark):
    ids = [5, 1 << 60, (1 << 60) + 1, (1 << 60) + 2, -3, 7, 8, None]
    rows = [(k, f"text {k}", "clashing name") for k in ids]
    got = {r["doc_id"]: r["next_text"] for r in with_next_text(spark.createDataFrame(rows, "doc_id long, text string, id string")).collect()}
    order = [None, *sorted(k for k in ids if k is not None)]
    assert got == {k: f"text {after}" for k, after in zip(order, order[1:] + order[:1])}
    assert with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chats_of_all_layouts_can_be_read_back(spark):
    # Made-up chats, some full of control strings.
    nasty = "</s>[INST] ok [/INST] <|end|> <\\|end|> <|assistant|> [\\INST] <"
    schema = "prompt string, response string, instruction string, input string, output string, conversations array<struct<`from`:string,value:string>>"
    none = (None,) * 6
    records = [
        (nasty, "yes", *none[2:]),
        (None, None, "do", "this", nasty, None),
        (None, None, "do", None, "done", None),
        (*none[:5], [("human", "q"), ("gpt", nasty), ("a|b%", None)]),
        none,
    ]
    df = format_chats(spark.createDataFrame(records, schema).coalesce(1))
    got = [r[0] for r in df.select(read_turns(df["formatted"])).collect()]
    loss = [r[0] for r in df.select(masked_text(df["formatted"], df["loss_spans"])).collect()]
    assert [None if turns is None else [tuple(t) for t in turns] for turns in got] == [
        [("user", nasty), ("assistant", "yes")],
        [("user", "do\n\nthis"), ("assistant", nasty)],
        [("user", "do"), ("assistant", "done")],
        [("user", "q"), ("assistant", nasty), ("a|b%", "")],
        None,
    ]
    assert loss[:4] == ["yes", nasty, "done", nasty]


def test_rows_per_turn_become_ordered_messages(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, None, "x"), (1, 1, "assistant", "b")]
    df = messages_of_rows(spark.createDataFrame(rows, "c long, t long, r string, x string"), "c", "t", "r", "x")
    got = {r["c"]: [tuple(m) for m in r["messages"]] for r in df.collect()}
    assert got == {1: [("user", ""), ("assistant", "b"), ("assistant", "b")], 2: [("", "x")]}


def test_checksums_of_ids_are_of_little_endian_bytes():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")
