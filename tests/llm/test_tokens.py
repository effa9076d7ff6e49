"""Byte-pair coding against the published library, packing against its rules, archives by round trip."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm.byte_pair import BytePairCodec, decode_ids, encode_texts, vocabulary_path
from rollbook.llm.packing import pack_documents, plan_slots
from tests.llm.support import table_rows

ODD_TEXTS = [
    "", None, " ", "  two  spaces ", "it's we'll 'S", "ab\x1cc\x85d e", "½ ⅷ x² 10³ ٣٤", "😀 a😀b 👩‍👩‍👧", "<|endoftext|> in text<|endoftext|>",
    "é é ǅ ª _a_ __ 1_2", "\n\n a\r\n\tb \n", "a" * 3000, "漢字かな交じり文 ไทย हिन्दी", "​﻿ x", "ab1cd2 3e",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def texts_frame(spark, texts):
    return spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, ids string")


def test_codec_agrees_with_the_library(library):
    codec = BytePairCodec(vocabulary_path())
    for text in [*ODD_TEXTS, *(t for _, t in table_rows("documents", "doc_id", "text"))]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert codec.encode(text or "").tolist() == ids
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_encoding_and_decoding_round_trip(spark):
    encoded = encode_texts(texts_frame(spark, ODD_TEXTS), vocabulary_path())
    got = {r["id"]: r["text"] for r in decode_ids(encoded, vocabulary_path()).collect()}
    assert got == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_texts(texts_frame(spark, []), vocabulary_path()).collect() == []


@pytest.mark.parametrize("counts", [{}, {7: 5}, {1024: 3, 1: 10}, {600: 9, 400: 4, 30: 77, 24: 9, 1: 1}])
def test_plan_places_every_rank_once(counts):
    used = {}
    for length, first, end, sequence, each, offset in plan_slots(counts, 1024):
        for rank in range(first, end):
            step = rank - first
            begin = offset + step % each * length
            used.setdefault(sequence + step // each, []).append((begin, begin + length))
            counts = counts | {length: counts[length] - 1}
    assert not any(counts.values())
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 1024
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_packing_holds_every_token_once(spark, library):
    rows = [*ODD_TEXTS, *(t for _, t in table_rows("documents", "doc_id", "text"))]
    got = pack_documents(texts_frame(spark, rows), vocabulary_path()).collect()
    pieces, places = {}, {}
    for r in got:
        pieces.setdefault(r["id"], []).append((r["piece"], r["start"], r["length"], r["ids"]))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for i, text in enumerate(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i])
        assert [p[0] for p in own] == list(range(-(-len(ids) // 1024)))
        assert [x for p in own for x in p[3]] == ids
        assert all(p[2] == 1024 for p in own[1:])
        assert [p[1] for p in own] == list(np.cumsum([0, *(p[2] for p in own[:-1])]))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 1024
        assert all(sum(a) == b[0] for a, b in zip(own, own[1:], strict=False))
    total = sum(r["length"] for r in got)
    assert len(places) <= total / 1024 * 1.02 + 1


def test_packing_an_empty_table(spark):
    assert pack_documents(texts_frame(spark, []), vocabulary_path()).collect() == []


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_path("/some/folder") == os.path.join("/some/folder", "byte_bpe_50k.json")
