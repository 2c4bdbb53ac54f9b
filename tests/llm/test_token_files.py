import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.chunk_encoder import tokenizer_json
from ledgerline.llm.token_files import (BLOCK_IDS, LAYOUTS, decode_block, document_token_files, encode_block, read_token_files,
                                        write_token_files)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 60).flatmap(lambda bits: st.integers(0, (1 << bits) - 1)), max_size=300))
def test_words_decode_to_their_ids(ids):
    words = encode_block(np.array(ids, np.uint64))
    assert decode_block(words, len(ids)).tolist() == ids


def test_small_ids_share_a_word():
    assert len(encode_block(np.ones(600, np.uint64))) == 10
    assert len(encode_block(np.full(600, 30_000, np.uint64))) == 150


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 60).flatmap(lambda bits: st.integers(0, (1 << bits) - 1)), max_size=300))
def test_each_word_holds_as_many_ids_as_fit(ids):
    at = 0
    for word in encode_block(np.array(ids, np.uint64)).tolist():
        fitting = [i for i, (count, bits) in enumerate(LAYOUTS) if max(ids[at:at + count]) < 1 << bits]
        assert word & 15 == fitting[0]
        at += LAYOUTS[fitting[0]][0]


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip_of_odd_texts(spark, tmp_path):
    rows = [(5, None), (3, ""), (9, "  two  spaces \n\n and\tmore  "), (-4, "naïve 東京 🙂　x\x1fy \x85 z"), (7, "it's " * 40_000),
            (8, "a<|endoftext|> b"), (1, "x" * 3000), (2, " \n ")]
    df = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, n_tokens double")
    write_token_files(df, tokenizer_json("byte_bpe_50k.json"), str(tmp_path / "ids"))
    found = read_token_files(spark, str(tmp_path / "ids")).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found) == expected(rows)
    assert BLOCK_IDS < sum(r.n_tokens for r in found)


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(df, tokenizer_json("byte_bpe_50k.json"), str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


@pytest.mark.parametrize("folder", ["sf001"])
def test_given_documents(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = document_token_files(spark, tables).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)
