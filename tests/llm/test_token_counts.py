import os
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import token_counts
from ledgerline.llm.chunk_encoder import library_encoder, tokenizer_json
from ledgerline.llm.token_counts import apply_edit, build_sums, count_tokens, cut, edit_tokens


@lru_cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_count(text):
    return len(tokenizer().encode(text, add_special_tokens=False).ids)


WORDING = st.text("ab '\n.é1", max_size=60)


@settings(deadline=None, max_examples=150)
@given(text=WORDING, edits=st.lists(st.tuples(st.integers(0, 70), st.integers(0, 20), WORDING), max_size=5))
def test_edited_trees_equal_whole_counts(text, edits):
    token_counts.SEGMENT, usual = 5, token_counts.SEGMENT
    try:
        encoder = library_encoder(tokenizer_json("byte_bpe_50k.json"))
        parts = cut(text)
        assert "".join(parts) == text
        chars, sums = [len(p) for p in parts], build_sums([len(x) // 4 for x in encoder.encode(parts)])
        sums = sums if len(parts) > 1 else [0, sums[-1]]
        for start, removed, inserted in edits:
            at = min(start, len(text))
            expected = text[:at] + inserted + text[at + removed:]
            text, _ = apply_edit(encoder, text, chars, sums, start, removed, inserted)
            assert text == expected and sum(chars) == len(text) and sums[1] == plain_count(text)
    finally:
        token_counts.SEGMENT = usual


def test_tables_with_odd_rows(spark):
    vocabulary = tokenizer_json("byte_bpe_50k.json")
    long_text = "some words, and more of them. " * 20_000
    df = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (None, long_text, 0)], "doc_id long, text string, edits int")
    trees = count_tokens(df, vocabulary)
    assert sorted(r.token_sums[1] for r in trees.collect()) == [0, 0, 0, plain_count(long_text)]
    edits = "array(named_struct('start', 300000L, 'removed', 7L, 'inserted', 'xyz'), NULL, named_struct('start', -5L, 'removed', NULL, 'inserted', NULL))"
    rows = edit_tokens(trees.selectExpr("*", f"{edits} AS edits"), vocabulary).collect()
    assert sorted(r.token_sums[1] for r in rows) == sorted([plain_count("xyz")] * 3 + [plain_count(long_text[:300_000] + "xyz" + long_text[300_007:])])
    assert max(r.encoded_chars for r in rows) < 5000
    assert edit_tokens(trees.limit(0).selectExpr("*", f"{edits} AS edits"), vocabulary).count() == 0
