import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import chunk_encoder
from ledgerline.llm.chunk_encoder import BYTE_LEVEL_WORDS, byte_level_words, id_bytes, library_encoder, tokenizer_json

PARTS = ["a", "s", "t", "re", "ve", "ll", "'", "'", " ", " ", "\n", "\t", "1", "²", "é", "東", "🙂", "!", "_", "\0", "\x1c", "\x85", "　", "́"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=20).map("".join), min_size=1, max_size=5))
def test_texts_cut_at_once_have_the_words_of_the_pattern(texts):
    words, ends = byte_level_words(texts)
    expected = [(word, end) for text in texts for word, end in [*((w, False) for w in regex.findall(BYTE_LEVEL_WORDS, text)), ("\0", True)]]
    assert list(zip(words.to_pylist(), ends.tolist(), strict=True)) == expected


def test_long_runs_have_the_ids_of_the_library(monkeypatch):
    monkeypatch.setattr(chunk_encoder, "CACHE_WORDS", 20)  # words are forgotten and met again
    vocabulary = tokenizer_json("byte_bpe_50k.json")
    encoder, tokenizer = library_encoder(vocabulary), Tokenizer.from_str(vocabulary)
    for i in range(4):
        texts = [None, f"it's  item {i} of\n\n many, naïve 東京 " * 300, "", "y" * 150, "a<|endoftext|> b", f" word{i} " * 100]
        assert encoder.encode(texts) == [id_bytes(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
