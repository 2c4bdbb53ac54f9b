import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.chunk_encoder import tokenizer_json
from ledgerline.llm.lexicon import Transducer, build_transducer, encode_documents, frequent_words, transducer_bytes


def library_results(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


@settings(deadline=None, max_examples=50)
@given(words=st.dictionaries(st.text("abcé", max_size=6), st.lists(st.integers(0, 9), max_size=3), max_size=40),
       others=st.lists(st.text("abcé", max_size=7), max_size=20))
def test_transducer_gives_each_word_its_ids(tmp_path_factory, words, others):
    path = tmp_path_factory.mktemp("lexicon") / "file"
    path.write_bytes(transducer_bytes(build_transducer(words)))
    asked = [*words, *others]
    expected = [np.array(words[w], "<u4").tobytes() if w and w in words else None for w in asked]
    assert Transducer(str(path)).look_up(asked) == expected


def test_endings_are_shared():
    words = {f"{start}ing": [i] for i, start in enumerate("abcdefgh")}
    assert len(build_transducer(words)["final"]) == 5


def test_texts_encode_as_by_the_library(spark, sf001):
    odd = [None, "", " \n", "Hello  wörld's Ωσς ΑΣ", "x\x1cy\x85z Ä é İstanbul ǅ ﬁ 東京🙂 ½ ٣ ᾳ", "don't'll 12345 !!! ...",
           "<|endoftext|> a<|startoftext|>b", "<|endoftext|>", "a" * 3000, "xkcdqwertz" * 20_000, "the " * 100_000, "́ start", "K Å"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    df = spark.createDataFrame([(i, t, b"", "x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary, decoded string")
    found = sorted(encode_documents(df, tokenizer_json("word_bpe_49k.json"), lexicon_words=500).collect())
    for row, text, (ids, decoded) in zip(found, texts, library_results(texts), strict=True):
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.decoded) == (ids, decoded), text


def test_frequent_words_and_empty_table(spark):
    vocabulary = tokenizer_json("word_bpe_49k.json")
    df = spark.createDataFrame([("b B a!",), ("a c",), (None,)], "text string")
    assert frequent_words(df, vocabulary, 1) == []
    assert frequent_words(df, vocabulary, 3) == ["a", "b"]
    assert frequent_words(df, vocabulary, 4) == ["!", "a", "b", "c"]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
