import os

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.chunk_encoder import tokenizer_json
from ledgerline.llm.packing import pack_documents, packed_documents

SCHEMA = "doc_id long, text string, start string, sequence_id int"


def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def check(pieces, rows, size):
    """Every id lies in one piece, and sequences have no gap and no more than ``size`` ids."""
    parts, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        parts.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for (doc_id, _), ids in zip(rows, library_ids([t for _, t in rows]), strict=True):
        own = sorted(parts[doc_id])
        assert [x for _, part, _ in own for x in part] == ids
        assert all(total == len(ids) for _, _, total in own)
    fills = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= size
        fills.append(at)
    return fills


def test_every_id_is_packed_once(spark):
    rng = np.random.default_rng(1)
    words = ["Apple", "pear's", "12345", "Zwölf", "ΑΣ", "!!!", "don't", "\x1c", "é", "a b"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "tail " * 5000), (1004, "<|endoftext|> x <|endoftext|>")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    pieces = pack_documents(df, tokenizer_json("word_bpe_49k.json"), size=128, windows=4).collect()
    fills = check(pieces, rows, 128)
    assert sum(fills) > 0.93 * 128 * len(fills)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json("word_bpe_49k.json")).count() == 0


def test_given_documents_have_little_padding(spark, sf001):
    pieces = packed_documents(spark, sf001).toPandas()
    fills = pieces.groupby("sequence_id").length.sum()
    assert fills.max() == 4096
    assert fills.sum() > 0.99 * 4096 * len(fills)
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
