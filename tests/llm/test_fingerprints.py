import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.fingerprints import add_fingerprints, add_likeness, combine, fingerprint_texts, likeness


def prints(*texts):
    return fingerprint_texts(pa.array(texts, pa.string()))


def test_order_of_paragraphs_plays_no_part_but_everything_else_does():
    texts = ["one two three four\nfive six\n\nseven", "seven\none two three four\n\nfive six", "one two three four\nfive six\nseven",
             "one two three four\nfive six\n\nSeven", "five six\n\nseven", "", None, "\n", "é\nü", "ü\né", "ab\nab", "ab"]
    found = prints(*texts)
    groups = [found.index(x) for x in found]
    assert groups == [0, 0, 2, 3, 4, 5, 5, 7, 8, 8, 10, 11]
    assert found == [prints(t)[0] for t in texts]


def test_paragraphs_can_be_added_and_removed():
    base, more = "a b c d\ne f g\nh", "x y z w\nh"
    assert combine(prints(base), prints(more)) == prints(f"{more}\n{base}")
    assert combine(prints(f"{more}\n{base}"), prints(more), remove=True) == prints(base)


def test_likeness_follows_shared_wording():
    rng = np.random.default_rng(3)
    one, two = (" ".join(f"w{x}" for x in rng.integers(0, 10**6, 600)) for _ in range(2))
    words = one.split()
    edited = " ".join(words[:400] + two.split()[:200])
    near, far, same = likeness(prints(one, one, one), prints(edited, two, one))
    assert 0.5 < near < 0.85 and far < 0.25 and same == 1
    assert likeness(prints("", "", "a"), prints(None, "a", "")).tolist() == [1, 0, 0]


def thue_morse(size, letters="ab"):
    """Two texts of equal length whose sums agree under every polynomial hash with an odd base modulo 2**64."""
    one = [letters[bin(i).count("1") % 2] for i in range(size)]
    return "".join(one), "".join(letters[1 - letters.index(x)] for x in one)


@pytest.mark.parametrize("size", [1024, 2048, 1 << 17])
def test_texts_that_fool_polynomial_hashes_are_told_apart(size):
    one, two = thue_morse(size)
    found = prints(one, two, f"x {one}", f"x {two}", one + one, one + two)
    assert len(set(found)) == 6
    assert len({x[:8] for x in found}) == 6


def test_likeness_without_white_space():
    letters = np.random.default_rng(4).integers(0x4E00, 0x9000, (2, 60_000))
    one, two = ("".join(map(chr, x)) for x in letters)
    near, far = likeness(prints(one, one), prints(one[:40_000] + two[:20_000], two))
    assert 0.5 < near < 0.85 and far < 0.25


def by_paragraphs(text):
    """The exact lanes of a text, paragraph by paragraph."""
    lanes = sum(np.frombuffer(prints(p)[0][:32], "<u8") for p in text.split("\n"))
    return lanes.astype("<u8").tobytes()


def test_fingerprint_is_the_sum_of_its_paragraphs(sf001, spark):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()]
    for text, found in zip(texts, prints(*texts), strict=True):
        assert found[:32] == by_paragraphs(text)


def test_likeness_of_a_text_that_repeats_one_word_very_often():
    text = "long " * 300_000
    edited = text[:1_000_000] + "another ending of this text"
    assert likeness(prints(text), prints(edited))[0] > 0.99
    assert likeness(prints(text), combine(prints(text), prints(text)))[0] > 0.99


def test_tables_with_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "long " * 300_000, "y")], "doc_id long, text string, near string")
    found = add_likeness(add_fingerprints(df, {"print": "text"}), {"near": ("print", "print")}).collect()
    assert [r.near for r in found] == [1, 1, 1]
    assert add_fingerprints(df.limit(0), {"print": "text"}).count() == 0
