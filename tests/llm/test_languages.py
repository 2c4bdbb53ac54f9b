import zlib
from collections import Counter

import numpy as np

from ledgerline.llm.languages import PROFILE_RUNS, UNKNOWN, Profiles, add_language, document_languages, learn_profiles, letter_runs, most_frequent


def plain_runs(text):
    """Runs of one to three letters by slicing, a border on both sides of each word."""
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    runs = Counter()
    joined = f" {' '.join(words)} "
    for size in (1, 2, 3):
        for i in range(len(joined) - size + 1):
            run = joined[i:i + size]
            if run.strip() and not (size == 3 and run[1] == " "):
                runs[run] += 1
    return runs


def code(run):
    codes = [0 if c == " " else ord(c) for c in run]
    return sum(c << 21 * (len(codes) - 1 - i) for i, c in enumerate(codes)) | (0, 0, 1 << 62, 1 << 63)[len(codes)]


def test_runs_and_distance_equal_plain_counting():
    text = "Ärger, the THE 3 cats -- été's a"
    runs, counts = letter_runs(text)
    expected = {code(run): n for run, n in plain_runs(text).items()}
    assert dict(zip(runs.tolist(), counts.tolist(), strict=True)) == expected
    profiles = {"a": most_frequent(*letter_runs("the cat sat on the mat")), "b": most_frequent(*letter_runs("der ärger des katers"))}
    own = most_frequent(runs, counts).tolist()
    distance = {}
    for language, profile in profiles.items():
        place = {run: i for i, run in enumerate(profile.tolist())}
        distance[language] = sum(abs(place[run] - i) if run in place else PROFILE_RUNS for i, run in enumerate(own))
    best = min(distance, key=distance.get)
    found, score = Profiles(profiles).closest(text)
    assert found == best and np.isclose(score, 1 - distance[best] / (PROFILE_RUNS * len(own)))


def test_held_out_documents_are_recognized(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows if r.held_out]) > 0.97


def test_odd_tables(spark):
    df = spark.createDataFrame(
        [(1, None, "en", 1.0), (2, "", "en", 1.0), (3, "12 + 3!", None, 1.0), (4, "the cat and the dog", "en", 1.0), (4, "the cat and the dog", "en", 1.0),
         (5, "der hund und die katze", "de", 1.0), (6, "der " * 200_000, "de", 1.0), (None, "the end", None, 1.0)],
        "doc_id long, text string, lang string, lang_score double")
    found = sorted((r.doc_id or 0, r.lang_pred, r.lang_score > 0) for r in add_language(df, learn_profiles(df)).collect())
    assert found == [(0, "en", True), (1, UNKNOWN, False), (2, UNKNOWN, False), (3, UNKNOWN, False), (4, "en", True), (4, "en", True),
                     (5, "de", True), (6, "de", True)]
    nothing = df.limit(0)
    assert add_language(nothing, learn_profiles(nothing)).count() == 0
    assert {r.lang_pred for r in add_language(df, learn_profiles(nothing)).collect()} == {UNKNOWN}
