"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written in a usual form; these spans always count. People also write
such data in other ways, or beside other numbers that spoil a pattern. So generators with high recall propose
many overlapping spans, boosted trees score each by its format and context, and a threshold that was
calibrated for its kind decides.

The trees learn from the corpus itself: the strict spans of all documents are written in other ways where they stand,
or replaced by harmless numbers such as dates and prices. Whatever the generators propose in the rewritten
passage is an example, and so is what they propose elsewhere.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.boosting import BoostedTrees, by_kind, fit_by_kind
from ledgerline.operators.stage import materialize, temporary_copies
from ledgerline.tables import table_path

KINDS = ("email", "ip", "card", "phone")
#: How many harmless candidates in a thousand may pass the threshold.
HARMLESS_PER_THOUSAND = 1
LEAST_PRECISION, LEAST_EXAMPLES = 0.99, 20
#: Candidates whose features are held at a time.
SCORED_AT_ONCE = 20_000
CONTEXT = 40

# Possessive repeats keep every pattern linear in the text's length.
# Words without an address are matched, too, so that a search never starts in the middle of one.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")

# Numbers with anything usual between their digits; "at" and "dot" in all spellings.
_STRETCH = re.compile(r"[0-9](?:[ ().\-/\[\]]{0,3}[0-9])*+")
_AT = re.compile(r"[@＠]|(?<=[\s\[({<])(?:at|AT)(?=[\s\])}>])")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64}(?=\s?[\[({<]?\s?\Z)")
_DOMAIN = re.compile(r"\s?[\])}>]?\s?([A-Za-z0-9-]{1,63}(?:(?:\.|\s?[\[({]\s?(?:dot|DOT|\.)\s?[\])}]\s?|\s(?:dot|DOT)\s)[A-Za-z0-9-]{1,63}){1,4})")
_MOST_GROUPS = 8

# Words that announce each kind, and words that announce other numbers.
_CUES = {"email": re.compile(r"mail|contact|write|kontakt|correo|courriel", re.I), "ip": re.compile(r"\bip\b|host|server|address|adress", re.I),
         "card": re.compile(r"card|visa|master|amex|karte|tarjeta|carte", re.I), "phone": re.compile(r"phone|call|tel|fax|mobil|cell", re.I)}
_OTHER_NUMBERS = re.compile(r"version|section|page|isbn|order|invoice|date|price|total|number|\bno\b|\bid\b", re.I)


class Span(NamedTuple):
    start: int
    kind: str
    end: int


class Detector(NamedTuple):
    """For each kind that may have further spans: its trees, and the step of log-odds from which a span counts."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]


def _luhn(digits: str) -> bool:
    """The check digit of payment cards is right."""
    values = [int(d) for d in digits[::-1]]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _octet(digits: str) -> bool:
    short = digits.lstrip("0")
    return len(short) < 4 and int(short or "0") < 256


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start and kind. Spans of one kind never overlap."""
    out = []
    if "@" in text:
        out += [Span(m.start(), "email", m.end()) for m in _EMAIL.finditer(text) if m.group(1)]
    out += [Span(m.start(), "ip", m.end()) for m in _IP.finditer(text) if all(map(_octet, m.group().split(".")))]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start():
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append(Span(m.start(), "card", m.end()))
    if "+" in text:
        out += [Span(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15]
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> Iterator[Span]:
    """Every span that may be personal data in some spelling; they overlap."""
    for stretch in _STRETCH.finditer(text):
        if stretch.end() - stretch.start() < 7:
            continue
        groups = [m.span() for m in _DIGITS.finditer(text, *stretch.span())]
        for i in range(len(groups)):
            digits = 0
            for j in range(i, min(len(groups), i + _MOST_GROUPS)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                start, end = groups[i][0], groups[j][1]
                if j == i + 3 and all(_octet(text[a:b]) for a, b in groups[i:j + 1]):
                    yield Span(start, "ip", end)
                if digits >= 12:
                    yield Span(start, "card", end)
                if 7 <= digits <= 15:
                    while start and text[start - 1] in "+(":
                        start -= 1
                    yield Span(start, "phone", end)
    for at in _AT.finditer(text):
        low = max(0, at.start() - 70)
        name, domain = _BEFORE_AT.search(text[low:at.start()]), _DOMAIN.match(text, at.end())
        if name and domain:
            yield Span(low + name.start(), "email", domain.end())


def features(text: str, span: Span) -> list[float]:
    """A candidate's format and context as numbers."""
    own, before, after = text[span.start:span.end], text[max(0, span.start - CONTEXT):span.start], text[span.end:span.end + 3]
    groups = _DIGITS.findall(own)
    sizes, digits = [len(g) for g in groups] or [0], "".join(groups)

    def side(char: str) -> int:
        return 0 if not char or char == "\n" else 1 if char == " " else 2 if char.isalpha() else 3 if char.isdigit() else 4

    return [len(own), len(digits), len(groups), min(sizes), max(sizes), sizes[0], sizes[-1], int(digits[:1] or 0), int(digits[:2] or 0), _luhn(digits), own[0] == "+", own[0] == "(",
            own.count("."), own.count("-"), own.count(" "), own.count("/"), own.count("(") + own.count("["), "@" in own, len(re.split(r"[\s.\])}]+", own)[-1]),
            side(before[-1:]), side(after[:1]), any(c.isdigit() for c in before[-3:]), any(c.isdigit() for c in after), bool(_CUES[span.kind].search(before)),
            bool(_OTHER_NUMBERS.search(before)), before[-1:] in {"$", "€", "#", "="}]


def _rewritten(kind: str, span: str, dice: random.Random) -> tuple[str, str, str]:
    """A strict span in another spelling: text put before it, the span, text put after it."""
    digits = "".join(_DIGITS.findall(span))
    beside = dice.choice([("", ""), (f"{dice.randrange(1, 99)} ", ""), ("", f" {dice.randrange(1, 99)}")])
    if kind == "email":
        at, dot = dice.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" [at] ", ".")])
        name, domain = span.split("@")
        return "", name + at + domain.replace(".", dot), ""
    if kind == "ip":
        return "", span.replace(".", dice.choice(["[.]", " . ", "(.)"])), ""
    if kind == "card":
        joint = dice.choice(["", " ", "-", ".", "/", " - "])
        return beside[0], joint.join(digits[i:i + 4] for i in range(0, len(digits), 4)), beside[1]
    own = digits[-10:]
    shape = dice.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}) {} {}", "{}/{}-{}"])
    return beside[0], shape.format(own[:-7], own[-7:-4], own[-4:]), beside[1]


def _harmless(dice: random.Random) -> str:
    """A number that names no one: a date, time, price, version, book or order number."""
    r = dice.randrange
    return dice.choice([
        f"{r(1900, 2100)}-{r(1, 13):02}-{r(1, 29):02}", f"{r(1, 29):02}.{r(1, 13):02}.{r(1900, 2100)}", f"{r(1, 13)}/{r(1, 29)}/{r(1900, 2100)}",
        f"{r(1900, 2100)}-{r(1, 13):02}-{r(1, 29):02} {r(24):02}.{r(60):02}", f"{r(1900, 2100)}{r(1, 13):02}{r(1, 29):02}", f"{r(1900, 2000)}-{r(2000, 2100)}",
        f"{r(1, 999)}.{r(1000):03}.{r(1000):03}", f"{r(1, 999)} {r(1000):03} {r(1000):03}", f"{r(1, 20)}.{r(30)}.{r(2000, 99999)}",
        f"978-{r(10)}-{r(100, 1000)}-{r(10000, 100000)}-{r(10)}", str(r(10 ** 6, 10 ** 15)), str(r(10 ** 12, 10 ** 19))])


class Spans:
    """Finds whether a span overlaps any of those given, ordered by start."""

    def __init__(self, spans: list[Span]):
        self.starts = [s.start for s in spans]
        self.reach = list(accumulate((s.end for s in spans), max))

    def overlap(self, span: Span) -> bool:
        before = bisect_left(self.starts, span.end)
        return before > 0 and self.reach[before - 1] > span.start


def examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and features of what the generators propose in a text and in its rewritten passages."""
    strict = strict_spans(text)
    taken = Spans(strict)
    for span in candidates(text):
        if not taken.overlap(span):
            yield span.kind, 0, features(text, span)
    for i, (start, kind, end) in enumerate(strict):
        dice = random.Random(crc32(f"{i} {text[start:end]}".encode()))
        left, right = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        for personal, (before, own, after) in ((True, _rewritten(kind, text[start:end], dice)), (False, ("", _harmless(dice), ""))):
            passage, begin = left + before + own + after + right, len(left + before)
            for span in candidates(passage):
                if span.end > len(left) and span.start < len(passage) - len(right):
                    yield span.kind, int(personal and span == (begin, kind, begin + len(own))), features(passage, span)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column("text"):
            found = ((crc32(text.as_py().encode()) % 4, *x) for x in examples(text.as_py()))
            while part := list(islice(found, SCORED_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part, strict=True), (pa.int32(), pa.string(), pa.int32(), pa.list_(pa.float64())), strict=True)],
                                                 ["part", "kind", "label", "features"])


def _steps(odds: np.ndarray) -> np.ndarray:
    """Log-odds in whole hundredths: few enough to count all examples by them."""
    return np.floor(100 * odds)


def _scored(trees: dict[str, BoostedTrees]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, x, y in by_kind(batches):
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(y)), pa.array(_steps(trees[kind].odds(x))), pa.array(y)], ["kind", "step", "label"])

    return run


def fit_detector(documents: DataFrame) -> Detector:
    """Learn to tell personal data in unusual spelling from other numbers and words.

    ``documents`` needs ``text``. All different examples from all documents are used; those of a quarter of the texts
    set the thresholds. A kind with too few examples gets none, and has only its strict spans.
    """
    texts = documents.where(F.col("text").rlike("[0-9@]")).select("text")
    with temporary_copies(documents.sparkSession):
        found = materialize(texts.mapInArrow(_examples, "part int, kind string, label int, features array<double>").distinct(), "span-examples")
        held_out = F.col("part") == 0
        personal = found.where("label = 1").groupBy("kind").agg(F.count_if(held_out).alias("held_out"), F.count_if(~held_out).alias("learned"))
        kinds = [r.kind for r in personal.collect() if min(r.held_out, r.learned) >= LEAST_EXAMPLES]
        found = found.where(F.col("kind").isin(kinds))
        trees = fit_by_kind(found.where(~held_out))
        steps = (found.where(held_out).mapInArrow(_scored(trees), "kind string, step double, label int")
                 .groupBy("kind", "step").agg(F.count_if(F.col("label") == 1).alias("right"), F.count_if(F.col("label") == 0).alias("wrong")).toPandas())
    thresholds = {}
    for kind in trees:
        own = steps[steps["kind"] == kind].sort_values("step", ascending=False)
        right, wrong = own["right"].cumsum(), own["wrong"].cumsum()
        fine = (1000 * wrong <= HARMLESS_PER_THOUSAND * own["wrong"].sum()) & (right >= LEAST_PRECISION * (right + wrong))
        thresholds[kind] = float(own["step"][fine].min()) if fine.any() else np.inf
    return Detector(trees, thresholds)


def _likely(found: Iterator[tuple[int, str, Span]], detector: Detector) -> Iterator[tuple[int, Span, float]]:
    """The candidates whose log-odds reach their kind's threshold."""
    while part := list(islice(found, SCORED_AT_ONCE)):
        values, kinds = np.array([features(text, span) for _, text, span in part]), np.array([span.kind for *_, span in part])
        for kind, trees in detector.trees.items():
            own = np.flatnonzero(kinds == kind)
            odds = trees.odds(values[own])
            for i in np.flatnonzero(_steps(odds) >= detector.thresholds[kind]):
                yield part[own[i]][0], part[own[i]][2], float(odds[i])


def find_spans(texts: list[str], detector: Detector) -> list[tuple[list[Span], list[Span]]]:
    """Each text's strict spans, and the further ones that the trees accept, best first where they overlap."""
    strict = [strict_spans(text) for text in texts]

    def proposed() -> Iterator[tuple[int, str, Span]]:
        for row, text in enumerate(texts):
            taken = Spans(strict[row])
            yield from ((row, text, span) for span in candidates(text) if not taken.overlap(span))

    added: dict[int, list[Span]] = {}
    for row, span, _ in sorted(_likely(proposed(), detector), key=lambda x: (x[0], -x[2], x[1].start - x[1].end, x[1])):
        own = added.setdefault(row, [])
        place = bisect_left(own, span)
        if (place == 0 or own[place - 1].end <= span.start) and (place == len(own) or span.end <= own[place].start):
            own.insert(place, span)
    return [(spans, added.get(row, [])) for row, spans in enumerate(strict)]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def add_personal_data(documents: DataFrame, detector: Detector, strict: str = "strict_spans", further: str = "further_spans") -> DataFrame:
    """Add two columns: the spans that the strict patterns find, and those that the trees add.

    A span has its ``kind``, ``start`` and ``end`` in characters, end exclusive; spans are ordered by start, then by kind.
    Null and empty texts have none. All other columns stay, but for those of the new names, which are replaced. Repeated rows get equal spans.
    """
    kept = documents.drop(strict, further)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = find_spans([text or "" for text in batch.column("text").to_pylist()], detector)
            new = [pa.array([[{"kind": s.kind, "start": s.start, "end": s.end} for s in row[i]] for row in rows], to_arrow_type(SPANS)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, strict, further])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(strict, SPANS), T.StructField(further, SPANS)]))


def _written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: strict spans counted by kind and as a digest, and all spans as text."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = add_personal_data(documents, fit_detector(documents)).drop("text")
    kinds = F.col("strict_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    place = F.array(*map(F.lit, KINDS))
    keyed = F.transform(F.concat("strict_spans", "further_spans"), lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))
    every = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strict_spans")), 256).alias("base_sha256"), _written(every).alias("spans"))
