"""Scrubbing measured on reviewed texts, against a plain count character by character."""

from collections import Counter

import pytest

import bruteforce as bf
from veilkit.operators.review import scrub_quality
from veilkit.operators.scrub import NameIndex
from veilkit.plans import jobs


def plain_quality(rows, names):
    finders = [bf.email_finder, bf.phone_finder, bf.known_finder(names), bf.new_name_finder]
    counts, harmless = {}, 0
    for text, marked in rows:
        if marked is None:
            continue
        text = text or ""
        spans, at = [], 0
        for p in [] if bf.blank(text) else bf.pieces(text, finders):
            size = len(p if isinstance(p, str) else p[2])
            spans += [] if isinstance(p, str) else [set(range(at, at + size))]
            at += size
        replaced, touched = set().union(*spans), set()
        for begin, length, label in {tuple(e) for e in marked if e}:
            if None in (begin, length, label) or begin < 0 or length < 1 or begin + length > len(text):
                continue
            own = set(range(begin, begin + length))
            touched |= own
            kind = "removed" if own <= replaced else "partly" if own & replaced else "missed"
            counts.setdefault(label, Counter()).update(["entities", kind])
        harmless += sum(not s & touched for s in spans)
    return {label: (c["entities"], c["removed"], c["partly"], c["missed"]) for label, c in counts.items()} | {
        None: (harmless, None, None, None)}


def result(df):
    rows = df.collect()
    found = {r.label: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_equals_a_plain_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    names = [r.name for r in jobs.anonymizer(spark, root).dictionary().collect()]
    rows = spark.read.parquet(f"{root}/annotated_texts.parquet").select("text", "entities").collect()
    assert result(jobs.scrub_quality_report(spark, root)) == plain_quality(rows, names)


def test_odd_entities_and_texts(spark, sf0001):
    # made-up texts and marks
    text = "\N{GRINNING FACE} Ana Sousa writes to ana@x.example, Rui Costa"
    rows = [(text, [(2, 9, "person"), (2, 9, "person"), (2, 3, "person"), (0, 4, "place"), (12, 6, "place")]),
            (text, [(-1, 3, "person"), (0, 0, "person"), (50, 900, "person"), (None, 1, "person"), (2, 9, None), None]),
            (text, [(2**31 - 1, 2**31 - 1, "person")]), (text, None), (text, []), (None, [(0, 1, "person")]), ("", []), ("  ", [(0, 1, "phone")])]
    kind = "text string, entities array<struct<begin: int, length: int, label: string>>"
    scrubber = jobs.anonymizer(spark, sf0001).scrubber
    index = NameIndex(spark.createDataFrame([("Rui Costa",)], "name string"))
    assert result(scrub_quality(spark.createDataFrame(rows, kind), index, scrubber)) == plain_quality(rows, ["Rui Costa"])
    assert result(scrub_quality(spark.createDataFrame([], kind), index, scrubber)) == {None: (0, None, None, None)}
