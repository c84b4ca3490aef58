import re

from tabclass.llm.license_scans import scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {i: i + 32 for i in range(65, 91)}
# Made up for the test.
TEMPLATES = [("short", "Free to use, Ünder terms"), ("long", "copies may be made of this work by anyone who keeps this notice in all copies"), ("none", "...")]
PHRASES = {"keep this": "keep", "free": "free", "one one": "one"}


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def expected(text, threshold):
    found = words(text)
    places = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split())
    notices = []
    for label, template in TEMPLATES:
        sought, size = set(words(template)), len(words(template))
        for first in range(0, len(found), size or 1):
            share = len(sought & set(found[first : first + 2 * size])) / max(len(sought), 1)
            if sought and share >= threshold:
                notices.append((first, label, share))
    return len(found), places, sorted(notices)


def test_scan_equals_a_comparison_of_all_blocks(spark, texts):
    rows = [*texts, (200, "Free to use ünder TERMS"), (201, "x y free; to-use under terms"), (202, "keep this one one one"), (203, "keep\x00this")]
    notice = TEMPLATES[1][1]
    rows += [(204, f"a b c {notice} d"), (205, "w " * 3001 + notice.replace("anyone", "someone") + " z" * 40), (206, notice[:40]), (200, "free")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, phrases string, n_words int").repartition(4)
    for threshold in (0.8, 0.45):
        got = scan_licenses(docs, TEMPLATES, PHRASES, threshold).collect()
        shown = [
            (r["doc_id"], r["n_words"], [(p["word"], p["label"]) for p in r["phrases"]], [(n["word"], n["label"], n["share"]) for n in r["notices"]])
            for r in got
        ]
        key = lambda r: (r[0] is None, r[0] or 0, str(r[1:]))
        assert sorted(shown, key=key) == sorted([(i, *expected(t, threshold)) for i, t in rows], key=key)
        assert sum(len(r["notices"]) for r in got) >= 4


def test_scan_without_templates_or_rows(docs, no_docs):
    assert {len(r["notices"]) for r in scan_licenses(docs, [], {}).collect()} == {0}
    assert scan_licenses(no_docs).collect() == []
