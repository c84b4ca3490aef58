import hashlib
import random
import re
from collections import Counter

from tabclass.llm.decontamination import contaminated
from tabclass.llm.near_duplicates import near_duplicate_groups
from tabclass.llm.repeated_passages import WINDOW, without_repeated_passages

WORDS = r"[^\x20\x09-\x0D]+"


def test_groups_match_a_comparison_of_all_pairs(docs, texts, no_docs):
    sets = []
    for i, t in texts:
        w = re.findall(WORDS, (t or "").lower())
        sets.append((i, {tuple(w[j : j + 3]) for j in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = Counter()
    for at, (i, s) in enumerate(sets):
        ids = [sets[k][0] for k in range(len(sets)) if group[k] == group[at] and sets[k][0] is not None]
        least = (min(ids) if ids else None) if s else i
        want[(i, len(s), least, i == least)] += 1
    assert Counter(map(tuple, near_duplicate_groups(docs, words=3, percent=85).collect())) == want
    assert near_duplicate_groups(no_docs).count() == 0


def test_many_near_copies_form_one_group(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(150)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and sum(r["kept"] for r in found) == 1


def test_repeated_passages_match_a_count_of_all_windows(docs, texts, no_docs):
    words = [(i, re.findall(WORDS, t or "")) for i, t in texts]
    windows = Counter(tuple(w[j : j + WINDOW]) for _, w in words for j in range(len(w) - WINDOW + 1))
    want = Counter()
    for i, w in words:
        gone = {j + k for j in range(len(w) - WINDOW + 1) if windows[tuple(w[j : j + WINDOW])] > 1 for k in range(WINDOW)}
        want[(i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))] += 1
    assert Counter(map(tuple, without_repeated_passages(docs).collect())) == want
    digests = {r["kept"] for r in without_repeated_passages(docs, digest=True).collect()}
    assert digests == {hashlib.sha256(k[3].encode()).hexdigest() for k in want}
    assert without_repeated_passages(no_docs).count() == 0


def test_benchmark_items_are_found_with_replaced_words(spark, docs, no_docs):
    item = "the river rose over night and carried two of the old boats far down into the valley below"
    changed = item.replace("two", "three").replace("valley", "harbour")
    rows = [(1, f"Before. {item.upper()}! After"), (2, f"x {changed}"), (3, "the river and the old boats"), (4, None), (None, item), (1, f"Before. {item.upper()}! After")]
    texts = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, seed string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "alone"), (12, "not there")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start_word"]) for r in contaminated(texts, items).collect()}
    assert found == {(1, 9, 1), (2, 9, 1), (None, 9, 0)}
    assert contaminated(no_docs, items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0


def test_short_and_long_items_are_found_with_a_fifth_of_their_words_replaced(spark):
    """Made-up items of 2 to 20 words, each within a text of other words."""
    draw, copies = random.Random(3), 20
    items, rows, want = [], [], {}
    for size in range(2, 21):
        for n in range(copies):
            key = 100 * size + n
            words = [f"i{key}w{j}" for j in range(size)]
            items.append((key, " ".join(words)))
            for j in draw.sample(range(size), size // 5):
                words[j] = f"other{j}"
            before = draw.randint(0, 40)
            rows.append((key, " ".join([f"x{draw.random()}" for _ in range(before)] + words)))
            want[key] = size
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["doc_id"] == r["item_id"] for r in found)
    by_size = Counter(want[r["doc_id"]] for r in found)
    assert all(by_size[size] == copies for size in range(2, 12))
    assert all(by_size[size] >= 0.9 * copies for size in range(12, 21)), by_size
