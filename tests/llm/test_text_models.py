import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tabclass.llm.ppm import END, ORDER, score_documents
from tabclass.llm.text import held_out
from tabclass.llm.token_counts import BYTE_SCORE, SPACE_MARK, token_counts
from tabclass.llm.toxicity import fit, score_texts

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def held(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


def test_document_scores_match_a_direct_model(docs, texts, no_docs):
    data = [(i, (t or "").encode().translate(LOWER)) for i, t in texts]
    words = Counter(w for i, t in data if not held(i) for w in [*t.split(), None])
    trie = defaultdict(Counter)
    for i, t in data:
        if not held(i):
            padded = bytes([END]) * ORDER + t + bytes([END])
            for at in range(ORDER, len(padded)):
                for k in range(ORDER + 1):
                    trie[padded[at - k : at]][padded[at]] += 1

    def score(text):
        padded, total = bytes([END]) * ORDER + text + bytes([END]), 0.0
        for at in range(ORDER, len(padded)):
            ruled = set()
            for k in range(ORDER, -1, -1):
                counts = {s: n for s, n in trie.get(padded[at - k : at], {}).items() if s not in ruled}
                if padded[at - k : at] not in trie:
                    continue
                n, d = sum(counts.values()), len(counts)
                if padded[at] in counts:
                    total += math.log10(counts[padded[at]] / (n + d))
                    break
                total += math.log10(max(d, 1) / (n + max(d, 1)))
                ruled = set(trie[padded[at - k : at]])
            else:
                total -= math.log10(257)
        return total

    n, v = sum(words.values()), len(words)
    want = sorted(
        (i is None, i, held(i), len(t.split()) + 1, sum(words[w] > 0 for w in [*t.split(), None]), n,
         sum(math.log10((words[w] + 1) / (n + v + 1)) for w in [*t.split(), None]), score(t))
        for i, t in data if i is not None
    )
    rows = score_documents(docs, held_out(docs["doc_id"], 7)).collect()
    got = sorted((r[0] is None, *r[:7]) for r in rows if r[0] is not None)
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert np.allclose([g[6:] for g in got], [w[6:] for w in want])
    assert len(rows) == len(data)
    assert score_documents(no_docs, F.lit(False)).count() == 0


def test_token_counts_match_a_search_over_all_cuts(docs, texts, no_docs):
    scores = {SPACE_MARK: -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, SPACE_MARK + "a": -2.5, "cde": -5.0, "de": -4.5, "x": -1.0, "xx": -1.5}

    def best(text):
        found = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(found[end - 1][0] + size * BYTE_SCORE, found[end - 1][1] + size)]
            options += [(found[s][0] + scores[text[s:end]], found[s][1] + 1) for s in range(max(0, end - 3), end) if text[s:end] in scores]
            found.append(max(options, key=lambda o: o[0]))
        return found[-1][1]

    want = Counter((i, len(w := re.findall(r"[^\x20\x09-\x0D]+", t or "")), sum(best(SPACE_MARK + x) for x in w)) for i, t in texts)
    assert Counter(map(tuple, token_counts(docs, scores).collect())) == want
    assert token_counts(no_docs, scores).count() == 0


def test_toxicity_separates_held_out_texts(spark):
    # Made-up texts: the word "trash" stands for insults.
    rows = [(i, f"some plain words number {i} " + ("what trash this is" if i % 3 == 0 else "what a day"), i % 3 == 0) for i in range(240)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (None, "trash", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 160] + [(1, None)], "doc_id long, toxic int")
    weights, intercept = fit(docs.select("doc_id", "text"), labels)
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, weights, intercept).collect()}
    assert all((scores[i] >= 0.3) == y for i, _, y in rows)
    assert scores[900] < 0.5 and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_with_one_class_only(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    weights, intercept = fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert [r["score"] < 0.01 for r in score_texts(docs, weights, intercept).collect()] == [True, True]


def test_rare_toxic_labels_are_all_learned_from(spark):
    # Made-up texts; one in a hundred is labelled toxic.
    rows = [(i, f"what a {'vile' if i % 100 == 0 else 'kind'} word number {i % 7}", int(i % 100 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights, intercept = fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), sample=40)
    scored = score_texts(docs, weights, intercept, output="toxicity").toPandas()
    assert scored.groupby("toxic")["toxicity"].mean().diff().iloc[1] > 0.3
    assert abs(scored["toxicity"].mean() - 0.01) < 0.05
