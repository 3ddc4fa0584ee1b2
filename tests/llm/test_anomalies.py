"""Rule counts against plain counting, and the forest on planted anomalies, with made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from trackstats.llm import anomalies, queries

DOCS = "doc_id long, text string, lang string, n_words string, kept int"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b for a in ("Ka", "mo", "ti", "re", "sun") for b in ("lu", "sen", "do", "vi", "nar")]


def sentence(rng, n, last="."):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ","]) for _ in range(n)) + last


def texts():
    rng = random.Random(8)
    passage = sentence(rng, 9)
    out = [None, "", " \n\t ", "a", "é 世界 ß", "a a a a a a", "\n".join(["x y", "x y", " ", " ", "x y "]), "ab " * 40_000]
    out += [f"{sentence(rng, 30)}\n{passage} {sentence(rng, k)}\n{passage}\n{passage}" for k in range(1, 20)]
    return [*out, out[-1], "Only FOUR words <here>|*&"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_counts_equal_plain_counting(spark, folder):
    docs = [(k, t, "en", "x", 0) for k, t in enumerate(texts())]
    result = queries.judged_documents(spark, folder(documents=(docs, DOCS), labels=([], LABELS)))
    got = {r["doc_id"]: tuple(r)[1:8] for r in result.collect()}
    # without labels nothing but the fixed rules rejects a text
    assert got == {k: (*plain_counts(t), not plain_counts(t)[-1]) for k, t, *_ in docs}


def test_planted_anomalies_are_rejected_and_good_texts_kept(spark, folder):
    rng = random.Random(1)
    good = [sentence(rng, rng.randrange(30, 200)) for _ in range(900)]
    bad = [sentence(rng, 60).replace(" ", " | ") for _ in range(60)] + [sentence(rng, 80).upper() for _ in range(40)]
    docs = [(k, t, "en", "x", 0) for k, t in enumerate(good + bad)]
    labels = [(k, int(k < 900), 0) for k in range(1000) if k % 2]
    result = queries.judged_documents(spark, folder(documents=(docs, DOCS), labels=(labels, LABELS)))
    kept = {r["doc_id"] for r in result.where("kept AND doc_id % 2 = 0").collect()}
    assert sum(k < 900 for k in kept) >= 0.98 * 450
    assert sum(k >= 900 for k in kept) <= 0.15 * 50


def test_no_documents_give_no_rows(spark, folder):
    assert queries.judged_documents(spark, folder(documents=([], DOCS), labels=([], LABELS))).count() == 0


def test_a_point_apart_has_the_highest_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 9]]])
    scores = anomalies.Forest.fit(points, trees=60).score(points)
    assert scores.argmax() == 500
    assert np.median(scores) < 0.5 < scores[500]


def test_equal_points_cannot_be_told_apart():
    assert len(set(anomalies.Forest.fit(np.ones((40, 2)), trees=5).score(np.ones((3, 2))))) == 1
