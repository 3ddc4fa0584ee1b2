"""The filter audit against removing documents one filter at a time, on made-up texts."""

import itertools
import random
import re

import pytest

from trackstats.llm import queries

DOCS = "doc_id long, text string, lang string, mask long, good string"
LABELS = "doc_id long, quality int, toxic int"
COLUMNS = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "$", "x" * 50_000, "word " * 30_000]
    for _ in range(60):
        some = rng.choices(words[: rng.choice([50, 400])], k=rng.choice([20, 99, 100, 150]))
        some = [w.upper() * 2 if rng.random() < 0.2 else w for w in some]
        texts.append("\t".join(some) + rng.choice(["", "", " #", "|"]))
    texts += rng.choices(texts, k=40)
    docs = [(k * 7 % 1009, t, rng.choice(["en", "de", None, ""]), 3, "x") for k, t in enumerate(texts)]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[::2]]
    return docs, [*labels, labels[0], (5000, 1, 1)]


def failures(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": is_copy,
    }


def expected(docs, labels):
    first = {}
    for doc_id, text, *_ in sorted(docs):
        first.setdefault(text or "", doc_id)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    parts = {}
    for doc_id, text, lang, *_ in docs:
        parts.setdefault(lang or "", {})[doc_id] = failures(text or "", first[text or ""] != doc_id)
    out = set()
    for part, fails in parts.items():
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = set(fails)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if fails[i][letter]}
                failing = {i for i in fails if fails[i][letter]}
                only = sum(1 for i in failing if sum(fails[i].values()) == 1)
                redundant = len(failing - left)
                left -= gone
                steps.append(
                    (part, "".join(order), step, len(left), len(gone), redundant, only, len(gone & good), len(gone & toxic))
                )
        for row in steps:
            letter = row[1][row[2] - 1]
            out.add((*row, sum(r[4] for r in steps if r[1][r[2] - 1] == letter)))
    return out


@pytest.fixture
def audited(spark, folder):
    return lambda docs, labels: queries.audited_filters(
        spark, folder(documents=(docs, DOCS), labels=(labels, LABELS))
    )


def test_audit_equals_filtering_step_by_step(audited):
    docs, labels = rows()
    result = audited(docs, labels)
    assert result.columns == COLUMNS
    got = [tuple(r) for r in result.collect()]
    assert len(got) == 3 * 600
    assert set(got) == expected(docs, labels)


def test_rows_sharing_id_and_text_have_one_first(audited):
    repeated = [(1, "a b", "en", 0, "")] * 3 + [(None, "a b", "en", 0, "")]
    first_step = audited(repeated, []).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first_step["kept"], first_step["removed"]) == (1, 3)


def test_no_documents_give_no_parts(audited):
    assert audited([], []).count() == 0
