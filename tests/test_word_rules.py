"""Genre words and title words against a direct Python statement of the rules, on random text."""

import random
import unicodedata

from pyspark.sql import functions as F

from trackstats.functions import genre_family, last_word, title_words
from trackstats.vocab import GENRE_FAMILIES

ALPHABET = list("abcxyzPOPR019") + ["-", " ", "&", "/", "!", "'", ".", "é", "ñ", "漢", "ß", "_", "٣", "\t"]


def _is_word_char(ch):
    return unicodedata.category(ch)[0] in "LN"


def _words(label):
    words, current = [], ""
    for i, ch in enumerate(label):
        if _is_word_char(ch):
            current += ch
        elif (
            ch == "-"
            and current
            and unicodedata.category(label[i - 1])[0] == "L"
            and i + 1 < len(label)
            and unicodedata.category(label[i + 1])[0] == "L"
        ):
            current += ch
        else:
            if current:
                words.append(current)
            current = ""
    if current:
        words.append(current)
    return words


def _title_words(title):
    kept = "".join(ch for ch in title if ch.isascii() and (ch.isalpha() or ch == " ")).lower()
    return kept.split(" ")


def test_rules_on_random_text(spark):
    rng = random.Random(7)
    labels = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    labels += ["k-pop", "r&b", "hip-hop", "a-1", "-pop", "pop-", "x--y", "dance pop", "Dance Pop", "post-rock!"]
    df = spark.createDataFrame([(x,) for x in labels], "g string")
    got = df.select("g", last_word(F.col("g")).alias("w"), genre_family(F.col("g")).alias("f"),
                    title_words(F.col("g")).alias("t")).collect()
    for row in got:
        words = _words(row.g)
        expected_last = words[-1] if words else None
        assert row.w == expected_last, row.g
        assert row.f == (expected_last if expected_last in GENRE_FAMILIES else row.g), row.g
        assert row.t == _title_words(row.g), row.g
