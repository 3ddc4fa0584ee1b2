"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers read a clause word by word: one looks for a target ("you"), one for a
negation, one for reported speech, and one for insults and threats. Their product is one automaton
whose arcs emit how an insult or threat was meant: plain, aimed at someone, negated or reported.
A target may also follow ("I will kill you"), so the target transducer first reads the clause backwards.
A text's score comes from these weighted readings, so a quoted or denied insult weighs less than
the same word thrown at a reader.

The insult lexicon and all weights are learned from labelled texts. A term is a whole word or the
beginning of words ("idiot" or "idio*"), which covers inflected and compound forms.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.sources.scratch import RunTables

TRAINING_ROWS = 20_000
PREFIXES = (4, 5, 6, 7, 8)
WORD = re.compile(r"[^\W\d_]+")
CONTRACTION = re.compile(r"n['’]t\b")
CLAUSE = re.compile(r"[.!?;:\n]+")

# Function words in English, German, French and Spanish that the grammar reads.
TARGETS = frozenset(
    "you your yourself u ya he she they them him du dich dir ihr euch sie tu toi te vous tes ton tú ti usted vosotros".split()
)
NEGATIONS = frozenset("not no never cannot nicht kein keine nie ne pas jamais aucun nunca ningún jamás".split())
REPORTS = frozenset(
    "said says wrote writes called claims quote quoted sagte schrieb nannte dit disait écrit dijo escribió llamó".split()
)
# Stems of verbs that threaten when someone is their object, with the endings of their language.
THREAT_VERBS = (
    ("kill murder shoot strangle hurt destroy punish beat burn", " s es d ed ing"),
    ("stab", " s bed bing"),
    ("töt schlag ermord erschieß vernicht", "e en t et st est te"),
    ("tu frapp étrangl", "e es er ez ons ent erai era"),
    ("mat golpe dispar asesin", "o a as ar an amos aré ará"),
)
THREATS = frozenset(
    stem + ending for stems, endings in THREAT_VERBS for stem in stems.split() for ending in endings.split(" ")
) | frozenset("strangling schlägt schlägst détruire détruis détruirai destruir destruyo destruiré".split())

READINGS = ("plain", "targeted", "negated", "reported", "threat")
# Starting weight of each reading, before labelled texts adjust it.
PRIOR_WEIGHTS = (1.0, 1.2, 0.5, 0.5, 1.0)
SCOPE = 4


def _lowered(text: str | None) -> str:
    """Lower-case text with "won't" and its like read as a word and "not"."""
    return CONTRACTION.sub(" not", (text or "").lower())


def _scope_machine(symbol: str, length: int) -> dict[tuple[int, str], int]:
    """States count down the words for which ``symbol`` still applies; 0 means it does not."""
    kinds = "TNRIHO"
    return {
        (state, kind): length if kind == symbol else max(state - 1, 0)
        for state in range(length + 1)
        for kind in kinds
    }


def compose_grammar() -> dict[tuple[tuple[int, int, int], str, bool], tuple[tuple[int, int, int], str | None]]:
    """Product of the target, negation and report machines with the insult and threat outputs.

    Keys are (state, word kind, whether a target follows); values (next state, emitted reading or None). Kinds: T target,
    N negation, R report, I insult, H threat, O other. Reports reach to the end of their clause.
    """
    target, negation = _scope_machine("T", SCOPE), _scope_machine("N", SCOPE)
    report = {(state, kind): 1 if kind == "R" else state for state in (0, 1) for kind in "TNRIHO"}
    arcs, frontier = {}, [(0, 0, 0)]
    seen = set(frontier)
    while frontier:
        state = frontier.pop()
        for kind, ahead in product("TNRIHO", (False, True)):
            following = (target[state[0], kind], negation[state[1], kind], report[state[2], kind])
            reading = None
            if kind in "IH":
                reading = (
                    "reported" if state[2] else "negated" if state[1]
                    else "threat" if kind == "H" and (state[0] or ahead)
                    else "targeted" if state[0] or ahead else "plain"
                )
                if kind == "H" and reading in ("plain", "targeted"):
                    reading = None
            arcs[state, kind, ahead] = (following, reading)
            if following not in seen:
                seen.add(following)
                frontier.append(following)
    return arcs


@dataclass
class Grammar:
    """Term weights, reading weights and bias; scores texts."""

    terms: dict[str, float]
    readings: np.ndarray = field(default_factory=lambda: np.array(PRIOR_WEIGHTS))
    bias: float = -3.0

    def __post_init__(self) -> None:
        self.arcs = compose_grammar()
        self.target = _scope_machine("T", SCOPE)

    def weight(self, word: str) -> float:
        """Weight of the most specific lexicon term matching a word; 0 when none does."""
        found = self.terms.get(word)
        for length in PREFIXES[::-1]:
            if found is None and len(word) >= length:
                found = self.terms.get(word[:length] + "*")
        return found or 0.0

    def features(self, text: str | None) -> np.ndarray:
        """Summed term weights per reading, dampened so that long texts do not run away."""
        totals = np.zeros(len(READINGS))
        lowered = _lowered(text)
        distinct = set(WORD.findall(lowered))
        weights = {word: w for word in distinct if (w := self.weight(word))}
        if not weights and distinct.isdisjoint(THREATS):
            return totals
        for clause in CLAUSE.split(lowered):
            words = WORD.findall(clause)
            kinds = [
                "I" if word in weights else "T" if word in TARGETS else "N" if word in NEGATIONS
                else "R" if word in REPORTS else "H" if word in THREATS else "O"
                for word in words
            ]
            if "I" not in kinds and "H" not in kinds:
                continue
            ahead, left = [], 0
            for kind in reversed(kinds):
                ahead.append(left > 0)
                left = self.target[left, kind]
            state = (0, 0, 0)
            for word, kind, follows in zip(words, kinds, reversed(ahead)):
                state, reading = self.arcs[state, kind, follows]
                if reading:
                    totals[READINGS.index(reading)] += weights.get(word, 1.0)
        return np.log1p(totals)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; never NULL."""
        value = self.bias + float(self.features(text) @ self.readings)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _text_terms(text: str | None) -> set[str]:
    distinct = set(WORD.findall(_lowered(text)))
    return distinct.union(*({w[:k] + "*" for w in distinct if len(w) >= k} for k in PREFIXES))


def _count_terms(only=None):
    """Number of texts with each term; only terms of a given broadcast set when there is one."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                found = _text_terms(text)
                counts.update(found if only is None else found & only.value)
        terms = pd.Series(list(counts.keys()), dtype=object)
        yield pd.DataFrame({"term": terms, "texts": pd.Series(list(counts.values()), dtype="int64")})

    return run


def _term_neighbours(only):
    """Distinct (term, previous word) of a broadcast set of terms."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = set()
            for text in frame["text"]:
                words = WORD.findall(_lowered(text))
                for before, word in zip(["", *words], words):
                    for term in (word, *(word[:k] + "*" for k in PREFIXES)):
                        if term in only.value:
                            found.add((term, before))
            yield pd.DataFrame(list(found), columns=["term", "before"], dtype=object)

    return run


def _features(grammar):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.stack([grammar.value.features(x) for x in frame["text"]]) if len(frame) else np.empty((0, 5))
            yield pd.DataFrame(np.round(rows, 1), columns=list(READINGS)).assign(toxic=frame["toxic"].to_numpy())

    return run


def _most_specific(terms: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Drop beginnings that hardly cover more texts than a longer term under them."""
    best: Counter = Counter()
    kept = {}
    for term in sorted(terms, key=lambda x: (-len(x.rstrip("*")), x.endswith("*"), x)):
        weight, texts = terms[term]
        stem = term.rstrip("*")
        if not term.endswith("*") or texts > 1.2 * best[stem]:
            kept[term] = weight
        for k in PREFIXES:
            if k < len(stem) or (k == len(stem) and not term.endswith("*")):
                best[stem[:k]] = max(best[stem[:k]], texts)
    return kept


def _fit(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, held near the prior weights where texts say little."""
    prior = np.array([*PRIOR_WEIGHTS, -3.0])
    x = np.column_stack([features, np.ones(len(features))])
    weights, hold = prior.copy(), np.array([1.0] * len(PRIOR_WEIGHTS) + [0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - toxic)) + hold * (weights - prior)
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(hold)
        step = np.linalg.solve(curve, slope)
        weights = weights - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(weights[:-1], 0), float(weights[-1])


def learn_grammar(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, min_texts: int = 5) -> Grammar:
    """Learn lexicon and weights from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    At most about ``max_rows`` labelled texts are read, half of them toxic where there are enough,
    chosen by a hash of their id. A term enters the lexicon when many more toxic than other texts
    have it, after many different words; the words of one copied toxic text always follow the same
    word and so stay out. Without toxic labels only threats count.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    sizes = {bool(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(1.0, max_rows / 2 / n) for k, n in sizes.items()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(
        chance < F.when(F.col("toxic") == 1, share.get(True, 0.0)).otherwise(share.get(False, 0.0))
    )
    scratch = RunTables(spark, "toxicity")
    sample, path = scratch.write(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(), "sample"
    )
    toxic, other = sample.where("toxic = 1").select("text"), sample.where("toxic = 0").select("text")
    n_toxic, n_other = toxic.count(), other.count()

    def counted(texts: DataFrame, only=None) -> DataFrame:
        return texts.mapInPandas(_count_terms(only), "term string, texts long").groupBy("term").agg(
            F.sum("texts").alias("texts")
        )

    in_toxic = {r["term"]: r["texts"] for r in counted(toxic).where(F.col("texts") >= min_texts).collect()}
    only = spark.sparkContext.broadcast(frozenset(in_toxic))
    in_other = {r["term"]: r["texts"] for r in counted(other, only).collect()}
    strong = {}
    for term, texts in in_toxic.items():
        others = in_other.get(term, 0)
        low = math.log((texts - math.sqrt(texts)) / n_toxic) - math.log((others + math.sqrt(others) + 1) / (n_other + 1))
        if low > 2 or (others == 0 and texts > 2 * min_texts):
            strong[term] = (max(low, 1.0), texts)
    only = spark.sparkContext.broadcast(frozenset(strong))
    varied = {
        r["term"]
        for r in toxic.mapInPandas(_term_neighbours(only), "term string, before string")
        .groupBy("term").agg(F.count_distinct("before").alias("neighbours")).collect()
        if r["neighbours"] >= max(min_texts, strong[r["term"]][1] / 4)
    }
    grammar = Grammar(_most_specific({t: strong[t] for t in varied}))
    shared = spark.sparkContext.broadcast(grammar)
    kinds = ", ".join(f"{x} double" for x in READINGS)
    rows = (
        sample.mapInPandas(_features(shared), f"{kinds}, toxic int").groupBy(*READINGS, "toxic").count().toPandas()
    )
    scratch.close()
    if len(rows) and n_toxic and n_other:
        grammar.readings, grammar.bias = _fit(
            rows[list(READINGS)].to_numpy(float), rows["toxic"].to_numpy(float), rows["count"].to_numpy(float)
        )
    return grammar


def toxicity_scores(docs: DataFrame, grammar: Grammar, name: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic added, from 0 to 1.

    Only ``text`` is read for it. NULL and empty texts get the grammar's base rate; repeated rows
    get equal scores; an existing column of that ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x) for x in texts], dtype=float)

    return docs.withColumn(name, score("text"))
