"""Toxicity scores from a lexicon of abusive terms that is learned, misspellings included.

Terms are the words and word beginnings that labelled toxic documents use far more often than others.
An automaton finds them and their misspellings (``term_automaton``), except ordinary words that only look
like one. The words and quotation marks
around each find tell abuse from quotation: a quoted or reported term counts apart from one used
directly. A logistic model weighs the counts into a score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.term_automaton import Match, TermAutomaton

# Labelled documents that a model is fitted on, at most.
FIT_ROWS = 20_000
STEM_LETTERS = (4, 5, 6, 7)
# A term occurs in so many toxic documents at least, however many there are.
TERM_ROWS = 4
# A word that has nothing to do with toxicity passes for a term with this probability at most.
TERM_CHANCE = 1e-4
LEAST_WEIGHT = 1.0
CONTEXT_WORDS = 5
WORDS_KEPT = 500_000
# Words that report what somebody else said.
REPORTING = frozenset(
    "said says saying called calls calling quote quoted quotes quoting wrote writes reported reportedly alleged term word words phrase".split()
)
QUOTES = "\"'“”‘’«»„`"

_WORD = re.compile(r"[^\W\d_]+")
# A single digit or symbol between two letters.
_INNER = re.compile(r"[\W\d_](?<!\s)(?<=[^\W\d_].)(?=[^\W\d_])")


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    coefficients: np.ndarray


def quotation(text: str, words: list[re.Match], at: int) -> float:
    """How surely the word at place ``at`` is quoted or reported: 0 used directly, 1 quoted."""
    near = words[max(0, at - CONTEXT_WORDS) : at] + words[at + 1 : at + 1 + CONTEXT_WORDS]
    before = text[words[max(0, at - CONTEXT_WORDS)].start() : words[at].start()]
    after = text[words[at].end() : words[min(len(words) - 1, at + CONTEXT_WORDS)].end()]
    # An apostrophe inside a word is no quotation mark.
    opened = re.search(rf"(?:^|\W)[{QUOTES}][^{QUOTES}]*$", before)
    closed = re.search(rf"^[^{QUOTES}]*[{QUOTES}](?:\W|$)", after)
    marked = 0.7 if opened and closed else 0.0
    reported = 0.3 if any(w[0] in REPORTING for w in near) else 0.0
    return marked + reported


def find_terms(text: str, find) -> tuple[int, dict[int, tuple[str, Match]]]:
    """The number of words of a lower-case text, and the spelling and match of every term by its place among them.

    Two words with one digit or symbol between them are also looked up as one, as in ``st*pid``.
    """
    words = _WORD.findall(text)
    found = {i: (words[i], m) for i, m in enumerate(map(find, words)) if m}
    inner = [m.start() for m in _INNER.finditer(text)]
    if inner:
        places = list(_WORD.finditer(text))
        for at in inner:
            i = bisect_left(places, at, key=re.Match.end)
            if i not in found and i + 1 not in found:
                spelling = text[places[i].start() : places[i + 1].end()]
                if m := find(spelling):
                    found[i] = spelling, m
    return len(words), found


def features(text: str, find) -> list[float]:
    """What the model weighs: all, misspelled and quoted terms, their strongest, and their density.

    Misspelled terms count like others, unless the labels give them a weight of their own.
    """
    text = text.lower()
    n_words, found = find_terms(text, find)
    found = {i: m for i, (_, m) in found.items() if m.weight}
    if not found:
        return [0.0] * 6
    places = list(_WORD.finditer(text))
    used = misspelled = quoted = strongest = 0.0
    for i, m in found.items():
        q = quotation(text, places, i)
        quoted += q * m.weight
        used += (1 - q) * m.weight
        strongest = max(strongest, (1 - q) * m.weight)
        if m.edits:
            misspelled += (1 - q) * m.weight
    return [math.log1p(used), math.log1p(misspelled), math.log1p(quoted), strongest, used / math.sqrt(n_words), 10 * used / (n_words + 20)]


def _finder(terms: dict[str, float]):
    automaton, known = TermAutomaton(terms), {}

    def find(word: str) -> Match | None:
        if word not in known:
            if len(known) >= WORDS_KEPT:
                known.clear()
            known[word] = automaton.find(word)
        return known[word]

    return find


def _features_of(terms: dict[str, float]):
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _finder(terms)
        for batch in texts:
            yield pd.Series([features(t or "", find) for t in batch])

    return F.pandas_udf(of, "array<double>")


def _weight(toxic: int, clean: int) -> Column:
    return F.log((F.col("in_toxic") + 0.5) / (toxic + 1)) - F.log((F.col("in_clean") + 0.5) / (clean + 1))


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Weights of the terms of ``(text, toxic)`` rows: how many times likelier toxic documents use them, as a logarithm."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))

    def beginning(n):
        return F.transform(F.filter(F.col("words"), lambda w: F.length(w) > n), lambda w: F.concat(F.left(w, F.lit(n)), F.lit("*")))

    terms = F.array_distinct(F.concat(F.col("words"), *map(beginning, STEM_LETTERS)))
    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = toxic or 0, clean or 0
    counts = (
        labelled.select("toxic", words.alias("words"))
        .select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
        .where(F.col("in_toxic") >= TERM_ROWS)
    )
    # Chernoff's bound on the chance that so many of the documents with the term are toxic.
    uses, share = F.col("in_toxic") + F.col("in_clean"), toxic / max(1, toxic + clean)
    surprise = F.col("in_toxic") * F.log(F.col("in_toxic") / uses / share) if toxic else F.lit(0.0)
    if toxic and clean:
        surprise += F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") / uses / (1 - share))).otherwise(0.0)
    weight = _weight(toxic, clean)
    # The labelled documents are bounded in number, and so are their terms.
    sure = (weight >= LEAST_WEIGHT) & (surprise >= -math.log(TERM_CHANCE))
    rows = counts.where(sure).select("term", "in_toxic", weight.alias("weight")).collect()
    words = {r["term"]: r["in_toxic"] for r in rows if not r["term"].endswith("*")}
    most: dict[str, int] = {}
    for w, n in words.items():
        for start in {w[:k] for k in STEM_LETTERS if len(w) >= k}:
            most[start] = max(n, most.get(start, 0))

    def adds(r) -> bool:
        """A stem must find more than a single word that begins with it, or it only adds innocent words."""
        return r["term"] in words or most.get(r["term"][:-1], 0) < 0.8 * r["in_toxic"]

    return {r["term"]: r["weight"] for r in rows if adds(r)}


def ordinary_words(labelled: DataFrame, terms: dict[str, float]) -> dict[str, float]:
    """Words one edit from a term that clean documents use about as often as toxic ones, each with weight 0."""

    def misspelled(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _finder(terms)
        for batch in texts:
            yield pd.Series([list({w for w, m in find_terms((t or "").lower(), find)[1].values() if m.edits}) for t in batch])

    toxic, clean = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = (
        labelled.select("toxic", F.explode(F.pandas_udf(misspelled, "array<string>")("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    )
    weight = _weight(toxic or 0, clean or 0)
    return {r["word"]: 0.0 for r in counts.where((F.col("in_clean") > 0) & (weight < LEAST_WEIGHT)).collect()}


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes first and is not penalised."""
    x = np.column_stack([np.ones(len(x)), x])
    b, ridge = np.zeros(x.shape[1]), penalty * np.diag([1e-6, *[1.0] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return b


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = FIT_ROWS
) -> ToxicityModel:
    """A model from ``labels`` (id and ``toxic`` 0 or 1) and the texts they belong to.

    At most ``fit_rows`` labels are used, those with the smallest hash of their id. Rows with a null
    are ignored; an id labelled twice counts as toxic if either label says so. Without any labelled
    text the model scores every document one half less a rounding error.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(fit_rows)
    )
    # At most fit_rows ids, so the documents meet them without a shuffle of texts.
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).where("text is not null")
    labelled = texts.join(F.broadcast(chosen), id_col).select("text", "toxic").checkpoint()
    terms = learn_terms(labelled)
    terms |= ordinary_words(labelled, terms)
    seen = labelled.select(_features_of(terms)("text").alias("x"), "toxic").toPandas()
    x = np.array(seen["x"].tolist(), float).reshape(-1, 6)
    return ToxicityModel(terms, _fit(x, seen["toxic"].to_numpy(float)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that ``text`` is toxic. Null and empty texts score as texts without terms."""
    intercept, *slopes = (float(b) for b in model.coefficients)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _finder(model.terms)
        for batch in texts:
            x = np.array([features(t or "", find) for t in batch], float).reshape(-1, 6)
            yield pd.Series(1 / (1 + np.exp(-np.clip(intercept + x @ slopes, -500, 500))))

    return F.pandas_udf(score, "double")(text.cast("string"))
