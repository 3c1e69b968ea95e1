"""Toxicity scores from weak supervision.

Many weak voters look at a text: entries of a lexicon (words and word
beginnings found to be typical of toxic texts) and patterns of aggressive
writing. A generative model of the votes estimates, without looking at labels,
how often each voter fires on toxic and on clean texts; voters that fire
together more than their accuracies explain are correlated and share one
voice. The model's posterior labels then train a linear classifier over the
same signals, which scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Staging

LETTERS = regex.compile(r"\p{L}+")
STEMS = (4, 5, 6, 7, 8)
PATTERNS = (
    regex.compile(r"[!?]{3,}"),
    regex.compile(r"\b\p{Lu}{4,}(?:\W+\p{Lu}{4,}){2,}"),
    regex.compile(r"(?i)\b(?:shut up|go to hell|you(?:'re| are) (?:an? )?(?:\p{L}+ )?(?:idiot|moron|loser))\b"),
)


def signals(text: str | None, lexicon: dict[str, int]) -> list[int]:
    """Numbers of the voters that fire on a text: lexicon entries first, then patterns."""
    text = text or ""
    fired = set()
    for word in set(LETTERS.findall(text.lower())):
        fired.add(lexicon.get(word))
        for size in STEMS:
            if len(word) > size:
                fired.add(lexicon.get(word[:size] + "*"))
    fired.discard(None)
    fired.update(len(lexicon) + i for i, pattern in enumerate(PATTERNS) if pattern.search(text))
    return sorted(fired)


def find_lexicon(
    labelled: DataFrame,
    size: int = 300,
    min_documents: int = 5,
    min_precision: float = 0.97,
    clean_weight: float = 1.0,
) -> list[str]:
    """Words and beginnings (``abcd*``) that occur in toxic texts and hardly elsewhere, most frequent first.

    Where ``labelled`` is a sample, a clean row stands for ``clean_weight``
    times as many documents as a toxic one.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    words = labelled.select("doc_id", "toxic", word.alias("word"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    entries = words.select("doc_id", "toxic", F.explode(F.array("word", *stems)).alias("entry")).where("entry is not null")
    weighted = F.col("toxic") + (F.col("n") - F.col("toxic")) * clean_weight
    found = (
        entries.distinct()
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where((F.col("toxic") >= min_documents) & (F.col("toxic") >= weighted * min_precision))
        .orderBy(F.desc("toxic"), "entry")
        .limit(size)
    )
    return [row["entry"] for row in found.collect()]


def label_model(votes: np.ndarray, toxic_share: float, row_weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of 0/1 votes.

    Expectation maximisation over two classes. A voter that does not fire
    abstains: most of a lexicon belongs to other languages than the text's.
    One more voter speaks for the clean class, on texts where no other fires.
    ``toxic_share`` is the known share of the toxic class, and ``row_weight``
    how many documents each row stands for, with a mean of 1.
    After each step the votes' correlations within the classes are measured,
    and each voter's evidence is divided by the number of voters it amounts to.
    """
    if not votes.size:
        return np.zeros(len(votes))
    silent = ~votes.any(1, keepdims=True)
    votes = np.hstack([votes, silent])
    toxic = np.where(silent[:, 0], 0.02, 0.9)
    prior = np.log(toxic_share / (1 - toxic_share))
    for _ in range(steps):
        before = toxic
        guilty, innocent = row_weight * toxic, row_weight * (1 - toxic)
        hit = (guilty @ votes + 0.5) / (guilty.sum() + 1)
        false_alarm = (innocent @ votes + 0.5) / (innocent.sum() + 1)
        rest = votes - np.outer(toxic, hit) - np.outer(1 - toxic, false_alarm)
        rest *= np.sqrt(row_weight)[:, None]
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        correlated = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1) ** 2
        voice = 1 / np.maximum(correlated.sum(0), 1)
        odds = prior + votes @ (np.log(hit / false_alarm) * voice)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(toxic - before).max() < 1e-4:
            break
    return toxic


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with their numbers, one weight for each voter, and the constant term."""

    lexicon: dict[str, int]
    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.constant + self.weights[signals(text, self.lexicon)].sum()))))


def linear_classifier(votes: np.ndarray, target: np.ndarray, steps: int = 400, rate: float = 1.0, decay: float = 1e-4):
    """Logistic regression on soft labels; returns weights and constant term."""
    weights, constant = np.zeros(votes.shape[1]), 0.0
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    # Both classes weigh the same, so that rare toxic texts are not outvoted.
    weight = target / share + (1 - target) / (1 - share)
    speed_w, speed_c = np.zeros_like(weights), 0.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(votes @ weights + constant, -30, 30))) - target)
        speed_w = 0.9 * speed_w - rate * (error @ votes / len(votes) + decay * weights)
        speed_c = 0.9 * speed_c - rate * error.mean()
        weights, constant = weights + speed_w, constant + speed_c
    return weights, constant


def labelled_sample(documents: DataFrame, labels: DataFrame, totals: dict[int, int], most_documents: int) -> DataFrame:
    """Texts of about ``most_documents`` documents of each label, those with the smallest id hashes.

    Ids are chosen before any text is read. Their number is bounded, so they
    are sent to the documents, and no text is moved.
    """
    part = F.lit(0.0)
    for label, total in totals.items():
        part = F.when(F.col("toxic") == label, min(1.0, most_documents / total)).otherwise(part)
    draw = F.xxhash64("doc_id") / 2.0**64 + 0.5  # evenly spread from 0 to 1
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(labels.where(draw < part)), "doc_id")


def fit(documents: DataFrame, labels: DataFrame, most_documents: int = 10_000) -> ToxicityModel:
    """Model from ``doc_id`` and ``text`` of documents, and ``doc_id`` and ``toxic`` (0/1) of some of them.

    Labels pick the lexicon and give the share of toxic texts; everything after that learns from the votes. The
    share is counted over all labels. Texts are taken from about ``most_documents`` documents of each label,
    and each weighs as many as it stands for. Rows with a null id, text or label are left out, repeated
    rows count each time. Without toxic rows the score is the same low value for every text.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    staging = Staging(documents.sparkSession, "toxicity")
    rows = staging.store(labelled_sample(documents, usable, totals, most_documents), "sample")
    sampled = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    stands_for = {label: totals[label] / n for label, n in sampled.items()}
    clean_weight = stands_for.get(0, 1.0) / stands_for.get(1, 1.0)
    lexicon = {entry: i for i, entry in enumerate(find_lexicon(rows, clean_weight=clean_weight))}
    voters = len(lexicon) + len(PATTERNS)

    @F.pandas_udf("array<int>")
    def fired(texts: pd.Series) -> pd.Series:
        return pd.Series([signals(t, lexicon) for t in texts])

    found = rows.select("toxic", fired("text").alias("fired")).toPandas()
    votes = np.zeros((len(found), voters))
    for i, numbers in enumerate(found["fired"]):
        votes[i, numbers] = 1
    if not lexicon:
        return ToxicityModel(lexicon, np.zeros(voters), -4.0)
    share = totals.get(1, 0) / sum(totals.values())
    row_weight = found["toxic"].map(stands_for).to_numpy(float)
    target = label_model(votes, min(share, 0.5), row_weight / row_weight.mean())
    return ToxicityModel(lexicon, *linear_classifier(votes, target))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 for each whole text; null and empty texts have no signal and score low."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
