"""Document quality by weak supervision: rules vote, their reliability is estimated, a posterior decides.

Each rule looks at one measurement of a document and votes good (1), rather bad (-1)
or surely bad (-2), or abstains (0). A latent-class model (good or bad document,
votes independent within a class) is fitted by expectation maximisation to how
often each combination of votes occurs in the corpus; it yields how much a vote of
each rule says, and so each document's posterior probability of being good. Good
votes can outweigh a rule that finds a document rather bad.

All work on documents is in DataFrame expressions. The driver only sees the
table of vote combinations, of which there are at most 4 ** len(RULES) (4096)
whatever the corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankline.llm.frames import others, stage
from tankline.llm.text_stats import add_text_stats
from tankline.plans import read_table

VOTES = (-2, -1, 0, 1)

#: rule -> (measure over the fields of ``stats``, surely bad if true, rather bad if true, good if true)
RULES = {
    "symbols": ("n_symbols / n_words", "m > 0.25", "m > 0.1", "m < 0.02"),
    "capitals": ("n_capitals / word_chars", "m > 0.5", "m > 0.3", "m < 0.1"),
    "exclamation": ("n_marks / n_words", "m > 0.5", "m > 0.2", "m < 0.05"),
    "repeated_words": ("n_repeat_words / n_words", "m > 0.6", "m > 0.45", "m < 0.25"),
    "repeated_lines": ("n_dup_lines / n_lines", "m > 0.8", "m > 0.6", "m < 0.3"),
    "word_length": ("word_chars / n_words", "m < 2 or m > 15", "m < 3 or m > 9", "m between 4 and 7"),
}


def add_votes(df: DataFrame) -> DataFrame:
    """Adds ``votes`` (one tinyint per rule) to rows with a ``stats`` struct; without words all rules abstain."""
    votes = []
    for name, (measure, surely, rather, good) in RULES.items():
        m = "(" + " / ".join(f"stats.{part.strip()}" for part in measure.split("/")) + ")"
        case = (f"case when stats.n_words = 0 then 0 when {_put(surely, m)} then -2 when {_put(rather, m)} then -1"
                f" when {_put(good, m)} then 1 else 0 end")
        votes.append(F.expr(case).cast("tinyint").alias(name))
    return df.withColumn("votes", F.struct(*votes))


def _put(test: str, measure: str) -> str:
    return " ".join(measure if part == "m" else part for part in test.split(" "))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100, smooth: float = 1.0,
              false_alarm: float = 0.001) -> dict:
    """Latent-class EM over (votes, number of documents) pairs.

    Starts from the belief that a document is probably bad if a rule is sure of
    it, or if more than one rule finds it rather bad. No rule is taken to be sure
    of more than a share ``false_alarm`` of the good documents; without that, a kind
    of junk that only one rule knows would be explained as good. How often rules
    find good documents rather bad is left to the data.
    Returns the prior log odds of good and, per rule and vote, the log ratio of
    the vote's probability among good and among bad documents.
    """
    total = sum(n for _, n in patterns)
    good = [0.1 if -2 in votes or votes.count(-1) > 1 else 0.9 for votes, _ in patterns]
    width = len(patterns[0][0]) if patterns else 0
    prior, ratio = 0.0, [dict.fromkeys(VOTES, 0.0) for _ in range(width)]
    for _ in range(rounds if total else 0):
        n_good = sum(p * n for p, (_, n) in zip(good, patterns))
        n_bad = total - n_good
        prior = math.log((n_good + smooth) / (n_bad + smooth))
        for j in range(width):
            for v in (-2, -1, 1):  # an abstention says nothing
                g = sum(p * n for p, (votes, n) in zip(good, patterns) if votes[j] == v)
                b = sum((1 - p) * n for p, (votes, n) in zip(good, patterns) if votes[j] == v)
                among_good = (g + smooth) / (n_good + 3 * smooth)
                among_good = min(among_good, false_alarm) if v == -2 else among_good
                ratio[j][v] = math.log(among_good * (n_bad + 3 * smooth) / (b + smooth))
        after = [1 / (1 + math.exp(-max(-50.0, min(50.0, prior + sum(r[v] for r, v in zip(ratio, votes))))))
                 for votes, _ in patterns]
        moved, good = max(abs(a - b) for a, b in zip(after, good)), after
        if moved < 1e-9:
            break
    return {"prior": prior, "ratio": ratio}


def judge_quality(docs: DataFrame, carry: list[str] | None = None, min_words: int = 50, max_repeat: float = 0.5,
                  threshold: float = 0.5) -> DataFrame:
    """Adds ``stats``, ``votes``, ``base_failed``, ``p_good`` and ``kept`` to documents.

    ``base_failed`` marks documents of under ``min_words`` words or with more
    than ``max_repeat`` of their words in repeated 3-word windows; they are never
    kept. The others are kept if their posterior ``p_good`` reaches
    ``threshold``. ``carry`` names the input columns to return (default: all);
    an input column with the name of an added one gives way to it. NULL and
    empty texts have no words and fail; repeated rows are judged alike; an empty
    table gives an empty result.
    """
    added = ["stats", "votes", "base_failed", "p_good", "kept"]
    own = others(docs.select(*carry) if carry else docs, *added)
    voted = stage(add_votes(add_text_stats(docs)).select(*own, "stats", "votes"), "quality-votes")
    counts = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    model = fit_votes(sorted((tuple(r["votes"]), r["n"]) for r in counts))
    odds = F.lit(model["prior"])
    for name, ratio in zip(RULES, model["ratio"]):
        odds = odds + F.element_at(F.array(*[F.lit(ratio[v]) for v in VOTES]), F.col(f"votes.{name}").cast("int") + 3)
    s = F.col("stats")
    failed = (s["n_words"] < min_words) | (s["n_repeat_words"] > max_repeat * s["n_words"])
    p_good = 1 / (1 + F.exp(-odds))
    return (voted.withColumn("base_failed", failed).withColumn("p_good", p_good)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its measurements, whether a base limit failed, its posterior quality and the verdict."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                         "stats.n_repeat_words", "base_failed", "kept", "p_good", "votes")
