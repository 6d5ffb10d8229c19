"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every rule compares a rate of the text (symbols, repeated lines, repeated phrases) with a cutoff. The cutoffs of
all rules move together, each in proportion to what is usual for its rate. Labelled documents pick how far they go:
for each language, positions are tried from the most lenient one on, and each must pass an exact binomial test
that at most a small share of good documents exceeds any of the cutoffs. Trying them in a fixed order and stopping
at the first failure needs no correction among positions and rules; the error is divided among the languages
(Bonferroni). Languages with too few labels share a position that is tested on the good documents of all languages.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import apart_from, read_table, stage

FALSE_REJECTION = 0.02  # share of good documents of a language that all rules together may reject
ERROR = 0.05  # probability that any of the guarantees fails
STEPS = 200  # positions of the cutoffs
STRICTEST, MOST_LENIENT = 0.05, 50.0  # cutoffs at the two ends, in multiples of the usual limits
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words
WINDOW = 5
WHITE_SPACE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
#: Each rule's rate, between 0 and 1, and a usual limit for it in web text.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.02),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3),
    "repeated_phrases": ("n_repeat_words / greatest(n_words, 1)", 0.15),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five found more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def _stats(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines))


def text_stats(text: str | Column) -> Column:
    """Struct of counts over one whole text; null counts as empty."""

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_stats(t or "") for t in texts], columns=[c.split()[0] for c in STATS.split(", ")])

    return stats(text)


def base_failed(stats: str = "stats") -> Column:
    return (F.col(f"{stats}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEATED * F.col(f"{stats}.n_words"))


def _position(stats: str = "stats") -> Column:
    """The strictest position of the cutoffs, 0 to STEPS, that none of the text's rates exceeds."""
    most = F.greatest(*(F.expr(rate.replace("n_", f"{stats}.n_").replace("word_chars", f"{stats}.word_chars")) / limit
                        for rate, limit in RULES.values()))
    step = F.ceil(F.log(most / STRICTEST) * (STEPS / math.log(MOST_LENIENT / STRICTEST)))
    return F.when(most > STRICTEST, F.least(step, F.lit(STEPS))).otherwise(0).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
                     + (n - i) * math.log1p(-p))
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(k + 1)))


def lowest_safe_cutoff(exceeding: np.ndarray, good: int, share: float, error: float) -> int:
    """The lowest cutoff reached before a test fails; ``exceeding[c]``: good documents above cutoff c."""
    safe = STEPS
    for cutoff in range(STEPS - 1, -1, -1):
        if exceeding[cutoff] > share * good or binomial_tail(int(exceeding[cutoff]), good, share) > error:
            break
        safe = cutoff
    return safe


def _fit(steps: np.ndarray, counts: np.ndarray, error: float) -> int | None:
    """Cutoff for good documents at ``steps``; None if they are too few to prove anything."""
    counts = np.bincount(steps, counts, STEPS + 1)
    good = int(counts.sum())
    if binomial_tail(0, good, FALSE_REJECTION) > error:
        return None
    return lowest_safe_cutoff(good - np.cumsum(counts), good, FALSE_REJECTION, error)


def fit_cutoffs(stats: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """Positions of the cutoffs for each language (stratum, cutoff), from rows of ``stats`` labelled as good, and the
    position for all other languages.

    Documents that fail the base rules take no part. If all languages together have too few good documents to
    prove anything, the position for the others is the most lenient one, which rejects nothing.
    """
    good = stats.filter(~base_failed()).join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id")
    bins = stage(good.select("lang", _position().alias("step")).groupBy("lang", "step").count(), "quality-bins")
    least = math.ceil(math.log(ERROR) / math.log1p(-FALSE_REJECTION))  # good documents that can prove anything at all
    error = ERROR / (1 + bins.groupBy("lang").agg(F.sum("count").alias("good")).filter(F.col("good") >= least).count())

    def cutoffs(rows: pd.DataFrame) -> pd.DataFrame:  # at most a row for each step
        found = _fit(rows["step"].to_numpy(), rows["count"].to_numpy(), error)
        return pd.DataFrame({"stratum": [rows["lang"].iloc[0]], "cutoff": [found]}).dropna(subset="cutoff")

    pooled = bins.groupBy("step").agg(F.sum("count").alias("count")).toArrow()
    others = _fit(pooled["step"].to_numpy(), pooled["count"].to_numpy(), error)
    return bins.groupBy("lang").applyInPandas(cutoffs, "stratum string, cutoff int"), STEPS if others is None else others


def judge(docs: DataFrame, cutoffs: DataFrame, others: int) -> DataFrame:
    """Add base_failed and kept to rows with ``lang`` and ``stats``; ``others``: cutoff of languages without their own."""
    return docs.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left") \
        .withColumn("base_failed", base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & (_position() <= F.coalesce("cutoff", F.lit(others)))) \
        .drop("stratum", "cutoff")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict on every row of ``docs`` (doc_id, text, lang), learnt from ``labels`` (doc_id, quality).

    Returns doc_id, lang, stats, base_failed, kept. Texts without words fail the base rules.
    """
    stats = stage(docs.select("doc_id", "lang", text_stats("text").alias("stats")), "quality-stats")
    return judge(stats, *fit_cutoffs(stats, labels))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    rows = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return rows.select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
                       "stats.n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    def keep(rows: DataFrame) -> DataFrame:
        narrow = stage(rows.select("doc_id", "lang", text_stats("text").alias("stats")), "quality-stats")
        return judge(rows.withColumn("stats", text_stats("text")), *fit_cutoffs(narrow, labels)).filter("kept")

    return apart_from(docs, ["doc_id", "text", "lang"], keep)
