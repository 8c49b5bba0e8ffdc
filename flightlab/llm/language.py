"""Language identification: known words first, then ever shorter letter groups.

The model holds, per language, how often each word occurs and how often each group of one to five
letters occurs in words.  A text's words are scored by their log frequency per language.  A word
that no language knows is scored by its longest letter groups that are known.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.session import cut_lineage

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GROUP = 5
UNDETERMINED = "und"
#: Texts that every language has in the fitting sample, however many languages there are.
LEAST_TEXTS = 200
#: Distinct unknown words that a process remembers the scores of.
REMEMBERED = 500_000


class LanguageModel(NamedTuple):
    """Languages, and log frequencies per language for words and for padded letter groups."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    groups: dict[str, int]
    group_scores: np.ndarray


def table_of(counts: pd.DataFrame, languages: list[str], smoothing: float) -> tuple[dict[str, int], np.ndarray]:
    """Terms and their smoothed log frequency per language."""
    terms = {t: i for i, t in enumerate(counts["term"].unique())}
    table = np.full((len(terms) + 1, len(languages)), smoothing)
    where = counts["term"].map(terms).to_numpy(), counts["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy()
    table[where] += counts["n"].to_numpy()
    return terms, np.log(table / table.sum(axis=0)).astype(np.float32)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 20_000) -> LanguageModel:
    """Count words and letter groups over a sample of about ``sample_rows`` labelled texts.

    The languages share the sample equally, with at least ``LEAST_TEXTS`` each, or all texts of a
    language that has fewer.  The sample bounds the model's size, and words seen once in it are left
    to the letter groups.  It is drawn by a hash of the text, so a rerun gives the same model, and
    copies of a text count once.  Rows with a null text or language are ignored.  Without any usable
    row the model has no languages, and every text is undetermined.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    place = F.xxhash64("text")
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct(place).alias("texts"))
    share = max(sample_rows // max(1, sizes.count()), LEAST_TEXTS)
    drawn = F.pmod(place, F.lit(1 << 40)).cast("double") * F.col("texts") < float(share << 40)
    sample = docs.join(F.broadcast(sizes), "lang").where((F.col("texts") <= share) | drawn).select("lang", "text").distinct()
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term")
    words = cut_lineage(sample.select("lang", word).where("term != ''").groupBy("lang", "term").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    group = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_GROUP)),
        lambda size: F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))),
                                 lambda at: F.substring(padded, at, size))))).alias("term")
    groups = words.select("lang", "n", group).groupBy("lang", "term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    often = words.groupBy("term").agg(F.sum("n").alias("all")).where("all >= 2").select("term")
    words = words.join(often, "term").toArrow().to_pandas()
    languages = sorted(groups["lang"].unique())
    if not languages:
        return LanguageModel([], {}, np.zeros((1, 0), np.float32), {}, np.zeros((1, 0), np.float32))
    return LanguageModel(languages, *table_of(words, languages, 0.5), *table_of(groups, languages, 0.5))


class Scorer:
    """Scores texts with one model; unknown words are added to its table as they come."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.rows = dict(self.model.words)
        self.scores = [self.model.word_scores[:-1]]

    def unknown(self, word: str) -> np.ndarray:
        """The mean score of the word's longest known letter groups."""
        padded = f" {word} "
        for size in range(min(LONGEST_GROUP, len(padded)), 0, -1):
            found = [self.model.groups[g] for g in (padded[i:i + size] for i in range(len(padded) - size + 1))
                     if g in self.model.groups]
            if found:
                return self.model.group_scores[found].mean(axis=0)
        return self.model.group_scores[-1]

    def classify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; texts without a letter are undetermined."""
        words = [LETTERS.findall(t.lower()) for t in texts]
        if len(self.rows) > len(self.model.words) + REMEMBERED:
            self.reset()
        new = [w for w in set().union(*words) if w not in self.rows]
        if new and self.model.languages:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = [np.concatenate([*self.scores, np.array([self.unknown(w) for w in new], dtype=np.float32)])]
        names, chances = [], []
        for found in words:
            if not found or not self.model.languages:
                names.append(UNDETERMINED)
                chances.append(0.0)
                continue
            total = self.scores[0][[self.rows[w] for w in found]].sum(axis=0, dtype=np.float64)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            names.append(self.model.languages[best])
            chances.append(float(odds[best] / odds.sum()))
        return names, chances


_LATEST: list[Scorer] = []


def scorer(shared: Broadcast) -> Scorer:
    """The scorer of a broadcast model, made once per process; only the latest is kept."""
    if not _LATEST or _LATEST[0].model is not shared.value:
        _LATEST[:] = [Scorer(shared.value)]
    return _LATEST[0]


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1) for a text column; null texts are undetermined."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language_of(texts: pa.Array) -> pa.Array:
        names, chances = [], []
        for start in range(0, len(texts), 1000):
            part = scorer(shared).classify([t or "" for t in texts[start:start + 1000].to_pylist()])
            names += part[0]
            chances += part[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                                          names=["lang_pred", "score"])

    return language_of(text)
