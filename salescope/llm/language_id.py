"""Language identification: the family first, then the language within it.

Languages of one family share most of their letters and endings, so telling them apart
takes other features than telling families apart. Linear support vector machines decide
between each two families; within the winning family, machines for each two of its
languages vote. All read how often three-letter sequences occur in the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.batches import map_rows
from salescope.sources.tables import read_table

# Families of common languages; a language not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "pl": "slavic", "cs": "slavic", "ru": "slavic", "uk": "slavic", "bg": "slavic", "sk": "slavic",
}
UNKNOWN = "und"
# Labelled documents of each language that the machines are fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
FEATURES = 2048
SCORE_STEPS = 10_000
FOLDS = 5

# For each two classes (a, b): weights and intercept, positive for b.
Machines = dict[tuple[str, str], tuple[np.ndarray, float]]


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed three-letter counts; None without a letter.

    Everything between words counts as one space, so word starts and ends are seen.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, 0)
    codes = np.concatenate([[0], codes[is_letter | np.concatenate([[False], is_letter[:-1]])], [0]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    counts = np.bincount((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / counts.sum())


def held_out() -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def labelled_sample(docs: DataFrame, fold: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(lang, text) of at most ``per_language`` labelled documents of each language in ``fold``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & fold)
        .select("lang", "doc_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= per_language)
        .select("doc_id")
        .distinct()
    )
    labelled = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    return labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text")


def fit_machines(sample: DataFrame, label: str, classes: list[str]) -> Machines:
    """A linear support vector machine for each two ``classes`` of column ``label``."""
    machines = {}
    for a, b in combinations(sorted(classes), 2):
        pair = sample.filter(F.col(label).isin(a, b)).select(
            (F.col(label) == b).cast("double").alias("label"), array_to_vector("features").alias("features")
        )
        model = LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(pair)
        machines[a, b] = model.coefficients.toArray(), model.intercept
    return machines


def decide(machines: Machines, classes: list[str], vector: np.ndarray) -> tuple[str, float]:
    """The class with most votes, and how sure its closest duel was (0.5 to 1).

    Equal votes go to the class whose closest duel was surest, then by name.
    """
    duels: dict[str, list[float]] = {c: [] for c in classes}
    for (a, b), (weights, intercept) in machines.items():
        if a in duels and b in duels:
            chance = 1 / (1 + np.exp(-2 * (weights @ vector + intercept)))
            duels[b].append(chance)
            duels[a].append(1 - chance)
    best = max(sorted(duels), key=lambda c: (sum(x > 0.5 for x in duels[c]), min(duels[c], default=1.0)))
    return best, float(min(duels[best], default=1.0))


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Callable[[str], Column]:
    """Learn from ``docs`` (doc_id, text, lang); gives a function of a text column.

    Its result holds ``lang_pred`` and ``score``. A text without a letter, or a table
    without labels to learn from, gives ``und`` with score 0.
    """

    def rows(lang: str, text: str | None) -> Iterator[tuple]:
        if (found := features(text)) is not None:
            yield lang, found

    sample = map_rows(labelled_sample(docs, ~held_out(), per_language), lambda: rows, "lang string, features array<double>")
    sample = sample.checkpoint()
    families: dict[str, list[str]] = {}
    for row in sample.select("lang").distinct().orderBy("lang").collect():
        families.setdefault(FAMILIES.get(row.lang, row.lang), []).append(row.lang)
    family = F.coalesce(*(F.when(F.col("lang").isin(v), k) for k, v in families.items()), F.lit(None))
    between = fit_machines(sample.withColumn("family", family), "family", list(families))
    within = {k: v for langs in families.values() for k, v in fit_machines(sample, "lang", langs).items()}

    def predict(text: str | None) -> tuple[str, float]:
        vector = features(text)
        if vector is None or not families:
            return UNKNOWN, 0.0
        found, sure = decide(between, list(families), vector)
        lang, surer = decide(within, families[found], vector)
        return lang, sure * surer

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(text) for text in texts], columns=["lang_pred", "score"])

    return language


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predicted language of each row of ``docs`` (doc_id, text, lang).

    The machines learn from a bounded sample of the labelled documents outside the
    held-out fold; predictions read the text alone. Rows with a NULL doc_id are
    predicted but never learned from. Other columns are ignored.
    """
    language = learn_languages(docs, per_language)
    fold = F.coalesce(held_out(), F.lit(False)).alias("held_out")
    return docs.select("doc_id", fold, language("text").alias("found")).select("doc_id", "held_out", "found.*")


def least_score(judged: list[tuple[float, bool]]) -> float:
    """The score from which predictions are trusted, given (score, whether right) of some.

    Below it, wrong predictions outnumber right ones by as many as possible; of equally
    good scores it is the highest, so a text less sure than all right ones is not trusted.
    """
    scores = groupby(sorted(judged), key=itemgetter(0))
    return least_trusted([(score, sum(-1 if right else 1 for _, right in same)) for score, same in scores])


def least_trusted(surplus: list[tuple[float, int]]) -> float:
    """As :func:`least_score`, given each score in order and how many more were wrong than right there."""
    gain, best, least = 0, 0, 0.0
    for score, wrong in surplus:
        if gain >= best:
            best, least = gain, score
        gain += wrong
    return least


def in_known_language(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``docs`` without the rows whose language can't be told; all columns are kept.

    These are texts without a letter, and texts that score less than the held-out documents,
    all of them, show to be trustworthy. Their scores are counted in steps of 1 / SCORE_STEPS.
    Without labels to learn from, every text with a letter stays.
    """
    language = learn_languages(docs, per_language)
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & held_out())
    judged = labelled.select("lang", language("text").alias("found"))
    step = (F.floor(F.col("found.score") * SCORE_STEPS) / SCORE_STEPS).alias("score")
    # Texts without a prediction count as nothing. A filter on them would predict every text twice.
    wrong = F.when(F.col("found.lang_pred") == UNKNOWN, 0).when(F.col("found.lang_pred") == F.col("lang"), -1).otherwise(1)
    surplus = F.sum(wrong)
    least = least_trusted([tuple(row) for row in judged.groupBy(step).agg(surplus).orderBy("score").collect()])
    return docs.filter(F.col("text").rlike(r"\p{L}") & (language("text")["score"] >= least))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, tables, "documents"))
