"""Toxicity scores: boosted trees over a few dense features of a text.

A lexicon of words and word beginnings is learned from labelled documents. How
dense its terms are, how near they stand to a second-person pronoun, and how
much a text shouts, punctuates and disguises words make the features. Gradient-
boosted trees turn them into a score, which an isotonic regression on labelled
documents that the trees haven't seen calibrates to a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbis.llm.text import column_function, map_rows, stored, table

FOLDS = 4
STEMS = (4, 5, 6)
MAX_TERMS = 2_000
MAX_LABELLED = 8_000

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<!\w)[A-Za-z]+[0-9@$*]+[A-Za-z]+(?!\w)")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "*": None})
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tus usted ustedes".split()
)
NEAR = 5


class TermWeights(dict):
    """Weight of each word met: that of its heaviest lexicon term, or 0."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        terms = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
        weight = self[word] = max(self.lexicon.get(t, 0.0) for t in terms)
        return weight


def describe(text: str | None, weights: TermWeights) -> list[float]:
    """The features of a text; those of an empty one are all 0."""
    text = text or ""
    words = WORD.findall(text.lower())
    each = [weights[w] for w in words]
    hits = [i for i, w in enumerate(each) if w]
    disguised = DISGUISED.findall(text)
    hidden = [w for w in (weights[x.lower().translate(PLAIN)] for x in disguised) if w]
    addressed = sum(1 for i in hits if SECOND_PERSON.intersection(words[max(0, i - NEAR) : i + NEAR + 1]))
    size = max(len(words), 1)
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    length = max(int(letters.sum()), 1)
    found = [each[i] for i in hits] + hidden
    return [
        float(len(found)),
        len(found) / size,
        sum(found) / size,
        max(found, default=0.0),
        float(len({words[i] for i in hits}) + len(set(hidden))),
        addressed / size,
        float(letters[65:91].sum()) / length,
        float(letters[[33, 63]].sum()) / length,
        float(letters[33:48].sum()) / length,
        len(disguised) / size,
    ]


def _lexicon(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms that mark toxic documents, weighted by their log odds.

    A term must stand in one of 100 toxic documents, and in three at least, and
    its odds must lie 2.5 standard errors above even.
    """
    found = {}
    for term, a, b in counts:
        odds = math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
        if a >= max(3, toxic / 100) and odds > 2.5 * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5)):
            found[term] = odds
    return found


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features and their calibration.

    Without four labelled documents of each kind there is nothing to learn, and
    every text gets the score ``prior``.
    """

    prior: float
    lexicon: dict[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``_toxicity``, the chance from 0 to 1 that ``text`` is toxic."""
        if self.trees is None:
            return docs.withColumn("_toxicity", F.lit(self.prior))
        weights = TermWeights(self.lexicon)
        features = column_function(docs.sparkSession, lambda text: describe(text, weights), "array<double>")
        scored = self.trees.transform(docs.withColumn("_features", array_to_vector(features("text"))))
        scored = self.calibration.transform(scored.withColumn("_chance", vector_to_array("_chances")[1]))
        return scored.drop("_features", "_raw", "_chances", "_label", "_chance")


def _terms(text: str) -> Column:
    words = F.array_distinct(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), " "))

    def stems(size: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > size)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(stems, STEMS)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels of documents that are not in ``docs`` play no part. At most
    ``max_labelled`` documents are used, those with the smallest id hashes: half
    of them of each label, or more if the other has fewer. Of near
    copies among them one is kept. Each label is dealt evenly over four folds:
    the features of a fold use a lexicon from the other three, as a document's
    own words would look better than those of a new one. Three folds train the
    trees, the fourth the calibration, where each row counts for all those of
    its label that it was drawn from.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    counts = {int(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    given = [counts.get(kind, 0) for kind in (0, 1)]
    taken = [min(given[kind], max(max_labelled // 2, max_labelled - given[1 - kind])) for kind in (0, 1)]
    drawn = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken[kind]) for kind in (0, 1)
    ]
    chosen = drawn[0].unionAll(drawn[1])
    # Near copies mostly share the smallest hash of three successive words.
    triple = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    in_turn = Window.partitionBy("toxic").orderBy(F.hash("like"), "like")
    sample = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("words", F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
        .withColumn("like", F.array_min(triple))
        .dropDuplicates(["like", "toxic"])
        .select(F.pmod(F.row_number().over(in_turn), F.lit(FOLDS)).alias("fold"), "toxic", "text"),
        "labelled",
    )
    groups = {(r.fold, r.toxic): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    total = [sum(n for (_, label), n in groups.items() if label == kind) for kind in (0, 1)]
    prior = given[1] / max(sum(given), 1)
    if not all(groups.get((fold, kind)) for fold in range(FOLDS) for kind in (0, 1)):
        return ToxicityModel(prior)

    kinds = [(fold, label) for fold in range(FOLDS) for label in (0, 1)]
    sums = [F.count_if((F.col("fold") == f) & (F.col("toxic") == t)).alias(f"n_{f}_{t}") for f, t in kinds]
    toxic = sum((F.col(f"n_{f}_1") for f in range(FOLDS)), F.lit(0))
    clean = sum((F.col(f"n_{f}_0") for f in range(FOLDS)), F.lit(0))
    counted = (
        sample.select("fold", "toxic", F.explode(_terms("text")).alias("term"))
        .where("term != ''")
        .groupBy("term")
        .agg(*sums)
        .where(toxic >= max(3, total[1] // 200))
        .orderBy(F.desc(toxic / total[1] - clean / total[0]), "term")
        .limit(MAX_TERMS)
        .collect()
    )

    def lexicon(without: int | None) -> dict[str, float]:
        folds = [f for f in range(FOLDS) if f != without]
        counts = [(r.term, *(sum(r[f"n_{f}_{t}"] for f in folds) for t in (1, 0))) for r in counted]
        return _lexicon(counts, *(sum(groups[f, t] for f in folds) for t in (1, 0)))

    others = [TermWeights(lexicon(fold)) for fold in range(FOLDS)]
    described = stored(
        map_rows(
            sample.select("fold", "toxic", "text"),
            lambda rows: ((fold, float(label), describe(text, others[fold])) for fold, label, text in rows),
            "fold int, _toxic double, _values array<double>",
        ).coalesce(1),
        "toxicity-features",
    ).withColumn("_features", array_to_vector("_values"))
    learner = GBTClassifier(
        featuresCol="_features", labelCol="_toxic", predictionCol="_label",
        maxIter=15, maxDepth=2, minInstancesPerNode=8, stepSize=0.2, seed=1,
    )
    learner.setRawPredictionCol("_raw").setProbabilityCol("_chances")
    trees = learner.fit(described.where("fold > 0"))
    drawn_from = F.when(F.col("_toxic") == 1, given[1] / taken[1]).otherwise(given[0] / taken[0])
    unseen = (
        trees.transform(described.where("fold = 0"))
        .withColumn("_chance", vector_to_array("_chances")[1])
        .withColumn("_weight", drawn_from)
    )
    calibration = IsotonicRegression(
        featuresCol="_chance", labelCol="_toxic", predictionCol="_toxicity", weightCol="_weight"
    ).fit(unseen)
    return ToxicityModel(prior, lexicon(None), trees, calibration)


def is_held_out() -> Column:
    """A fifth of all documents, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all stored documents, learned from labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, table(spark, tables_dir, "labels").where(~is_held_out()))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"),
    )
