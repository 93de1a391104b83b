"""Classifier chain over the labels of texts: each category's model also sees the probabilities of those before it.

The linear models read which of a chosen set of words a text holds.  While
training, a category's probabilities come from models that did not see the text
(out of fold), so the later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.session import ensure_checkpoint_dir

_FOLDS = 3
_STEM = 6


def _words(text: Column) -> Column:
    """Distinct words of letters in lower case, and the beginnings of longer ones, which stand for all their endings."""
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+"), ""))
    longer = F.filter(words, lambda word: F.length(word) > _STEM)
    return F.array_union(words, F.transform(longer, lambda word: F.concat(F.substring(word, 1, _STEM), F.lit("*"))))


def _with_probability(rows: DataFrame, place: int, model: LogisticRegressionModel) -> DataFrame:
    """Add ``__p<place>``, given those of the categories before it."""
    inputs = VectorAssembler(inputCols=["__held", *(f"__p{i}" for i in range(place))], outputCol="__inputs")
    return model.transform(inputs.transform(rows)).withColumn(f"__p{place}", vector_to_array("__vector")[1]).drop(
        "__inputs", "__raw", "__vector", "__side")


def _fitted(rows: DataFrame, place: int, category: str) -> LogisticRegressionModel:
    inputs = VectorAssembler(inputCols=["__held", *(f"__p{i}" for i in range(place))], outputCol="__inputs")
    learner = LogisticRegression(featuresCol="__inputs", labelCol=category, rawPredictionCol="__raw", probabilityCol="__vector",
                                 predictionCol="__side", regParam=0.0003, maxIter=40, standardization=False)
    return learner.fit(inputs.transform(rows))


class ToxicityChain(NamedTuple):
    """A trained chain: the words it reads, and a model for each category in order."""

    vocabulary: CountVectorizerModel
    categories: list[str]
    models: list[LogisticRegressionModel]

    def score(self, texts: DataFrame, text: str = "text") -> DataFrame:
        """Add the boolean ``<category>`` and ``<category>_probability`` for each category.

        NULL and empty texts hold no words and get the models' base
        probabilities.  Columns with the new names are replaced.
        """
        added = {name for category in self.categories for name in (category, f"{category}_probability")}
        kept = [F.col(f"`{c}`") for c in texts.columns if c not in added]
        step = self.vocabulary.transform(texts.select(*kept, _words(F.col(text)).alias("__words"))).drop("__words")
        for place, model in enumerate(self.models):
            step = _with_probability(step, place, model)
        return step.select(*kept, *((F.col(f"__p{i}") >= 0.5).alias(c) for i, c in enumerate(self.categories)),
                           *(F.col(f"__p{i}").alias(f"{c}_probability") for i, c in enumerate(self.categories)))


def _telling_words(rows: DataFrame, categories: list[str], most: int) -> list[str]:
    """The words whose share of texts differs most between a category's texts and the others, in standard errors."""
    totals = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    counts = rows.select(F.explode("__words").alias("word"), *categories).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 3")
    words: set[str] = set()
    for category in categories:
        inside, outside = float(totals[category]), float(totals["n"] - totals[category])
        if inside and outside:
            share = F.col("n") / totals["n"]
            apart = F.abs(F.col(category) / inside - (F.col("n") - F.col(category)) / outside)
            order = apart / F.sqrt(share * (1.0 + 1.0 / totals["n"] - share) * (1 / inside + 1 / outside))
            words |= {r.word for r in counts.orderBy(order.desc(), "word").limit(most).collect()}
    return sorted(words) or [""]


def train_toxicity_chain(labelled: DataFrame, categories: list[str], text: str = "text", most_texts: int = 20_000,
                         words_each: int = 300) -> ToxicityChain:
    """Train the chain in the order of ``categories`` (columns of 0 and 1).

    About ``most_texts`` texts, chosen by a hash of their content, are used when there are more;
    rows with a NULL label are left out.  ``words_each`` words are read for each category.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    full = labelled.where(" and ".join(f"`{c}` is not null" for c in categories))
    share = min(1.0, most_texts / max(1, full.count()))
    drawn = F.xxhash64(F.col(text))
    sample = full.where(F.pmod(drawn, F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).select(
        *(F.col(f"`{c}`").cast("double").alias(c) for c in categories), _words(F.col(text)).alias("__words"),
        F.pmod(F.shiftright(drawn, 20), F.lit(_FOLDS)).alias("__fold")).checkpoint()
    vocabulary = CountVectorizerModel.from_vocabulary(
        _telling_words(sample, categories, words_each), inputCol="__words", outputCol="__held").setBinary(True).setMinTF(1.0)
    rows = vocabulary.transform(sample).drop("__words").checkpoint()
    models = []
    for place, category in enumerate(categories):
        models.append(_fitted(rows, place, category))
        if place + 1 < len(categories):
            unseen = []
            for fold in range(_FOLDS):
                apart = rows.where(F.col("__fold") != fold)
                model = _fitted(apart, place, category) if not apart.isEmpty() else models[-1]
                unseen.append(_with_probability(rows.where(F.col("__fold") == fold), place, model))
            joined = unseen[0]
            for part in unseen[1:]:
                joined = joined.unionByName(part)
            rows = joined.checkpoint()
    return ToxicityChain(vocabulary, list(categories), models)
