"""Sentiment predicted from the reviews already labelled.

A naive Bayes model of rating and words.  Texts are dealt to folds by their hash,
and a review is predicted from the counts of the other folds alone.  So neither its
own label nor that of a copy of its text takes part.  Words are counted by hash, which keeps the
model at the same size for any table; it is counted in one pass and applied where
the rows are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from opinio import schemas
from opinio.functions.text import has_content

FOLDS, BUCKETS = 5, 1 << 14
#: Ratings beyond these count as these; the one above stands for no rating.
RATINGS = (-1, 11)
#: A word seen in so many reviews is trusted by half.
CAUTION = 5
#: The weight of a text's average word beside the rating, and the words at which a text has half of it.
WORD_WEIGHT, SHORT = 6.0, 4


def _features(reviews: DataFrame) -> DataFrame:
    """Fold, rating number and word numbers of each review."""
    words = F.split(F.lower(F.concat_ws(" ", "title", "text")), r"[^\p{L}\p{N}]+")
    numbers = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    rating = F.greatest(F.least("star_rating", F.lit(RATINGS[1])), F.lit(RATINGS[0])) - RATINGS[0]
    return reviews.withColumns({
        "_fold": F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"),
        "_rating": F.when(F.col("star_rating").isNull(), RATINGS[1] - RATINGS[0] + 1).otherwise(rating).cast("int"),
        "_words": F.array_sort(F.array_distinct(numbers)),
    })


def _counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Reviews by fold, sentiment and rating, and by fold, sentiment and word."""
    label = (F.array_position(F.array(*map(F.lit, schemas.SENTIMENTS)), F.col("sentiment")) - 1).cast("int").alias("label")
    ratings = np.zeros((FOLDS, len(schemas.SENTIMENTS), RATINGS[1] - RATINGS[0] + 2))
    words = np.zeros((FOLDS, len(schemas.SENTIMENTS), BUCKETS))
    # Ratings and words are numbered in one list, ratings as negative numbers.
    seen = F.explode(F.concat(F.array(-F.col("_rating") - 1), "_words")).alias("feature")
    found = labelled.select("_fold", label, seen).groupBy("_fold", "label", "feature").count().toPandas()
    fold, kind, feature, n = (found[c].to_numpy() for c in found.columns)
    rated = feature < 0
    ratings[fold[rated], kind[rated], -feature[rated] - 1] = n[rated]
    words[fold[~rated], kind[~rated], feature[~rated]] = n[~rated]
    return ratings, words


def _weights(ratings: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores for each fold, learned from the others: by rating and sentiment, and by word and sentiment."""
    ratings, words = ratings.sum(0) - ratings, words.sum(0) - words
    total = ratings.sum(2, keepdims=True)
    usual = (total + 1) / (total.sum(1, keepdims=True) + len(schemas.SENTIMENTS))
    by_rating = np.log((ratings + usual) / (ratings.sum(1, keepdims=True) + 1))
    by_word = np.log((words + CAUTION * usual) / (words.sum(1, keepdims=True) + CAUTION)) - np.log(usual)
    return by_rating.swapaxes(1, 2), by_word.swapaxes(1, 2).astype(np.float32)


def predict_sentiment(reviews: DataFrame) -> DataFrame:
    """Every review with text, with the stored ``sentiment`` and the ``predicted`` one.

    Rows whose sentiment is one of the three words teach; others only receive.
    Predictions depend on title, text and rating alone.  The driver holds the counts,
    whose number is fixed.
    """
    rows = _features(reviews.where(has_content("text")))
    by_rating, by_word = _weights(*_counts(rows.where(F.col("sentiment").isin(schemas.SENTIMENTS))))
    shared = reviews.sparkSession.sparkContext.broadcast((by_rating, by_word))

    def predict(fold: pd.Series, rating: pd.Series, words: pd.Series) -> pd.Series:
        by_rating, by_word = shared.value
        size = words.map(len).to_numpy()
        flat = np.concatenate([*words, np.zeros(1, np.int32)]).astype(np.int64)
        evidence = by_word[np.append(np.repeat(fold, size), 0), flat].astype(float)
        ends = np.cumsum(size)
        total = np.stack([evidence[b - n : b].sum(0) for b, n in zip(ends, size)])
        score = by_rating[fold, rating] + WORD_WEIGHT * total / (size + SHORT)[:, None]
        return pd.Series(np.array(schemas.SENTIMENTS)[score.argmax(1)])

    return rows.select(*schemas.REVIEW_KEY, "sentiment", F.pandas_udf(predict, "string")("_fold", "_rating", "_words").alias("predicted"))
