"""Language detection learned from labelled samples, as Spark jobs.

The detector is a naive Bayes model over two kinds of features of the
lower-cased text: whole words (``w:<word>``) and character trigrams of each
word padded with spaces (``c:<abc>``).

Fitting is one ``groupBy`` over exploded features.  A feature seen ``c``
times among the ``T_L`` features of language ``L`` gets the weight
``ln(c / T_L) - ln(0.5 / T_max)``, i.e. its log-probability measured against
a floor shared by every language, so unseen features contribute the same
constant to every language and drop out of the comparison.  Weights are
stored as integers (millionths) so scores are exact sums and the same inputs
always give the same codes; ties go to the smaller code.

Scoring explodes the features of each text where the rows already are, joins
them to one profile row per feature that holds the weights of all languages
(broadcast only when the row count is checked to be small, a shuffle join
otherwise), sums the weights per text with partial aggregation, picks the best
language, and joins that one small row per text back: the texts themselves cross the network once.
Texts are scored whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MIN_CHARS = 20
WEIGHT_SCALE = 1_000_000
BROADCAST_MAX_ROWS = 2_000_000
MAX_LANGUAGES = 10_000


def text_features(text) -> Column:
    """Array of word and padded character-trigram features of a text."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(t), r"[^\p{L}]+"), lambda w: w != F.lit(""))

    def grams(w):
        padded = F.concat(F.lit(" "), w, F.lit(" "))
        idx = F.sequence(F.lit(1), F.length(padded) - 2)
        return F.concat(
            F.array(F.concat(F.lit("w:"), w)),
            F.transform(idx, lambda i: F.concat(F.lit("c:"), F.substring(padded, i, 3))),
        )

    return F.flatten(F.transform(words, grams))


def fit_language_profiles(samples: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Profile table (lang, feature, weight) fitted on labelled texts."""
    counts = (
        samples.select(F.col(lang_col).alias("lang"), F.explode(text_features(text_col)).alias("feature"))
        .groupBy("lang", "feature")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per language: its feature total and the largest total.  The
    # window spans only these rows, one per label, and the table is
    # broadcast only after its row count is checked.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).withColumn(
        "t_max", F.max("total").over(Window.partitionBy())
    )
    weight = F.log(F.col("n") * F.lit(2.0) * F.col("t_max") / F.col("total"))
    return (
        counts.join(_small_side(totals, MAX_LANGUAGES), "lang")
        .select("lang", "feature", F.round(weight * F.lit(WEIGHT_SCALE)).cast("long").alias("weight"))
    )


def _small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _profile_side(profiles: DataFrame) -> DataFrame:
    return _small_side(profiles, BROADCAST_MAX_ROWS)


def detect_language(df: DataFrame, profiles: DataFrame, key_cols: list[str],
                    text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Add ``out_col``: the best profile language of each row's text.

    NULL when the text is NULL, has at most 20 characters, or shares no
    feature with any profile.  ``key_cols`` must identify rows uniquely; no
    row is ever dropped.
    """
    text = F.col(text_col)
    eligible = df.filter(text.isNotNull() & (F.length(text) > MIN_CHARS))
    feats = eligible.select(*key_cols, F.explode(text_features(text)).alias("feature"))
    # One row per language reaches the driver.
    langs = [r[0] for r in profiles.select("lang").distinct().orderBy("lang").collect()]
    if not langs:
        return df.withColumn(out_col, F.lit(None).cast("string"))
    weights = {f"_w{i}": F.sum(F.when(F.col("lang") == lang, F.col("weight"))) for i, lang in enumerate(langs)}
    by_feature = profiles.groupBy("feature").agg(*(w.alias(c) for c, w in weights.items()))
    scored = feats.join(_profile_side(by_feature), "feature").groupBy(*key_cols).agg(*(F.sum(c).alias(c) for c in weights))
    scores = F.array(*(F.struct((-F.col(c)).alias("neg"), F.lit(lang).alias("lang")) for c, lang in zip(weights, langs)))
    best = scored.select(*key_cols, F.array_min(F.filter(scores, lambda s: s["neg"].isNotNull()))["lang"].alias(out_col))
    return df.join(best, key_cols, "left")


def holdout_accuracy(samples: DataFrame) -> DataFrame:
    """Fit on even sample ids, score odd ones with more than 20 characters."""
    train = samples.filter(F.col("sample_id") % 2 == 0)
    test = samples.filter((F.col("sample_id") % 2 == 1) & (F.length("text") > MIN_CHARS))
    profiles = fit_language_profiles(train)
    detected = detect_language(test, profiles, ["sample_id"], out_col="detected")
    return detected.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("detected") == F.col("lang")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_scored"))
