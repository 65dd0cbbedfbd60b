"""Themes in merchants' pain points.

Pain points that say the same in other words share a telling word: "Charged twice"
and "I was charged two times".  Each pain point joins the theme of that word of its own
which weighs most in the merchant's complaints: one that many of its reviews raise, and
few different pain points of all merchants have.  So pain points meet through words,
never in pairs, and a merchant of any size is counted in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from opinio.functions.text import has_content

#: Words are compared by their first letters, so that charge, charged and charging meet.
STEM = 5
EXAMPLES = 5


def _stems(text: str) -> Column:
    """The distinct beginnings of a text's longer words; a text without any is its own."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 3)
    stems = F.array_distinct(F.transform(words, lambda w: F.left(w, F.lit(STEM))))
    return F.when(F.size(stems) > 0, stems).otherwise(F.array(F.lower(text)))


def pain_point_themes(reviews: DataFrame) -> DataFrame:
    """Per merchant, its themes from most to least raised.

    Counts negative reviews with a pain point.  Returns ``domain``, ``rank`` (ties by theme),
    ``theme`` (the pain point raised most often in it), ``reviews``, ``share`` of the merchant's
    negative reviews with a pain point, ``pain_points`` (different texts) and up to five ``examples``, most frequent first.
    """
    said = (
        reviews.where((F.col("sentiment") == "negative") & has_content("pain_point") & F.col("domain").isNotNull())
        .groupBy("domain", "pain_point").agg(F.count("*").alias("n"))
    )
    words = said.withColumn("stem", F.explode(_stems("pain_point")))
    # A word of many different texts says little, and one that no other text of the merchant has joins nothing.
    texts = words.select("pain_point", "stem").distinct().groupBy("stem").agg(F.count("*").alias("texts"))
    telling = F.log1p(F.lit(said.select("pain_point").distinct().count()) / F.col("texts"))
    local = words.groupBy("domain", "stem").agg(F.sum("n").alias("raised"), (F.count("*") > 1).alias("shared"))
    weight = local.join(texts, "stem").select(
        "domain", "stem", (F.log1p("raised") * telling * F.when(F.col("shared"), 1.0).otherwise(0.5)).alias("weight")
    )
    hub = words.join(weight, ["domain", "stem"]).groupBy("domain", "pain_point").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), "stem"))["stem"].alias("hub"), F.any_value("n").alias("n")
    )
    first = F.struct((-F.col("n")).alias("less"), "pain_point")
    order = Window.partitionBy("domain", "hub").orderBy(F.desc("n"), "pain_point")
    examples = (
        hub.withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES)
        .groupBy("domain", "hub").agg(F.array_sort(F.collect_list(F.struct("place", "pain_point")))["pain_point"].alias("examples"))
    )
    themes = hub.groupBy("domain", "hub").agg(
        F.min(first)["pain_point"].alias("theme"), F.sum("n").alias("reviews"), F.count("*").alias("pain_points")
    ).join(examples, ["domain", "hub"])
    merchant = Window.partitionBy("domain")
    return themes.select(
        "domain", F.row_number().over(merchant.orderBy(F.desc("reviews"), "theme")).alias("rank"), "theme", "reviews",
        (F.col("reviews") / F.sum("reviews").over(merchant)).alias("share"), "pain_points", "examples",
    )
