"""Find terms that correlate with high or low ratings for each aspect."""

from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import whitespace_terms
from reviewrank.operators.cleaning import Cleaner
from reviewrank.schemas import ASPECTS


def find_opinion_terms(reviews: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Correlate term presence with aspect ratings in fully rated reviews.

    Returns ``(aspect, term, n_reviews, correlation, specific_correlation)``. ``correlation`` is the
    Pearson correlation with the aspect's rating; ``specific_correlation`` uses that rating minus
    the mean of the other aspects. Each is null if either variable is constant. Ratings are
    standardized first, so each correlation needs only one sum per term and target variable.
    """
    # Summing differences avoids the rounding error of a mean, so constant targets stay detectable.
    relative_ratings = [
        " + ".join(f"({a} - {other})" for other in ASPECTS) for a in ASPECTS
    ]
    targets = [*ASPECTS, *relative_ratings]
    moments_template = "(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    n, *moments = reviews.selectExpr(
        "count(*)", *map(moments_template.format, targets)
    ).first()

    def build_correlation(target: str, mean: float, stddev: float) -> Column:
        if not (stddev and isfinite(stddev)):
            return F.lit(None).cast("double")
        z_score_sum = F.sum((F.expr(target) - mean) / stddev)
        return F.try_divide(
            z_score_sum, F.expr(f"sqrt(double(count(*)) * ({n}L - count(*)))")
        )

    correlations = [
        build_correlation(target, *stats) for target, stats in zip(targets, moments)
    ]
    aspect_structs = (
        F.struct(
            F.lit(a).alias("aspect"),
            r.alias("correlation"),
            s.alias("specific_correlation"),
        )
        for a, r, s in zip(ASPECTS, correlations, correlations[len(ASPECTS) :])
    )
    return (
        cleaner.clean_text(reviews.select("review_id", *ASPECTS, "text"))
        .withColumn("term", F.explode(F.array_distinct(whitespace_terms("text"))))
        .groupBy("term")
        .agg(F.count("*").alias("n_reviews"), F.array(*aspect_structs).alias("aspects"))
        .select("term", "n_reviews", F.inline_outer("aspects"))
        .select("aspect", "term", "n_reviews", "correlation", "specific_correlation")
    )
