"""Probability that an inspection finds a serious deficiency, predicted from prior staffing."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from rosterlake.functions.sql import aliased_columns
from rosterlake.functions.statistics import has_variance
from rosterlake.sources.scratch import materialize

# The arctangent is monotonic and nearly linear over typical values, but bounded, so an extreme
# outlier can't flatten the fitted curve.
_FEATURES = {
    "hprd": "atan(hprd / 10)",
    "contractor_pct": "atan(contractor_hour_pct / 100)",
}
_COEFFICIENT_BOUNDS = {"hprd": (-math.inf, 0.0), "contractor_pct": (0.0, math.inf)}


def predict_citation_risk(surveys: DataFrame, cutoff: date) -> DataFrame:
    """Train on inspections before ``cutoff`` and predict ``risk`` for those on or after it."""
    labeled_df = materialize(
        surveys.filter("hprd IS NOT NULL").select(
            "ccn",
            "survey_date",
            *aliased_columns(label="double(serious_count > 0)", **_FEATURES),
        )
    )
    risk_expr = _fit_logistic_regression(
        labeled_df.filter(f"survey_date < DATE '{cutoff}'")
    )
    return labeled_df.filter(f"survey_date >= DATE '{cutoff}'").selectExpr(
        "ccn", "survey_date", "label = 1 AS had_serious", f"{risk_expr} AS risk"
    )


def _fit_logistic_regression(train_df: DataFrame) -> str:
    """Fit a logistic regression and return it as a SQL expression over the features.

    Coefficients are constrained so that risk can only fall with nurse hours and only rise with
    contractor share, which stops a small sample from flipping their signs. If the label or all
    features are constant, the risk is the smoothed rate of serious inspections (0.5 with no
    training data). Missing feature values are imputed with the mean.
    """
    variance_checks = {name: has_variance(name) for name in ("label", *_FEATURES)}
    base_rate = "(count_if(label = 1) + 1) / (count(*) + 2)"
    means = f"struct({', '.join(f'avg({name}) AS {name}' for name in _FEATURES)})"
    stats = train_df.agg(
        *aliased_columns(share=base_rate, means=means, **variance_checks)
    ).first()
    features = [name for name in _FEATURES if stats[name]]
    if not (stats.label and features):
        return f"{stats.share}d"

    lower, upper = zip(*(_COEFFICIENT_BOUNDS[name] for name in features))
    regression = LogisticRegression(
        regParam=1e-3,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(features), lower),
        upperBoundsOnCoefficients=Matrices.dense(1, len(features), upper),
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = regression.fit(
        assembler.transform(
            train_df.fillna({name: stats.means[name] for name in features})
        )
    )
    terms = (
        f"{weight}d * coalesce({name}, {stats.means[name]}d)"
        for weight, name in zip(model.coefficients.toArray(), features)
    )
    return f"1 / (1 + exp(-({model.intercept}d + {' + '.join(terms)})))"
