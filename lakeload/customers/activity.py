"""Predict the probability that a customer is active, to impute null ``is_active`` flags.

The model is a logistic regression on the balance, the registration date and the country.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import ascii_lower
from lakeload.runtime.frames import create_local_df

# Feature hashing into a fixed-size vector avoids having to collect a country vocabulary.
_NUM_FEATURES = 1024
# Registration years are centered and clipped so that a mistyped year cannot skew the fit.
_CENTRAL_YEAR = 2020
_YEAR_SPAN = 30
_SCORE_DIGITS = 6


def train_activity_model(customers: DataFrame, path: str) -> None:
    """Train on the typed ``customers`` with a non-null flag and save the model to ``path``."""
    labelled = customers.dropna(subset="is_active").select(
        F.col("is_active").cast("double").alias("label"),
        "amount",
        "registration_date",
        "country",
    )
    # Laplace smoothing keeps the fit well defined with a single class or no labels at all.
    prior = create_local_df(customers.sparkSession, [(0.0,), (1.0,)], "label double")
    train_df = _with_features(labelled.unionByName(prior, allowMissingColumns=True))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, maxIter=15)
    estimator.fit(train_df).save(path)


def score_activity(customers: DataFrame, path: str) -> DataFrame:
    """Add a non-null ``p_active`` probability using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(_with_features(customers))
    probability = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    return scored.select(*customers.columns, probability.alias("p_active"))


def fill_missing_flags(scored: DataFrame) -> DataFrame:
    """Impute null flags with the predicted class and mark those rows in ``is_estimated``."""
    imputed_flag = F.coalesce("is_active", F.col("p_active") >= 0.5)
    return scored.withColumns(
        {"is_estimated": F.isnull("is_active"), "is_active": imputed_flag}
    )


def _with_features(customers: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    registration_date = F.col("registration_date")
    years = (
        F.year(registration_date) - _CENTRAL_YEAR + F.dayofyear(registration_date) / 366
    )
    clipped_years = F.greatest(F.least(years, F.lit(_YEAR_SPAN)), F.lit(-_YEAR_SPAN))
    features = {
        "_log_credit": F.log1p(F.greatest(amount, F.lit(0))),
        "_log_debt": F.log1p(F.greatest(-amount, F.lit(0))),
        "_balance_sign": F.coalesce(F.signum(amount).cast("string"), F.lit("unknown")),
        "_years": F.when(registration_date.isNotNull(), clipped_years).otherwise(0),
        "_is_undated": registration_date.isNull(),
        "_country": ascii_lower(F.regexp_replace("country", r"[\s\p{Z}]+", "")),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(customers.withColumns(features))
