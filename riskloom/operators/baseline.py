"""A class-balanced logistic regression baseline for evaluating the neural network."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from riskloom.arrow import create_small_dataframe
from riskloom.functions.metrics import log_loss
from riskloom.operators.features import Scaler
from riskloom.operators.sampling import class_weight
from riskloom.spec import LABEL


def fit_logistic_regression(
    records: DataFrame, scaler: Scaler, l2_penalty: float = 1e-4
) -> DataFrame:
    """Fit the baseline and return each ``term`` (feature or intercept), its ``coefficient`` and the ``objective``.

    The objective is the final weighted mean log loss plus ``l2_penalty / 2`` times the sum of squared coefficients.
    """
    if records.select(LABEL).distinct().count() < 2:
        raise ValueError("A linear score needs records of both classes.")
    feature_names = scaler.spec.features
    feature_vector = scaler.feature_vector()
    train_df = records.select(
        LABEL, class_weight(records).alias("weight"), feature_vector.alias("inputs")
    ).select(
        LABEL,
        "weight",
        *(
            get("inputs", i).cast("double").alias(name)
            for i, name in enumerate(feature_names)
        ),
    )
    lr_model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    ).fit(
        VectorAssembler(inputCols=list(feature_names), outputCol="features").transform(
            train_df
        )
    )

    coefficients = dict(zip(feature_names, lr_model.coefficients.toArray().tolist()))
    logit = sum(
        (col(name) * value for name, value in coefficients.items()),
        lit(lr_model.intercept),
    )
    ((loss,),) = train_df.agg(
        F.sum(col("weight") * log_loss(logit, col(LABEL))) / F.sum("weight")
    ).collect()
    objective = loss + l2_penalty / 2 * sum(value**2 for value in coefficients.values())
    terms = coefficients | {"intercept": lr_model.intercept}
    rows = (
        {"term": term, "coefficient": value, "objective": objective}
        for term, value in terms.items()
    )
    return create_small_dataframe(
        records.sparkSession, rows, "term string, coefficient double, objective double"
    )
