"""A model of next-row price direction from returns and moving averages.

Features come from the gold metrics of each row: the one-day return and the
price's distance from its 7- and 30-row means, plus the gap between the two
means.  The label is whether the coin's next row has a higher price.  A price of
0 stands for a missing one: it has no part in features or labels.  A
logistic regression (Spark ML, trained where the data lives) is fitted on the
rows before a date cut-off, its accuracy is measured on the rows after it,
and every coin's latest row is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstack.operators.metrics import coin_window, gold_metrics
from coinstack.operators.prices import is_priced

FEATURES = ("return_1d", "gap_ma_7", "gap_ma_30", "ma_spread")


def direction_features(silver: DataFrame) -> DataFrame:
    """Per row: coin_id, date, price_usd, the features, label and is_latest.

    The label is NULL where this row or the coin's next one has no known price.
    Features that can't be computed are 0, so every row can be scored.
    """
    known = silver.select("coin_id", "date", F.when(is_priced("price_usd"), F.col("price_usd")).alias("price_usd"))
    metrics = gold_metrics(known)
    following = F.lead("price_usd").over(coin_window())

    def gap(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a) - F.col(b), F.col(b)), F.lit(0.0))

    return metrics.select(
        "coin_id",
        "date",
        "price_usd",
        F.coalesce(F.col("return_1d_pct") / 100.0, F.lit(0.0)).alias("return_1d"),
        gap("price_usd", "ma_7").alias("gap_ma_7"),
        gap("price_usd", "ma_30").alias("gap_ma_30"),
        gap("ma_7", "ma_30").alias("ma_spread"),
        (following > F.col("price_usd")).cast("double").alias("label"),
        F.lead("date").over(coin_window()).isNull().alias("is_latest"),
    )


def train_and_score(silver: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Fit on earlier rows, measure on later ones, score each coin's latest row.

    Returns coin_id, date, price_usd (NULL if missing), prob_up, predicted_up, test_accuracy and
    test_rows (the held-out accuracy and its size, the same on every row).
    """
    feats = direction_features(silver)
    labelled = feats.where(F.col("label").isNotNull())
    cutoff = labelled.agg(F.percentile_approx(F.unix_date("date"), 1.0 - holdout_fraction, 1000)).first()[0]
    train = labelled.where(F.unix_date("date") <= cutoff)
    test = labelled.where(F.unix_date("date") > cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored_test = model.transform(test)
    quality = scored_test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    latest = model.transform(feats.where(F.col("is_latest")))
    out = latest.select(
        "coin_id",
        "date",
        "price_usd",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
    )
    return out.select(
        "*",
        quality.select("test_accuracy").scalar().alias("test_accuracy"),
        quality.select("test_rows").scalar().alias("test_rows"),
    )
