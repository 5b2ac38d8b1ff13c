"""Models over catalogue listings: rating prediction and app clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.listing import install_floor
from storelens.functions.numbers import is_finite
from storelens.models import training_set
from storelens.models.review_text import held_out
from storelens.operators.enrich import apps_with_sentiment
from storelens.operators.metrics import catalog_latest_per_app


def _numeric_listing_features(df: DataFrame) -> DataFrame:
    """Numeric listing features with missing values filled by neutral defaults."""
    return df.select(
        "*",
        F.log1p(F.coalesce(F.greatest(F.col("Reviews"), F.lit(0)), F.lit(0)).cast("double")).alias("f_reviews"),
        F.coalesce(F.when(is_finite("Size"), F.col("Size")), F.lit(0.0)).alias("f_size"),
        F.coalesce(F.when(is_finite("Price"), F.col("Price")), F.lit(0.0)).alias("f_price"),
        F.log1p(F.coalesce(install_floor("Installs"), F.lit(0)).cast("double")).alias("f_installs"),
    )


def rating_prediction_model(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ridge regression predicting a listing's rating from listing fields and review sentiment.

    Trains on listings with a rating in [1, 5] whose app is not held out;
    returns held-out listings: App, Rating, Predicted.
    """
    rows = _numeric_listing_features(apps_with_sentiment(catalog, reviews)).select(
        "App",
        "Rating",
        "Type",
        "Content_Rating",
        "f_reviews",
        "f_size",
        "f_price",
        "f_installs",
        F.coalesce(
            F.when(is_finite("Average_Sentiment_Polarity"), F.col("Average_Sentiment_Polarity")), F.lit(0.0)
        ).alias("f_polarity"),
        F.col("Average_Sentiment_Polarity").isNotNull().cast("double").alias("f_reviewed"),
    ).filter(is_finite("Rating") & F.col("Rating").between(1.0, 5.0))
    test_mask = held_out(F.col("App"))
    train, test = rows.filter(~test_mask), rows.filter(test_mask)
    stages = [
        StringIndexer(inputCols=["Type", "Content_Rating"], outputCols=["_type", "_audience"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type", "_audience"], outputCols=["_type_v", "_audience_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["f_reviews", "f_size", "f_price", "f_installs", "f_polarity", "f_reviewed", "_type_v", "_audience_v"],
            outputCol="_features",
        ),
        StandardScaler(inputCol="_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(labelCol="Rating", maxIter=100, regParam=0.1, elasticNetParam=0.0),
    ]
    train = training_set(train)
    try:
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    predicted = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("prediction")))
    return model.transform(test).select("App", "Rating", predicted.alias("Predicted"))


def app_clusters(catalog: DataFrame, k: int = 6) -> DataFrame:
    """K-means over standardised rating, review volume, size, price and installs, one row per app.

    Each app is represented by its current listing (latest update); returns
    App, Cluster and the five raw features.
    """
    apps = _numeric_listing_features(catalog_latest_per_app(catalog)).select(
        "App",
        F.coalesce(F.when(is_finite("Rating"), F.col("Rating")), F.lit(0.0)).alias("f_rating"),
        "f_reviews",
        "f_size",
        "f_price",
        "f_installs",
    )
    cols = ["f_rating", "f_reviews", "f_size", "f_price", "f_installs"]
    stages = [
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=3, maxIter=40, predictionCol="Cluster"),
    ]
    fit_on = training_set(apps)
    try:
        model = Pipeline(stages=stages).fit(fit_on)
    finally:
        fit_on.unpersist()
    return model.transform(apps).select(
        "App",
        F.col("Cluster").cast("int").alias("Cluster"),
        F.col("f_rating").alias("Rating"),
        F.col("f_reviews").alias("Log_Reviews"),
        F.col("f_size").alias("Size"),
        F.col("f_price").alias("Price_EUR"),
        F.col("f_installs").alias("Log_Installs"),
    )
