"""Predict product prices from product names."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.text import distinct_words
from stockroom.sources.tables import read_table

# Products whose ids end in one of these digits are held out for evaluation.
HOLDOUT_SUFFIXES = "05"
# The hashed feature space grows with the vocabulary by this many features per word, capped at 32 MB of weights.
HASH_FEATURES_PER_WORD = 16
MAX_HASH_FEATURES = 1 << 22
# Each word's coefficient is shrunk toward zero as if by this many extra observations with no effect.
PRIOR_PSEUDO_COUNT = 0.5


def price_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a price for every product from its name alone, to impute missing prices and flag outliers."""
    return suggest_prices(read_table(spark, data_dir, "products"))


def suggest_prices(products: DataFrame) -> DataFrame:
    """Fit a ridge regression of log price on name tokens, so fabric, garment and brand act as price multipliers.

    There is no minimum word frequency. Each word is hashed twice, so two words rarely collide on both features.
    ``role`` marks a product as used for training (train), held out (test) or unpriced.
    Suggestions are clamped to the range of the training prices.
    """
    price = F.col("price")
    split = (
        F.when(price.isNull() | (price <= 0), "unpriced")
        .when(F.col("_id").rlike(rf"[{HOLDOUT_SUFFIXES}]\z"), "test")
        .otherwise("train")
    )
    token_pairs = F.transform(
        distinct_words(F.col("name")),
        lambda word: F.array(word, F.concat(word, F.lit(" "))),
    )
    tokens = F.coalesce(F.flatten(token_pairs), F.array())
    tokenized = products.select(
        F.col("_id").alias("product_id"),
        price,
        split.alias("role"),
        tokens.alias("words"),
    )
    train = tokenized.filter(F.col("role") == "train").withColumn("label", F.log(price))
    agg_funcs = (F.count, F.avg, F.stddev, F.min, F.max)
    num_examples, label_mean, label_stddev, label_min, label_max = train.agg(
        *(func("label") for func in agg_funcs)
    ).first()

    vocab_size = train.select(F.explode("words")).distinct().count() // 2
    if vocab_size and label_min < label_max:
        num_features = min(
            1 << (vocab_size * HASH_FEATURES_PER_WORD).bit_length(), MAX_HASH_FEATURES
        )
        encoder = HashingTF(
            numFeatures=num_features, inputCol="words", outputCol="features"
        )
        # Spark divides the penalty by the label standard deviation, and each word's effect is split across two weights.
        reg_param = 2 * PRIOR_PSEUDO_COUNT * label_stddev / num_examples
        estimator = LinearRegression(
            solver="l-bfgs",
            regParam=reg_param,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        model = estimator.fit(encoder.transform(train))
        predictions = model.transform(encoder.transform(tokenized))
    else:
        predictions = tokenized.withColumn(
            "prediction", F.lit(label_mean).cast("double")
        )
    clamped = F.least(F.greatest("prediction", F.lit(label_min)), F.lit(label_max))
    return predictions.select(
        "product_id",
        "price",
        "role",
        F.round(F.exp(clamped), 2).alias("suggested_price"),
    )
