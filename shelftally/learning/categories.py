"""Predict top-level categories from product names using multinomial naive Bayes.

The model is a table with one row per vocabulary word, and prediction is a join against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
    when,
)

from shelftally.functions.categories import top_level
from shelftally.models.dimensions import PRODUCT, RECENCY_COLUMNS
from shelftally.models.staging import UNKNOWN, stage
from shelftally.operators.joins import lookup_join
from shelftally.session import materialize

# One labelled product in this many is held out, so that every run reports its own accuracy.
_HOLDOUT_MODULUS = 5

# Smoothing: the weight of a word's in-category frequency relative to its overall frequency.
_CATEGORY_WEIGHT = 4.0

# Log scores are summed as fixed-point integers so that summation order can't affect ties.
_FIXED_POINT_SCALE = 1_000_000


def labelled_products(raw: DataFrame) -> DataFrame:
    """Return each product's latest ``name`` and ``known_category``, and its dataset split."""
    attributes = ("name", "primary_category_path")
    latest = PRODUCT.latest(
        stage(raw, ["product_id", *attributes, *RECENCY_COLUMNS]), attributes
    )
    path = col("primary_category_path")
    split = (
        when(path == UNKNOWN, "unlabelled")
        .when(col("product_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    label = when(path != UNKNOWN, top_level(path)).alias("known_category")
    return latest.select("product_id", "name", split.alias("split_name"), label)


def classify_products(products: DataFrame) -> DataFrame:
    """Fit on the train split of ``labelled_products`` and predict every product's category."""
    products = materialize(
        products.withColumn("words", _words(col("name"))).drop("name")
    )
    train = products.filter(col("split_name") == "train").select(
        col("known_category").alias("category"), "words"
    )
    category_stats = materialize(
        train.groupBy("category").agg(
            _to_fixed_point(ln(count("*"))).alias("prior"),
            F.sum(size("words")).alias("length"),
        )
    )
    majority_class = category_stats.orderBy(desc("prior"), desc("category")).first()
    if majority_class is None:
        return products.drop("words").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    product_words = products.select("product_id", explode("words").alias("word"))
    best_scores = (
        lookup_join(
            product_words, _compute_word_weights(train, category_stats), "word", "inner"
        )
        .select("product_id", inline("evidence"))
        .groupBy("product_id", "category")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
        .groupBy("product_id")
        .agg(F.max(struct("score", "category")).alias("best"))
    )
    # Categories with no matching word score their prior, so of those only the majority class can win.
    predicted = when(col("best.score") > majority_class.prior, col("best.category"))
    return (
        products.join(best_scores, "product_id", "left")
        .withColumn("predicted_category", predicted.otherwise(majority_class.category))
        .drop("words", "best")
    )


def _compute_word_weights(train: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Compute each word's contribution to the score of every category it occurs in."""
    total_words = category_stats.agg(F.sum("length")).first()[0]
    grouped = train.select("category", explode("words").alias("word")).groupBy(
        "category", "word"
    )
    frequency = (col("count") / col("length")).alias("share")

    def add_weight(entry: Column) -> Column:
        lift = entry["share"] * total_words / col("uses")
        return entry.withField(
            "weight", _to_fixed_point(log1p(lift * _CATEGORY_WEIGHT))
        )

    return (
        lookup_join(grouped.count(), category_stats, "category", "inner")
        .groupBy("word")
        .agg(
            collect_list(struct("category", "prior", frequency)).alias("seen"),
            F.sum("count").alias("uses"),
        )
        .select("word", transform("seen", add_weight).alias("evidence"))
    )


def _words(name: Column) -> Column:
    """Tokenize into distinct words. Upper-casing first folds letters with two lower-case forms."""
    case_folded = lower(upper(name))
    return array_distinct(
        regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _to_fixed_point(value: Column) -> Column:
    return floor(value * _FIXED_POINT_SCALE)
