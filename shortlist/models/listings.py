"""Impute a listing's missing fields from its other fields.

Both models use only each business's latest record and are fitted only on the ``train`` split, so the ``test``
split gives an unbiased evaluation. Model parameters stay in DataFrames and are applied by joins, so there is no limit
on the number of types and tokens.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)

from shortlist.functions.geo import has_valid_coordinates
from shortlist.functions.records import VALID_RANGE, is_valid_rating
from shortlist.functions.text import website_host, words
from shortlist.operators.joins import skew_join
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

# Additive smoothing: the pseudocount for every (token, type) pair.
TYPE_SMOOTHING = 0.1
# Shrink each feature value's effect on the rating by adding this many pseudo-observations with zero residual.
RATING_PRIOR_ROWS = 10


def _assign_split(label: Column) -> Column:
    return (
        when(label.isNull(), "unlabelled")
        .when(col("place_link").rlike(r"[012]\z"), "test")
        .otherwise("train")
    )


def _tokens(**features: Column) -> Column:
    """Combine feature arrays into one array of distinct ``feature=value`` tokens."""

    def prefix(feature: str, values: Column) -> Column:
        prefixed = transform(
            values, lambda value: concat(lit(f"{feature}="), value.cast("string"))
        )
        return coalesce(prefixed, array())

    return array_distinct(
        array_compact(
            concat(*(prefix(name, values) for name, values in features.items()))
        )
    )


def predict_types(businesses: DataFrame) -> DataFrame:
    """Add ``split`` and ``predicted_type``, using naive Bayes on name words and subtypes.

    A business's candidate types are those that co-occur with one of its tokens in training, falling back to the most
    frequent type if there are none. Each distinct set of in-vocabulary tokens is scored once.
    """
    name_words = words(col("name"))
    tokens = _tokens(
        word=name_words,
        last=array(try_element_at(name_words, lit(-1))),
        subtype=col("subtypes"),
    )
    df = materialize(
        businesses.withColumns({"split": _assign_split(col("type")), "tokens": tokens}),
        "type-features",
    )
    train = df.filter("split = 'train'")
    type_stats = train.groupBy("type").agg(
        count("*").alias("n_rows"), F.sum(size("tokens")).alias("n_tokens")
    )
    counts = materialize(
        train.withColumn("token", explode("tokens")).groupBy("type", "token").count(),
        "counts",
    )

    # All tokens unseen with a type have the same log probability, so only observed (token, type) pairs are joined.
    vocabulary = counts.select("token").distinct()
    unseen_log_prob = log(
        TYPE_SMOOTHING / (col("n_tokens") + TYPE_SMOOTHING * vocabulary.count())
    )
    exploded = df.select("place_link", explode("tokens").alias("token"))
    in_vocab = skew_join(
        exploded, vocabulary, ["token"], "left_semi", spread_by=["place_link"]
    ).groupBy("place_link")
    in_vocab = in_vocab.agg(sort_array(collect_list("token")).alias("tokens"))
    in_vocab = materialize(
        in_vocab.withColumn("token_set", unhex(sha2(to_json("tokens"), 256))),
        "known-tokens",
    )
    token_sets = in_vocab.select("token_set", "tokens").distinct()
    token_sets = materialize(
        token_sets.selectExpr(
            "token_set", "size(tokens) AS n_known", "explode(tokens) AS token"
        ),
        "sets",
    )
    matches = skew_join(
        token_sets, counts, ["token"], "inner", spread_by=["token_set"]
    ).groupBy("token_set", "n_known", "type")
    gains = materialize(
        matches.agg(F.sum(log1p(col("count") / TYPE_SMOOTHING)).alias("gain")),
        "evidence",
    )
    candidates = skew_join(
        gains, type_stats, ["type"], "inner", spread_by=["token_set"]
    )
    score = F.round(log("n_rows") + col("n_known") * unseen_log_prob + col("gain"), 9)
    best_types = candidates.groupBy("token_set").agg(
        max_by("type", struct(score, "type")).alias("best")
    )
    best_types = skew_join(
        in_vocab.drop("tokens"),
        best_types,
        ["token_set"],
        "inner",
        spread_by=["place_link"],
    )
    most_frequent_type = type_stats.select(
        max_by("type", struct("n_rows", "type"))
    ).scalar()
    prediction = coalesce("best", most_frequent_type).alias("predicted_type")
    return df.join(best_types, "place_link", "left").select(
        *businesses.columns, "split", prediction
    )


def predict_missing_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict business types from names and subtypes, to impute missing types.

    Every business gets a prediction, so accuracy can be evaluated on the ``test`` split.
    """
    businesses = Tables(spark, tables_dir).businesses("type", "name", "subtypes")
    return predict_types(businesses).select(
        "place_link", "split", "type", "predicted_type"
    )


def predict_ratings(businesses: DataFrame) -> DataFrame:
    """Add ``split`` and ``predicted_rating``: the training mean plus effects for features such as type, chain and area.

    Effects are fitted sequentially, each as the mean residual of the previous ones, shrunk towards zero.
    """
    rating = col("rating")
    latitude = col("latitude")
    longitude = col("longitude")
    last_word = try_element_at(words(col("name")), lit(-1))
    features = {
        "trade": coalesce(lower("type"), concat(lit("named "), last_word)),
        "standing": concat_ws(
            ",", "verified", floor(log1p(greatest("review_count", lit(0))) / 2)
        ),
        "area": when(
            has_valid_coordinates(latitude, longitude),
            concat_ws(",", F.round(latitude), F.round(longitude)),
        ),
        "host": website_host(col("website")),
    }
    cleaned = businesses.withColumn("rating", when(is_valid_rating(rating), rating))
    df = materialize(
        cleaned.withColumns({"split": _assign_split(rating), **features}),
        "rating-features",
    )
    mean = df.filter("split = 'train'").agg(avg(rating)).first()[0]
    df = df.withColumn("estimate", lit(mean).cast("double"))
    for feature in features:
        effect = F.sum(rating - col("estimate")) / (count("*") + RATING_PRIOR_ROWS)
        effects = (
            df.filter("split = 'train'").groupBy(feature).agg(effect.alias("effect"))
        )
        joined = skew_join(df, effects, [feature], "left", spread_by=["place_link"])
        updated = joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)"))
        df = materialize(updated.drop("effect"), "estimates")
    min_rating, max_rating = (lit(float(bound)) for bound in VALID_RANGE["rating"])
    clipped = when(
        col("estimate").isNotNull(), least(greatest("estimate", min_rating), max_rating)
    )
    return df.select(*businesses.columns, "split", clipped.alias("predicted_rating"))


def predict_missing_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a rating for unrated businesses, which otherwise always sort last.

    Every business gets an estimate, so the error can be evaluated on the ``test`` split.
    """
    fields = (
        "rating",
        "type",
        "name",
        "website",
        "latitude",
        "longitude",
        "verified",
        "review_count",
    )
    predictions = predict_ratings(Tables(spark, tables_dir).businesses(*fields))
    return predictions.select("place_link", "split", "rating", "predicted_rating")
