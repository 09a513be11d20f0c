"""Jobs that fit statistical models to the rental tables and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from quaymark.learning.column_rules import ColumnRules
from quaymark.learning.outliers import MultivariateStats
from quaymark.learning.record_matching import match_records
from quaymark.learning.text_labels import suggest_labels
from quaymark.operators.increments import get_rows_above_watermark
from quaymark.operators.skew import skew_join
from quaymark.rental.project import open_tables, open_warehouse
from quaymark.sources.scratch import materialize
from quaymark.sources.warehouse import Warehouse

FILM_NUMERIC_COLUMNS = ["runtime_minutes", "rental_rate", "replacement_cost"]
FILM_CATEGORICAL_COLUMNS = ["rating", "language_id"]
# Chi-squared critical value with three degrees of freedom; 0.1% of normal films score above it.
OUTLIER_THRESHOLD = 16.27
HOLDOUT_FOLDS = 5


def learned_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn ranges and accepted values from loaded films, and validate new films against them."""
    tables = open_tables(spark, data_dir)
    landing = tables.table("raw_film")
    rules = ColumnRules.learn(
        landing.read(), FILM_NUMERIC_COLUMNS, FILM_CATEGORICAL_COLUMNS
    )
    check_results = rules.check(
        get_rows_above_watermark(tables.table("film"), landing, "film_id")
    )
    bounds = ("lower_bound", "upper_bound")
    return check_results.withColumns(
        {name: col(name).cast("decimal(14,2)") for name in bounds}
    )


def film_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the joint distribution of runtime and prices on loaded films; flag source outliers."""
    tables = open_tables(spark, data_dir)
    stats = MultivariateStats.learn(tables.read("raw_film"), FILM_NUMERIC_COLUMNS)
    films = (
        tables.read("film")
        .select("film_id", *FILM_NUMERIC_COLUMNS)
        .dropna(subset=FILM_NUMERIC_COLUMNS)
    )
    scored_df = films.distinct().withColumn("score", stats.distance())
    return scored_df.withColumn(
        "is_outlier", (col("score") > OUTLIER_THRESHOLD).eqNullSafe(True)
    )


def suggest_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on descriptions, and predict a category for each film without a valid one.

    A fifth of the labelled films is held out from training and also gets predictions, so accuracy
    can be evaluated on every run.
    """
    read = open_tables(spark, data_dir).read
    links = read("film_category").select("film_id", "category_id")
    category_ids = read("category").select("category_id").distinct()
    valid_links = skew_join(links, category_ids, ["category_id"], "left_semi")
    films = (
        read("film")
        .dropna(subset="film_id")
        .groupBy("film_id")
        .agg(F.max("description"))
    )
    dataset_split = (
        when(isnull("label"), "unlabelled")
        .when(col("id") % HOLDOUT_FOLDS == 0, "holdout")
        .otherwise("training")
    )
    dataset = films.toDF("id", "text").join(
        valid_links.toDF("id", "label").distinct(), "id", "left"
    )
    dataset = materialize(dataset.withColumn("film_role", dataset_split))

    is_training = col("film_role") == "training"
    inference_df = dataset.where(~is_training).drop("label").distinct()
    return suggest_labels(dataset.where(is_training), inference_df).select(
        col("id").alias("film_id"),
        "film_role",
        col("label").alias("suggested_category_id"),
        "confidence",
    )


def learned_actor_matching(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Rank pairs of actor IDs by match probability, based on their names and shared films.

    Actors with the same name are listed under their `name_group`. Group members and per-pattern
    match probabilities are written to the warehouse, so any other pair within a group can be
    scored. To calibrate the probabilities, pass reviewed pairs (both IDs and a match label) as
    `reviews`.
    """
    tables = open_tables(spark, data_dir)
    name_columns = ["first_name", "last_name"]
    actors = tables.read("actor")
    film_actors = tables.read("film_actor")
    matches = match_records(
        actors, "actor_id", name_columns, film_actors, "film_id", reviews
    )
    warehouse = open_warehouse(tables, warehouse)
    warehouse.table("actor_match_groups").replace(matches.groups)
    warehouse.table("actor_match_patterns").replace(matches.patterns)
    return matches.pairs.withColumnsRenamed(
        {"id_a": "actor_id_a", "id_b": "actor_id_b", "shared_links": "shared_films"}
    )
