"""Predict each client's risk profile from their COP holdings.

There are two models: a multinomial logistic ``regression``, and a baseline ``rule`` that predicts
the most frequent profile among clients with the same main asset class. Both are fitted on the full
training set. Test labels are used only for evaluation.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.operators.impute import DEFAULT_PROFILE
from holdings_spark.operators.portfolio import with_profile
from holdings_spark.relational.groups import mode_per_group
from holdings_spark.relational.joins import join_lookup
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import stage

VALIDATED, REGRESSION, RULE = MODELS = ("validated", "regression", "rule")

# Hold out 1 in N labelled clients for testing, then 1 in M of the rest for validation.
TEST_SPLIT_MODULUS = 5
VALIDATION_SPLIT_MODULUS = 4

# Number of feature hashing buckets for asset classes and asset codes.
CLASS_BUCKETS = 16
ASSET_BUCKETS = 32

REGULARIZATION = 0.01
MAX_ITERATIONS = 25


def predict_profiles(
    local: DataFrame,
    profiles: DataFrame,
    model: str = VALIDATED,
    z_threshold: float = 1.0,
) -> DataFrame:
    """Return each client's split (``role``), ``label``, ``predicted`` profile and rule ``baseline``.

    The label is the client's most frequent catalog profile, excluding the default. The ``model``
    column names the model used, which is always the rule if there are fewer than two labels.

    Args:
        model: ``regression``, ``rule``, or ``validated`` to select one by holdout validation.
        z_threshold: during model selection, a regression fitted without the validation set must
            outperform the rule on that set by more than this many standard deviations.
    """
    if model not in MODELS:
        raise ValueError(f"model must be one of {MODELS}")
    clients = stage(_build_client_features(local, profiles))
    train_df = clients.filter("role = 'train'")
    # Safe to collect: at most one row per code in the profile catalog.
    label_counts = train_df.groupBy("label").count().orderBy(F.desc("count"), "label")
    labels = [row.label for row in label_counts.collect()]

    baseline_lookup = mode_per_group(
        train_df, ["main_class"], ["label"]
    ).withColumnRenamed("label", "baseline")
    fallback = F.lit(labels[0] if labels else None)
    with_baseline = join_lookup(clients, stage(baseline_lookup), ["main_class"])
    with_baseline = with_baseline.withColumn(
        "baseline", F.coalesce("baseline", fallback)
    )

    if len(labels) < 2:
        model = RULE
    elif model == VALIDATED:
        model = (
            REGRESSION
            if _beats_baseline(
                with_baseline.filter("role = 'train'"), labels, z_threshold
            )
            else RULE
        )
    if model == REGRESSION:
        predictions = _fit_predict_regression(train_df, with_baseline, labels)
    else:
        predictions = with_baseline.withColumn("predicted", F.col("baseline"))
    with_model_name = predictions.withColumn("model", F.lit(model))
    return with_model_name.select(
        CLIENT_ID, "role", "label", "predicted", "baseline", "model"
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test set size, the model and baseline test accuracy, and the model used."""
    return predictions.selectExpr(
        "count_if(role = 'test') AS n_test_clients",
        "avg(int(predicted <=> label)) FILTER (WHERE role = 'test') AS accuracy",
        "avg(int(baseline <=> label)) FILTER (WHERE role = 'test') AS baseline_accuracy",
        "max(model) AS model",
    )


def _build_client_features(local: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one fixed-size row per client: label, split, main class and features (``inputs``)."""
    bucket = F.expr(f"pmod(hash(macroactivo), {CLASS_BUCKETS}) AS bucket")
    bucket_stats = local.groupBy(CLIENT_ID, bucket).agg(
        F.count("*").alias("lots"),
        F.expr("sum(greatest(aba, 0)) AS value"),
        F.expr(
            f"bit_or(shiftleft(1L, pmod(hash(cod_activo), {ASSET_BUCKETS}))) AS assets"
        ),
    )
    client_stats = bucket_stats.groupBy(CLIENT_ID).agg(
        F.expr(
            "map_from_entries(collect_list((bucket, (lots, value, assets)))) AS of_class"
        ),
        F.sum("lots").alias("lots"),
        F.sum("value").cast("double").alias("value"),
        F.bit_or("assets").alias("assets"),
    )
    class_features_sql = """array(nvl(of_class[bucket].lots / lots, 0),
        nvl(of_class[bucket].value / (value + 1), 0),
        nvl(sqrt(bit_count(of_class[bucket].assets)), 0))"""
    features_sql = f"""concat(array(log1p(value / lots)),
        flatten(transform(sequence(0, {CLASS_BUCKETS - 1}), bucket -> {class_features_sql})),
        transform(sequence(0, {ASSET_BUCKETS - 1}), bucket -> double(getbit(assets, bucket))))"""
    is_validation_sql = f"pmod(hash(value, lots), {VALIDATION_SPLIT_MODULUS}) = 0"

    is_informative = F.col("perfil_riesgo").isNotNull() & (
        F.col("cod_perfil") != DEFAULT_PROFILE
    )
    lot_labels = with_profile(local, profiles).select(
        CLIENT_ID,
        F.when(is_informative, F.col("cod_perfil")).alias("label"),
        F.col("macroactivo").alias("main_class"),
    )
    split = (
        F.when(F.isnull("label"), "unlabeled")
        .when(F.col(CLIENT_ID) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        client_stats.selectExpr(
            CLIENT_ID, f"{features_sql} AS inputs", f"{is_validation_sql} AS held_back"
        )
        .join(
            mode_per_group(lot_labels, [CLIENT_ID], ["label", "main_class"]), CLIENT_ID
        )
        .withColumn("role", split)
    )


def _fit_predict_regression(
    train_df: DataFrame, clients: DataFrame, labels: list[str]
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its ``predicted`` label to ``clients``."""
    label_codes = F.lit(labels)
    features = array_to_vector(F.col("inputs")).alias("features")
    target = (F.array_position(label_codes, F.col("label")) - 1).alias("target")
    regression = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(train_df.select(features, target))
    scored = model.transform(clients.select("*", features))
    return scored.withColumn("predicted", label_codes[F.col("prediction").cast("int")])


def _beats_baseline(train_df: DataFrame, labels: list[str], z_threshold: float) -> bool:
    train_subset = train_df.filter("NOT held_back")
    if train_subset.select("label").distinct().count() < 2:
        return False
    disagreements = _fit_predict_regression(
        train_subset, train_df.filter("held_back"), labels
    ).filter("predicted <> baseline")
    wins, losses = disagreements.selectExpr(
        "count_if(predicted = label)", "count_if(baseline = label)"
    ).first()
    return wins - losses > z_threshold * math.sqrt(wins + losses)
