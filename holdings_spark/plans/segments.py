"""Client segmentation, evaluation of stored segments, and recommendations."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.ml.neighbors import nearest_neighbors
from holdings_spark.ml.silhouette import TOLERANCE
from holdings_spark.operators import merging, recommendations, risk_model, segments
from holdings_spark.operators.segments import (
    SCALED_FEATURES,
    SegmentModel,
    StoredSegments,
)
from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.schemas import CLIENT_ID, LOCAL, PROFILES, SEGMENTS
from holdings_spark.sources.scratch import stage
from holdings_spark.sources.store import Commit, Store
from holdings_spark.sources.tables import create_empty_table

# Commit metadata key for the model that produced the commit's segments.
MODEL_METADATA_KEY = "segment_model"

log = logging.getLogger(__name__)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four z-scored features used to segment current clients."""
    return _load_current_points(spark, data_dir).select(CLIENT_ID, *SCALED_FEATURES)


def segment_clients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = segments.N_SEGMENTS,
    seed: int = segments.SEED,
    starts: int = segments.N_INIT,
    database: str | None = None,
) -> DataFrame:
    """Segment the current clients with k-means and return their segments and features.

    Upserts these clients into ``cliente_segmento`` and publishes it with ``segment_profile``. If
    ``database`` is given (e.g. ``final``), both tables are exposed there for SQL queries. The model
    is saved for later upserts.
    """
    inputs = Inputs(spark, data_dir)
    features = segments.stage_client_features(inputs.current_measures())
    model = segments.fit_segments(features, k, starts, seed)
    segmented = model.assign(features)
    with open_output_store(spark, output, "segments", database).commit() as commit:
        _save_segments(inputs, commit, model, segmented)
        profile = commit.replace(
            "segment_profile", segments.summarize_segments(segmented)
        )
    for row in sorted(profile.take(k)):
        log.info("segment %s", row.asDict())
    return segmented


def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Collection[int] = segments.SEGMENT_COUNTS,
    seed: int = segments.SEED,
    starts: int = segments.N_INIT,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit k-means for each k in ``ks`` and return inertia and silhouette for model selection.

    Silhouette scores are accurate to within ``tolerance``.
    """
    return segments.sweep_k(
        _load_current_points(spark, data_dir), ks, starts, seed, tolerance
    )


def upsert_client_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Assign current clients to the existing segments without refitting, and upsert them.

    Uses the segments last saved in ``output``, falling back to the table in ``data_dir``.
    Publishes and returns ``cliente_segmento``. The table is exposed for SQL queries in
    ``database``, or in the database already associated with ``output``.
    """
    inputs = Inputs(spark, data_dir)
    store = open_output_store(spark, output, "segments", database)
    return rescore_clients(inputs, store, inputs.current_measures())


def rescore_clients(
    inputs: Inputs, store: Store, client_measures: DataFrame
) -> DataFrame:
    """Score and upsert clients with the saved model, or one derived from the input segments."""
    if model_commit := store.latest(MODEL_METADATA_KEY):
        model = SegmentModel.from_json(model_commit.notes[MODEL_METADATA_KEY])
    else:
        model = StoredSegments(inputs.table(SEGMENTS)).model
    batch = stage(model.assign(client_measures))
    with store.commit() as commit:
        return _save_segments(inputs, commit, model, batch)


def _save_segments(
    inputs: Inputs, commit: Commit, model: SegmentModel, batch: DataFrame
) -> DataFrame:
    """Upsert a batch into the store's segment table, initializing from the input table, if any."""
    if model.centers:
        commit.notes[MODEL_METADATA_KEY] = model.to_json()
    if commit.store.has(SEGMENTS):
        existing = commit.store.read(SEGMENTS)
    else:
        try:
            existing = inputs.table(SEGMENTS)
        except FileNotFoundError:
            existing = create_empty_table(inputs.spark, SEGMENTS)
    return commit.replace(SEGMENTS, merging.upsert(existing, batch, CLIENT_ID))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's size and unscaled feature means."""
    return segments.summarize_segments(Inputs(spark, data_dir).table(SEGMENTS))


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored segment's centroid and inertia (sum of squared distances)."""
    return _load_stored_segments(spark, data_dir).inertia()


def segment_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the Euclidean silhouette score of the stored segments to within ``tolerance``."""
    return _load_stored_segments(spark, data_dir).silhouette(tolerance)


def segment_outliers(
    spark: SparkSession, data_dir: str, n: int = segments.OUTLIERS_PER_SEGMENT
) -> DataFrame:
    """Return the top ``n`` outlier clients in each stored segment for adviser review."""
    return _load_stored_segments(spark, data_dir).outliers(n)


def refine_stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the stored segments so that segment IDs stay stable."""
    return _load_stored_segments(spark, data_dir).refined()


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves between stored segments on current holdings, with new and departed clients."""
    return _load_stored_segments(spark, data_dir).migration(
        Inputs(spark, data_dir).current_measures()
    )


def segment_asset_recommendations(
    spark: SparkSession,
    data_dir: str,
    n: int = recommendations.DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the most widely held assets in each client's segment that the client lacks."""
    inputs = Inputs(spark, data_dir)
    return recommendations.recommend_popular_assets(
        inputs.current_positions(), inputs.table(SEGMENTS), n
    )


def similar_clients(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find each current client's ``n`` nearest neighbors using the standardized features."""
    return nearest_neighbors(
        _load_current_points(spark, data_dir), CLIENT_ID, SCALED_FEATURES, n
    )


def predict_risk_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = risk_model.VALIDATED,
    lead: float = 1.0,
) -> DataFrame:
    """Train a risk profile model on COP holdings and predict a profile for every client.

    Publishes ``predictions`` and ``accuracy``. The latter records the model used, its test score
    and the score of the rule-based baseline.

    Args:
        model: ``regression``, the baseline ``rule``, or ``validated``, which uses the regression if
            it beats the rule on the validation set by more than ``lead`` standard deviations.
    """
    inputs = Inputs(spark, data_dir)
    predictions = risk_model.predict_profiles(
        *inputs.tables(LOCAL, PROFILES).values(), model, lead
    )
    with open_output_store(spark, output, "risk-profiles").commit() as commit:
        predictions = commit.replace("predictions", predictions)
        accuracy = commit.replace("accuracy", risk_model.evaluate_accuracy(predictions))
    log.info("risk profile model: %s", accuracy.first().asDict())
    return predictions.drop("baseline", "model")


def _load_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.standardize_client_features(
        Inputs(spark, data_dir).current_measures()
    )


def _load_stored_segments(spark: SparkSession, data_dir: str) -> StoredSegments:
    return StoredSegments(Inputs(spark, data_dir).table(SEGMENTS))
