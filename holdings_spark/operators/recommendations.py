"""Asset recommendations based on popularity within each client's segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.relational.groups import with_row_number, top_n_per_group
from holdings_spark.relational.joins import join_lookup, union_all
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import checkpoint, stage

DEFAULT_NUM_RECOMMENDATIONS = 3

_ASSET_KEY = ("moneda", "nombre_activo")


def recommend_popular_assets(
    positions: DataFrame, segments: DataFrame, n: int = DEFAULT_NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``n`` most widely held assets in a client's segment that the client lacks.

    Avoids a cross join of clients and assets. Assets are ranked once per segment, and a client's
    top ``n`` unheld assets are all within ``n`` ranks of the top or of a held asset. Each holding
    therefore generates only the top ``n`` and next ``n`` ranks as candidates, keeping the cost
    linear in the number of holdings. Clients without a segment are excluded.
    """
    members = segments.filter("segmento IS NOT NULL").select(CLIENT_ID, "segmento")
    client_assets = checkpoint(positions.select(CLIENT_ID, *_ASSET_KEY).distinct())
    holdings = checkpoint(join_lookup(client_assets, members, [CLIENT_ID], "inner"))

    named_holdings = holdings.filter("nombre_activo IS NOT NULL")
    popularity = named_holdings.groupBy("segmento", *_ASSET_KEY).agg(
        F.count("*").alias("n_holders")
    )
    ranked = with_row_number(
        popularity, ["segmento"], [F.desc("n_holders"), *_ASSET_KEY]
    )
    asset_ranks = stage(ranked.withColumnRenamed("place", "rank"))

    # Holdings with a null asset name have no rank and would skew the join on a single key.
    unnamed_holdings = holdings.filter("nombre_activo IS NULL")
    with_ranks = join_lookup(
        named_holdings, asset_ranks, ["segmento", *_ASSET_KEY], row_counts="n_holders"
    )
    held_ranks = union_all([with_ranks, unnamed_holdings])
    candidates_sql = f"explode(concat(sequence(1L, {n}), sequence(nvl(rank, 1), nvl(rank, 0) + {n})))"
    unheld_ranks = (
        held_ranks.selectExpr(
            CLIENT_ID, "segmento", "rank", f"{candidates_sql} AS proposed"
        )
        .groupBy(CLIENT_ID, "segmento", "proposed")
        .agg(F.expr("bool_or(proposed <=> rank)").alias("is_held"))
        .filter("NOT is_held")
        .selectExpr(CLIENT_ID, "segmento", "proposed AS rank")
    )
    top_ranks = checkpoint(top_n_per_group(unheld_ranks, [CLIENT_ID], ["rank"], n))
    recommendations = join_lookup(top_ranks, asset_ranks, ["segmento", "rank"], "inner")
    return recommendations.select(
        CLIENT_ID, "place", "segmento", *_ASSET_KEY, "n_holders"
    )
