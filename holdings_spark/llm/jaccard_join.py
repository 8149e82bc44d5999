"""Exact Jaccard similarity join on word shingles, implemented as a metric-space join.

A region is a logical partition that contains home sets and replicas of other sets. It must produce
every match that involves one of its home sets. Pivots split a region into Voronoi cells, and the
triangle inequality determines which sets must be replicated to other cells (Jacox and Samet, 2008).
Cells are split recursively. Once a region is small, or splitting no longer helps, it is joined in
tiles that each fit in one task.

Nearly all pairs of texts are at distance 1, so pivots sampled from the whole corpus would not
partition it. The initial regions are therefore built by blocking on rare shingles.

A large group of near duplicates is too dense to split by distance. Connected components do not need
it split: sets that match the same pivot form a cluster (the ``clan`` column), and comparisons
within a cluster can be skipped.
"""

from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdings_spark.llm.shingles import build_shingle_profiles, get_shuffle_partitions
from holdings_spark.llm.voronoi import (
    EDGE_SCHEMA,
    ASSIGNMENT_SCHEMA,
    join_tiles,
    place_in_cells,
)
from holdings_spark.relational.components import connected_components
from holdings_spark.relational.groups import top_n_per_group
from holdings_spark.relational.joins import join_lookup, union_all
from holdings_spark.sources.scratch import Stager, stage, staging

# A set has weight 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 2048
# The home sets of an initial region differ in size by less than this factor.
_SIZE_BAND = 1.04
# Target weight of a region's sub-partition, per pivot. Pivots are replicated to each sub-partition.
_PART_PER_PIVOT = 4
# A region is split again only if its work is at most this fraction of its parent's.
_PROGRESS = 0.7


class JoinSettings(NamedTuple):
    """Matching and partitioning settings for the similarity join.

    Attributes:
        width: number of words per shingle. Words are split on ASCII whitespace, and A-Z are
            lowercased.
        threshold: minimum Jaccard similarity of a match. Must be positive; rounded to six decimals.
        pivots: maximum number of pivots per region. Does not affect the result.
        block: total set weight along one side of a tile. Does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    pivots: int = 16
    block: int = 256

    @property
    def fraction(self) -> Fraction:
        return Fraction(round(self.threshold * 10**6), 10**6)


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Null or blank texts have no shingles and match nothing, not even each other. A text shorter than
    the shingle width is one shingle, and long texts are not truncated. The threshold is inclusive.
    Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count as one
    document. Other columns are ignored. Empty input returns no rows. Shingles are compared by
    64-bit hash.

    Returns:
        One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in
        its component.
    """
    with staging(docs.sparkSession) as stage_temp:
        join = _JaccardJoin(docs, settings, stage_temp, settle=True)
        labels = stage_temp(connected_components(join.links()))
        min_id = F.min("node").alias("component_id")
        size = F.count("*").alias("size")
        component_stats = stage_temp(labels.groupBy("component").agg(min_id, size))
        nodes = join_lookup(labels, component_stats, ["component"], row_counts="size")
        clustered = join.sets.join(
            nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return stage(
            join.members(
                clustered, "component_id", F.coalesce("component_id", "doc_id")
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and group documents with identical sets.

    Edge cases are handled as in ``cluster_near_duplicates``. Unlike that function, this reports
    every pair in a group of near duplicates, so the output is quadratic in the group size.

    Returns:
        A DataFrame of pairs, with representative ids ``a < b`` and their ``similarity``, and a
        DataFrame of each ``doc_id`` with its ``n_shingles`` and ``representative``.
    """
    with staging(docs.sparkSession) as stage_temp:
        join = _JaccardJoin(docs, settings, stage_temp, settle=False)
        members = join.members(join.sets, "representative", F.col("doc_id"))
        return stage(join.links().distinct()), stage(members)


class _JaccardJoin:
    """State for one run of the join. ``sets`` has one row per distinct candidate shingle set."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, stager: Stager, settle: bool
    ):
        if min(settings) <= 0 or not 0 < settings.fraction <= 1:
            raise ValueError(f"invalid {settings}")
        self._settings = settings
        self._stage = stager
        self._settle = settle
        self._profiles = stager(
            build_shingle_profiles(docs, settings.width, settings.fraction)
        )
        set_columns = ["n_shingles", "n_shared", "rarity", "shingles", "rare"]
        self.sets = stager(
            self._profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *[F.any_value(column).alias(column) for column in set_columns],
            )
        )

    def members(self, sets: DataFrame, output_col: str, label: Column) -> DataFrame:
        """Assign each document the label of its shingle set, falling back to its own id."""
        labels = self._stage(sets.select("digest", "copies", label.alias(output_col)))
        all_docs = self._profiles.select("doc_id", "n_shingles", "digest")
        labelled = join_lookup(
            all_docs.dropna(), labels, ["digest"], row_counts="copies"
        )
        singletons = all_docs.where("digest IS NULL").withColumn(
            output_col, F.col("doc_id")
        )
        return labelled.unionByName(singletons).drop("digest")

    def links(self) -> DataFrame:
        initial = self._assess(self._neighborhoods(), "leads")
        # Defer non-leading regions: clustering resolves most of them without shuffling their sets.
        deferred = [
            initial.where("NOT leads").select("region", "doc_id", "weight", "home")
        ]
        regions = initial.where("leads")
        edges = []
        leaves = []
        should_split = F.col("active_load") > self._settings.block
        should_split &= F.expr(
            f"parent_work IS NULL OR work <= {_PROGRESS} * parent_work"
        )
        for level in count():
            assigned = self._stage(self._split(regions, level))
            edges.append(assigned.selectExpr("doc_id AS a", "explode(linked) AS b"))
            cells = self._assess(self._merge_clans(union_all([assigned, *deferred])))
            deferred = []
            leaves.append(cells.where(~should_split))
            if (regions := cells.where(should_split)).isEmpty():
                return union_all([self._join_tiles(union_all(leaves)), *edges])

    def _neighborhoods(self) -> DataFrame:
        """Build initial regions so each matching pair shares a home region of its smaller set.

        If a rare shingle is the first that two sets share, their overlap is limited to the suffixes
        starting at that shingle. This positional filter bounds the size of a matching set (Xiao,
        Wang, Lin and Yu, 2008). For each shingle whose bound allows a match of its own size, a set
        is a home set in its narrow size band. It is also replicated to the bands it could match.
        Shingles that occur in roughly the same sets share a region, and ``leads`` marks a region
        that is the largest home region of at least one set.
        """
        num, denom = self._settings.fraction.as_integer_ratio()
        postings = self.sets.selectExpr(
            "*", "posexplode(rare) AS (place, shingle)"
        ).selectExpr(
            "doc_id",
            "shingle",
            "n_shingles AS n",
            f"least(n, (n_shared - place) * {num + denom} div {num} - n) AS reach",
            f"floor(log({_SIZE_BAND}, n_shingles)) AS band",
            f"1 + n_shingles div {_SHINGLES_PER_WEIGHT} AS weight",
            "rarity",
        )
        most_central = "min((rarity, doc_id))"
        home_aggs = {"smallest": "min(n)", "largest": "max(n)", "host": most_central}
        bands = postings.groupBy("shingle", "band").agg(
            F.count("*").alias("holders"),
            *(
                F.expr(f"{agg} FILTER (WHERE reach = n) AS {name}")
                for name, agg in home_aggs.items()
            ),
        )
        home_regions = self._stage(
            bands.withColumn(
                "holders", F.sum("holders").over(Window.partitionBy("shingle"))
            )
            .where("holders > 1 AND host IS NOT NULL")
            .withColumn("size", F.floor(F.log(4.0, "holders")))
            .withColumn("host", F.concat_ws("-", "host.doc_id", "size"))
            .withColumnsRenamed({"host": "region", "band": "home_band"})
        )
        by_size = Window.partitionBy("doc_id").orderBy(
            F.desc("home"), F.desc("size"), "region"
        )
        return self._stage(
            join_lookup(
                postings, home_regions, ["shingle"], "inner", row_counts="holders"
            )
            .where(f"smallest <= reach AND largest * {denom} >= n * {num}")
            .groupBy("region", "size", "doc_id", "weight", "rarity")
            .agg(F.expr("bool_or(reach = n AND band = home_band) AS home"))
            .withColumn("leads", F.col("home") & (F.row_number().over(by_size) == 1))
            .withColumn("clan", F.lit(None).cast("long"))
        )

    def _assess(self, df: DataFrame, *flags: str) -> DataFrame:
        """Filter to regions that still need comparisons, and add their size metrics.

        Each remaining comparison involves a home set and a set outside the largest cluster.
        Whichever of these two groups has less weight is marked ``active``: comparing it with every
        set completes the region. Each column in ``flags`` is true for a whole region if it is true
        for any of its rows.
        """
        cluster_id = F.coalesce("clan", "doc_id")
        home_load = F.sum(F.col("weight") * F.col("home").cast("long")).alias("at_home")
        load = F.sum("weight").alias("load")
        flag_aggs = [F.bool_or(f).alias(f) for f in flags]
        clusters = df.groupBy("region", cluster_id.alias("kin")).agg(
            load, home_load, *flag_aggs
        )
        regions = clusters.groupBy("region").agg(
            *flag_aggs,
            F.sum("load").alias("load"),
            F.sum("at_home").alias("at_home"),
            F.least(F.sum("at_home"), F.sum("load") - F.max("load")).alias(
                "active_load"
            ),
            F.max_by("kin", F.struct("load", "kin")).alias("largest"),
        )
        pending = self._stage(regions.where("active_load > 0")).withColumn(
            "n_rows", F.col("load")
        )
        home_is_active = F.col("active_load") == F.col("at_home")
        metrics = {
            "active": F.when(home_is_active, F.col("home")).otherwise(
                cluster_id != F.col("largest")
            ),
            "work": F.col("active_load").cast("double") * F.col("load"),
        }
        joined = join_lookup(
            df.drop(*flags), pending, ["region"], "inner", row_counts="n_rows"
        )
        return self._stage(joined.withColumns(metrics).drop("at_home", "largest"))

    def _split(self, regions: DataFrame, level: int) -> DataFrame:
        """Assign each region's sets to Voronoi cells, salting large regions into sub-partitions."""
        # Start with sets that have few rare shingles, as they are central. Later levels resample.
        order = [
            *(["rarity"] if level == 0 else []),
            F.xxhash64(F.lit(level), "doc_id"),
        ]
        pivots = top_n_per_group(
            regions.where("home"), ["region"], order, self._settings.pivots
        )
        n_parts = F.ceil(F.col("load") / (_PART_PER_PIVOT * self._settings.pivots))
        n_parts = F.least(n_parts, F.lit(get_shuffle_partitions(regions)))
        salted = [
            regions.withColumn("part", F.pmod(F.xxhash64("doc_id"), n_parts)),
            pivots.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))),
        ]
        partitioned = self._with_shingles(union_all(salted)).repartition(
            "region", "part"
        )
        pivots_first = partitioned.sortWithinPartitions(
            "region", "part", F.asc_nulls_last("place")
        )
        assign_cells = partial(place_in_cells, self._settings.fraction, self._settle)
        return pivots_first.mapInArrow(
            assign_cells, from_arrow_schema(ASSIGNMENT_SCHEMA)
        )

    def _merge_clans(self, assigned: DataFrame) -> DataFrame:
        """Give each set the smallest cluster id known to be connected to it, in all its regions."""
        cluster_ids = F.expr(
            "array_distinct(flatten(collect_list(array_append(linked, clan))))"
        )
        memberships = (
            assigned.dropna(subset="clan")
            .groupBy("doc_id")
            .agg(cluster_ids.alias("clans"))
        )
        memberships = self._stage(memberships.withColumn("clan", F.array_min("clans")))
        edges = memberships.selectExpr(
            "explode(clans) AS clan", "clan AS merged"
        ).where("merged < clan")
        merges = self._stage(edges.groupBy("clan").agg(F.min("merged").alias("merged")))
        relabelled = join_lookup(memberships, merges, ["clan"])
        clusters = relabelled.selectExpr("doc_id", "coalesce(merged, clan) AS clan")
        return assigned.drop("linked", "clan").join(clusters, "doc_id", "left")

    def _join_tiles(self, regions: DataFrame) -> DataFrame:
        """Hash-partition each region into blocks, and join each active block with every block."""
        is_small = F.col("load") <= self._settings.block
        n_active = self._n_blocks(F.col("active_load"))
        n_passive = F.when(is_small, 0).otherwise(
            self._n_blocks(F.col("load") - F.col("active_load"))
        )
        is_active = F.col("active") | is_small
        doc_hash = F.xxhash64("doc_id")
        passive_block = n_active + F.pmod(doc_hash, n_passive)
        block = F.when(is_active, F.pmod(doc_hash, n_active)).otherwise(passive_block)
        n_partners = F.when(is_active, n_active + n_passive).otherwise(n_active)
        tile_keys = ["region", "low", "high"]
        return (
            self._with_shingles(regions)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .withColumns(
                {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
            )
            .select(*tile_keys, "doc_id", "shingles")
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys)
            .mapInArrow(
                partial(join_tiles, self._settings.fraction, self._settle),
                from_arrow_schema(EDGE_SCHEMA),
            )
        )

    def _with_shingles(self, df: DataFrame) -> DataFrame:
        return df.join(self.sets.select("doc_id", "shingles"), "doc_id")

    def _n_blocks(self, load: Column) -> Column:
        return F.ceil(load / self._settings.block)
