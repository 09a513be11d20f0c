"""Graph traversal to any depth, with an iteration count logarithmic in the depth.

Each iteration is materialized to shared storage, so lineage stays short and a lost executor costs
at most one iteration. The input may be skewed, with a large share of edges pointing to one node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from quaymark.functions.frames import union_all
from quaymark.operators.skew import skew_join, with_match_flag
from quaymark.sources.scratch import materialize, create_scratch_folder

CHANGED_COL = "changed"


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    converged_col: str | None = None,
) -> DataFrame:
    """Apply `step` repeatedly until no row is flagged as `changed`.

    Rows where `converged_col` is true are excluded from later iterations and are not rewritten.
    They are still included in the result.
    """
    folder = create_scratch_folder(state.sparkSession)
    state = materialize(state, folder)
    converged_dfs = []
    while True:
        if converged_col:
            converged_dfs.append(state.where(converged_col))
            state = state.where(~col(converged_col))
        observation = Observation()
        next_state = (
            step(state)
            .observe(observation, count_if(CHANGED_COL).alias(CHANGED_COL))
            .drop(CHANGED_COL)
        )
        previous_folder = folder
        folder = create_scratch_folder(state.sparkSession)
        state = materialize(next_state, folder)
        if not converged_col:
            previous_folder.remove()
        if not observation.get.get(CHANGED_COL):
            return union_all([state, *converged_dfs])


def resolve_parent_chains(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Resolve each key's ancestor chain, following the minimum `parent` if a key has several.

    `outcome` is one of:

    - rooted: the chain ends at `end_id`, which has no parent.
    - broken: the chain ends at `end_id`, which does not exist as a key.
    - cyclic: the chain enters a cycle, and `end_id` is the minimum key in that cycle.

    `depth` is the number of edges traversed, or null for cyclic chains.
    """
    keyed_df = rows.select(col(key).alias("id"), col(parent).alias("at")).dropna(
        subset="id"
    )
    links = materialize(keyed_df.groupBy("id").agg(F.min("at").alias("at")))
    roots = links.where(isnull("at")).select("id")

    # Iterate only over keys that have a parent.
    initial_cols = {
        "depth": lit(1).cast("bigint"),
        "ended": lit(False),
        "least": col("id"),
        "least_ahead": lit(None).cast(rows.schema[key].dataType),
    }
    walks = iterate_until_converged(
        links.dropna().withColumns(initial_cols), _pointer_jump
    )

    has_ended = col("ended")
    outcome = (
        when(~has_ended, "cyclic").when(col("is_root"), "rooted").otherwise("broken")
    )
    resolved_df = with_match_flag(walks, ["at"], roots, "is_root").select(
        col("id").alias(key),
        outcome.alias("outcome"),
        when(has_ended, col("at")).otherwise(col("least_ahead")).alias("end_id"),
        when(has_ended, col("depth")).alias("depth"),
    )
    return resolved_df.union(roots.select("id", lit("rooted"), "id", lit(0)))


def _pointer_jump(walks: DataFrame) -> DataFrame:
    """Extend each active walk with the walk from its current node, or end it if there is none.

    `least` is the minimum id visited, and `least_ahead` is the minimum in the segment just added.
    Once no walk ends and no `least_ahead` changes, successive segments all have the same minimum.
    Those segments eventually cover exactly the cycle, so that value is the cycle's minimum id.
    """
    next_walks = walks.select(
        col("id").alias("at"), struct(*walks.columns).alias("next")
    )
    has_ended = coalesce("next.ended", lit(True))
    min_changed = ~col("least_ahead").eqNullSafe(col("next.least"))
    extended_walks = skew_join(walks.where("NOT ended"), next_walks, ["at"]).select(
        "id",
        coalesce("next.at", "at").alias("at"),
        (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
        has_ended.alias("ended"),
        least("least", "next.least").alias("least"),
        col("next.least").alias("least_ahead"),
        (has_ended | min_changed).alias(CHANGED_COL),
    )
    return extended_walks.unionByName(walks.where("ended"), allowMissingColumns=True)


def find_satisfiable_ids(links: DataFrame) -> DataFrame:
    """Return the largest set of ids that each have a row whose `needs` is null or in the set.

    `links` has columns `id` and `needs`, and may have several rows per id. Cycles count as
    satisfied. Chains of single-link ids are skipped by pointer jumping; only ids that still have
    multiple links cost one iteration each. An iteration processes only the unresolved links and
    the satisfied ids they reference.
    """
    initial_df = links.select("id", "needs", isnull("needs").alias("sound")).distinct()
    resolved_df = iterate_until_converged(
        initial_df.withColumn("settled", lit(False)), _advance_links, "settled"
    )
    return resolved_df.where(col("sound") | isnotnull("needs")).select("id").distinct()


def _summarize_dependencies(links: DataFrame) -> DataFrame:
    """Return each id's satisfied and unreferenced flags, and its min and max unresolved target."""
    referenced_ids = links.select(
        col("needs").alias("id"), lit(True).alias("targeted")
    ).dropna()
    return (
        union_all([links, referenced_ids])
        .groupBy("id")
        .agg(
            bool_or("sound").alias("sound"),
            F.min("needs").alias("first"),
            F.max("needs").alias("last"),
            (count("targeted") == 0).alias("settled"),
        )
    )


def _advance_links(links: DataFrame) -> DataFrame:
    """Resolve links whose target is resolved, and skip over targets with a single link.

    A resolved link has null `needs`. If no link fails in an iteration, the unresolved links lead
    only to each other or to satisfied ids, so they are satisfied too. A satisfied id is marked
    `settled` once no unresolved link references it.
    """
    dependencies = _summarize_dependencies(links)
    targets = dependencies.select(
        col("id").alias("needs"), struct("sound", "first", "last").alias("target")
    )
    is_satisfied = col("target.sound").eqNullSafe(True)
    has_multiple_links = col("target.first") < col("target.last")
    next_target = when(
        ~is_satisfied,
        when(has_multiple_links, col("needs")).otherwise(col("target.first")),
    )
    updated_links = skew_join(links.dropna(subset="needs"), targets, ["needs"]).select(
        "id",
        next_target.alias("needs"),
        is_satisfied.alias("sound"),
        lit(False).alias("settled"),
        (~is_satisfied & next_target.isNull()).alias(CHANGED_COL),
    )
    return union_all(
        [updated_links, dependencies.where("sound").select("id", "sound", "settled")]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Root nodes are omitted. Uses the alternating large-star/small-star algorithm from Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return iterate_until_converged(
        directed_edges.where("node > root").distinct(), _contract_stars
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, then keep one edge per node."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("below")).toDF("root", "below")
    )
    redirected_edges = skew_join(edges, min_neighbours, ["root"]).select(
        "node",
        coalesce("below", "root").alias("root"),
        isnotnull("below").alias(CHANGED_COL),
    )
    min_roots = redirected_edges.groupBy("node").agg(F.min("root").alias("best"))
    is_extra_edge = col("root") > col("best")
    return (
        skew_join(redirected_edges, min_roots, ["node"], "inner")
        .groupBy(when(is_extra_edge, col("root")).otherwise(col("node")), "best")
        .agg(bool_or(is_extra_edge | col(CHANGED_COL)))
        .toDF("node", "root", CHANGED_COL)
    )


def cluster_by_shared_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Cluster keys that are connected, directly or transitively, by shared non-null values.

    Returns each non-null key with `cluster_id` (the cluster's minimum key) and `cluster_size`.
    Instead of being linked pairwise, keys are linked to a hub: the minimum key for each value.
    Only keys with multiple hubs add edges, so the graph is much smaller than the table.
    """
    key_values = rows.select(key, value).where(col(key).isNotNull())
    has_value = col(value).isNotNull()
    hubs = key_values.where(has_value).groupBy(value).agg(F.min(key).alias("hub"))
    key_hubs = skew_join(key_values, hubs, [value]).select(
        key, coalesce("hub", key).alias("hub")
    )
    hub_edges = materialize(key_hubs.distinct())

    min_hubs = hub_edges.groupBy(key).agg(F.min("hub").alias("node"))
    roots = connected_components(
        skew_join(hub_edges, min_hubs, [key], "inner").select("hub", "node")
    )
    members = skew_join(min_hubs, roots, ["node"]).select(
        key, coalesce("root", "node").alias("cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return skew_join(members, cluster_sizes, ["cluster_id"], "inner")
