"""Link co-occurring items by the Jaccard similarity of the rows that contain them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagtide.operators.graphs import connected_components
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize, materialize_with_metrics, materialize_with_size

_WIDE_BASKET_THRESHOLD = 64


class Baskets:
    """Rows that each hold an array of distinct items, such as the hashtags of a post.

    Identical baskets are deduplicated, with their row count stored as ``weight``. ``items`` lists each
    ``item`` with ``n_rows``, the number of rows that contain it.
    """

    def __init__(self, df: DataFrame, items: Column):
        basket_counts = df.groupBy(sort_array(items).alias("items")).agg(
            count("*").alias("weight")
        )
        baskets = basket_counts.withColumns(
            {"basket": monotonically_increasing_id(), "width": size("items")}
        )
        self._members = materialize(
            baskets.select("basket", "weight", "width", explode("items").alias("item"))
        )
        # Two independent 64-bit hashes fingerprint the set of baskets that contain an item.
        fingerprint = struct(
            *(
                bit_xor(xxhash64(lit(seed), "basket")).alias(seed)
                for seed in ("high", "low")
            )
        )
        self._items = materialize(
            self._members.groupBy("item").agg(
                F.sum("weight").alias("n_rows"), fingerprint.alias("footprint")
            )
        )
        self.items = self._items.drop("footprint")

    def connecting_links(self, min_rows: int, one_in: int) -> DataFrame:
        """Return edges ``a, b`` with the same connected components as the full graph of linked items.

        Two items are linked if they co-occur in at least ``min_rows`` rows and their Jaccard similarity
        is at least ``1 / one_in``. Items that occur in exactly the same rows, as in copy-pasted
        spam, are linked to the smallest of them, which then represents the group.
        """
        frequent_items = self._items.filter(col("n_rows") >= min_rows)
        item_groups = frequent_items.groupBy("footprint", "n_rows").agg(
            F.min("item").alias("a")
        )
        representatives = materialize_with_size(
            item_groups.withColumn("id", monotonically_increasing_id())
        )
        group_links = lookup_join(
            frequent_items, representatives, ["footprint", "n_rows"]
        ).select("a", col("item").alias("b"))
        members = lookup_join(
            self._members.withColumnRenamed("item", "a"), representatives, ["a"]
        ).drop("a", "footprint")
        id_links = _find_links(members, _Threshold(min_rows, one_in)).toDF(
            "id", "other"
        )
        partly_resolved_links = (
            lookup_join(id_links, representatives, ["id"])
            .select("other", "a")
            .toDF("id", "b")
        )
        links = lookup_join(partly_resolved_links, representatives, ["id"]).select(
            "a", "b"
        )
        return group_links.filter(col("a") != col("b")).unionByName(links)


@dataclass(frozen=True)
class _Threshold:
    min_rows: int
    one_in: int

    def is_met(self, n_intersection: Column, n_union: Column | None = None) -> Column:
        """Check the support and similarity thresholds. ``n_union`` defaults to that of the entries ``a`` and ``b``."""
        if n_union is None:
            n_union = col("a.n_rows") + col("b.n_rows") - n_intersection
        return (n_intersection >= self.min_rows) & (
            n_intersection * self.one_in >= n_union
        )


def _find_links(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Find item ID links ``a, b`` by an exact similarity join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    A link requires a minimum overlap. Each item can therefore exclude its widest baskets from its
    prefix, up to one row less than that overlap, without missing a match. In prefix baskets that
    are still wide, each item is first compared with two others. This clusters spam into connected
    components (``family``) at linear cost, and only items from different components are then paired.
    """
    members = lookup_join(members, _prefix_filter_bounds(members, threshold), ["id"])
    is_wide = col("is_open") & (col("width") > _WIDE_BASKET_THRESHOLD)
    members, metrics = materialize_with_metrics(
        members.withColumn("is_open", col("width") <= col("open_width")),
        n_wide=count_if(is_wide),
    )
    if not metrics["n_wide"]:
        return _links_across_families(
            members, members.withColumn("family", col("id")), threshold
        )
    initial_links = materialize(
        _links_within_wide_baskets(members.filter(is_wide), threshold)
    )
    clustered_df = lookup_join(
        members,
        connected_components(initial_links).toDF("id", "family"),
        ["id"],
        "left",
    )
    clustered_df = clustered_df.withColumn("family", coalesce("family", "id"))
    return initial_links.union(_links_across_families(members, clustered_df, threshold))


def _links_within_wide_baskets(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Find links using only these baskets, comparing each item with the next more frequent and the most frequent."""
    sorted_baskets = members.groupBy("basket").agg(
        sort_array(collect_list(struct("n_rows", "id"))).alias("line")
    )
    exploded_df = sorted_baskets.select(
        "line", posexplode("line").alias("position", "a")
    )
    candidate_items = array(get("line", col("position") + 1), element_at("line", -1))
    candidates = (
        exploded_df.select("a", explode(candidate_items).alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    return _filter_linked_pairs(
        _shared_baskets(candidates, members, members), threshold
    )


def _links_across_families(
    members: DataFrame, clustered_df: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Find cross-component links. Baskets in both items' prefixes generate candidates; the rest only verify them."""
    entry = struct(
        "family", struct("open_width", "id", "n_rows", "n_held").alias("entry")
    )
    by_basket = clustered_df.filter("is_open").groupBy("basket", "weight")
    sorted_baskets = by_basket.agg(sort_array(collect_list(entry)).alias("line"))
    offsets = sequence(lit(0), size("line") - 1, lit(_WIDE_BASKET_THRESHOLD))
    blocks = sorted_baskets.select(
        "basket", "weight", "line.family", "line.entry", explode(offsets).alias("start")
    )
    has_other_component = array_max(
        F.slice("family", col("start") + 1, _WIDE_BASKET_THRESHOLD)
    ) != get("family", 0)
    # Spread a basket's blocks across tasks, then pair each item with the items of all preceding components.
    block_items = posexplode(
        F.slice("entry", col("start") + 1, _WIDE_BASKET_THRESHOLD)
    ).alias("position", "one")
    exploded_df = (
        blocks.filter(has_other_component)
        .repartition("basket", "start")
        .select("*", block_items)
    )
    n_preceding = (
        array_position("family", get("family", col("start") + col("position"))).cast(
            "int"
        )
        - 1
    )
    pairs = exploded_df.select(
        "weight", "one", explode(F.slice("entry", 1, n_preceding)).alias("other")
    )
    # Order each pair by open_width, so any basket outside either item's prefix is outside the first item's.
    ordered_pairs = pairs.select(
        "weight", least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )
    candidates = materialize(
        ordered_pairs.filter(threshold.is_met(least("a.n_rows", "b.n_rows")))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .filter(threshold.is_met(col("weight") + col("a.n_held")))
    )
    unverified_pairs = candidates.filter(~threshold.is_met(col("weight")))
    return _filter_linked_pairs(
        candidates.union(
            _shared_baskets(unverified_pairs, members.filter(~col("is_open")), members)
        ),
        threshold,
    )


def _shared_baskets(
    pairs: DataFrame, members_a: DataFrame, members_b: DataFrame
) -> DataFrame:
    """Return ``a, b, weight`` for each basket with a pair's ``a`` in ``members_a`` and its ``b`` in ``members_b``."""
    probe_df = lookup_join(
        members_a.select("id", "basket"), pairs.select("a", "b", "a.id"), ["id"]
    )
    matched_df = probe_df.withColumn("id", col("b.id")).join(
        members_b.select("basket", "id", "weight"), ["basket", "id"]
    )
    return matched_df.select("a", "b", "weight")


def _filter_linked_pairs(cooccurrences: DataFrame, threshold: _Threshold) -> DataFrame:
    pair_counts = cooccurrences.groupBy("a", "b").agg(F.sum("weight").alias("n_both"))
    return pair_counts.filter(threshold.is_met(col("n_both"))).selectExpr(
        "a.id AS a", "b.id AS b"
    )


def _prefix_filter_bounds(members: DataFrame, threshold: _Threshold) -> DataFrame:
    """Compute each item's ``open_width`` (maximum basket width in its prefix) and ``n_held`` (rows in wider baskets)."""
    by_width = members.groupBy("id", "n_rows", "width").agg(
        F.sum("weight").alias("weight")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("id").orderBy(desc("width"))
    )
    can_meet_threshold = threshold.is_met(col("n_wide"), col("n_rows"))
    return (
        by_width.withColumn("n_wide", cumulative_weight)
        .groupBy("id")
        .agg(
            F.max(when(can_meet_threshold, col("width"))).alias("open_width"),
            F.sum(when(can_meet_threshold, 0).otherwise(col("weight"))).alias("n_held"),
        )
    )
