"""Compare skew-safe operators with brute-force results on data where at least a third of the rows share one key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, upper

from tagtide.operators import dictionary
from tagtide.operators.annotation import StopWords, bundled_stop_words
from tagtide.operators.cooccurrence import Baskets
from tagtide.operators.dictionary import Dictionary
from tagtide.operators.graphs import connected_components, page_rank
from tagtide.operators.joins import (
    lookup_join,
    next_event_join,
    repeated_join,
    salted_join,
)
from tagtide.operators.ordering import (
    number_rows,
    sort_rows,
    top_per_group,
    with_preceding_aggregate,
)
from tagtide.operators.search import Subscriptions
from tagtide.plans.network import mention_influence
from tagtide.session import BROADCAST_BYTES_KEY
from tagtide.staging import materialize_with_size
from tests.brute_force import matches
from tests.odd_rows import NOON
from tests.support import assert_same_rows, make_df, collect_rows, settings


def generate_skewed_keys(n: int) -> list[int]:
    rng = random.Random(n)
    return [0 if rng.random() < 0.6 else rng.randrange(1, 40) for _ in range(n)]


def largest_partition_share(df) -> float:
    sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, either_join, how):
    facts_df = make_df(
        spark, [(key,) for key in [None, *generate_skewed_keys(500)]], "key int"
    ).repartition(4)
    lookup_df = make_df(
        spark,
        [(key, "a") for key in [None, *range(0, 60, 2)]] + [(0, "b")],
        "key int, value string",
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_duplicates_across_partitions(spark, no_broadcast):
    facts_df = make_df(
        spark, [(key,) for key in generate_skewed_keys(4000)], "key int"
    ).repartition(32)
    lookup_df = make_df(spark, [(key,) for key in range(40)], "key int")
    with settings(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        assert largest_partition_share(facts_df.join(lookup_df, "key")) > 0.5
        assert largest_partition_share(salted_join(facts_df, lookup_df, ["key"])) < 0.2


def test_keywords_sharing_a_frequent_term_match_exactly(spark, either_join):
    keywords = [
        "#hot",
        "#HOT ",
        "#",
        *(f"#hot w{n}" for n in range(30)),
        "w1 w2",
        "#hot",
    ]
    texts = [
        None,
        "",
        *(
            f"{'#hot' if n % 3 else 'hot'} w{key} w{n % 4}"
            for n, key in enumerate(generate_skewed_keys(300))
        ),
    ]
    subscriptions = Subscriptions(
        make_df(spark, [(keyword,) for keyword in keywords], "keyword string")
    )
    matched_df = subscriptions.match(
        make_df(spark, [(text,) for text in texts], "tweet string").repartition(4)
    )
    assert_same_rows(
        matched_df,
        [
            (keyword, text)
            for keyword in set(keywords)
            for text in texts
            if matches(keyword, text)
        ],
    )


def test_materialized_size_reflects_content(spark):
    materialized = materialize_with_size(
        make_df(
            spark,
            [("x" * 1000, ["y" * 500] * 2), (None, None)],
            "a string, b array<string>",
        )
    )
    assert materialized.n_rows == 2
    assert 2000 <= materialized.n_bytes <= 2200


def test_next_event_join(spark, either_join):
    rng = random.Random(3)

    def generate_events(n: int) -> list[tuple]:
        return [
            (key, NOON + timedelta(seconds=rng.randrange(900)))
            for key in generate_skewed_keys(n)
        ]

    probes = generate_events(200)
    events = generate_events(150)
    dfs = make_df(spark, probes, "key int, asked timestamp"), make_df(
        spark, events, "key int, seen timestamp"
    )
    joined_df = next_event_join(*dfs, "key", "asked", "seen")
    expected = [
        (
            key,
            probe_ts,
            min(
                (
                    event_ts
                    for event_key, event_ts in events
                    if event_key == key and event_ts >= probe_ts
                ),
                default=None,
            ),
        )
        for key, probe_ts in probes
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_row_numbers_are_consecutive_across_range_partitions(spark, n_partitions):
    keys = generate_skewed_keys(1000)
    df = make_df(spark, [(key,) for key in [*keys, None]], "key int").repartition(
        n_partitions
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert_same_rows(
            number_rows(df, ["key"]), list(enumerate([None, *sorted(keys)], start=1))
        )


def test_sort_rows_spreads_duplicates_across_partitions(spark):
    keys = generate_skewed_keys(4000)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False}
    ):
        sorted_df = sort_rows(
            make_df(spark, [(key,) for key in keys], "key int").repartition(16), ["key"]
        )
        assert [key for (key,) in collect_rows(sorted_df)] == sorted(keys)
        assert largest_partition_share(sorted_df) < 0.25


@pytest.mark.parametrize(
    ("k", "n_partitions"), [(3, 4), (3, 600), (1500, 4), (1500, 600)]
)
def test_top_per_group(spark, k, n_partitions):
    rows = list(zip(generate_skewed_keys(3000), range(3000)))
    with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
        top_rows = collect_rows(
            top_per_group(
                make_df(spark, rows, "key int, n int").repartition(4),
                ["key"],
                [desc("n")],
                k,
            )
        )
    ranks, expected = Counter(), []
    for key, n in reversed(rows):
        ranks[key] += 1
        expected += [(key, n, ranks[key])] * (ranks[key] <= k)
    assert_same_rows(top_rows, expected)


def test_running_sum_accumulates_across_blocks(spark):
    rows = [(key, n - 100, n) for n, key in enumerate(generate_skewed_keys(200))]
    df = make_df(spark, rows, "key int, at long, n long")
    totals_df = with_preceding_aggregate(
        df, "total", F.sum, "n", ["key"], col("at"), block_width=16
    )
    preceding = [
        [n for other_key, other_at, n in rows if other_key == key and other_at < at]
        for key, at, _ in rows
    ]
    assert_same_rows(
        totals_df,
        [
            (*row, sum(values) if values else None)
            for row, values in zip(rows, preceding)
        ],
    )


@pytest.mark.parametrize("method", ["inline", "broadcast", "shuffle"])
@pytest.mark.parametrize(
    "entries", [{}, {"a": "1", "é\"'\\": "2", "": "3"}], ids=["empty", "filled"]
)
def test_dictionary_lookup_strategies_return_same_results(
    spark, request, monkeypatch, method, entries
):
    if method == "broadcast":
        monkeypatch.setattr(dictionary, "INLINE_BYTES", 0)
    elif method == "shuffle":
        request.getfixturevalue("no_broadcast")
    word_lists = [None, [], ["b"], ["a", "b", "a", "é\"'\\", "", "b"], ["b"]]
    lookup = Dictionary(
        make_df(spark, list(entries.items()) * 2, "word string, value string")
    )
    df = make_df(spark, [(words,) for words in word_lists], "words array<string>")
    df = lookup.unknown(
        lookup.translate(df, col("words"), "values", upper), col("words"), "rest"
    )
    expected = [
        (
            words,
            words and [entries.get(w, w.upper()) for w in words],
            words and [w for w in words if w not in entries],
        )
        for words in word_lists
    ]
    assert_same_rows(df, expected)


def test_dictionary_supports_very_long_keys(spark):
    lookup = Dictionary(
        make_df(spark, [("k" * 5000, 1), ("k", 2)], "word string, value int")
    )
    df = make_df(spark, [(["k", "k" * 5000],)], "words array<string>")
    assert lookup.translate(df, col("words"), "values").first()["values"] == [2, 1]


def test_removes_bundled_stop_words_for_selected_language(spark):
    stop_words = StopWords(
        bundled_stop_words(spark, pt="portuguese", en="english"), "pt"
    )
    df = make_df(spark, [(["the", "gato", "de", "gato"],)], "words array<string>")
    assert stop_words.remove(df, "words", "rest").first().rest == [
        "the",
        "gato",
        "gato",
    ]


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge if edge[0] != edge[1]}
    for a, b in edges:
        if a != b and components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 300)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")),
        list(reference_connected_components(edges).items()),
    )


@pytest.mark.parametrize(("min_rows", "one_in"), [(2, 5), (1, 3)])
def test_basket_links_yield_same_components_as_all_pairs(spark, min_rows, one_in):
    rng = random.Random(7)
    baskets = [
        rng.sample(range(120), rng.choice([1, 1, 2, 2, 3, 3, 4, 25])) for _ in range(90)
    ]
    baskets += baskets[:8] + [list(range(200, 260))] * 2 + [[]]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    all_links = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= min_rows and n * one_in >= item_counts[a] + item_counts[b] - n
    ]
    baskets_df = make_df(spark, [(basket,) for basket in baskets], "items array<int>")
    actual_links = collect_rows(
        Baskets(baskets_df, col("items")).connecting_links(min_rows, one_in)
    )
    assert {tuple(sorted(link)) for link in actual_links} <= set(all_links)
    assert reference_connected_components(
        actual_links
    ) == reference_connected_components(all_links)


def test_link_count_is_linear_for_large_overlapping_baskets(spark):
    rng = random.Random(8)
    baskets = [rng.sample(range(600), 250) for _ in range(12)] + [
        [5, 700],
        [5, 700, 701],
        [701, 702],
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    all_links = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and n * 20 >= item_counts[a] + item_counts[b] - n
    ]
    baskets_df = make_df(spark, [(basket,) for basket in baskets], "items array<int>")
    actual_links = collect_rows(
        Baskets(baskets_df, col("items")).connecting_links(2, 20)
    )
    assert reference_connected_components(
        actual_links
    ) == reference_connected_components(all_links)
    assert len(actual_links) < 5 * item_counts.total() < len(all_links) / 5


def reference_page_rank(edges: set[tuple], iterations: int = 20) -> list[tuple]:
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    nodes = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def test_mention_influence_matches_reference_page_rank(spark, sample, rows):
    edges = {
        (post["username"].lower(), mention[1:].lower())
        for post in rows["posts"]
        if post["username"] is not None
        for mention in regex.findall("@[A-Za-z][A-Za-z0-9_-]+", post["tweet"] or "")
    }
    assert_same_rows(
        mention_influence(spark, sample),
        reference_page_rank({(a, b) for a, b in edges if a != b}),
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_page_rank_with_broadcast_disabled(spark, no_broadcast, iterations):
    edges = {(key, n % 50 + 40) for n, key in enumerate(generate_skewed_keys(200))} | {
        (41, 0),
        (42, 41),
    }
    ranks_df = page_rank(
        make_df(spark, list(edges), "source int, target int"), iterations
    )
    assert_same_rows(ranks_df, reference_page_rank(edges, iterations))


@pytest.mark.parametrize("times, is_broadcast", [(2, True), (3, False)])
def test_repeated_join_broadcasts_only_if_total_size_fits_limit(
    spark, capsys, times, is_broadcast
):
    keys = generate_skewed_keys(200)
    facts_df = make_df(spark, [(key,) for key in keys], "key int")
    lookup = materialize_with_size(
        make_df(spark, [(key, -key) for key in range(30)], "key int, value int")
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 2 * lookup.n_bytes}):
        with repeated_join(facts_df, lookup, ["key"], "left", times) as join:
            joined_df = join(lookup.rows)
            assert_same_rows(
                joined_df, [(key, -key if key < 30 else None) for key in keys]
            )
            joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_page_rank_on_empty_graph(spark):
    assert page_rank(make_df(spark, [], "source int, target int")).isEmpty()
