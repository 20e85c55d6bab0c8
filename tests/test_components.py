"""Test connected components against a brute-force search, with edges split across many tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from repostnet.graph import kernels
from repostnet.graph.components import component_labels, connected_components
from repostnet.plans import extracts
from repostnet.queries import accounts, crawl_files, groups, inputs
from tests import brute_force
from tests.awkward import write_warehouse
from tests.support import make_links_df, collect_sorted_rows, run_sql


def make_graph_topologies():
    shuffled_vertices = random.Random(1).sample(range(200), 200)
    rng = random.Random(2)
    return {
        "sorted path": [(i, i + 1) for i in range(300)],
        "shuffled path": list(zip(shuffled_vertices, shuffled_vertices[1:])),
        "star": [(i, 250) for i in range(500)],
        "cycle": [(i, (i + 1) % 64) for i in range(64)],
        "self-loops": [(i, i) for i in range(5)],
        "parallel edges": [(1, 2), (2, 1), (1, 2)],
        "bridged cliques": [
            *combinations(range(8), 2),
            *combinations(range(8, 16), 2),
            (7, 8),
        ],
        "random": [(rng.randrange(900), rng.randrange(900)) for _ in range(600)],
    }


def test_labels_match_brute_force(spark, many_tasks):
    edges = [
        (brute_force.key(f"{topology}{a:03}"), brute_force.key(f"{topology}{b:03}"))
        for topology, pairs in make_graph_topologies().items()
        for a, b in pairs
    ]
    assert collect_sorted_rows(
        component_labels(make_links_df(spark, edges))
    ) == brute_force.components(edges)


@pytest.mark.parametrize(("n", "scattered"), [(50_000, False), (2_000, True)])
def test_long_sorted_chain_converges_in_few_passes_without_edge_growth(
    spark, tmp_path, many_tasks, n, scattered
):
    chain_df = spark.range(n).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    edges_df = chain_df.repartition(8, "a") if scattered else chain_df
    members_df = connected_components(edges_df, "a", "b", progress_dir=str(tmp_path))
    assert collect_sorted_rows(
        members_df.groupBy("component").count().select("count")
    ) == [(n + 1,)]

    n_passes = len(list(tmp_path.glob("pass-*")))
    pass_dfs = (spark.read.parquet(f"{tmp_path}/pass-{i}") for i in range(n_passes))
    edge_counts = [
        n,
        *(pass_df.filter("goes_on AND vertex != root").count() for pass_df in pass_dfs),
    ]
    assert n_passes <= 20
    assert edge_counts == sorted(edge_counts, reverse=True)


def test_labels_match_brute_force_with_multiple_batches_per_task(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(kernels, "BATCH_BYTES", 4000)
    edges = [
        (f"v{a}", f"v{b}")
        for a, b in make_graph_topologies()["random"] + make_graph_topologies()["cycle"]
    ]
    assert collect_sorted_rows(
        component_labels(make_links_df(spark, edges))
    ) == brute_force.components(edges)


def test_labels_match_brute_force_with_aqe_disabled(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges = [(f"p{i:02}", f"p{i + 1:02}") for i in range(20)]
    assert collect_sorted_rows(
        component_labels(make_links_df(spark, edges))
    ) == brute_force.components(edges)


def test_dictionary_ids_are_unique_and_in_key_order(spark, warehouse, many_tasks):
    names_by_key = {}
    for row in brute_force.records(warehouse, "relations"):
        names = row["head_name"], row["tail_name"]
        for name in names if all(map(brute_force.key, names)) else ():
            names_by_key.setdefault(brute_force.key(name), set()).add(name)
    actual = collect_sorted_rows(accounts.vertex_dictionary(spark, warehouse))
    assert [(key, name, n) for key, _, name, n in actual] == [
        (key, min(names), len(names)) for key, names in sorted(names_by_key.items())
    ]
    vertex_ids = [vid for _, vid, _, _ in actual]
    assert vertex_ids == sorted(set(vertex_ids))


def test_dictionary_summary_counts_ignored_rows(spark, awkward, tmp_path):
    extracts.build_dictionary(inputs.relations(spark, awkward), str(tmp_path))
    n_rows = len(brute_force.records(awkward, "relations"))
    n_ignored = n_rows - len(brute_force.read_links(awkward))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "summary"))) == [
        (n_rows, n_ignored)
    ]


def test_cluster_lists_match_components_excluding_self_loops(spark, warehouse):
    members_df = crawl_files.build_cluster_lists(spark, warehouse)
    columns = ["name_key", "label_name", "n_members"]
    expected = run_sql(crawl_files.REPORT_FROM_CLUSTER_LISTS_SQL, warehouse).select(
        columns
    )
    assert collect_sorted_rows(members_df.select(columns)) == collect_sorted_rows(
        expected
    )

    ids_by_label = {}
    for label, vid in collect_sorted_rows(members_df.select("label_name", "vid")):
        ids_by_label.setdefault(label, set()).add(vid)
    assert len(set().union(*ids_by_label.values())) == len(expected)
    cluster_ids = collect_sorted_rows(
        members_df.select("label_name", "cluster_id").distinct()
    )
    assert cluster_ids == [(label, min(vids)) for label, vids in ids_by_label.items()]


def test_report_lines_list_each_account_once_ordered_by_component_size(
    spark, warehouse, many_tasks
):
    weight_rows = collect_sorted_rows(
        run_sql(accounts.VERTEX_WEIGHT_FROM_EDGES_SQL, warehouse)
    )
    component_rows = brute_force.components(brute_force.read_links(warehouse))
    expected_members = {}
    for (_, name, weight), (_, label, _) in zip(
        weight_rows, component_rows, strict=True
    ):
        expected_members.setdefault(label, {})[name] = weight

    lines = groups.component_report_lines(spark, warehouse).collect()
    assert lines == sorted(
        lines, key=lambda line: (line.n_members, line.label_name, line.part)
    )
    actual_members = {}
    for line in lines:
        weights = expected_members[line.label_name].values()
        assert (line.n_members, line.total_weight) == (len(weights), sum(weights))
        actual_members.setdefault(line.label_name, Counter()).update(
            map(tuple, line.members)
        )
    assert actual_members == {
        label: Counter(entries.items()) for label, entries in expected_members.items()
    }


def test_report_lines_preserve_names_with_commas_and_colons(spark, tmp_path):
    warehouse = write_warehouse(tmp_path, relations=[("m", "0", "a,b", "0", "x:1", 3)])
    (line,) = groups.component_report_lines(spark, warehouse).collect()
    assert (line.n_members, line.members) == (2, [("a,b", 3), ("x:1", 3)])


def test_extract_largest_component_is_idempotent(spark, awkward, tmp_path):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    posts_df = inputs.posts(spark, awkward)
    relations_df = inputs.relations(spark, awkward)
    extracts.extract_largest_component(posts_df, relations_df, first_dir)
    extracted_posts_df, extracted_relations_df = (
        spark.read.parquet(f"{first_dir}/{table}") for table in ("posts", "relations")
    )
    assert (extracted_posts_df.schema, extracted_relations_df.schema) == (
        posts_df.schema,
        relations_df.schema,
    )

    component_rows = brute_force.components(brute_force.read_links(awkward))
    max_size = max(size for _, _, size in component_rows)
    member_keys = {key for key, _, size in component_rows if size == max_size}
    assert collect_sorted_rows(extracted_posts_df) == [
        row
        for row in collect_sorted_rows(posts_df)
        if brute_force.key(row[1]) in member_keys
    ]

    extracts.extract_largest_component(
        extracted_posts_df, extracted_relations_df, second_dir
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{second_dir}/posts")
    ) == collect_sorted_rows(extracted_posts_df)
    assert collect_sorted_rows(
        spark.read.parquet(f"{second_dir}/relations")
    ) == collect_sorted_rows(extracted_relations_df)


def test_sampling_deterministically_selects_ten_percent_of_whole_components(
    spark, warehouse, tmp_path
):
    relations_df = inputs.relations(spark, warehouse)
    sampled_rows = collect_sorted_rows(
        extracts.sample_components(relations_df, str(tmp_path / "a"))
    )
    links = brute_force.read_links(warehouse)
    component_rows = brute_force.components(links)
    sampled_labels = {label for _, label, _ in sampled_rows}
    assert sampled_rows == [
        member for member in component_rows if member[1] in sampled_labels
    ]
    n_components = len({label for _, label, _ in component_rows})
    assert abs(len(sampled_labels) - n_components / 10) <= 1 + 1.2 * n_components**0.5

    sampled_keys = {key for key, _, _ in sampled_rows}
    output_df = spark.read.parquet(str(tmp_path / "a/relations"))
    assert output_df.schema == relations_df.schema
    assert output_df.count() == sum(head in sampled_keys for head, _, _ in links)

    duplicated_df = relations_df.union(relations_df).repartition(5)
    assert (
        collect_sorted_rows(
            extracts.sample_components(duplicated_df, str(tmp_path / "b"))
        )
        == sampled_rows
    )


def test_sampling_rejects_out_of_range_fraction(spark, empty, tmp_path):
    with pytest.raises(ValueError, match="fraction"):
        extracts.sample_components(
            inputs.relations(spark, empty), str(tmp_path), fraction=10
        )
