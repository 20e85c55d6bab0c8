"""Test the 32-bit cluster list and label jobs against reference implementations (synthetic data)."""

import re
from collections import Counter, defaultdict

import pytest

from repostnet.plans import legacy
from repostnet.queries import crawl_files
from tests import brute_force
from tests.support import collect_sorted_rows, write_text_file, read_output_lines

TRIM_CHARS = "".join(map(chr, range(0x21)))
# Cluster lists for the path a - b - ... - h (ids 97 to 104) if the search stops after two steps.
UNCONVERGED_PATH_LINES = [
    "97,97,98,99,100,101",
    "98,98,99,100,101,102,97",
    "99,99,100,101,102,103,97,98",
    "100,100,101,102,103,104,97,98,99",
    "101,101,102,103,104,97,98,99,100",
    "102,102,103,98,99,100,101",
    "103,99,100,101,102",
    "104,100,101",
]


@pytest.fixture(scope="module")
def result_of(on_every_warehouse):
    return on_every_warehouse(
        crawl_files.audit_cluster_lists,
        crawl_files.repair_cluster_lists,
        crawl_files.export_numeric_components,
    )


def vid(name):
    encoded = brute_force.key(name).encode("utf-16-be")
    hash_code = 0
    for offset in range(0, len(encoded), 2):
        hash_code = 31 * hash_code + int.from_bytes(encoded[offset : offset + 2])
    return (hash_code + 2**31) % 2**32 - 2**31


def is_number(text):
    return re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63


def read_table_fields(warehouse, table, distinct=False):
    lines = [row["line"] for row in brute_force.records(warehouse, table)]
    return [
        [f.strip(TRIM_CHARS) for f in line.split(",")]
        for line in (set(lines) if distinct else lines)
    ]


def read_edge_names(warehouse, distinct=False):
    rows = read_table_fields(warehouse, "relation_lines", distinct)
    return [
        (r[2], r[4]) for r in rows if len(r) == 6 and is_number(r[5]) and r[2] and r[4]
    ]


def read_id_lists(warehouse):
    rows = read_table_fields(warehouse, "cluster_lines")
    return [list(map(int, r)) for r in rows if len(r) > 1 and all(map(is_number, r))]


def map_ids_to_min_names(links):
    return {
        vid(name): name for name in sorted(brute_force.vertices(links), reverse=True)
    }


def test_audit_reports_cluster_list_errors(result_of, warehouse):
    clusters_by_id = defaultdict(set)
    for first, *members in read_id_lists(warehouse):
        for member in members if first <= members[0] else ():
            clusters_by_id[member].add(first)
    pairs = {
        tuple(sorted(map(brute_force.key, link))) for link in read_edge_names(warehouse)
    }
    pairs = [(a, b) for a, b in pairs if a != b]
    labels = {key: clusters_by_id[vid(key)] for key in brute_force.vertices(pairs)}
    expected = [
        ("several_clusters" if cluster_ids else "no_cluster", key, "", len(cluster_ids))
        for key, cluster_ids in labels.items()
        if len(cluster_ids) != 1
    ]
    split_links = [
        (a, b)
        for a, b in pairs
        if labels[a] and labels[b] and labels[a].isdisjoint(labels[b])
    ]
    expected += [("split_link", a, b, len(labels[a])) for a, b in split_links]
    assert collect_sorted_rows(
        result_of(crawl_files.audit_cluster_lists, warehouse)
    ) == sorted(expected)


def test_repaired_lists_contain_each_id_once(result_of, warehouse):
    names = map_ids_to_min_names(read_edge_names(warehouse))
    weights = Counter()
    for fields in read_table_fields(warehouse, "post_lines"):
        if (
            len(fields) == 3
            and fields[1]
            and is_number(fields[2])
            and vid(fields[1]) in names
        ):
            weights[vid(fields[1])] += int(fields[2])
    components = brute_force.components(
        [(ids[0], member) for ids in read_id_lists(warehouse) for member in ids]
    )
    expected = [
        (label, size, v, names.get(v, "None"), weights[v])
        for v, label, size in components
    ]
    assert collect_sorted_rows(
        result_of(crawl_files.repair_cluster_lists, warehouse)
    ) == sorted(expected)


def test_numeric_components_deduplicate_lines(result_of, warehouse):
    links = read_edge_names(warehouse, distinct=True)
    names = map_ids_to_min_names(links)
    n_lines = Counter((vid(head), vid(tail)) for head, tail in links)
    component = {
        v: (label, size) for v, label, size in brute_force.components(list(n_lines))
    }
    n_edges = Counter(component[vid(head)] for head, _ in links)
    expected = [
        (
            *component[head],
            n_edges[component[head]],
            head,
            names[head],
            tail,
            names[tail],
            n,
        )
        for (head, tail), n in n_lines.items()
    ]
    assert collect_sorted_rows(
        result_of(crawl_files.export_numeric_components, warehouse)
    ) == sorted(expected)


def test_numeric_labels_and_edges_are_written_as_text(spark, tmp_path):
    lines = ["m,0,a~,0,x,1", "m,0,b_,0,B,1", "m,0,b_,0,B,1", "m,0,d,0,d,1", "", ""]
    legacy.export_numeric_components(
        spark, write_text_file(tmp_path / "r.csv", *lines), f"{tmp_path}/out"
    )
    assert sorted(read_output_lines(tmp_path / "out/labels")) == [
        "B,98",
        "a~,98",
        "d,100",
        "x,98",
    ]
    expected_edges = ["100,1,100-->100", "98,3,3133-->120,3133-->98"]
    assert sorted(read_output_lines(tmp_path / "out/edges")) == expected_edges
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/relations").count() == 2
