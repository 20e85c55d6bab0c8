"""Property-based tests for the per-partition array kernels on small random graphs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from repostnet.graph import kernels
from tests import brute_force

vertex = st.integers(0, 14)
edge_lists = st.lists(
    st.tuples(vertex, vertex, st.integers(-2, 3)), min_size=1, max_size=40
)
hypothesis_settings = settings(deadline=None, max_examples=200, database=None)


def batches_to_sorted_rows(batches):
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def group_by_label(labelled_rows):
    members_by_label = {}
    for member, label, *_ in labelled_rows:
        members_by_label.setdefault(label, []).append(member)
    return sorted(members_by_label.values())


def arcs(edges, seed=0):
    """Build the Arrow input batches for one partition, with all columns the star kernels need."""
    records = [
        {"src": src, "dst": dst, "draw": hash((dst, seed)), "place": src}
        for src, dst, *_ in edges
    ]
    return [pa.RecordBatch.from_pylist(records)] if records else []


@hypothesis_settings
@given(edge_lists)
def test_star_root_is_the_target_with_lowest_hash(edges):
    targets = {dst for _, dst, _ in edges}
    expected = [
        (member, min(targets.intersection(component), key=lambda root: hash((root, 0))))
        for component in group_by_label(brute_force.components(edges))
        for member in component
    ]
    assert batches_to_sorted_rows(kernels.edges_to_stars(arcs(edges))) == sorted(
        expected
    )
    assert batches_to_sorted_rows(kernels.edges_to_stars(arcs(edges[::-1]))) == sorted(
        expected
    )


@hypothesis_settings
@given(edge_lists, st.integers(1, 20))
def test_merge_stars_finds_components_for_any_task_count(edges, n_tasks):
    tasks = range(n_tasks)
    stars = batches_to_sorted_rows(
        b for t in tasks for b in kernels.edges_to_stars(arcs(edges[t::n_tasks]))
    )
    root_by_member = {member: member for member in brute_force.vertices(edges)}
    for seed in range(30):
        partitions = (
            [star for star in stars if star[0] % n_tasks == task] for task in tasks
        )
        merged = batches_to_sorted_rows(
            b
            for partition in partitions
            for b in kernels.merge_stars(arcs(partition, seed))
        )
        parent_pointers = [
            (member, root)
            for member, root, is_parent_pointer, _, _ in merged
            if is_parent_pointer
        ]
        assert [member for member, _ in parent_pointers] == sorted(
            brute_force.vertices(stars)
        )
        root_by_member = {
            member: dict(parent_pointers).get(root, root)
            for member, root in root_by_member.items()
        }
        previous_stars, stars = stars, [
            (member, root) for member, root, _, is_active, _ in merged if is_active
        ]
        assert len(stars) <= len(previous_stars)
    assert stars == []
    assert group_by_label(sorted(root_by_member.items())) == group_by_label(
        brute_force.components(edges)
    )


@hypothesis_settings
@given(edge_lists.filter(brute_force.pair_weights))
def test_dropping_cycle_edges_yields_maximum_spanning_forest(edges):
    weighted_edges = [
        {"a": a, "b": b, "weight": weight, "src": a, "dst": b}
        for (a, b), weight in brute_force.pair_weights(edges).items()
    ]
    actual = batches_to_sorted_rows(
        kernels.drop_cycle_closers([pa.RecordBatch.from_pylist(weighted_edges)])
    )
    assert [row[:3] for row in actual] == brute_force.spanning_forest(edges)
    assert sum(row[-1] for row in actual) == 1


def test_large_partition_contraction_stays_within_batch_memory_limit(monkeypatch):
    monkeypatch.setattr(kernels, "BATCH_BYTES", 1 << 20)

    def generate_batches():
        for start in range(0, 100_000, 1000):
            ids = list(range(start, start + 1000))
            src, dst = (
                [f"account{n // group_size}" for n in ids] for group_size in (1, 3)
            )
            yield pa.record_batch({"src": src, "dst": dst, "draw": ids, "place": ids})

    for kernel in (kernels.edges_to_stars, kernels.merge_stars):
        baseline_bytes = pa.total_allocated_bytes()
        allocated_bytes = [
            pa.total_allocated_bytes() - baseline_bytes
            for _ in kernel(generate_batches())
        ]
        assert max(allocated_bytes) < kernels.BATCH_BYTES


def test_large_partition_is_split_into_bounded_tables():
    batches = [pa.record_batch({"x": np.arange(10)})] * 5
    assert [len(table) for table in kernels.bounded_tables(batches, 160)] == [
        20,
        20,
        10,
    ]
    assert list(kernels.bounded_tables([], 160)) == []


@hypothesis_settings
@given(st.lists(st.integers(-5, 5), min_size=1).map(sorted), st.integers(1, 5))
def test_rows_with_same_key_are_not_split_across_tables(values, batch_size):
    batches = pa.table({"x": values}).to_batches(batch_size)
    tables = [
        table["x"].to_pylist() for table in kernels.bounded_tables(batches, 1, "x")
    ]
    assert sum(tables, []) == values
    assert all(
        previous[-1] < current[0] for previous, current in zip(tables, tables[1:])
    )
    assert all(len(set(table[batch_size:])) <= 1 for table in tables)
