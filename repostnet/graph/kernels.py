"""NumPy and Arrow kernels that graph algorithms run on executors, in batches of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BATCH_BYTES = 64 << 20
_OUTPUT_ROWS = 10_000
_INT64_MAX = np.iinfo(np.int64).max

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bounded_tables(
    batches: Iterable[pa.RecordBatch], max_bytes: int, sorted_by: str | None = None
) -> Iterator[pa.Table]:
    """Regroup a partition's record batches into tables of up to roughly ``max_bytes``.

    Rows with the same value in the ``sorted_by`` column stay in the same table.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= max_bytes:
            split_index = 0
            if sorted_by:
                last_key = buffer[-1][sorted_by][-1].as_py()
                split_index = np.searchsorted(
                    batch[sorted_by].to_numpy(), last_key, side="right"
                )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
                buffer = []
                buffered_bytes = 0
                batch = batch[split_index:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _map_tables(
    transform: Callable[[pa.Table], pa.Table],
    batches: Iterable[pa.RecordBatch],
    sorted_by: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Apply ``transform`` to each size-bounded table, releasing it before reading the next."""
    # The input and output tables are in memory together, so each gets half of the budget.
    for table in bounded_tables(batches, BATCH_BYTES // 2, sorted_by):
        yield from transform(table).to_batches(_OUTPUT_ROWS)
        del table
        _release_memory()
    _release_memory()


def _release_memory() -> None:
    """Return unused memory to the OS; the allocators would retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _renumber(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode endpoints into distinct vertices and ``src`` and ``dst`` index arrays."""
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    # Arrow's default allocator would retain the old buffers after every hash table resize.
    encoded = pc.dictionary_encode(endpoints, memory_pool=pa.system_memory_pool())
    src, dst = np.split(
        np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks]), 2
    )
    _release_memory()
    return encoded.chunks[-1].dictionary, src, dst


def min_component_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Label each vertex 0..n-1 with the smallest vertex in its component, given edges (a, b)."""
    parent = np.arange(n)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        crosses_components = a != b
        a = a[crosses_components]
        b = b[crosses_components]
    return parent


def _select_roots_by_priority(
    src: np.ndarray, dst: np.ndarray, priorities: np.ndarray, n: int
) -> np.ndarray:
    """Return each vertex's root: the ``dst`` with the lowest priority value in its component."""
    component = min_component_labels(src, dst, n)
    min_priority = np.full(n, _INT64_MAX)
    np.minimum.at(min_priority, component[dst], priorities)
    selected_roots = dst[priorities == min_priority[component[dst]]]
    root = np.empty(n, np.int64)
    root[component[selected_roots]] = selected_roots
    return root[component]


def edges_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges (src, dst, draw) to one edge (src, dst) from each vertex to its root."""
    return _map_tables(_build_stars, batches)


def _build_stars(edges: pa.Table) -> pa.Table:
    vertices, src, dst = _renumber(edges)
    root = _select_roots_by_priority(src, dst, edges["draw"].to_numpy(), len(vertices))
    return pa.table({"src": vertices, "dst": vertices.take(root)})


def merge_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the stars (src, dst, draw, place) that share a ``src`` into rows (vertex, root).

    ``is_home`` flags a vertex whose outgoing edges were all in this batch, ``goes_on`` flags a
    previous root that merged with another, and ``opens_batch`` flags the first row of each batch.
    """
    return _map_tables(_merge_stars, batches, sorted_by="place")


def _merge_stars(stars: pa.Table) -> pa.Table:
    vertices, src, dst = _renumber(stars)
    n = len(vertices)
    root = _select_roots_by_priority(src, dst, stars["draw"].to_numpy(), n)
    is_local, was_root = (
        np.bincount(endpoint, minlength=n) > 0 for endpoint in (src, dst)
    )
    is_merged_root = was_root & (np.bincount(root[was_root], minlength=n) > 1)[root]
    output_indices = np.flatnonzero(is_local | is_merged_root)
    return pa.table(
        {
            "vertex": vertices.take(output_indices),
            "root": vertices.take(root[output_indices]),
            "is_home": is_local[output_indices],
            "goes_on": is_merged_root[output_indices],
            "opens_batch": output_indices == output_indices[0],
        }
    )


def drop_cycle_closers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges (a, b, weight, src, dst) to its maximum spanning forest.

    ``opens_batch`` flags the first row of each independently processed batch.
    """
    for edges in bounded_tables(batches, BATCH_BYTES):
        edges = edges.sort_by(
            [("weight", "descending"), ("a", "ascending"), ("b", "ascending")]
        )
        ids, src, dst = _renumber(edges)
        edge_indices = np.arange(len(edges))
        in_forest = np.zeros(len(edges), bool)
        while len(edge_indices):
            heaviest_edge = np.full(len(ids), len(edge_indices))
            for endpoint in (src, dst):
                np.minimum.at(heaviest_edge, endpoint, np.arange(len(edge_indices)))
            selected = heaviest_edge[heaviest_edge < len(edge_indices)]
            in_forest[edge_indices[selected]] = True
            root = min_component_labels(src[selected], dst[selected], len(ids))
            is_crossing = root[src] != root[dst]
            edge_indices = edge_indices[is_crossing]
            src = root[src[is_crossing]]
            dst = root[dst[is_crossing]]
        forest = edges.filter(in_forest)
        yield from forest.append_column(
            "opens_batch", [np.arange(len(forest)) == 0]
        ).to_batches()


def _scale_columns(signals: np.ndarray, target_norms: np.ndarray | float) -> np.ndarray:
    """Scale each column to its target L2 norm. All-zero columns are unchanged."""
    norms = np.linalg.norm(signals, axis=0)
    return signals * np.divide(
        target_norms, norms, out=np.zeros_like(norms), where=norms > 0
    )


def _sum_neighbour_signals(
    signals: np.ndarray, src: np.ndarray, dst: np.ndarray, n: int
) -> np.ndarray:
    """Sum the signal columns over the incoming edges of each vertex 0..n-1."""
    return np.array(
        [np.bincount(dst, signal[src], n) for signal in signals], np.float64
    )


def _unpack_lists(lists: pa.ChunkedArray, *order: str) -> pa.Table:
    table = pa.Table.from_struct_array(pc.list_flatten(lists).combine_chunks())
    return table.sort_by([(name, "ascending") for name in order])


def _replay(
    block: pa.Table, hops: int
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Replay the first ``hops`` hops from a block's lists of vertices, edges and per-hop messages.

    Returns the vertices and their signals, plus the remote block and next-hop sums of each ghost
    vertex (a local proxy for a neighbour in another block). Sender and receiver order matching
    ghost vertices identically, so messages do not need to carry vertex ids.
    """
    vertices = _unpack_lists(block["vertices"], "vid")
    edges = _unpack_lists(block["ties"], "far_block", "dst", "src")
    src, dst, dst_block = (
        edges[name].to_numpy() for name in ("src", "dst", "far_block")
    )
    vids = vertices["vid"].to_numpy()
    n = len(vertices)
    is_local = dst_block == block["block"][0].as_py()
    local_src, local_dst, boundary_src = (
        np.searchsorted(vids, ids)
        for ids in (src[is_local], dst[is_local], src[~is_local])
    )
    dst_block, dst = dst_block[~is_local], dst[~is_local]
    is_first = np.ones(len(dst), bool)
    is_first[1:] = (dst_block[1:] != dst_block[:-1]) | (dst[1:] != dst[:-1])
    ghost_index = np.cumsum(is_first) - 1
    n_ghosts = is_first.sum()

    target_norms = 1 / np.sqrt(vertices["degree"].to_numpy())
    signals = (
        pc.list_flatten(vertices["signals"])
        .to_numpy()
        .reshape(n, -1)
        .T.astype(float, "C")
    )
    for hop in range(hops):
        payload = b"".join(
            _unpack_lists(block[f"parcels_{hop}"], "far_block")["sums"].to_pylist()
        )
        received = np.frombuffer(payload, "<f8").reshape(n_ghosts, len(signals)).T
        signals = _scale_columns(signals, target_norms)
        signals += _sum_neighbour_signals(
            signals, np.r_[local_src, local_dst], np.r_[local_dst, local_src], n
        )
        signals += _sum_neighbour_signals(received, ghost_index, boundary_src, n)
    outgoing = _sum_neighbour_signals(
        _scale_columns(signals, target_norms), boundary_src, ghost_index, n_ghosts
    )
    return vertices, signals, dst_block[is_first], outgoing


def make_message_kernel(hops: int) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel emitting (block, far_block, sums) per receiving block after ``hops`` hops."""

    def build_messages(block: pa.Table) -> pa.Table:
        _, _, dst_block, outgoing = _replay(block, hops)
        receivers, offsets = np.unique(dst_block, return_index=True)
        sums = [
            chunk.astype("<f8").tobytes() for chunk in np.split(outgoing.T, offsets)[1:]
        ]
        columns = [
            receivers,
            pa.repeat(block["block"][0], len(sums)),
            pa.array(sums, pa.binary()),
        ]
        return pa.table(columns, ["block", "far_block", "sums"])

    return build_messages


def make_signal_kernel(hops: int) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel emitting (block, vid, name_key, degree, signals) after ``hops`` hops.

    The signals are normalized to unit vectors.
    """

    def compute_signals(block: pa.Table) -> pa.Table:
        vertices, signals, _, _ = _replay(block, hops)
        offsets = np.arange(len(vertices) + 1, dtype=np.int32) * len(signals)
        unit_vectors = pa.ListArray.from_arrays(
            offsets, _scale_columns(signals, 1.0).T.ravel()
        )
        result = vertices.select(["vid", "name_key", "degree"]).append_column(
            "signals", unit_vectors
        )
        return result.add_column(0, "block", pa.repeat(block["block"][0], len(result)))

    return compute_signals
