"""N-best segmentation of a text into vocabulary pieces.

Each lattice edge is a piece that ends at a given position. A forward Viterbi pass computes the
minimum cost of every prefix. A backward A* search then extends suffixes, using those costs as its
heuristic. The heuristic is exact, so complete paths are produced in cost order with no unnecessary
expansions (Soong and Huang, 1991; Nagata, 1994).
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count

import ahocorasick

NO_ALTERNATIVE = 1 << 62

# (length in characters, cost, piece IDs). Only byte-fallback edges can have multiple IDs.
Edge = tuple[int, int, tuple[int, ...]]


class Lattice:
    """Segmentation lattice over a vocabulary, with byte fallback.

    ``pieces`` maps each piece's text to (id, cost). ``byte_pieces`` has (id, cost) for all 256 bytes.
    """

    def __init__(
        self, pieces: dict[str, tuple[int, int]], byte_pieces: Sequence[tuple[int, int]]
    ):
        self._matcher = ahocorasick.Automaton()
        for text, (piece_id, cost) in pieces.items():
            self._matcher.add_word(text, (len(text), cost, (piece_id,)))
        self._matcher.make_automaton()
        self._characters = frozenset(text for text in pieces if len(text) == 1)
        self._byte_pieces = byte_pieces

    def _edges(self, text: str) -> Iterator[tuple[int, Edge]]:
        """Iterate over (last character index, edge) pairs in index order."""
        matches = self._matcher.iter(text)
        if self._characters.issuperset(text):
            return matches
        oov_positions = (
            i for i, character in enumerate(text) if character not in self._characters
        )
        return iter(
            sorted([*matches, *((i, self._in_bytes(text[i])) for i in oov_positions)])
        )

    def _in_bytes(self, character: str) -> Edge:
        ids, costs = zip(*(self._byte_pieces[byte] for byte in character.encode()))
        return 1, sum(costs), ids

    def _forward(self, text: str) -> tuple[list[int], list[int], list[Edge]]:
        """Return each prefix's best cost, best cost via another final edge, and best final edge."""
        best_costs = [0] + [NO_ALTERNATIVE] * len(text)
        second_best_costs = best_costs.copy()
        best_edges = [None] * len(best_costs)
        for last_index, edge in self._edges(text):
            end = last_index + 1
            cost = best_costs[end - edge[0]] + edge[1]
            if cost < best_costs[end]:
                second_best_costs[end], best_costs[end], best_edges[end] = (
                    best_costs[end],
                    cost,
                    edge,
                )
            elif cost < second_best_costs[end]:
                second_best_costs[end] = cost
        return best_costs, second_best_costs, best_edges

    def best(self, text: str) -> tuple[list[int], int, int]:
        """Return the best path's piece IDs, its cost and the margin to the second-best path."""
        best_costs, second_best_costs, best_edges = self._forward(text)
        ids, margin, end = [], NO_ALTERNATIVE, len(text)
        while end:
            margin = min(margin, second_best_costs[end] - best_costs[end])
            length, _, piece_ids = best_edges[end]
            ids += piece_ids[::-1]
            end -= length
        return ids[::-1], best_costs[-1], margin

    def paths(self, chunks: Sequence[str]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (cost, IDs per chunk) for every path through consecutive chunks, cheapest first."""
        best_costs, incoming_edges = [0], [None]
        for chunk_index, chunk in enumerate(chunks):
            start, base_cost = len(best_costs), best_costs[-1]
            best_costs += [base_cost + cost for cost in self._forward(chunk)[0][1:]]
            incoming_edges += [(chunk_index, []) for _ in chunk]
            for last_index, edge in self._edges(chunk):
                incoming_edges[start + last_index][1].append(edge)

        # Break ties in LIFO order so that equal-cost suffixes are explored depth-first.
        tiebreaker = count(-1, -1)
        heap = [(best_costs[-1], 0, len(best_costs) - 1, None)]
        while heap:
            total_cost, _, end, suffix = heappop(heap)
            if end:
                chunk_index, edges = incoming_edges[end]
                for length, cost, ids in reversed(edges):
                    estimate = (
                        total_cost - best_costs[end] + cost + best_costs[end - length]
                    )
                    heappush(
                        heap,
                        (
                            estimate,
                            next(tiebreaker),
                            end - length,
                            (chunk_index, ids, suffix),
                        ),
                    )
                continue
            ids_by_chunk = [[] for _ in chunks]
            while suffix:
                chunk_index, ids, suffix = suffix
                ids_by_chunk[chunk_index] += ids
            yield total_cost, ids_by_chunk
