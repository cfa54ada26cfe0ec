"""Inverted index for batched score-threshold search using block-max WAND.

Blocks are ranges of entry ids shared by all terms, and each term stores its maximum impact for
every block it occurs in. The sum of these maxima is an upper bound on a query's score in the block,
so most blocks are pruned without reading a posting (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy
and Suel, 2013). In the remaining blocks, WAND uses the same maxima to advance its cursors between
pivots and scores only entries that can still reach the threshold. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from deckstrata.llm.words import run_indices, concat_ranges

BLOCK_ENTRIES = 8

# Number of (query, block) pairs per batch of queries. Bounds working memory.
LANES_PER_STEP = 40_000

# Floating-point tolerance: upper bounds and scores are summed in different orders, and rounding
# error must not prune a valid hit.
ROUNDING = 1e-6


class Hits(NamedTuple):
    """Parallel arrays of query ids, entry ids and scores for matches that meet the threshold."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index stored as runs, each holding one term's postings within one block.

    The runs of term t start at ``first_run[t]``; the postings of run r at ``first_posting[r]``.
    """

    terms: np.ndarray
    first_run: np.ndarray
    run_block: np.ndarray
    run_max: np.ndarray
    first_posting: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from one or more (term hash, entry id, impact) postings."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        blocks = entries // BLOCK_ENTRIES
        run_starts = np.flatnonzero(_run_start_mask(terms) | _run_start_mask(blocks))
        first_run = np.flatnonzero(_run_start_mask(terms[run_starts]))
        return cls(
            terms[run_starts[first_run]],
            np.append(first_run, len(run_starts)),
            blocks[run_starts],
            np.maximum.reduceat(impacts, run_starts),
            np.append(run_starts, len(entries)),
            entries,
            impacts,
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term is not indexed."""
        term_ids = np.searchsorted(self.terms, hashes)
        return np.where(self.terms.take(term_ids, mode="clip") == hashes, term_ids, -1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all hits for queries given as parallel arrays of query ids and term ids."""
        is_indexed = terms >= 0
        pairs = np.sort((queries[is_indexed] << 32) | terms[is_indexed])
        pairs = pairs[_run_start_mask(pairs)]
        num_blocks = int(self.run_block.max()) + 1
        batch_ids = (pairs >> 32) // max(LANES_PER_STEP // num_blocks, 1)
        for batch in np.split(pairs, np.flatnonzero(_run_start_mask(batch_ids)))[1:]:
            local_query_ids = (batch >> 32) - (batch[0] >> 32)
            term_ids = batch & 0xFFFFFFFF
            run_counts = self.first_run[term_ids + 1] - self.first_run[term_ids]
            runs = concat_ranges(self.first_run[term_ids], run_counts)
            lanes = (
                np.repeat(local_query_ids * num_blocks, run_counts)
                + self.run_block[runs]
            )
            is_candidate = (
                np.bincount(lanes, self.run_max[runs]) >= threshold - ROUNDING
            )[lanes]
            for hits in self._wand(lanes[is_candidate], runs[is_candidate], threshold):
                yield hits._replace(
                    queries=hits.queries // num_blocks + (batch[0] >> 32)
                )

    def _wand(
        self, lanes: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run vectorised WAND over all lanes, where a lane is a (query, block) pair."""
        cursors = self.first_posting[runs]
        while len(cursors):
            order = np.argsort((lanes << 32) | self.entries[cursors])
            lanes = lanes[order]
            runs = runs[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            starts = np.flatnonzero(_run_start_mask(lanes))
            lane_idx = run_indices(np.diff(starts, append=len(lanes)))

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            prefix_sums = np.cumulative_sum(self.run_max[runs], include_initial=True)
            can_match = (
                prefix_sums[1:] - prefix_sums[starts][lane_idx] >= threshold - ROUNDING
            )
            sentinel = np.iinfo(entries.dtype).max
            pivots = np.minimum.reduceat(np.where(can_match, entries, sentinel), starts)

            is_aligned = entries[starts] == pivots
            scores = np.add.reduceat(
                self.impacts[cursors] * (entries == pivots[lane_idx]), starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield Hits(lanes[starts[is_hit]], pivots[is_hit], scores[is_hit])

            has_pivot = (pivots != sentinel)[lane_idx]
            targets = pivots[lane_idx][has_pivot] + is_aligned[lane_idx][has_pivot]
            lanes = lanes[has_pivot]
            runs = runs[has_pivot]
            cursors = cursors[has_pivot]
            ends = self.first_posting[runs + 1]
            for _ in range(BLOCK_ENTRIES):
                cursors += (cursors < ends) & (
                    self.entries.take(cursors, mode="clip") < targets
                )
            has_postings = cursors < ends
            lanes = lanes[has_postings]
            runs = runs[has_postings]
            cursors = cursors[has_postings]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
