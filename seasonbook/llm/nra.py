"""Top-k retrieval for one query in one segment, using NRA (Fagin, Lotem and Naor, 2003).

Posting lists are scanned in descending impact order, with no random access. A document's lower
bound is its accumulated score. Its upper bound adds the *frontier* (the last impact read) of each
list that may still contain it. A list cannot contain a document once its frontier drops below the
impact of a single occurrence in that document, so scores can become exact before the lists end.
"""

from typing import NamedTuple

import numpy as np


class ImpactLists(NamedTuple):
    """A query's posting lists, as `starts` and `sizes` into the postings shared by all queries."""

    documents: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray


class Ranking(NamedTuple):
    documents: np.ndarray
    scores: np.ndarray
    postings_read: int


def top_documents(
    lists: ImpactLists, min_impacts: np.ndarray, k: int, min_score: int = 1
) -> Ranking:
    """Return the exact top `k` documents scoring at least `min_score`; ties go to the lower index.

    A *candidate* is a document whose upper bound reaches both `min_score` and the `k`th lower
    bound. Every list that may still contain a candidate is scanned in batches of increasing size.
    On termination each candidate's bounds are equal, so membership, ties and scores are all exact.
    """
    min_impacts = np.maximum(min_impacts, 1)
    lower_bounds = np.zeros(len(min_impacts), np.int64)
    depths = np.zeros_like(lists.sizes)
    is_active = lists.sizes > 0
    seen_docs = seen_lists = np.empty(0, np.intp)
    is_candidate = np.zeros(len(lower_bounds), bool)
    while is_active.any():
        batch_sizes = (
            np.minimum(lists.sizes - depths, np.maximum(2 * depths, k)) * is_active
        )
        batch_lists = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        offsets = (
            np.arange(len(batch_lists))
            + (lists.starts + depths + batch_sizes - batch_sizes.cumsum())[batch_lists]
        )
        batch_docs = lists.documents[offsets].astype(np.intp)
        np.add.at(
            lower_bounds,
            batch_docs,
            lists.weights[batch_lists] * lists.impacts[offsets],
        )
        depths += batch_sizes

        frontiers = lists.impacts[lists.starts + depths - 1] * (depths < lists.sizes)
        seen_docs = np.concatenate([seen_docs, batch_docs])
        seen_lists = np.concatenate([seen_lists, batch_lists])
        affects_bound = frontiers[seen_lists] >= min_impacts[seen_docs]
        seen_docs = seen_docs[affects_bound]
        seen_lists = seen_lists[affects_bound]
        upper_bounds = lower_bounds + _remaining_score_bounds(
            lists.weights, frontiers, min_impacts, seen_docs, seen_lists
        )

        kth_lower_bound = (
            np.partition(lower_bounds, -k)[-k] if len(lower_bounds) >= k else 0
        )
        is_candidate = upper_bounds >= max(min_score, kth_lower_bound)
        eligible_counts = np.searchsorted(
            np.sort(min_impacts[is_candidate]), frontiers, "right"
        )
        is_active = eligible_counts > np.bincount(
            seen_lists[is_candidate[seen_docs]], minlength=len(batch_sizes)
        )
    candidates = np.flatnonzero(is_candidate)
    top_docs = candidates[np.argsort(-lower_bounds[candidates], kind="stable")[:k]]
    return Ranking(top_docs, lower_bounds[top_docs], int(depths.sum()))


def _remaining_score_bounds(
    weights: np.ndarray,
    frontiers: np.ndarray,
    min_impacts: np.ndarray,
    seen_docs: np.ndarray,
    seen_lists: np.ndarray,
) -> np.ndarray:
    """Sum, per document, the weighted frontiers of lists whose unread postings may contain it."""
    weighted_frontiers = weights * frontiers
    order = np.argsort(frontiers)
    suffix_sums = np.append(weighted_frontiers[order][::-1].cumsum()[::-1], 0)
    bounds = suffix_sums[np.searchsorted(frontiers[order], min_impacts)]
    np.subtract.at(bounds, seen_docs, weighted_frontiers[seen_lists])
    return bounds
