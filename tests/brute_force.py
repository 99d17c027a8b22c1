"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np


def exact_page_rank(
    links: list[tuple[str, str, int]], damping: float = 0.85
) -> dict[str, float]:
    page_index = {
        page: i
        for i, page in enumerate(sorted({page for link in links for page in link[:2]}))
    }
    n_pages = len(page_index)
    weights = np.zeros((n_pages, n_pages))
    for source, target, weight in links:
        weights[page_index[source], page_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_pages) - damping * transitions.T,
        np.full(n_pages, (1 - damping) / n_pages),
    )
    return dict(zip(page_index, scores))


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def geohash_by_bisection(lat: float, lon: float, precision: int) -> str:
    bounds, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit in range(5 * precision):
        interval = bounds[bit % 2]
        midpoint = sum(interval) / 2
        in_upper_half = (lon, lat)[bit % 2] >= midpoint
        interval[0 if in_upper_half else 1] = midpoint
        code = 2 * code + in_upper_half
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[code >> shift & 31]
        for shift in range(5 * precision - 5, -1, -5)
    )


def simulate_archive_rollover(
    record_sizes: list[tuple[int, int]], rollover_bytes: int
) -> list[tuple[int, ...]]:
    """Return (number, record count, bytes, first id, last id) per archive, given ordered (id, size) pairs."""
    archives: list[list[tuple[int, int]]] = []
    for record in record_sizes:
        if not archives or sum(size for _, size in archives[-1]) > rollover_bytes:
            archives.append([])
        archives[-1].append(record)
    return [
        (
            number,
            len(records),
            sum(size for _, size in records),
            records[0][0],
            records[-1][0],
        )
        for number, records in enumerate(archives, start=1)
    ]
