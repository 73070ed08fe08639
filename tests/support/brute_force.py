"""Brute-force Python reference implementations of the iterative analyses."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from statistics import fmean, stdev

from tests.support.compare import Rows


def group_by(
    rows: Iterable, key: Callable[..., Hashable], value: Callable
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return dict(groups)


def temperatures_by_device(readings: Rows) -> dict[str, list[float]]:
    return group_by(
        readings, lambda row: row["device_id"], lambda row: row["temperature"]
    )


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def clipped_baselines(readings: Rows) -> Rows:
    def sigma_clip(device: str, values: list[float]) -> dict:
        retained, clip_rounds = values, 0
        while len(retained) > 1:
            mean, max_deviation = fmean(retained), 3 * stdev(retained) + 1e-6
            inliers = [
                value for value in retained if abs(value - mean) <= max_deviation
            ]
            if inliers == retained:
                break
            retained, clip_rounds = inliers, clip_rounds + 1
        return {
            "device_id": device,
            "event_count": len(values),
            "kept_count": len(retained),
            "clip_rounds": clip_rounds,
            "baseline_mean": fmean(retained),
            "baseline_stddev": stdev(retained) if len(retained) > 1 else None,
        }

    return [sigma_clip(*group) for group in temperatures_by_device(readings).items()]


def compute_device_biases(readings: Rows, iterations: int = 10) -> Rows:
    observations = group_by(
        readings,
        lambda row: (
            row["device_id"],
            (row["country"], truncate_to_hour(row["event_timestamp"])),
        ),
        lambda row: row["temperature"],
    )
    means = [
        (device, cell, fmean(values)) for (device, cell), values in observations.items()
    ]
    by_cell = group_by(means, lambda row: row[1], lambda row: row)
    by_device = group_by(means, lambda row: row[0], lambda row: row)
    biases = dict.fromkeys(by_device, 0.0)
    for _ in range(iterations):
        cell_effects = {
            cell: fmean(mean - biases[device] for device, _, mean in rows)
            for cell, rows in by_cell.items()
        }
        biases = {
            device: fmean(mean - cell_effects[cell] for _, cell, mean in rows)
            for device, rows in by_device.items()
        }
    return [
        {"device_id": device, "cell_count": len(by_device[device]), "bias": bias}
        for device, bias in biases.items()
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(longer) != len(shorter):
        deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
        return len(longer) == len(shorter) + 1 and shorter in deletions
    mismatches = [i for i in range(len(left)) if left[i] != right[i]]
    if len(mismatches) == 2:
        first, second = mismatches
        return second == first + 1 and (left[first], left[second]) == (
            right[second],
            right[first],
        )
    return len(mismatches) == 1


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def find_spelling_clusters(readings: Rows) -> Rows:
    counts = Counter(row["country"].strip(" ").lower() for row in readings)
    pairs = combinations((spelling for spelling in counts if len(spelling) >= 5), 2)
    clusters = find_connected_components(
        counts, (pair for pair in pairs if is_one_edit_apart(*pair))
    )
    return [
        {
            "spelling": spelling,
            "event_count": counts[spelling],
            "cluster_size": len(cluster),
            "canonical": min(cluster, key=lambda member: (-counts[member], member)),
        }
        for spelling, cluster in clusters.items()
    ]


def area_under_curve(scores: Rows) -> float:
    scores_by_label = group_by(
        scores, lambda row: row["faulty"], lambda row: row["fault_score"]
    )
    return fmean(
        (positive_score > negative_score) + (positive_score == negative_score) / 2
        for positive_score in scores_by_label[True]
        for negative_score in scores_by_label[False]
    )
