"""Brute-force reference implementations of the operators."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np

from omicweave.functions.text import MISSING_TOKENS


def tokens(cell):
    return (
        set() if cell is None or cell in MISSING_TOKENS else set(cell.split(";")) - {""}
    )


def is_measured(value):
    return value is not None and 0 < value < math.inf


def q_values(p_values):
    sorted_p = sorted(p for p in p_values if p is not None)
    adjusted = [(p, p * len(sorted_p) / rank) for rank, p in enumerate(sorted_p, 1)]
    return [
        None if p is None else min(q for other_p, q in adjusted if other_p >= p)
        for p in p_values
    ]


def welch_p_value(sample_a, sample_b):
    """Return the two-sided Welch p-value by numerically integrating Student's t with t = sqrt(dof) / tan(angle)."""
    sq_errors = [
        statistics.variance(values) / len(values) for values in (sample_a, sample_b)
    ]
    if not any(sq_errors):
        return None
    dof = sum(sq_errors) ** 2 / (
        sq_errors[0] ** 2 / (len(sample_a) - 1)
        + sq_errors[1] ** 2 / (len(sample_b) - 1)
    )
    t = abs(statistics.fmean(sample_b) - statistics.fmean(sample_a)) / math.sqrt(
        sum(sq_errors)
    )
    max_angle = math.atan2(math.sqrt(dof), t)
    midpoints = (np.arange(20_000) + 0.5) / 20_000
    area = max_angle * float(np.mean(np.sin(max_angle * midpoints) ** (dof - 1)))
    return (
        2 * area * math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(math.pi)
    )


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def shortest_distances(edges, source):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def greedy_cover(sets):
    """Yield (set name, set size, newly covered item count) for each step of greedy set cover."""
    uncovered = set().union(*sets.values())
    while uncovered:
        best = min(sets, key=lambda name: (-len(sets[name] & uncovered), name))
        yield best, len(sets[best]), len(sets[best] & uncovered)
        uncovered -= sets[best]


def modularity(edges, module_by_node):
    n_internal = sum(module_by_node[a] == module_by_node[b] for a, b in edges)
    volumes = Counter(module_by_node[node] for edge in edges for node in edge)
    return n_internal / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def partition(rows):
    """Group (member, label) rows by label and return the member sets without their labels."""
    members = defaultdict(set)
    for member, label in rows:
        members[label].add(member)
    return {frozenset(group) for group in members.values()}
