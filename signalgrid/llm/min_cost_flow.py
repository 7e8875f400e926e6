"""Cheapest routing of word capacity to source quotas, on a graph of a few thousand nodes."""

from __future__ import annotations

from collections import deque

EPSILON = 1e-6


def route(capacity: list[float], members: list[list[int]], quotas: list[float], passes: int) -> list[float]:
    """Words to take from each pattern so that the sources' quotas are met at least cost.

    A pattern holds ``capacity`` words that count for one of its ``members``. Taking them the
    first time is free and each further pass costs one more than the last, so repetition is
    spread evenly. Quotas are filled as far as ``passes`` over the patterns allow.
    """
    start, end = 0, 1
    first_source = 2 + len(capacity)
    edges: list[list] = []  # to, room, cost; the reverse edge is the neighbour at index ^ 1
    out: list[list[int]] = [[] for _ in range(first_source + len(quotas))]

    def connect(a: int, b: int, room: float, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0.0, -cost)):
            out[x].append(len(edges))
            edges.append([y, r, c])

    for p, words in enumerate(capacity):
        for n in range(passes):
            connect(start, 2 + p, float(words), n)
        for source in members[p]:
            connect(2 + p, first_source + source, float("inf"), 0)
    for source, quota in enumerate(quotas):
        connect(first_source + source, end, float(quota), 0)

    while True:
        cost, via = {start: 0}, {}
        queue = deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, room, price = edges[e]
                if room > EPSILON and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + price, e
                    queue.append(b)
        if end not in via:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    taken = [0.0] * len(capacity)
    for e in out[start]:
        taken[edges[e][0] - 2] += edges[e ^ 1][1]
    return taken
