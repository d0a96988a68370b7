"""Brute-force reference implementations of edit-distance matching and connected components."""


def is_within_one_edit(left, right):
    """Return whether two strings differ by at most one insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_connected_components(edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *component_by_node.get(src, ()), *component_by_node.get(dst, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
