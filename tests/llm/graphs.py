"""Brute-force reference implementations of connected components and similarity search."""


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets, threshold_pct):
    """Return the index pairs of non-empty sets whose Jaccard similarity is at least the threshold."""
    return [
        (i, j)
        for j, right in enumerate(sets)
        for i, left in enumerate(sets[:j])
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
