"""Reference implementations of the people queries, using pairwise comparison and graph traversal."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix

from tests.model.dataset import group_by_key
from tests.model.pages import squeeze


def label_connected_components(nodes, edges):
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def find_nearest_roots(edges):
    """Map each reachable node to (distance, nearest root). A root has no incoming edges."""
    frontier = {node: node for node in {a for a, _ in edges} - {b for _, b in edges}}
    visited, distance = {}, 0
    while frontier:
        visited |= {node: (distance, root) for node, root in frontier.items()}
        candidates = group_by_key(
            (b, frontier[a]) for a, b in edges if a in frontier and b not in visited
        )
        frontier, distance = {
            node: min(roots) for node, roots in candidates.items()
        }, distance + 1
    return visited


def page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_degree.keys())
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for a, b in edges:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def _one_edit_apart(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] in (b, b[1:]) or a == b[1:]


def _normalize_name(name):
    parts = name.split(",")
    return (
        squeeze(" ".join(parts[::-1]) if len(parts) == 2 else name) or ""
    ).casefold()


def similar_person_names(data):
    people = sorted(
        (row["id"], _normalize_name(row["name"]), row["year_born"])
        for row in data["people"]
    )
    for (a, name_a, born_a), (b, name_b, born_b) in combinations(
        [p for p in people if p[1]], 2
    ):
        if name_a == name_b:
            if born_a == born_b or None in (born_a, born_b):
                yield {"person_a": a, "person_b": b, "distance": 0}
        elif (
            born_a == born_b and born_a is not None and _one_edit_apart(name_a, name_b)
        ):
            yield {"person_a": a, "person_b": b, "distance": 1}


def merge_duplicate_people(data):
    people = data.by("people", "id")
    pairs = [
        (pair["person_a"], pair["person_b"]) for pair in similar_person_names(data)
    ]
    survivor_ids = label_connected_components(people, pairs)
    group_sizes = Counter(survivor_ids.values())
    links = {
        (survivor_ids.get(link["person_id"]), link["thesis_id"], link["role"])
        for link in data["thesis_people"]
    }
    n_links = Counter(survivor_id for survivor_id, _, _ in links)
    for person_id, survivor_id in survivor_ids.items():
        yield {
            "person_id": person_id,
            "survivor_id": survivor_id,
            "survivor_name": people[survivor_id]["name"],
            "group_size": group_sizes[survivor_id],
            "n_links": n_links[survivor_id],
        }


def _build_advisor_edges(data):
    authors = data.links("thesis_people", "person_id", "author")
    advisors = data.links("thesis_people", "person_id", "advisor")
    return {
        (a, b)
        for item in advisors
        for a in advisors[item]
        for b in authors[item]
        if a != b
    }


def advisor_lineage(data):
    edges = _build_advisor_edges(data)
    nearest_roots = find_nearest_roots(edges)
    n_students = Counter(a for a, _ in edges)
    for person_id in {node for edge in edges for node in edge}:
        lineage = dict(
            zip(
                ("generation", "founder_id"), nearest_roots.get(person_id, (None, None))
            )
        )
        yield {"person_id": person_id, "n_students": n_students[person_id], **lineage}


def advisor_influence(data):
    scores = page_rank({(b, a) for a, b in _build_advisor_edges(data)}, 20)
    return [
        {"person_id": person_id, "score": score} for person_id, score in scores.items()
    ]


def collaboration_components(data):
    teams = data.links("thesis_people", "person_id").values()
    edges = [pair for team in teams for pair in combinations(team, 2)]
    components = label_connected_components(
        {person_id for team in teams for person_id in team}, edges
    )
    n_people = Counter(components.values())
    n_theses = Counter(components[team[0]] for team in teams)
    for person_id, component_id in components.items():
        sizes = {"n_people": n_people[component_id], "n_theses": n_theses[component_id]}
        yield {"person_id": person_id, "component_id": component_id, **sizes}
