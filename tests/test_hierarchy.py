"""Tests that compare the asset hierarchy operators with a naive ancestor traversal."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from plantroom.entities import ASSETS, SITES, TELEMETRY
from plantroom.operators import hierarchy
from tests.builders import (
    asset,
    frame,
    sort_nulls_first,
    reading,
    site,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("few_heavy_keys")


def make_edge_case_hierarchy() -> dict[str, str | None]:
    """Build a parent map with a deep chain, a wide star, random edges and cycles.

    The cycles have edge-case lengths, and one has a long chain of descendants.
    """
    rng = random.Random(3)
    parents = {
        f"chain{n:02d}": f"chain{n + 1:02d}" if n < 69 else None for n in range(70)
    }
    for cycle_length in (1, 2, 8, 17):
        parents |= {
            f"loop{cycle_length}-{n}": f"loop{cycle_length}-{(n + 1) % cycle_length}"
            for n in range(cycle_length)
        }
    parents |= {
        f"a-tail{n:02d}": f"a-tail{n + 1:02d}" if n < 39 else "loop8-3"
        for n in range(40)
    }
    parents |= {f"star{n}": "chain69" for n in range(90)}
    asset_ids = [f"r{n}" for n in range(80)]
    return parents | {
        asset_id: rng.choice([*asset_ids, *[None, "R1", "gone"] * 6])
        for asset_id in asset_ids
    }


PARENTS = make_edge_case_hierarchy()


def get_ancestor_path(asset_id: str) -> list[str]:
    """Return the asset followed by its ancestors, stopping before any asset repeats."""
    path = [asset_id]
    while PARENTS[path[-1]] in PARENTS and PARENTS[path[-1]] not in path:
        path.append(PARENTS[path[-1]])
    return path


def find_ancestor_cycle(asset_id: str) -> list[str]:
    path = get_ancestor_path(asset_id)
    return path[path.index(PARENTS[path[-1]]) :] if PARENTS[path[-1]] in path else []


@pytest.fixture(scope="module")
def assets(spark):
    return frame(
        spark, ASSETS, [asset(n, *edge) for n, edge in enumerate(PARENTS.items())]
    )


def test_tree_paths(spark, assets):
    def get_expected_position(asset_id):
        path = get_ancestor_path(asset_id)
        return (
            (None,) * 3
            if find_ancestor_cycle(asset_id)
            else (path[-1], len(path) - 1, "/".join(path[::-1]))
        )

    tree_df = hierarchy.build_site_asset_tree(
        assets, frame(spark, SITES, [site(1, "S1")])
    )
    assert collect_sorted_tuples(
        tree_df.drop("site_id", "site_name")
    ) == sort_nulls_first(
        (asset_id, *get_expected_position(asset_id)) for asset_id in PARENTS
    )


def test_downstream_impact(assets):
    expected = [
        (ancestor_id, asset_id, hops)
        for asset_id in PARENTS
        for hops, ancestor_id in enumerate(get_ancestor_path(asset_id))
        if hops
    ]
    result_df = hierarchy.compute_downstream_impact(assets)
    assert collect_sorted_tuples(
        result_df, "source_asset_id", "impacted_asset_id", "hops"
    ) == sorted(expected)


def test_detached_assets(assets):
    def get_expected_status(asset_id):
        root_id = get_ancestor_path(asset_id)[-1]
        if find_ancestor_cycle(asset_id):
            return (
                "in_loop" if asset_id in find_ancestor_cycle(asset_id) else "below_loop"
            )
        if PARENTS[root_id] is not None:
            return "orphan" if asset_id == root_id else "below_orphan"
        return (
            "isolated"
            if asset_id == root_id and asset_id not in PARENTS.values()
            else None
        )

    expected = sorted(
        (asset_id, get_expected_status(asset_id))
        for asset_id in PARENTS
        if get_expected_status(asset_id)
    )
    assert len({status for _, status in expected}) == 5
    assert (
        collect_sorted_tuples(
            hierarchy.find_detached_assets(assets), "asset_id", "status"
        )
        == expected
    )


def test_connected_components(assets):
    component_by_asset = {
        asset_id: min(find_ancestor_cycle(asset_id) or get_ancestor_path(asset_id)[-1:])
        for asset_id in PARENTS
    }
    component_sizes = Counter(component_by_asset.values())
    min_asset_ids = {
        component: asset_id
        for asset_id, component in sorted(component_by_asset.items(), reverse=True)
    }
    expected = sorted(
        (asset_id, min_asset_ids[component], component_sizes[component], 1)
        for asset_id, component in component_by_asset.items()
    )
    assert (
        collect_sorted_tuples(hierarchy.find_connected_components(assets)) == expected
    )


def test_subtree_energy(spark, assets):
    power_by_asset = {
        asset_id: n % 7 - 1 for n, asset_id in enumerate(PARENTS) if n % 5
    }
    rows = [
        reading(1, asset=asset_id, power_consumption=power)
        for asset_id, power in power_by_asset.items()
    ]
    subtree_sizes = Counter()
    subtree_energies = Counter()
    for asset_id in PARENTS:
        subtree_sizes.update(get_ancestor_path(asset_id))
        subtree_energies.update(
            dict.fromkeys(get_ancestor_path(asset_id), power_by_asset.get(asset_id, 0))
        )

    result_df = hierarchy.subtree_energy(assets, frame(spark, TELEMETRY, rows))
    expected = [
        (
            asset_id,
            subtree_sizes[asset_id] - 1,
            power_by_asset.get(asset_id, 0),
            subtree_energies[asset_id],
        )
        for asset_id in PARENTS
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected)
