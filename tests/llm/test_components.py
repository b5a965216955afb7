import random

import pytest

from accesslens.llm.components import connected_components
from accesslens.sources.scratch import Scratch
from tests.llm.brute_force import smallest_reachable
from tests.llm.support import table

rng = random.Random(1)
SHUFFLED_NODES = rng.sample(range(-150, 150), 300)
GRAPHS = {
    "path": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "sparse": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2,
    "hubs": [(0, n) for n in range(2000)] + [(n, 2**62) for n in range(5000, 7000)],
    "loops": [(1, 1), (2, None)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_depth_first_search(spark, name):
    actual = connected_components(
        table(spark, GRAPHS[name], "a bigint, b bigint"), Scratch(spark)
    )
    expected = smallest_reachable(
        [], [edge for edge in GRAPHS[name] if None not in edge]
    )
    assert sorted(actual.collect()) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )
