import numpy as np
import pyarrow as pa
import pytest

from accesslens.llm.post import FAN_OUT, Route, unpack_bundles


@pytest.mark.parametrize(
    "senders, receivers", [(1, 1), (9, 700), (10**6, 62_501), (10**7, 10**8)]
)
def test_routes_rows_with_bounded_fan_out_for_any_receiver_count(senders, receivers):
    route = Route(senders, receivers)
    rng = np.random.default_rng(0)
    rows = pa.table({"to": rng.integers(receivers, size=70_000)})
    node_id = senders - 1
    for hop in range(1, route.hops + 1):
        bundles = route.bundle(rows, node_id, hop)
        assert len(bundles) <= FAN_OUT
        assert unpack_bundles(bundles).sort_by("to") == rows.sort_by("to")
        rows = unpack_bundles(bundles[:1])
        node_id = bundles["stop"][0].as_py()
    assert set(rows["to"].to_pylist()) == {node_id}


def test_fan_in_is_bounded_when_all_senders_target_one_receiver():
    route = Route(4000, 1000, fan_out=10)
    next_hops = [
        route.next_stops(np.array([7]), sender)[0] for sender in range(route.senders)
    ]
    assert route.hops == 3 and np.bincount(next_hops).max() == 40


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan_out"):
        Route(5, 5, fan_out=1)
