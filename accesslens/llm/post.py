"""Multi-hop all-to-all shuffle between numbered groups of rows, with messages batched in bundles.

If every sender wrote directly to every receiver, each bundle would shrink to a single message once
receivers outnumber messages. To keep bundles large at any scale, messages are routed through a
butterfly network. A node's address (the `stop` column) has one digit per hop, and each hop replaces
one more digit with the corresponding digit of the receiver's address.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from accesslens.llm.arrays import (
    Batches,
    build_list_array,
    sizes_to_offsets,
    find_runs,
    stable_argsort,
    whole,
)

FAN_OUT = 1024

RelayHandler = Callable[[int, int, Batches], pa.Table]


@dataclass(frozen=True)
class Route:
    """Routing plan from `senders` to `receivers` where each node writes to at most `fan_out` nodes.

    A *message* is a row with its receiver id in `to`. A *bundle* packs messages into a single row,
    with the next node in `stop` and one list column per message column.
    """

    senders: int
    receivers: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, got {self.fan_out}")

    @cached_property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.receivers)

    @cached_property
    def radix(self) -> int:
        return next(radix for radix in count(1) if radix**self.hops >= self.receivers)

    @property
    def back(self) -> "Route":
        """The reverse route, used for replies."""
        return Route(self.receivers, self.senders, self.fan_out)

    def next_stops(
        self, destinations: np.ndarray, source: int, hop: int = 1
    ) -> np.ndarray:
        """Return the next node on the path from `source` to each destination.

        `hop` is 1-based. `source` is a sender id on the first hop and a node address afterwards.
        """
        if hop == 1:
            source = source * self.radix**self.hops // self.senders
        modulus = self.radix**hop
        return (source - source % modulus + destinations % modulus).astype(np.int32)

    def bundle(self, messages: pa.Table, source: int, hop: int = 1) -> pa.Table:
        """Pack `messages` into one bundle per next-hop node."""
        next_nodes = self.next_stops(messages["to"].to_numpy(), source, hop)
        order = stable_argsort(next_nodes)
        starts, sizes = find_runs(next_nodes[order])
        columns = [
            build_list_array(sizes_to_offsets(sizes), whole(column))
            for column in messages.take(order).columns
        ]
        return pa.table(
            [next_nodes[order[starts]], *columns], ["stop", *messages.column_names]
        )

    def deliver(
        self, bundles: DataFrame, num_tasks: int, relay: RelayHandler | None = None
    ) -> GroupedData:
        """Shuffle `bundles` through every hop and return them grouped by receiver.

        `relay` is called with an intermediate node, the next hop number and the incoming bundles,
        and returns the bundles to forward. By default, messages are only regrouped by next node.
        """

        def group_by_node(df: DataFrame) -> GroupedData:
            return df.repartition(num_tasks, "stop").groupBy("stop")

        def apply_hop(df: DataFrame, hop: int) -> DataFrame:
            def forward(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
                yield from (relay or self._sort_anew)(
                    key[0].as_py(), hop, batches
                ).to_batches()

            return group_by_node(df).applyInArrow(forward, df.schema)

        for hop in range(2, self.hops + 1):
            bundles = apply_hop(bundles, hop)
        return group_by_node(bundles)

    def _sort_anew(self, node: int, hop: int, batches: Batches) -> pa.Table:
        return self.bundle(unpack_bundles(pa.Table.from_batches(batches)), node, hop)


def unpack_bundles(bundles: pa.Table | pa.RecordBatch) -> pa.Table:
    """Flatten the list columns of `bundles` into one row per message."""
    names = [field.name for field in bundles.schema if pa.types.is_list(field.type)]
    return pa.table({name: whole(bundles[name]).flatten() for name in names})
