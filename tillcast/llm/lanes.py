"""Load balancing of skewed shards across tasks, for searches in which a shard's lookups are independent."""

import heapq
from dataclasses import dataclass

import numpy as np

# A shard is split across replicas if its load exceeds this multiple of the mean.
CROWDING = 1.5
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Lanes:
    """Assignment of shard replicas (lanes) to tasks. Only hot shards have several lanes, which share their lookups.

    Attributes:
        starts: The index of each shard's first lane, followed by the total lane count.
        tasks: The task assigned to each lane.
    """

    starts: np.ndarray
    tasks: np.ndarray

    @classmethod
    def balance(cls, loads: np.ndarray, task_count: int) -> "Lanes":
        """Split shards into lanes by expected ``loads``, and assign each, heaviest first, to the least loaded task."""
        loads = np.maximum(loads, 1)
        lane_counts = np.ceil(loads / (CROWDING * loads.mean())).astype(int)
        lane_loads = np.repeat(loads / lane_counts, lane_counts)
        tasks = np.empty(len(lane_loads), np.int32)
        task_heap = [(0.0, task) for task in range(task_count)]
        for lane in np.argsort(-lane_loads, kind="stable"):
            load, task = task_heap[0]
            tasks[lane] = task
            heapq.heapreplace(task_heap, (load + lane_loads[lane], task))
        return cls(np.append(0, lane_counts.cumsum()), tasks)

    def of_shard(self, shard: int) -> range:
        """Return the lane indices of a shard."""
        return range(self.starts[shard], self.starts[shard + 1])

    def answers(self, lane: int, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the uint64 ``keys`` routed to ``lane``. Each key hashes to exactly one lane per shard."""
        lanes = self.of_shard(np.searchsorted(self.starts, lane, "right") - 1)
        return (keys * HASH_MULTIPLIER >> 32) % len(lanes) == lanes.index(lane)
