"""Count each customer's orders using one bitmask per order, with a bit for each key value the order contains.

Spark builds the bitmasks and repartitions them by customer. Tasks then count the set bits one Arrow batch at a
time. To mitigate skew, a customer with many orders in a batch is compacted to a few weighted rows before that
shuffle, so even a customer ID with a large share of all orders sends few rows to its task.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import WORD_BITS, bit_mask

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum total cardinality, across all keys, for which the bitmask encoding is worthwhile.
MAX_ORDER_BITS = 1024
# A customer with more orders than this in one batch is compacted before the shuffle.
MAX_ORDERS_PER_BATCH = 16


def _count_bits_per_customer(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct customers in order of appearance, and the weighted count of each bit per customer.

    The columns of ``batch`` are the customer ID, the weight and the bitmask words.
    """
    customers, weights, *words = batch.columns
    encoded_customers = customers.dictionary_encode()
    num_bits = len(words) * WORD_BITS
    packed = (
        np.column_stack([word.to_numpy() for word in words])
        .astype("<i8")
        .view(np.uint8)
    )
    row_indices, bit_indices = np.divmod(
        np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool)), num_bits
    )
    flat_indices = (
        encoded_customers.indices.to_numpy().astype(np.int64)[row_indices] * num_bits
        + bit_indices
    )
    counts = np.bincount(
        flat_indices,
        weights.to_numpy()[row_indices],
        len(encoded_customers.dictionary) * num_bits,
    )
    return encoded_customers.dictionary, counts.reshape(-1, num_bits)


def _compact_heavy_customers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compact each heavy customer to one weighted row per binary digit of the counts, preserving the totals."""
    for batch in batches:
        customer_indices = batch.column(0).dictionary_encode().indices.to_numpy()
        is_heavy = (
            np.bincount(customer_indices)[customer_indices] > MAX_ORDERS_PER_BATCH
        )
        yield batch.filter(~is_heavy)
        if is_heavy.any():
            customers, counts = _count_bits_per_customer(batch.filter(is_heavy))
            for digit in range(int(counts.max()).bit_length()):
                words = np.packbits(
                    counts.astype(np.int64) >> digit & 1, axis=1, bitorder="little"
                ).view("<i8")
                yield pa.record_batch(
                    [customers, np.full(len(customers), 2**digit), *words.T],
                    schema=batch.schema,
                )


def _build_totals_batch(
    customers: pa.Array, counts: np.ndarray, firsts: Sequence[int], names: Sequence[str]
) -> pa.RecordBatch:
    columns = [customers, pa.array(counts[:, 0])]
    for start_bit, end_bit in pairwise(firsts):
        row_indices, keys = np.nonzero(counts[:, start_bit:end_bit])
        offsets = np.searchsorted(row_indices, np.arange(len(customers) + 1)).astype(
            np.int32
        )
        columns.append(
            pa.MapArray.from_arrays(
                offsets, keys.astype(np.int32), counts[row_indices, start_bit + keys]
            )
        )
    return pa.record_batch(columns, names=["customer_id", "orders", *names])


def _sum_sorted_batches(
    firsts: Sequence[int], names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches sorted by customer into one row per customer.

    Each batch is buffered until the next is read, because its last customer may span the batch boundary.
    """
    pending_customers, pending_counts = [], None
    for customers, counts in map(_count_bits_per_customer, filter(len, batches)):
        if len(pending_customers) and pending_customers[-1].equals(customers[0]):
            counts[0] += pending_counts[-1]
            pending_customers = pending_customers[:-1]
            pending_counts = pending_counts[:-1]
        if len(pending_customers):
            yield _build_totals_batch(pending_customers, pending_counts, firsts, names)
        pending_customers = customers
        pending_counts = counts
    if len(pending_customers):
        yield _build_totals_batch(pending_customers, pending_counts, firsts, names)


def count_order_bits(
    lines: DataFrame, groupings: Mapping[str, str], key_sizes: Mapping[str, int]
) -> DataFrame:
    """Count each customer's ``orders`` and, per grouping, build a sorted map from key to its order count.

    Args:
        lines: Order lines with ``customer_id``, ``order_id`` and the key columns.
        groupings: Mapping from each output map's name to its key column.
        key_sizes: Cardinality of each key column. Key values are zero-based; nulls are ignored.
    """
    # Bit 0 is set for every order, followed by a contiguous range of bits for each key.
    bit_offsets = list(
        accumulate((key_sizes[key] for key in groupings.values()), initial=1)
    )
    words = [
        F.lit(int(start == 0)).cast("long")
        for start in range(0, bit_offsets[-1], WORD_BITS)
    ]
    for key, (start_bit, end_bit) in zip(groupings.values(), pairwise(bit_offsets)):
        bit_index = F.col(key) + start_bit
        for word_index in range(start_bit // WORD_BITS, (end_bit - 1) // WORD_BITS + 1):
            in_word = bit_index.between(
                word_index * WORD_BITS, (word_index + 1) * WORD_BITS - 1
            )
            words[word_index] = words[word_index].bitwiseOR(
                F.when(in_word, bit_mask(bit_index)).otherwise(0)
            )

    word_aggs = {f"word_{index}": F.bit_or(word) for index, word in enumerate(words)}
    orders = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(*[word.alias(name) for name, word in word_aggs.items()])
        .select("customer_id", F.lit(1).cast("long").alias("weight"), *word_aggs)
    )
    partitioned = orders.mapInArrow(
        _compact_heavy_customers, orders.schema
    ).repartition("customer_id")
    map_fields = [f"{name} map<int, double>" for name in groupings]
    output_schema = ", ".join(
        [f"customer_id {orders.dtypes[0][1]}", "orders double", *map_fields]
    )
    return partitioned.sortWithinPartitions("customer_id").mapInArrow(
        partial(_sum_sorted_batches, bit_offsets, list(groupings)), output_schema
    )
