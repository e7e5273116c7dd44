"""For each document, how many of its hashed keys occur anywhere else.

There is about one key for each word of the corpus and nearly all are unique, so a row for each
would be the largest shuffle of the join by far. Keys travel in lists instead, one for each range of
the key space, and only their low 32 bits are sent.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from ratebook.llm.bit_filter import BitFilter
from ratebook.llm.words import as_lists, scramble
from ratebook.operators.sizing import task_count
from ratebook.sinks.scratch import materialize

# Gives for batches of rows some document ids, and a list of keys for each.
KeyLists = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, pa.ListArray]]]

# The keys that a task holds at once. Among so many, one in 4,000 is cut to the bits of another.
_RANGE_KEYS = 1 << 20
_LOW_BITS = (1 << 32) - 1
# A key that repeats in one of so many documents is known to be shared. It is sent as the mark
# below to a range chosen by its document, so that no key can crowd a range.
_PROBE_ONE_IN = 128
_MAX_FREQUENT_KEYS = 100_000
_KNOWN_SHARED = 0


def count_shared_keys(rows: DataFrame, key_lists: KeyLists, n_keys: int) -> DataFrame:
    """``doc_id`` and ``n_shared``, for documents that share a key; ``n_keys`` estimates all keys.

    A count is never too low, and seldom too high.
    """
    n_ranges = max(math.ceil(n_keys / _RANGE_KEYS), 2 * task_count(rows))
    frequent = BitFilter.of(materialize(_frequent_keys(rows, key_lists)), "key")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lists in key_lists(batches):
            owners = ids.take(pc.list_parent_indices(lists)).to_numpy()
            keys = lists.flatten().to_numpy().view(np.uint64).copy()
            is_frequent = frequent.may_hold(keys)
            keys[is_frequent] = (
                scramble(owners[is_frequent].view(np.uint64)) << 32 | _KNOWN_SHARED
            )

            in_order = np.sort(
                (keys >> 32) % n_ranges << 32 | np.arange(len(keys), dtype=np.uint64)
            )
            ranges = (in_order >> 32).view(np.int64)
            order = (in_order & _LOW_BITS).view(np.int64)
            firsts = np.flatnonzero(np.diff(ranges, prepend=-1))
            sizes = np.diff(firsts, append=len(keys))
            yield pa.record_batch(
                {
                    "range": ranges[firsts],
                    "keys": as_lists(keys[order].astype(np.int32), sizes),
                    "owners": as_lists(owners[order], sizes),
                }
            )

    def owners_of_shared(dealt: pa.Table) -> pa.Table:
        keys, owners = (
            pc.list_flatten(dealt[name]).to_numpy() for name in ("keys", "owners")
        )
        in_order = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        keys = in_order >> 32
        is_shared = keys == _KNOWN_SHARED
        is_shared[1:] |= keys[1:] == keys[:-1]
        is_shared[:-1] |= keys[1:] == keys[:-1]
        return pa.table({"doc_id": owners[np.sort(in_order[is_shared] & _LOW_BITS)]})

    return (
        rows.mapInArrow(deal, "range long, keys array<int>, owners array<long>")
        .groupBy("range")
        .applyInArrow(owners_of_shared, "doc_id long")
        .groupBy("doc_id")
        .agg(count("*").alias("n_shared"))
    )


def _frequent_keys(rows: DataFrame, key_lists: KeyLists) -> DataFrame:
    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": lists.flatten()}) for _, lists in key_lists(batches)
        )

    return (
        rows.filter(pmod(xxhash64("doc_id"), lit(_PROBE_ONE_IN)) == 0)
        .mapInArrow(all_keys, "key long")
        .groupBy("key")
        .count()
        .filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(_MAX_FREQUENT_KEYS)
    )
