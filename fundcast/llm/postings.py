"""Find the hashes in a corpus that have more than one owner.

A corpus has about one posting (hash, owner) per word. As Spark rows, their shuffle files would be
several times the size of the corpus, so they are shuffled as packed arrays instead: all are
partitioned by hash, and the duplicates are then repartitioned by owner.

Each task pre-aggregates map-side and forwards only the minimum owner of a hash. The other owners
are already known to be duplicates and skip the hash's partition, so even a passage that appears in
a third of all documents does not become a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.batches import SLICE_BYTES, mix64, find_run_starts, slice_by_bytes
from fundcast.llm.staging import Materializer, with_deterministic_order
from fundcast.session import get_shuffle_partitions

# Target number of distinct postings per partition; partitions are added to meet it. A task needs
# about 100 bytes per posting, so executors with more memory can use fewer partitions.
PARTITION_SIZE_SETTING = "spark.fundcast.postingsPerPartition"
_DEFAULT_PARTITION_SIZE = "1500000"

# ``settled`` marks confirmed duplicates, which are routed to their owner's partition.
_PACKET_SCHEMA = "part int, settled boolean, hashes binary, owners binary"
_REPEATED_HASHES_SCHEMA = "owner long, hashes array<long>"


class Postings(NamedTuple):
    hashes: np.ndarray
    owners: np.ndarray

    def take(self, selection: np.ndarray) -> "Postings":
        return Postings(self.hashes[selection], self.owners[selection])


class _ShuffleConfig(NamedTuple):
    n_parts: int
    part_size: int
    spare_first: bool


# Returns a batch's postings and, for each, a second hash of the same value as its partition key.
Hasher = Callable[[pa.RecordBatch], tuple[Postings, np.ndarray]]


def find_repeated_hashes(
    df: DataFrame,
    hasher: Hasher,
    n_postings: int,
    spare_first: bool,
    keep: Materializer,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``(owner, hashes)``: the sorted, distinct hashes each owner shares with another owner.

    With ``spare_first``, the other owner must have a smaller id. Owners with no shared hashes are
    omitted. ``df`` needs a ``text`` column. ``n_postings`` is an estimate used only to size the
    shuffle.

    ``sizes`` has one ``(owner, size)`` row per owner, and adds ``size`` to the result with left join
    semantics. Its rows are co-partitioned by owner to avoid shuffling the hashes again.
    """
    partition_size = int(
        df.sparkSession.conf.get(PARTITION_SIZE_SETTING, _DEFAULT_PARTITION_SIZE)
    )
    config = _ShuffleConfig(
        max(get_shuffle_partitions(df), n_postings // partition_size + 1),
        partition_size,
        spare_first,
    )
    packets = (
        with_deterministic_order(df, keep)
        .mapInArrow(partial(_partition_postings, config, hasher), _PACKET_SCHEMA)
        .repartitionById(config.n_parts, "part")
        .mapInArrow(partial(_find_duplicate_postings, config), _PACKET_SCHEMA)
    )
    collect_fn = _collect_by_owner
    schema = _REPEATED_HASHES_SCHEMA
    if sizes is not None:
        partition_id_udf = F.arrow_udf(
            lambda ids: pa.array(_owner_partition_ids(ids.to_numpy(), config.n_parts)),
            "int",
        )
        sizes = sizes.withColumn("part", partition_id_udf("owner"))
        packets = packets.unionByName(sizes, allowMissingColumns=True)
        collect_fn = _collect_by_owner_with_sizes
        schema = f"{_REPEATED_HASHES_SCHEMA}, size long"
    return packets.repartitionById(config.n_parts, "part").mapInArrow(
        partial(collect_fn, config), schema
    )


def _partition_postings(
    deal: _ShuffleConfig, hasher: Hasher, batches: Iterable[pa.RecordBatch]
):
    n_partitions, partition_size, spare_first = deal
    for batch in batches:
        # Scale the slice size with the partition size to avoid small packets.
        for row_slice in slice_by_bytes(
            batch["text"], max(SLICE_BYTES, partition_size)
        ):
            postings, partition_keys = hasher(batch[row_slice])
            is_first, is_duplicate = _classify_postings(postings, spare_first)
            yield _pack(
                postings.take(is_first),
                partition_keys[is_first] % n_partitions,
                settled=False,
            )
            yield _pack_for_owners(postings.take(is_duplicate), n_partitions)


def _find_duplicate_postings(deal: _ShuffleConfig, batches: Iterable[pa.RecordBatch]):
    n_partitions, partition_size, spare_first = deal
    buffer = _PostingsBuffer(partition_size)

    def flush_duplicates() -> pa.RecordBatch:
        postings = buffer.drain()
        is_first, is_duplicate = _classify_postings(postings, spare_first)
        buffer.restart(postings.take(is_first))
        return _pack_for_owners(postings.take(is_duplicate), n_partitions)

    for batch in batches:
        settled = batch["settled"].to_numpy(zero_copy_only=False)
        yield batch.filter(settled)
        if buffer.add(batch.filter(~settled)):
            yield flush_duplicates()
    yield flush_duplicates()


def _collect_by_owner(
    deal: _ShuffleConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _PostingsBuffer(deal.part_size)
    for batch in batches:
        if buffer.add(batch):
            buffer.restart(_deduplicate_postings(buffer.drain()))
    hashes, owners = _deduplicate_postings(buffer.drain())
    starts = find_run_starts(owners)
    hash_lists = pa.ListArray.from_arrays(
        np.append(starts, len(owners)), hashes.view(np.int64)
    )
    yield pa.record_batch({"owner": owners[starts], "hashes": hash_lists})


def _collect_by_owner_with_sizes(
    deal: _ShuffleConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size_batches = []

    def iter_packets() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_batches.append(
                batch.select(["owner", "size"]).filter(batch["owner"].is_valid())
            )
            yield batch.filter(batch["owner"].is_null())

    for duplicates in _collect_by_owner(deal, iter_packets()):
        if duplicates.num_rows:
            sizes = pa.Table.from_batches(size_batches)
            indices = pc.index_in(duplicates["owner"], sizes["owner"])
            yield duplicates.append_column(
                "size", sizes["size"].take(indices).combine_chunks()
            )


class _PostingsBuffer:
    """Buffer for a task's incoming postings. Signals for compaction whenever its size doubles."""

    def __init__(self, expected_size: int):
        self._least_room = 3 * expected_size // 2
        self.restart(Postings(np.empty(0, np.uint64), np.empty(0, np.int64)))

    def restart(self, postings: Postings) -> None:
        self._parts = [postings]
        self._room = max(len(postings.hashes), self._least_room)

    def add(self, packets: pa.RecordBatch) -> bool:
        """Append packets and return whether the buffer is over capacity."""
        hashes = np.frombuffer(b"".join(packets["hashes"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(packets["owners"].to_pylist()), np.int64)
        self._parts.append(Postings(hashes, owners))
        self._room -= len(hashes)
        return self._room < 0

    def drain(self) -> Postings:
        chunks, self._parts = self._parts, []
        return Postings(*map(np.concatenate, zip(*chunks)))


def _classify_postings(
    postings: Postings, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one posting for each hash's minimum owner, and the duplicate postings."""
    order = _find_duplicate_indices(postings.hashes)
    is_first = np.ones(len(postings.hashes), bool)
    is_duplicate = np.zeros(len(postings.hashes), bool)
    is_first[order] = False

    hashes, owners = postings.take(order)
    starts = find_run_starts(hashes)
    run_lengths = np.diff(starts, append=len(order))
    above_min_owner = owners > np.repeat(
        np.minimum.reduceat(owners, starts), run_lengths
    )
    is_first[np.maximum.reduceat(np.where(above_min_owner, -1, order), starts)] = True
    is_shared = np.repeat(np.logical_or.reduceat(above_min_owner, starts), run_lengths)
    is_duplicate[order[above_min_owner if spare_first else is_shared]] = True
    return is_first, is_duplicate


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once, sorted by hash."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = sorted_hashes[1:] == sorted_hashes[:-1]
    return order[equals_previous[:-1] | equals_previous[1:]]


def _deduplicate_postings(postings: Postings) -> Postings:
    sorted_postings = postings.take(np.lexsort(postings))
    return sorted_postings.take(find_run_starts(*sorted_postings))


def _owner_partition_ids(owners: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(owners.view(np.uint64)) % n_partitions).astype(np.int32)


def _pack_for_owners(postings: Postings, n_partitions: int) -> pa.RecordBatch:
    return _pack(
        postings, _owner_partition_ids(postings.owners, n_partitions), settled=True
    )


def _pack(
    postings: Postings, partition_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Build one packet per partition. An owner's postings stay contiguous to compress well."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order].astype(np.int32)
    starts = find_run_starts(partition_ids)
    offsets = pa.py_buffer((8 * np.append(starts, len(partition_ids))).astype(np.int32))
    hashes, owners = (
        pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for values in postings.take(order)
    )
    flags = np.full(len(starts), settled)
    return pa.record_batch(
        {
            "part": partition_ids[starts],
            "settled": flags,
            "hashes": hashes,
            "owners": owners,
        }
    )
