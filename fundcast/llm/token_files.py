"""Store a tokenized corpus as compressed shards with random access to individual documents.

Output directory layout:

``shards/``
    Seekable Zstandard files with one frame per document. A frame holds token ids as little-endian
    unsigned integers: 2 bytes each if all ids fit, otherwise 4.
``index/``
    A Parquet table with each document's ``doc_id``, ``shard``, ``frame`` and ``n_tokens``.
``manifest/``
    A Parquet table with each ``shard``, its global token offset ``first_token``, and ``id_bytes``.
    It is written last, so a directory without it is incomplete.

Each task attempt writes uniquely named shards, and Spark commits the index rows of only one
attempt. Orphaned files from a lost executor are therefore never read.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm.batches import SLICE_BYTES, find_run_starts, slice_by_bytes
from fundcast.llm.encoding import Encoder
from fundcast.llm.seekable import FrameReader, write_frames
from fundcast.llm.staging import with_deterministic_order, scratch_tables, stored
from fundcast.llm.totals import with_exclusive_prefix_sums
from fundcast.session import get_shuffle_partitions
from fundcast.sources.files import Location

# A shard is closed after the document that takes it to the token limit or the document limit.
SHARD_TOKENS = 256_000_000
_SHARD_DOCUMENTS = 500_000

_INDEX_SCHEMA = "doc_id long, shard string, frame long, n_tokens long"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write to a new directory in ``doc_id`` order.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file and is only read on the driver.
    ``path`` must be accessible to both Spark and PyArrow.

    Every row becomes a document: a null or empty text is encoded as just ``end_id``, and rows are
    not deduplicated. Ties on ``doc_id`` are broken by a hash of the text, and null ids sort last.
    An empty input produces a directory with no shards. Each text is a single frame regardless of
    length, and other columns are ignored.
    """
    spark = documents.sparkSession
    location = Location(spark, path)
    if location.names():
        raise FileExistsError(f"{path} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = 2 if max(Encoder(definition).n_ids - 1, end_id) < 2**16 else 4
    encode = partial(
        _encode, spark.sparkContext.broadcast(definition), end_id, id_bytes
    )
    write = partial(_write_shards, (location / "shards").uri, shard_tokens)

    # The tiebreaker lets duplicate rows spread across partitions, which avoids skew.
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "tie"
    with scratch_tables(spark) as materialize:
        df = with_deterministic_order(
            documents.select(F.col("doc_id").cast("long"), "text"), materialize
        )
        df = df.withColumn("tie", F.monotonically_increasing_id())
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        index = df.mapInArrow(lambda batches: write(encode(batches)), _INDEX_SCHEMA)
        index = stored(index, (location / "index").path)

        shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        shards = with_exclusive_prefix_sums(
            shards, [], ["shard"], {"first_token": F.col("n_tokens")}, materialize
        )
        manifest = shards.select(
            "shard", "first_token", F.lit(id_bytes).alias("id_bytes")
        )
        stored(manifest, (location / "manifest").path)


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only those in ``doc_ids``.

    Only the requested frames are read, and each is verified against its checksum. ``start`` is the
    document's global token offset. With ``as_bytes``, ``ids`` is a binary column of little-endian
    unsigned 32-bit integers instead of an array.
    """
    location = Location(spark, path)
    index = spark.read.parquet((location / "index").path)
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    requests = index.join(spark.read.parquet((location / "manifest").path), "shard")
    # Request rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    requests = requests.repartition(get_shuffle_partitions(requests), "shard")
    return requests.sortWithinPartitions("shard", "frame").mapInArrow(
        partial(_read_shards, (location / "shards").uri, as_bytes),
        f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _encode(
    definition: Broadcast, end_id: int, id_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    encoder = Encoder(definition.value)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
            bounds = pairwise(offsets + np.arange(len(offsets)))
            for doc_id, (start, stop) in zip(
                batch["doc_id"][row_slice].to_pylist(), bounds
            ):
                yield doc_id, ids[start:stop]


def _write_shards(
    uri: str, shard_tokens: int, documents: Iterator[tuple[int | None, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = _file_system(uri)
    fs.create_dir(shard_dir)

    def iter_shard_frames(first_doc, doc_ids: list, sizes: list) -> Iterator[bytes]:
        remaining_tokens = shard_tokens
        for doc_id, ids in chain([first_doc], documents):
            doc_ids.append(doc_id)
            sizes.append(len(ids))
            remaining_tokens -= len(ids)
            yield ids.tobytes()
            if remaining_tokens <= 0 or len(sizes) == _SHARD_DOCUMENTS:
                return

    for shard_index, first_doc in enumerate(documents):
        # Shard names sort in document order.
        shard = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
        doc_ids, sizes = [], []
        with fs.open_output_stream(f"{shard_dir}/{shard}", compression=None) as file:
            write_frames(file, iter_shard_frames(first_doc, doc_ids, sizes))
        columns = (
            pa.array(doc_ids, pa.int64()),
            [shard] * len(sizes),
            np.arange(len(sizes)),
            sizes,
        )
        yield pa.record_batch(list(columns), ["doc_id", "shard", "frame", "n_tokens"])


def _read_shards(uri: str, as_bytes: bool, batches: Iterable[pa.RecordBatch]):
    fs, shard_dir = _file_system(uri)
    for batch in batches:
        shards = batch["shard"].to_numpy(zero_copy_only=False)
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // SLICE_BYTES
        for start, stop in pairwise([*find_run_starts(shards), len(batch)]):
            with fs.open_input_file(f"{shard_dir}/{shards[start]}") as file:
                reader = FrameReader(file)
                for lo, hi in pairwise(
                    [*(start + find_run_starts(chunk_ids[start:stop])), stop]
                ):
                    yield _read_documents(reader, batch[lo:hi], as_bytes)


def _read_documents(reader: FrameReader, requests: pa.RecordBatch, as_bytes: bool):
    frames = requests["frame"].to_numpy()
    id_bytes = requests["id_bytes"][0].as_py()
    ids = [
        np.frombuffer(reader.read(frame), f"<u{id_bytes}").astype("<i4")
        for frame in frames
    ]
    return pa.record_batch(
        {
            "doc_id": requests["doc_id"],
            "start": requests["first_token"].to_numpy()
            + reader.offsets[frames] // id_bytes,
            "n_tokens": [len(doc_tokens) for doc_tokens in ids],
            "ids": [doc_tokens.tobytes() for doc_tokens in ids] if as_bytes else ids,
        }
    )
