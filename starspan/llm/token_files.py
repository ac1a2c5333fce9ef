"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds one shard per range of documents. A shard consists of four little-endian arrays:

``<name>.tokens``
    The concatenated token ids of its documents: uint16 if all ids fit, otherwise uint32.
``<name>.offsets``
    The start offset of each document, followed by the end offset of the last: uint64.
``<name>.docs``
    The id of each document: int64.
``<name>.unnamed``
    The indices into ``<name>.docs`` of documents with a null id: uint64.

``manifest.json`` lists the shards in order. A shard's ``base`` is the total token count of the
preceding shards, so ``base + offset`` is a document's global offset. Each task attempt writes under
a unique name and the manifest is written last, so orphaned files from a lost executor are never
read.
"""

import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starspan.llm.arrays import slices_by_size, to_binary_array
from starspan.llm.tokenization import JsonVocabulary, TextEncoder
from starspan.llm.words import DOCUMENT_KEY, slice_text_batches, valid_text, variant
from starspan.sources.files import Folder

MANIFEST = "manifest.json"

_TEXT_BATCH_BYTES = 1 << 22
_TOKEN_BATCH_SIZE = 1 << 20
# Hadoop URI schemes mapped to their pyarrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    order: Sequence[str] = (),
) -> dict:
    """Encode each ``text``, append ``end_id``, and write shards sorted by ``order``, ``doc_id``.

    A null text is treated as empty and yields only ``end_id``. Duplicate rows are all written.
    Different texts with the same id are ordered by hash, and null ids sort first. Other columns are
    ignored. Empty input produces no shards. Raises `FileExistsError` if the folder already has a
    manifest. A very long text is processed by a single task, using about 30 times its size in
    memory.

    Args:
        folder: Output directory shared by all executors, on a file system that pyarrow supports.
        tokenizer_file: Driver-local path to a definition for the ``tokenizers`` library.
        order: Leading sort columns, such as the epoch and draw of a data mix.

    Returns:
        The manifest.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if MANIFEST in target.names():
        raise FileExistsError(f"{target.path}/{MANIFEST}")
    uri = to_arrow_uri(target.uri())
    # Fail fast if pyarrow cannot access the folder, before any text is shuffled.
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    tokenizer = spark.sparkContext.broadcast({"definition": definition})
    write_partition = partial(_write_shard, uri, tokenizer, end_id, dtype)
    # Duplicates may appear in any order. Sorting by source partition lets range partitioning
    # spread them across tasks.
    sort_keys = {f"order_{i}": F.col(name) for i, name in enumerate(order)}
    sort_keys |= dict(zip(DOCUMENT_KEY, (F.col("doc_id").cast("long"), variant())))
    sort_keys["origin"] = F.spark_partition_id()
    shards = sorted(
        documents.select(*sort_keys.values(), valid_text())
        .toDF(*sort_keys, "text")
        .orderBy(*sort_keys)
        .mapInArrow(write_partition, "name string, documents long, tokens long")
        .collect()
    )
    base_offsets = accumulate((shard.tokens for shard in shards), initial=0)
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "shards": [
            shard.asDict() | {"base": base} for shard, base in zip(shards, base_offsets)
        ],
    }
    target.create_text(MANIFEST, json.dumps(manifest, indent=1))
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the stored width. Files on
    a locally mounted file system are memory-mapped; others use range reads.
    """
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(MANIFEST))
    num_shards = len(manifest["shards"])
    return spark.range(0, num_shards, 1, max(num_shards, 1)).mapInArrow(
        partial(_read_shards, to_arrow_uri(source.uri()), manifest),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its pyarrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _write_shard(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(
            JsonVocabulary(tokenizer.value["definition"])
        )
    encoder = tokenizer.value["encoder"]
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    shard = {"name": name, "documents": 0, "tokens": 0}
    file_system, path = FileSystem.from_uri(uri)
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file, nulls_file = (
            stack.enter_context(file_system.open_output_stream(f"{path}/{name}.{ext}"))
            for ext in ("tokens", "offsets", "docs", "unnamed")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in slice_text_batches(
            chain([first_batch], batches), _TEXT_BATCH_BYTES
        ):
            [(ids, counts)] = encoder.encode(batch["text"])
            tokens_file.write(np.insert(ids, np.cumsum(counts), end_id).astype(dtype))
            offsets_file.write((shard["tokens"] + np.cumsum(counts + 1)).astype("<u8"))
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            null_indices = np.flatnonzero(batch["doc_id"].is_null())
            nulls_file.write((shard["documents"] + null_indices).astype("<u8"))
            shard["documents"] += len(batch)
            shard["tokens"] += len(ids) + len(batch)
    yield pa.RecordBatch.from_pylist([shard])


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)


def _numbers(uri: str) -> np.ndarray:
    with _open(uri) as file:
        return np.frombuffer(file.read(), "<i8")


def _read_shards(
    uri: str, manifest: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_index in chain.from_iterable(
        batch["id"].to_pylist() for batch in batches
    ):
        yield from _read_shard(
            uri, manifest["shards"][shard_index], np.dtype(manifest["dtype"])
        )


def _read_shard(uri: str, shard: dict, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    stem = f"{uri}/{shard['name']}"
    offsets, ids, null_indices = (
        _numbers(f"{stem}.{ext}") for ext in ("offsets", "docs", "unnamed")
    )
    doc_ids = pa.array(ids, mask=np.isin(np.arange(len(ids)), null_indices))
    sizes = np.diff(offsets)
    with _open(f"{stem}.tokens") as tokens_file:
        for row_slice in slices_by_size(sizes, _TOKEN_BATCH_SIZE):
            ids = np.frombuffer(
                tokens_file.read_buffer(sizes[row_slice].sum() * dtype.itemsize), dtype
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": shard["base"] + offsets[row_slice],
                    "n_tokens": sizes[row_slice],
                    "ids": to_binary_array(ids.astype("<u4"), 4 * sizes[row_slice]),
                }
            )
