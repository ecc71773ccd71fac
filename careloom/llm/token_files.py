"""Read and write a tokenised corpus as binary files of ``pfor`` blocks, in ascending order of document ID.

A file contains its blocks, an index, a null mask and a footer. The index stores, as little-endian 64-bit integers,
the byte offsets of the blocks, the token offsets of the documents (both including an end offset) and the document
IDs. The mask has one byte per document, set to 1 for a null ID. The folder's Parquet ``manifest`` lists the files
in order. It is committed last, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from careloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    row_slices,
    iter_text_blocks,
)
from careloom.llm.documents import id_and_text
from careloom.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from careloom.llm.task_files import resolve_filesystem
from careloom.llm.vocabularies import SharedTokenizer
from careloom.llm.word_encoder import WordEncoder
from careloom.sources import storage

# Roll over to a new file at the first batch boundary after this many tokens.
TOKENS_PER_FILE = 2**27

# Footer layout: block count, document count and magic bytes.
_FOOTER = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"PFORTOK1"
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Encode every row with a ``tokenizers`` file, append ``eos_id``, and write the token IDs to a new ``folder``.

    Returns the manifest: each ``file`` with its ``n_docs``, ``n_tokens`` and global token offset ``start``. A null
    or empty text encodes to just ``eos_id``. Null document IDs sort first, ties are broken by a hash of the text,
    and rows are not deduplicated. No other special tokens are added.
    """
    spark = docs.sparkSession
    if storage.exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files.")
    storage.make_folder(spark, folder)
    root = storage.qualified_path(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path, WordEncoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (block["doc_id"], *tokenizer.get().encode(block["text"], eos_id))
            for block in iter_text_blocks(batches)
        )
        for file_index, first_batch in zip(count(), encoded):
            name = (
                storage.unique_name(f"tokens-{partition_id:08d}-{file_index:05d}")
                + ".pfor"
            )
            n_docs, n_tokens = _write_file(
                storage.join_path(root, name),
                chain([first_batch], encoded),
                tokens_per_file,
            )
            yield pa.record_batch(
                {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        docs.select(*id_and_text(docs))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long"
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return storage.stored(manifest.withColumn("start", start), _manifest_path(folder))


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read the ``doc_id``, global token offset ``start`` and token ``ids`` of every document in ``folder``.

    Token IDs are returned as an array, or with ``as_bytes`` as a buffer of little-endian unsigned 32-bit integers.
    """
    to_arrow, ids_type = (
        (binary_array, "binary") if as_bytes else (list_array, "array<int>")
    )
    root = storage.qualified_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = resolve_filesystem(
                storage.join_path(root, entry["file"])
            )
            with file_system.open_input_file(path) as source:
                token_file = TokenFile(source)
                for doc_slice in row_slices(token_file.doc_offsets, _TOKENS_PER_READ):
                    offsets = token_file.doc_offsets[
                        doc_slice.start : doc_slice.stop + 1
                    ]
                    token_ids = to_arrow(
                        token_file.read(offsets[0], offsets[-1]).astype("<i4"),
                        offsets - offsets[0],
                    )
                    starts = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids[doc_slice],
                            "start": starts,
                            "ids": token_ids,
                        }
                    )

    manifest = spark.read.parquet(_manifest_path(folder))
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


class TokenFile:
    """Random-access token file reader that decodes only the blocks covering the requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_docs, _ = struct.unpack(_FOOTER, footer)
        n_integers = n_blocks + 2 * n_docs + 2
        index = source.read_at(
            8 * n_integers + n_docs, footer_offset - 8 * n_integers - n_docs
        )
        integers = np.frombuffer(index, "<i8", n_integers)
        self._block_offsets, self.doc_offsets, doc_ids = np.split(
            integers, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_integers)
        )
        self._source = source

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in the range ``[start, stop)`` of this file's token stream."""
        first_block = start // BLOCK_VALUES
        offsets = self._block_offsets[first_block : -(-stop // BLOCK_VALUES) + 1]
        encoded = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(encoded, offsets[:-1] - offsets[0])[
            start - first_block * BLOCK_VALUES :
        ][: stop - start]


def _manifest_path(folder: str) -> str:
    return storage.join_path(folder, "manifest")


def _write_file(
    path: str, batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], limit: int
) -> tuple[int, int]:
    """Write ``(doc_ids, token_ids, lengths)`` batches until ``limit`` tokens; return the document and token counts."""
    doc_id_chunks = []
    doc_lengths = []
    block_sizes = []
    pending, n_tokens = np.empty(0, np.uint32), 0
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_output_stream(fs_path) as sink:

        def write_blocks(values: np.ndarray) -> None:
            encoded, offsets = encode_blocks(values)
            sink.write(encoded)
            block_sizes.append(np.diff(offsets))

        for doc_ids, token_ids, lengths in batches:
            # Copy the IDs, because a zero-copy slice would keep all of the batch's texts in memory.
            doc_id_chunks.append(pa.concat_arrays([doc_ids]))
            doc_lengths.append(lengths)
            pending = np.concatenate([pending, token_ids])
            full_blocks, pending = np.split(
                pending, [len(pending) - len(pending) % BLOCK_VALUES]
            )
            write_blocks(full_blocks)
            n_tokens += len(token_ids)
            if n_tokens >= limit:
                break
        write_blocks(pending)

        doc_ids, sizes = pa.concat_arrays(doc_id_chunks), np.concatenate(block_sizes)
        index = [
            lengths_to_offsets(sizes),
            lengths_to_offsets(np.concatenate(doc_lengths)),
            doc_ids.fill_null(0).to_numpy(),
        ]
        sink.write(np.concatenate(index).astype("<i8"))
        sink.write(np.asarray(doc_ids.is_null()).view(np.uint8))
        sink.write(struct.pack(_FOOTER, len(sizes), len(doc_ids), _MAGIC))
    return len(doc_ids), n_tokens
