"""Arrow and NumPy idioms for the work that tasks do on their batches of rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20


def select_texts(documents: DataFrame, with_row: bool = False) -> DataFrame:
    """(doc_id, text), and on request the whole input ``row`` as a struct, where no name clashes.

    Bytes that are not UTF-8 read as the replacement character.
    """
    row = ["struct(*) AS row"] if with_row else []
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text", *row
    )


def replace_text_field(rows: DataFrame, added: str) -> StructType:
    """The schema of batches that went through ``in_place_of_text``."""
    return StructType([*rows.drop("text").schema, *StructType.fromDDL(added)])


def replace_text_column(
    batch: pa.RecordBatch, **added: pa.Array | np.ndarray
) -> pa.RecordBatch:
    kept = {name: batch[name] for name in batch.schema.names if name != "text"}
    return pa.record_batch(kept | added)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Cut batches between rows, so that each holds at most ``slice_bytes`` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)
    # The worker outlives the task, and would keep all that Arrow's pool has grown to.
    pa.default_memory_pool().release_unused()


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Move the borders of batches, sorted by an integer ``key``, so that none divides a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (held and held[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all ``keys`` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts``, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, null as empty, and the offsets that divide them."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The reverse of ``bytes_of``, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
