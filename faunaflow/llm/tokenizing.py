"""Tokenize texts without truncation, using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import json
import os
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faunaflow.llm.batches import (
    Batches,
    strings_to_buffers,
    replace_text_column,
    to_list_array,
    counts_to_offsets,
    replace_text_field,
    buffers_to_strings,
    split_batches_by_text_size,
)
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

BatchTransform = Callable[[Batches], Batches]

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_BYTES = 16 * 2**20
FRAGMENTS_PER_CALL = 256
CALLS_PER_BATCH = 64
BPE_VARIANT_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is shipped with the job, so executors do not need the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        return cls(file.stem, file.read_text("utf-8"))

    @property
    def version(self) -> str:
        """The tokenizer name plus a content hash of its definition."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def encoding(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int | None = None
) -> BatchTransform:
    """Build a batch transform that replaces ``text`` with ``ids``, appending ``end_id`` if given.

    A null text is treated as empty. Further transforms can be chained in the same Python worker,
    which avoids a round trip of the ids through the JVM.
    """
    broadcast = spark.sparkContext.broadcast({"definition": vocabulary.definition})
    encoder_cls = (
        FragmentEncoder if FragmentEncoder.suits(vocabulary.definition) else Encoder
    )

    def tokenize(batches: Batches) -> Batches:
        for batch in split_batches_by_text_size(batches):
            # Workers reuse broadcast values across tasks, which preserves the fragment cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = encoder_cls(broadcast.value["definition"])
            ids = broadcast.value["encoder"].encode(batch["text"])
            yield replace_text_column(
                batch, ids=ids if end_id is None else _append_eos(ids, end_id)
            )

    return tokenize


def encode(
    rows: DataFrame, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Apply the ``encoding`` transform to a DataFrame, replacing ``text`` with ``ids``."""
    rows, tokenize = rows.drop("ids"), encoding(rows.sparkSession, vocabulary, end_id)
    return rows.mapInArrow(tokenize, replace_text_field(rows, "ids array<int>"))


def count_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` (0 for null) without sending the ids to the JVM."""
    rows, tokenize = rows.drop("ids", "n_tokens"), encoding(
        rows.sparkSession, vocabulary
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in tokenize(batches):
            counts = batch["ids"].value_lengths().cast(pa.int64())
            yield batch.drop_columns(["ids"]).append_column("n_tokens", counts)

    return rows.mapInArrow(
        count_partition_tokens, replace_text_field(rows, "n_tokens long")
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids serialized as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy().astype("<u4")
        ends = np.cumsum(rows.value_lengths().fill_null(0))
        return pa.array(map(zlib.crc32, np.split(values, ends)[:-1]), pa.int64())

    return checksums(ids)


def _append_eos(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return to_list_array(offsets + np.arange(len(offsets)), values)


class Encoder:
    """Encodes whole texts with any tokenizer, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string()).fill_null("").to_pylist()
        token_ids = [
            np.array(encoding.ids, np.int32)
            for start in range(0, len(strings), CALLS_PER_BATCH)
            for encoding in self.tokenizer.encode_batch_fast(
                strings[start : start + CALLS_PER_BATCH], add_special_tokens=False
            )
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))


class FragmentEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster by caching encoded fragments.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it.
    Texts are split at those boundaries, and most of the resulting fragments are cache hits.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        token_to_id = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, added in self.tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added.content.encode())
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer is a plain byte-level BPE that splitting does not affect."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(map(model.get, BPE_VARIANT_OPTIONS))
            and all(map(_is_fragment_safe, config["added_tokens"]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = strings_to_buffers(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_offsets] = True
        fragment_offsets = np.flatnonzero(split_mask)
        fragments = buffers_to_strings(data, fragment_offsets).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, text_offsets)],
            ids.values,
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Return ids for distinct fragments, caching those seen first as they tend to be common."""
        # Build the hash table from the batch, which has fewer fragments than the cache.
        batch_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        lookup_indices = np.full(len(fragments), -1)
        lookup_indices[batch_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        new_fragments = fragments.take(cache_misses)
        all_ids = pa.concat_arrays([self._ids, self._encode_joined(new_fragments)])
        if self._fragments.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, new_fragments]),
                all_ids,
            )
        return all_ids.take(lookup_indices)

    def _encode_joined(self, fragments: pa.Array) -> pa.ListArray:
        """Encode concatenated fragments in bulk, then split the ids per fragment by byte length."""
        data, offsets = strings_to_buffers(fragments)
        is_group_boundary = ~_safe_split_mask(data)[offsets]
        is_group_boundary[::FRAGMENTS_PER_CALL] = True
        ids = (
            super()
            .encode(buffers_to_strings(data, offsets[is_group_boundary]))
            .values.to_numpy()
        )
        return to_list_array(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return whether it is safe to split UTF-8 ``data`` at each offset from 0 to ``len(data)``."""
    is_whitespace = _byte_mask(data, string.whitespace.encode())
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_whitespace[1:] & (data[:-1] > ord(" "))
    split_mask[2:-1] &= ~_byte_mask(data[:-2], UNICODE_SPACE_BYTES)
    split_mask[1:-1] |= _byte_mask(data[1:], b".,") & _byte_mask(
        data[:-1], string.ascii_letters.encode()
    )
    return split_mask


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup_table = bytes(code in byte_values for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _is_fragment_safe(added: dict) -> bool:
    """Return whether an added token matches the same way in a fragment as in the full text."""
    content = added["content"].encode()
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not (
        is_context_sensitive or _safe_split_mask(np.frombuffer(content, np.uint8)).any()
    )
