"""BPE encoding and decoding of whole texts, matching the output of the `tokenizers` library.

Neither operation requires a shuffle. The vocabulary is serialized with the tasks, so only the
process that builds the query needs access to the tokenizer file.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.backtracking import BacktrackingEncoder
from heatsieve.llm.documents import text_bytes, with_struct_fields
from heatsieve.llm.memo import MemoCache
from heatsieve.llm.stages import limit_arrow_batch_size
from heatsieve.llm.vocabulary import Vocabulary

_CACHE_CAPACITY_CHARS = 4_000_000


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's `text` into a `token_ids` column, recognizing special tokens.

    Null or empty texts produce no tokens. Texts and words of any length are encoded in linear time
    without truncation. When merges tie, the leftmost is applied. Rows are encoded independently, so
    duplicates get the same ids and other columns have no effect. Empty input returns no rows, and
    an existing `token_ids` column is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(vocabulary)
        return (encoder.encode_all(texts.to_pylist()) for texts in batches)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("token_ids", encode(text_bytes()))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column, including special tokens.

    Null and unknown ids are skipped, a null or empty list decodes to an empty string, and invalid
    UTF-8 becomes U+FFFD. Other edge cases are handled as in `encode_texts`.
    """
    offset_table = OffsetTable(vocabulary)

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return offset_table.decode_all(token_ids)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        "decoded", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse `encode_texts` and `decode_tokens` to use one Python process per task instead of two."""
    field_names = ["token_ids", "decoded"]

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(vocabulary)
        offset_table = OffsetTable(vocabulary)
        for texts in batches:
            token_ids = encoder.encode_all(texts.to_pylist())
            decoded = offset_table.decode_all(token_ids).cast(pa.string())
            yield pa.StructArray.from_arrays([token_ids, decoded], field_names)

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, round_trip(text_bytes()), field_names)


class TextEncoder:
    """Encodes UTF-8 texts, caching the packed token ids of recent chunks and words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        encoder = BacktrackingEncoder(vocabulary.alphabet, vocabulary.merges)
        self._splitter = vocabulary.splitter

        def encode_word(word: str) -> bytes:
            return _pack_ids(encoder.encode(vocabulary.symbols(word)))

        def encode_chunk(chunk: bytes) -> bytes:
            return b"".join(
                map(word_cache.__getitem__, vocabulary.splitter.words(chunk))
            )

        word_cache = MemoCache(encode_word, _CACHE_CAPACITY_CHARS, len)
        self._chunks = MemoCache(encode_chunk, _CACHE_CAPACITY_CHARS, len)
        self._special_ids = {
            text.encode(): token_id
            for text, token_id in vocabulary.special_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def encode_all(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        packed = [b"".join(self._pieces(text)) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = [
            0,
            *accumulate(len(packed_row) // ids.itemsize for packed_row in packed),
        ]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _pieces(self, text: bytes) -> Iterator[bytes]:
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield _pack_ids([self._special_ids[part]])
            else:
                yield b"".join(
                    map(self._chunks.__getitem__, self._splitter.chunks(part))
                )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class OffsetTable:
    """Stores the bytes of all tokens in one buffer, with a start offset for each token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = vocabulary.spellings
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._buffer = b"".join(token_bytes)
        self._offsets = np.array([0, *accumulate(map(len, token_bytes))], np.int32)
        self._separator = vocabulary.separator

    def decode_all(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids into bytes."""
        lengths = np.diff(self._offsets)
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0) & (ids < len(lengths)) & (lengths.take(ids, mode="clip") > 0)
        )
        row_ends = np.cumsum(token_ids.value_lengths().fill_null(0))
        row_ends -= np.searchsorted(np.flatnonzero(~is_known), row_ends)

        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        token_bytes = pa.Array.from_buffers(pa.binary(), len(lengths), buffers).take(
            ids[is_known]
        )
        rows = pa.ListArray.from_arrays(
            np.append(0, row_ends).astype(np.int32), token_bytes
        )
        return pc.binary_join(rows, self._separator)
