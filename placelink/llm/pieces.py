"""Corpus-scale SentencePiece encoding and decoding.

A corpus has far fewer distinct words than total words, so words are deduplicated before lattice segmentation
(``piece_lattice``):

1. Texts are dictionary-encoded in size-bounded blocks, each holding its distinct words and an index per occurrence.
2. Each block's words are hash-partitioned into shards. A cell is one shard of a bounded group of blocks, and only
   its distinct words are segmented, so frequent words cause no skew.
3. The resulting lattice paths are joined back to their blocks and reassembled in text order.

Words and paths are serialized as compressed lists, which keeps stored and shuffled data close to the input size.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor

from placelink.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from placelink.llm.frames import materialize_bucketed, small_batches
from placelink.llm.piece_lattice import segment_words
from placelink.llm.piece_model import SPACE_MARK, PieceModel
from placelink.session import get_shuffle_partition_count

BLOCK_BYTES = 16 << 20

_SHARDS = 256
_GROUP_BLOCKS = 128

# Number of texts a task processes at a time, which bounds the size of its temporary arrays.
_STEP_ROWS = 128

# ``places`` holds the dictionary index of each word occurrence, ``shards`` the shard of each dictionary entry,
# and ``words`` the distinct words of each shard.
_BLOCK_SCHEMA = (
    "word_counts array<int>, places binary, shards binary, words array<binary>"
)


def encode_texts(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the ``text`` column of ``docs`` (doc_id, text) with ``token_ids``, without BOS or EOS tokens.

    Null text yields null and empty text an empty array. Long texts and words are not truncated. All rows, including
    duplicates, and all other columns are preserved, except that an existing ``token_ids`` is overwritten. Empty
    input yields an empty DataFrame.
    """
    texts = docs.drop("token_ids").select(
        F.struct("*").dropFields("text").alias("row"), "text"
    )
    block_schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "rows", ArrayType(texts.schema["row"].dataType)
    )
    pack = partial(
        _pack_blocks,
        proto=model.proto,
        breaks=model.word_breaks(),
        block_bytes=block_bytes,
    )
    blocks = texts.mapInArrow(pack, block_schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with small_batches(docs.sparkSession):
        blocks = materialize_bucketed(blocks, "blocks", "block")

    block_count = blocks.count()
    group_id = F.pmod(
        F.xxhash64("block"), F.lit(max(math.ceil(block_count / _GROUP_BLOCKS), 1))
    )
    requests = blocks.select(
        "block", F.posexplode("words").alias("shard", "words")
    ).dropna()
    requests = requests.select(
        (group_id * _SHARDS + F.col("shard")).alias("cell"),
        F.struct("*").alias("request"),
    )
    # Each word expands to dozens of lattice edges, so scale partitions by block count, not by the small shuffle size.
    num_partitions = max(get_shuffle_partition_count(docs.sparkSession), block_count)
    requests = requests.repartition(num_partitions, "cell")

    words = requests.groupBy("cell").applyInArrow(
        _distinct_words, "home long, word_no long, word string"
    )
    lexicon = segment_words(words.repartition(num_partitions, "home"), model)
    responses = requests.groupBy("cell").cogroup(lexicon.groupBy("home"))
    responses = responses.applyInArrow(
        _lookup_word_paths, "block long, shard int, paths binary"
    ).groupBy("block")
    responses = responses.agg(
        F.sort_array(F.collect_list(F.struct("shard", "paths")))["paths"].alias("paths")
    )

    unpack = partial(
        _unpack_blocks,
        code_type=model.code_type,
        ids=model.ids_of_codes(),
        unknown_id=model.unknown_id,
    )
    encoded = blocks.drop("words").join(responses.hint("merge"), "block", "left")
    encoded = encoded.mapInArrow(
        unpack,
        texts.select("row", F.lit(None).cast("array<int>").alias("token_ids")).schema,
    )
    return encoded.select("row.*", "token_ids")


def decode_ids(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input yields null.

    The result reflects the model's normalisation, so ``▁`` decodes to a space. Control ids decode to an empty
    string, null and out-of-range ids to the unknown piece, and invalid UTF-8 to the replacement character.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces]
    )
    # A byte piece may not be valid UTF-8 until it is concatenated with adjacent pieces.
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    unknown = model.surfaces[model.unknown_id].decode()
    text = F.make_valid_utf8(
        F.array_join(
            F.transform(token_ids, lambda idx: F.get(surfaces, idx)), "", unknown
        )
    )
    return F.regexp_replace(text, "^ ", "") if model.adds_space else text


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    proto: bytes,
    breaks: np.ndarray,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=proto).normalize
    rows, words, buffered_bytes = [], [], 0
    for chunk in (
        batch.slice(start, _STEP_ROWS)
        for batch in batches
        for start in range(0, len(batch), _STEP_ROWS)
    ):
        texts = chunk["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        texts = [
            normalize(text).replace(SPACE_MARK.encode(), b" ") if text else b""
            for text in texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = breaks[data[:-1], data[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        row_offsets = np.searchsorted(word_offsets, text_offsets)
        words.append(
            pa.ListArray.from_arrays(
                row_offsets,
                to_binary_array(data, word_offsets),
                mask=chunk["text"].is_null(),
            )
        )
        # Copy the rows, since a slice would keep the entire batch of texts in memory.
        rows.append(chunk["row"].take(np.arange(len(chunk))))
        buffered_bytes += len(data) + rows[-1].nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(pa.concat_arrays(rows), pa.chunked_array(words))
            rows, words, buffered_bytes = [], [], 0
    if rows:
        yield _build_block(pa.concat_arrays(rows), pa.chunked_array(words))


def _build_block(rows: pa.Array, words: pa.ChunkedArray) -> pa.RecordBatch:
    encoded = pc.list_flatten(words).dictionary_encode()
    dictionary = (
        encoded.chunks[-1].dictionary
        if encoded.chunks
        else pa.array([], pa.large_binary())
    )
    indices = np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices.to_numpy() for chunk in encoded.chunks)]
    )

    # Sorting by frequency and splitting the indices into byte planes compresses them to just over one byte per word.
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    dictionary, word_indices = (
        dictionary.take(frequency_order),
        np.argsort(frequency_order).astype("<u4")[indices],
    )
    shards = np.array(
        [zlib.crc32(word) % _SHARDS for word in dictionary.to_pylist()], np.uint8
    )
    sharded_words = dictionary.take(np.argsort(shards, kind="stable"))
    offsets = lengths_to_offsets(np.bincount(shards))
    payloads = [
        _compress(sharded_words[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "word_counts": pa.array(
                [pc.list_value_length(words).to_pylist()], pa.list_(pa.int32())
            ),
            "places": [
                zstandard.compress(
                    word_indices.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                )
            ],
            "shards": [shards.tobytes()],
            "words": pa.array([payloads], pa.list_(pa.binary())),
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
        }
    )


def _decode_requests(
    cell: pa.Table,
) -> tuple[pa.StructArray, pa.DictionaryArray, np.ndarray]:
    """Return a cell's requests, their words and their offsets, sorted by block for deterministic word indices."""
    requests = cell["request"].combine_chunks().sort(by="block")
    arrays = [_decompress(payload) for payload in requests.field("words").to_pylist()]
    return (
        requests,
        pa.concat_arrays(arrays).dictionary_encode(),
        lengths_to_offsets([len(array) for array in arrays]),
    )


def _distinct_words(cell: pa.Table) -> pa.Table:
    words = _decode_requests(cell)[1].dictionary.cast(pa.string())
    return pa.table(
        {
            "home": pa.repeat(cell["cell"][0], len(words)),
            "word_no": np.arange(len(words)),
            "word": words,
        }
    )


def _lookup_word_paths(cell: pa.Table, lexicon: pa.Table) -> pa.Table:
    requests, words, offsets = _decode_requests(cell)
    paths = lexicon.sort_by("word_no")["codes"].combine_chunks().take(words.indices)
    payloads = [_compress(paths[start:end]) for start, end in pairwise(offsets)]
    return pa.table(
        {
            "block": requests.field("block"),
            "shard": requests.field("shard"),
            "paths": payloads,
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
    code_type: np.dtype,
    ids: np.ndarray,
    unknown_id: int,
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        sharded_paths = pa.chunked_array(
            [_decompress(paths) for paths in block["paths"].as_py() or ()],
            pa.large_binary(),
        )
        shard_order = np.argsort(
            np.frombuffer(block["shards"].as_py(), np.uint8), kind="stable"
        )
        paths = sharded_paths.combine_chunks().take(np.argsort(shard_order))
        byte_planes = np.frombuffer(
            zstandard.decompress(block["places"].as_py()), np.uint8
        )
        word_indices = np.frombuffer(
            byte_planes.reshape(4, len(byte_planes) // 4).T.tobytes(), "<u4"
        )

        rows = block["rows"].values
        word_counts = block["word_counts"].values
        row_offsets = lengths_to_offsets(word_counts.fill_null(0).to_numpy())
        for start in range(0, len(rows), _STEP_ROWS):
            bounds = row_offsets[start : start + _STEP_ROWS + 1]
            codes, offsets = from_binary_array(
                paths.take(word_indices[bounds[0] : bounds[-1]])
            )
            tokens = ids[codes.view(code_type)]
            row_starts = offsets[bounds - bounds[0]] // code_type.itemsize
            # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
            unknown_indices = np.flatnonzero(tokens == unknown_id)
            repeat_indices = np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], row_starts
            )
            tokens = np.delete(tokens, repeat_indices)
            row_starts = row_starts - np.searchsorted(repeat_indices, row_starts)
            token_ids = pa.ListArray.from_arrays(
                row_starts, tokens, mask=word_counts.slice(start, _STEP_ROWS).is_null()
            )
            yield pa.record_batch(
                {"row": rows.slice(start, _STEP_ROWS), "token_ids": token_ids}
            )


def _compress(values: pa.Array) -> bytes:
    """Serialize a binary array as its count, lengths and data, and compress it with Zstandard."""
    data, offsets = from_binary_array(values)
    return zstandard.compress(
        np.append(len(values), np.diff(offsets)).astype("<u4").tobytes()
        + data.tobytes()
    )


def _decompress(payload: bytes) -> pa.Array:
    content = np.frombuffer(zstandard.decompress(payload), np.uint8)
    data_start = 4 + 4 * int(content[:4].view("<u4")[0])
    return to_binary_array(
        content[data_start:], lengths_to_offsets(content[4:data_start].view("<u4"))
    )
