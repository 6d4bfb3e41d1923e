"""Read and write the token ids of a corpus as entropy-coded files.

A dataset is a folder of two Parquet tables. Spark's writers commit both, so a lost executor leaves no partial files:

    frequencies/                 id, frequency: the corpus-wide frequency table used to encode every block
    blocks/first=<position>/     start, end, doc_ids, lengths, block

Each row of ``blocks`` holds whole documents, whose tokens span corpus positions ``start`` to ``end``. See ``rans``
for the layout of ``block``. Partition folders, sorted by name, and the rows within them follow document order.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    lengths_to_bounds,
    to_list_array,
    pack_binary,
    chunk_text_batches,
    unpack_binary,
)
from raincheck.llm.corpus import (
    LARGE_ROW_PARQUET_OPTIONS,
    estimate_num_partitions,
    document_id,
    map_batches,
    stage_large_rows,
    text_bytes,
)
from raincheck.llm.rans import RansCodec, scale_counts
from raincheck.llm.tokenizing import TextEncoder
from raincheck.sources.folders import literal_path
from raincheck.sources.scratch import releasing_scratch

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_DOCUMENTS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>"
_RAW_BLOCK_SCHEMA = f"offset bigint, n_ids bigint, {_DOCUMENTS_SCHEMA}, ids binary, counts array<struct<id: bigint, n: bigint>>"
_ENCODED_BLOCK_SCHEMA = f"start bigint, end bigint, {_DOCUMENTS_SCHEMA}, block binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 2**28,
    block_bytes: int = 2**22,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder, ordered by ``doc_id``.

    Null text is treated as empty, and invalid UTF-8 becomes replacement characters. Every row is written, including
    duplicates. Null ids sort last, and rows with the same id are ordered by a hash of their text. Empty input produces
    a dataset with no blocks.

    :param tokenizer_file: path to a ``tokenizers`` JSON file, needed only on the driver. Defaults to
        ``DEFAULT_TOKENIZER`` in the folder given by the ``TOKENIZER_DIR`` environment variable.
    :param shard_bytes: approximate bytes of input text per task.
    :param block_bytes: approximate bytes of input text per block.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    utf8_docs = docs.select(
        document_id(docs), F.make_valid_utf8(docs["text"]).alias("text")
    )
    # Including the source partition id lets duplicate rows be split across shards.
    tiebreakers = F.xxhash64("text").alias("tie"), F.spark_partition_id().alias("copy")
    texts = utf8_docs.select("doc_id", text_bytes(utf8_docs), *tiebreakers)
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "copy"]
    shards = texts.repartitionByRange(
        estimate_num_partitions(docs, shard_bytes), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    tokenize = partial(
        _tokenize_shard,
        encoder=TextEncoder(tokenizer_json),
        end_id=end_id,
        block_bytes=block_bytes,
    )

    with releasing_scratch(spark):
        raw_blocks = map_batches(shards, tokenize, _RAW_BLOCK_SCHEMA)
        raw_blocks = stage_large_rows(
            raw_blocks.withColumn("shard", F.spark_partition_id())
        )
        frequencies = scale_counts(
            _collect_sums_by_index(raw_blocks.select(F.inline("counts")), "id", "n")
        )
        frequency_table = pa.table(
            {"id": np.arange(len(frequencies)), "frequency": frequencies}
        ).filter(frequencies > 0)
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )

        encode = partial(
            _encode_blocks,
            frequencies=frequencies,
            shard_starts=lengths_to_bounds(
                _collect_sums_by_index(raw_blocks, "shard", "n_ids")
            ),
        )
        blocks = map_batches(
            raw_blocks.drop("counts"), encode, f"first string, {_ENCODED_BLOCK_SCHEMA}"
        )
        writer = blocks.sortWithinPartitions("first", "start").write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        )
        writer.parquet(f"{folder}/blocks", partitionBy="first")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose first token is at a corpus position in ``[start, end)``.

    Returns ``doc_id``, that position as ``start``, ``n_tokens`` including the end token, and ``ids`` as little-endian
    unsigned 32-bit integers. Only the required blocks and checkpoints are decoded, and the read fails if any of them
    is corrupt.
    """
    frequencies = _collect_sums_by_index(
        spark.read.parquet(literal_path(f"{folder}/frequencies")), "id", "frequency"
    )
    blocks = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(
        literal_path(f"{folder}/blocks"), recursiveFileLookup=True
    )
    overlapping_blocks = blocks.filter((F.col("end") > start) & (F.col("start") < end))
    decode = partial(_decode_blocks, frequencies=frequencies, start=start, end=end)
    return map_batches(
        overlapping_blocks,
        decode,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _collect_sums_by_index(df: DataFrame, index_col: str, value_col: str) -> np.ndarray:
    """Sum ``value_col`` by ``index_col`` (a token id or shard number) and collect the sums into a dense array."""
    indices, sums = (
        column.to_numpy()
        for column in df.groupBy(index_col).sum(value_col).toArrow().columns
    )
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = sums
    return dense


def _tokenize_shard(
    batches: Batches, encoder: TextEncoder, end_id: int, block_bytes: int
) -> Batches:
    """Tokenize one shard into blocks of raw token ids, each with its ``offset`` in the shard and its token counts."""
    # Each task has one core, and every tokenizer thread would use additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    offset = 0
    for chunk in chunk_text_batches(batches, block_bytes):
        ids, bounds = encoder.encode(chunk["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": to_list_array(chunk["doc_id"], [0, chunk.num_rows]),
                "lengths": to_list_array(np.diff(bounds) + 1, [0, chunk.num_rows]),
                "ids": pack_binary(
                    ids.astype(np.min_scalar_type(len(counts) - 1)), [0, len(ids)]
                ),
                "counts": to_list_array(
                    pa.StructArray.from_arrays(
                        [distinct_ids, counts[distinct_ids]], ["id", "n"]
                    ),
                    [0, len(distinct_ids)],
                ),
            }
        )
        offset += len(ids)


def _encode_blocks(
    batches: Batches, frequencies: np.ndarray, shard_starts: np.ndarray
) -> Batches:
    """Encode blocks with rANS. Contiguous blocks share a ``first`` partition value, and therefore an output file."""
    codec = RansCodec(frequencies)
    run_start = None
    end = None
    for batch in batches:
        for row in (batch.slice(row_idx, 1) for row_idx in range(batch.num_rows)):
            data = unpack_binary(row["ids"])[0]
            n_ids = row["n_ids"][0].as_py()
            start = shard_starts[row["shard"][0].as_py()] + row["offset"][0].as_py()
            run_start = run_start if start == end else start
            end = start + n_ids
            yield pa.record_batch(
                {
                    "first": [f"{run_start:019}"],
                    "start": [start],
                    "end": [end],
                    "doc_ids": row["doc_ids"],
                    "lengths": row["lengths"],
                    "block": [codec.encode(data.view(f"u{len(data) // n_ids}"))],
                }
            )


def _decode_blocks(
    batches: Batches, frequencies: np.ndarray, start: int, end: int
) -> Batches:
    codec = RansCodec(frequencies)
    for batch in batches:
        for block_start, doc_ids, lengths, block in zip(
            *batch.select(["start", "doc_ids", "lengths", "block"]).columns
        ):
            bounds = lengths_to_bounds(lengths.values.to_numpy())
            low, high = np.searchsorted(block_start.as_py() + bounds[:-1], [start, end])
            bounds = bounds[low : high + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values[low:high],
                    "start": block_start.as_py() + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_binary(
                        codec.decode(block.as_py(), bounds[0], bounds[-1]),
                        bounds - bounds[0],
                    ),
                }
            )
