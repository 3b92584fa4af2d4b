"""Binary storage for a tokenized corpus, with random access to any token or document.

A store is a folder of ``.dac`` files whose names sort in ``doc_id`` order, plus a Parquet
``manifest`` recording each file's global token offset. The file layout is little-endian::

    8 bytes "TOKDAC01", uint64 document count
    per document: int64 doc_id, uint32 token end offset, uint32 1 if the id is null
    the tokens, as directly addressable codes
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import settings
from turnout.llm.addressable_codes import AddressableCodes, encode
from turnout.llm.batches import (
    to_binary_array,
    rebatch_by_size,
    run_bounds,
    lengths_to_offsets,
    split_by_weight,
)
from turnout.llm.columns import select_id_and_text, integer_divide, with_prefix_sums
from turnout.llm.storage import create_file, open_file, require_empty_folder
from turnout.llm.tokenizing import TextEncoder
from turnout.operators.joins import broadcast_if_small
from turnout.session import materialize
from turnout.sources.files import Location

_MAGIC = b"TOKDAC01"
_HEADER_FORMAT = "<8sQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<u4"), ("is_null", "<u4")])

_ENCODING_CHUNK_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_REGION = 1 << 24


class TokenFile:
    """Token file reader and writer. It needs no Spark session, so data loaders can use it too."""

    def __init__(self, file: pa.NativeFile) -> None:
        header_size = struct.calcsize(_HEADER_FORMAT)
        magic, self._documents = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        tokens_offset = header_size + self._documents * _DOCUMENT_DTYPE.itemsize
        self._file = file
        self.tokens = AddressableCodes(
            lambda size, offset: file.read_at(size, tokens_offset + offset)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their offsets within ``tokens``."""
        index_bytes = self._file.read_at(
            self._documents * _DOCUMENT_DTYPE.itemsize, struct.calcsize(_HEADER_FORMAT)
        )
        doc_index = np.frombuffer(index_bytes, _DOCUMENT_DTYPE)
        return pa.array(doc_index["doc_id"], mask=doc_index["is_null"] == 1), np.append(
            0, doc_index["end"]
        )

    @staticmethod
    def write(
        uri: str, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Write a token file from document ids, their token counts and the concatenated tokens."""
        doc_index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        doc_index["doc_id"] = doc_ids.fill_null(0)
        doc_index["end"] = lengths_to_offsets(lengths)[1:]
        doc_index["is_null"] = doc_ids.is_null()
        with create_file(uri) as file:
            file.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_index))
                + doc_index.tobytes()
            )
            file.write(encode(tokens))


@dataclass(frozen=True)
class TokenStore:
    """Reader for a folder of token files written by ``write_tokens``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``n_documents``, ``n_tokens`` and ``start`` token offset."""
        folder = Location(self.spark, self.folder)
        manifest_df = self.spark.read.parquet((folder / "manifest").path)
        return manifest_df.withColumn("file", F.concat(F.lit(f"{folder.uri}/"), "file"))

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(entry["file"]) as file:
                        yield from _iter_document_batches(
                            TokenFile(file), entry["start"]
                        )

        manifest_df = self.manifest().repartition(
            settings.shuffle_partitions(self.spark)
        )
        return manifest_df.mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``, dropping out-of-range positions."""

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_starts, positions = (
                    batch["start"].to_numpy(),
                    batch["position"].to_numpy(),
                )
                for first, stop in run_bounds(file_starts):
                    with open_file(batch["file"][first].as_py()) as file:
                        tokens = TokenFile(file).tokens
                        token_ids = [
                            tokens[index]
                            for index in positions[first:stop] - file_starts[first]
                        ]
                    yield pa.record_batch(
                        {"position": positions[first:stop], "token": token_ids}
                    )

        # Bin files and positions by region to turn the range lookup into an equi-join.
        position = F.col("position").cast("long")
        start = F.col("start")
        last = start + F.col("n_tokens") - 1
        regions = F.sequence(
            *(integer_divide(bound, _TOKENS_PER_REGION) for bound in (start, last))
        )
        file_regions_df = self.manifest().withColumn("region", F.explode(regions))
        return (
            positions_df.select(
                position, integer_divide(position, _TOKENS_PER_REGION).alias("region")
            )
            .distinct()
            .join(broadcast_if_small(file_regions_df), "region")
            .filter(position.between(start, last))
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position long, token long")
        )


def write_tokens(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_json: str,
    end_id: int,
    tokens_per_file: int = 1 << 24,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_json`` is a ``tokenizers`` definition, and ``output_dir`` must contain no data. A
    file is closed once it reaches ``tokens_per_file`` tokens; no document spans two files. The
    manifest is written last as a commit marker, so a partially written store cannot be read.

    Null and empty texts encode to just ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Null
    ids sort first. Rows with duplicate ids are all stored, ordered by a hash of their text. Other
    columns are ignored. Empty input produces a store with no token files.
    """
    spark = documents_df.sparkSession
    target = require_empty_folder(spark, output_dir)
    uri = target.uri
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _iter_encoded_files(
            batches,
            _get_worker_encoder(tokenizer_broadcast.value),
            end_id,
            tokens_per_file,
        )
        for file_index, (doc_ids, lengths, tokens) in enumerate(files):
            filename = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.dac"
            )
            TokenFile.write(f"{uri}/{filename}", doc_ids, lengths, tokens)
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_documents": [len(doc_ids)],
                    "n_tokens": [len(tokens)],
                }
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    file_stats_df = materialize(
        select_id_and_text(documents_df)
        .repartitionByRange(settings.shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
    )
    with_prefix_sums(file_stats_df, ["file"], start="n_tokens").write.parquet(
        (target / "manifest").path
    )
    return TokenStore(spark, output_dir)


def _get_worker_encoder(broadcast_value: dict) -> TextEncoder:
    """Return the worker's encoder, cached in its copy of the broadcast for reuse across tasks."""
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = TextEncoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


def _iter_encoded_files(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and tokens for each output file."""
    doc_ids, lengths, tokens = [], [], []
    for chunk in rebatch_by_size(batches, _ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_ids.append(chunk["doc_id"])
        lengths.append(np.diff(offsets) + 1)
        tokens.append(ids.astype(np.min_scalar_type(ids.max())))
        if sum(map(len, tokens)) >= tokens_per_file:
            yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
                tokens
            )
            doc_ids, lengths, tokens = [], [], []
    if tokens:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = file.documents()
    for first, stop in split_by_weight(np.diff(offsets), _TOKENS_PER_BATCH):
        bounds = offsets[first : stop + 1]
        ids = file.tokens.slice(bounds[0], bounds[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:stop],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds - bounds[0]).cast(pa.binary()),
            }
        )
