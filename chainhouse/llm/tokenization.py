"""SentencePiece encoding and decoding that distributes very large documents across tasks with exact results.

A long text is split into chunks. Each chunk yields a max-plus transfer matrix between the pieces that could span its
two boundaries. Only these small matrices are grouped by document, where their product determines which piece spans
each boundary. Each chunk then decodes its own segment of the best path. A text that fits in one chunk has no
boundaries and is encoded without a shuffle.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.llm.batches import (
    valid_utf8_text,
    limit_arrow_batches,
    iter_and_release_memory,
)
from chainhouse.llm.columns import digest, document_id, row_key
from chainhouse.llm.piece_lattice import Vocabulary, best_boundary_states

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARACTERS = 16_384

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_digest"]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to the 32,000-piece model in TOKENIZER_DIR."""
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Return `doc_id`, `token_ids` and `round_trip` (whether the tokens decode to the input text) for every row.

    Duplicate rows and rows with a null id are encoded too. Null and empty texts produce no tokens. An
    out-of-vocabulary character falls back to byte pieces, or to a single unknown id if the model has none. Ties
    between paths under a unigram model are broken arbitrarily. Empty input returns no rows. Other columns are ignored.
    """
    if chunk_characters < 2 * vocabulary.longest:
        raise ValueError(
            f"A chunk must hold two of the longest pieces, {2 * vocabulary.longest} characters"
        )
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(document_id(), valid_utf8_text().alias("text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            token_ids = vocabulary.encode(vocabulary.normalize(batch["text"]))
            round_trip = pc.equal(vocabulary.decode(token_ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "round_trip": round_trip,
                }
            )

    is_long = F.length("text") > chunk_characters
    short_df = texts.where(~is_long).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>, round_trip boolean"
    )
    long_df = texts.where(is_long).withColumn("text_digest", digest(F.col("text")))
    decoded_df = decode_documents(
        _encode_in_chunks(long_df, vocabulary, chunk_characters), vocabulary
    )
    return short_df.union(
        decoded_df.select(
            "doc_id", "token_ids", digest(F.col("text")) == F.col("text_digest")
        )
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `text`, which is null if they are null. All rows and other columns are preserved.

    The result is the original text after the model's normalization; every model treats U+2581 as a space.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, iter_and_release_memory(batches))

    limit_arrow_batches(encoded_df.sparkSession)
    return encoded_df.withColumn(
        "text", F.arrow_udf(decode_batches, "string")("token_ids")
    )


def _encode_in_chunks(
    documents: DataFrame, vocabulary: Vocabulary, chunk_characters: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.encode, iter_and_release_memory(batches))

    chunks = _split_into_chunks(documents, vocabulary, chunk_characters)
    boundaries = _resolve_chunk_boundaries(chunks, vocabulary)
    segment = F.substring(
        "text", F.col("start") - F.col("offset") + 1, F.col("end") - F.col("start")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return (
        chunks.join(boundaries, ["document", "offset"], "left")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "copies",
            "offset",
            F.arrow_udf(encode_batches, "array<int>")(segment).alias("token_ids"),
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "copies")
        .agg(F.flatten(sorted_chunks["token_ids"]).alias("token_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*_DOCUMENT_KEY_COLUMNS, "token_ids")
    )


def _split_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, chunk_characters: int
) -> DataFrame:
    """Return overlapping chunks of normalized `text`, each with its `offset` and relative `entry` and `exit` boundaries.

    The shuffle that distributes chunks across tasks also deduplicates those of duplicate rows and counts their `copies`.
    """
    overlap = vocabulary.longest

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chunks = [], []
            for row_index, text in enumerate(
                vocabulary.normalize(batch["text"]).to_pylist()
            ):
                for start in range(0, max(1, len(text)), chunk_characters):
                    offset = max(0, start - overlap)
                    end = start + chunk_characters
                    boundaries = (
                        overlap if start else None,
                        end - offset if end < len(text) else None,
                    )
                    row_indices.append(row_index)
                    chunks.append((offset, *boundaries, text[offset : end + overlap]))
            *positions, texts = zip(*chunks)
            columns = [
                *batch.select(_DOCUMENT_KEY_COLUMNS).take(row_indices),
                *(pa.array(column, pa.int32()) for column in positions),
            ]
            yield pa.record_batch(
                [*columns, pa.array(texts)],
                [*_DOCUMENT_KEY_COLUMNS, "offset", "entry", "exit", "text"],
            )

    chunks = documents.mapInArrow(
        split_batches,
        "doc_id long, text_digest binary, offset int, entry int, exit int, text string",
    )
    # A struct prevents column pruning from differing between the two consumers, so both reuse the same shuffle.
    aggregates = F.count("*").alias("copies"), F.any_value(
        F.struct(*chunks.drop("offset").columns)
    ).alias("chunk")
    document_key = row_key(F.col("text_digest")).alias("document")
    return (
        chunks.groupBy(document_key, "offset")
        .agg(*aggregates)
        .select("document", "offset", "copies", "chunk.*")
    )


def _resolve_chunk_boundaries(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the `start` and `end` positions in the document of each chunk's segment of the best path."""

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = (batch[name].to_pylist() for name in ("text", "entry", "exit"))
            matrices, exit_starts = zip(*map(vocabulary.transfer, *arguments))
            result = batch.select(["document", "offset"]).append_column(
                "exit_starts", pa.array(exit_starts)
            )
            yield result.append_column(
                "matrix", pa.array([matrix.ravel() for matrix in matrices])
            )

    def resolve_boundaries(document: pa.Table) -> pa.Table:
        document = document.sort_by("offset")
        flat_matrices = document["matrix"].to_pylist()
        exit_starts = document["exit_starts"].to_pylist()
        matrices = [
            np.reshape(flat, (-1, len(exits)))
            for flat, exits in zip(flat_matrices, exit_starts)
        ]
        states = [*best_boundary_states(matrices), 0]
        ends = (
            document["offset"].to_numpy()
            + [exits[state] for exits, state in zip(exit_starts, states)]
        ).tolist()
        result = document.select(["document", "offset"]).append_column(
            "start", pa.array([0, *ends[:-1]], pa.int32())
        )
        return result.append_column("end", pa.array(ends, pa.int32()))

    matrices = chunks.mapInArrow(
        compute_transfer_matrices,
        "document binary, offset int, exit_starts array<long>, matrix array<double>",
    )
    return matrices.groupBy("document").applyInArrow(
        resolve_boundaries, "document binary, offset int, start int, end int"
    )
