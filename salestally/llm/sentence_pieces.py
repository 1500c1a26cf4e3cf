"""SentencePiece encoding and decoding. Large documents are encoded in parallel across tasks."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    crc32,
    flatten,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from salestally.llm.batches import Batches, map_batches, slice_text_batches
from salestally.llm.frames import select_id_and_text
from salestally.llm.piece_lattice import Chunk, find_best_states, load_model
from salestally.session import checkpoint, add_package_to_worker_path

LARGE_DOCUMENT_BYTES = 32 * 1024
CHUNK_CHARS = 8 * 1024

DOCUMENT_SCHEMA = "doc_id bigint, text_crc32 bigint"
CHUNK_KEY_SCHEMA = "row bigint, chunk int"
CHUNK_SCHEMA = f"{DOCUMENT_SCHEMA}, {CHUNK_KEY_SCHEMA}"


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    large_document_bytes: int = LARGE_DOCUMENT_BYTES,
    chunk_chars: int = CHUNK_CHARS,
    decode_again: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, returning its ``doc_id``, token ``ids`` and a ``text_crc32`` checksum to verify decoding.

    The ids match those from encoding the whole text with the BPE or unigram model. Texts larger
    than ``large_document_bytes`` are split into chunks at arbitrary positions, even mid-word. Each
    chunk produces a transfer matrix, a max-plus scan over the matrices resolves the piece at every
    chunk boundary, and each chunk then backtraces its own ids. Smaller texts are encoded as a single
    chunk with known boundary states and need no shuffle.

    ``decode_again`` adds the round-tripped text as ``decoded``. This uses half the memory of calling
    ``decode_pieces`` on the result, which runs a second Python worker per task.

    Ties between unigram paths go to the path that ends in longer pieces, so the ids never depend on
    ``large_document_bytes`` or ``chunk_chars``. Null or empty texts produce no ids. Rows are encoded
    independently, even if their document id is null or duplicated. Other columns are ignored, and
    empty input returns an empty result.
    """
    model = _broadcast_model(documents, model_path)
    texts = select_id_and_text(documents, id_column, text_column).select(
        "doc_id", crc32("text").alias("text_crc32"), "text"
    )
    is_large = octet_length("text") > large_document_bytes
    schema = (
        f"{DOCUMENT_SCHEMA}, ids array<int>{', decoded string' if decode_again else ''}"
    )
    encoded_small = map_batches(
        texts.filter(~is_large),
        partial(_encode_documents, model=model, decode_again=decode_again),
        schema,
    )

    large_texts = texts.filter(is_large).withColumn(
        "row", monotonically_increasing_id()
    )
    split_chunks = partial(_split_into_chunks, model=model, chunk_chars=chunk_chars)
    chunks = checkpoint(
        map_batches(
            large_texts,
            split_chunks,
            f"{CHUNK_SCHEMA}, text string, begin int, end int",
        )
    )
    chunks = chunks.repartition("row", "chunk")
    states = (
        map_batches(
            chunks,
            partial(_compute_transfer_matrices, model=model),
            f"{CHUNK_KEY_SCHEMA}, matrix binary",
        )
        .groupBy("row")
        .applyInArrow(_scan_document, f"{CHUNK_KEY_SCHEMA}, entry int, exit int")
    )
    encoded_large = (
        map_batches(
            chunks.join(states, ["row", "chunk"]),
            partial(_backtrace, model=model),
            f"{CHUNK_SCHEMA}, ids array<int>",
        )
        .groupBy("doc_id", "text_crc32", "row")
        .agg(
            flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"]).alias(
                "ids"
            )
        )
        .drop("row")
    )
    return encoded_small.unionByName(
        decode_pieces(encoded_large, model_path, text_column="decoded")
        if decode_again
        else encoded_large
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, replacing any existing column of that name.

    The result is the original text after model normalisation; the whitespace marker U+2581 decodes
    to a space. An empty list decodes to an empty string. The result is null if the list is null or
    contains a null or out-of-vocabulary id.
    """
    model = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return load_model(model.value).decode(id_lists)

    return df.withColumn(text_column, decode(ids_column))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    add_package_to_worker_path(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _encode_documents(
    batches: Batches, model: Broadcast, decode_again: bool
) -> Batches:
    for batch in slice_text_batches(batches):
        tokenizer = load_model(model.value)
        ids = tokenizer.encode(
            [tokenizer.processor.normalize(text) for text in batch["text"].to_pylist()]
        )
        encoded = batch.drop_columns("text").append_column("ids", ids)
        yield (
            encoded.append_column("decoded", tokenizer.decode(ids))
            if decode_again
            else encoded
        )


def _split_into_chunks(batches: Batches, model: Broadcast, chunk_chars: int) -> Batches:
    for batch in slice_text_batches(batches):
        tokenizer = load_model(model.value)
        row_indices, chunk_indices, texts, begins, ends = zip(
            *(
                (row_index, chunk_index, *chunk)
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, chunk in enumerate(
                    tokenizer.cut(tokenizer.processor.normalize(text), chunk_chars)
                )
            )
        )
        yield (
            batch.drop_columns("text")
            .take(list(row_indices))
            .append_column("chunk", pa.array(chunk_indices, pa.int32()))
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("begin", pa.array(begins, pa.int32()))
            .append_column("end", pa.array(ends, pa.int32()))
        )


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]


def _compute_transfer_matrices(batches: Batches, model: Broadcast) -> Batches:
    for batch in slice_text_batches(batches):
        matrices = map(load_model(model.value).transfer_matrix, _batch_to_chunks(batch))
        packed = pa.array(
            [np.array(matrix, np.int64).tobytes() for matrix in matrices], pa.binary()
        )
        yield batch.select(["row", "chunk"]).append_column("matrix", packed)


def _scan_document(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    matrices = [
        np.frombuffer(packed, np.int64).reshape(-1, 3).tolist()
        for packed in chunks["matrix"].to_pylist()
    ]
    states = pa.array(find_best_states(matrices), pa.int32())
    return (
        chunks.select(["row", "chunk"])
        .append_column("entry", states[:-1])
        .append_column("exit", states[1:])
    )


def _backtrace(batches: Batches, model: Broadcast) -> Batches:
    for batch in slice_text_batches(batches):
        entry_states = batch["entry"].to_pylist()
        exit_states = batch["exit"].to_pylist()
        ids = pa.array(
            map(
                load_model(model.value).backtrace,
                _batch_to_chunks(batch),
                entry_states,
                exit_states,
            ),
            pa.list_(pa.int32()),
        )
        yield batch.select(["doc_id", "text_crc32", "row", "chunk"]).append_column(
            "ids", ids
        )
