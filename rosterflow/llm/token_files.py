"""Token ids stored as Arrow files of fixed-length sequences, which a trainer can memory-map for random access.

Each file is an Arrow record batch stream with a footer that locates its batches. Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16 ids, or uint32 for a larger vocabulary
- ``attention_mask``: a fixed-size list of bits, which are 0 only for the padding at the end of a file
- ``documents``: the ``doc_id`` and ``offset`` of every document that starts in the sequence

The ``index`` Parquet table in the same folder lists the files in order. It is written last and only includes output
from successful tasks, so orphaned files from lost executors are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.llm.corpus import with_surrogate_key, get_shuffle_partitions
from rosterflow.llm.encoding import Encoder
from rosterflow.llm.texts import binary_column, list_column, slice_text_batches
from rosterflow.llm.vectors import offsets
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.running import running_sum, with_running
from rosterflow.storage.files import SharedFolder
from rosterflow.storage.scratch import materialize

_ENCODE_BATCH_BYTES = 6 << 20
_MAX_OPEN_FILES = 256
_WRITE_RESULT_SCHEMA = "part bigint, file string, n_tokens bigint, n_sequences bigint"
_INDEX_SCHEMA = "file string, first_token bigint, n_tokens bigint, first_sequence bigint, n_sequences bigint"


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and packing settings. ``tokenizer_file`` is a local definition for the tokenizers library.

    With ``by_word``, each distinct word is encoded once per worker, which gives the same ids several times faster.
    It requires a tokenizer that ignores case and whitespace and never merges a letter with trailing punctuation.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False
    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    pad_id: int = 0

    def __post_init__(self):
        require_positive(
            sequence_length=self.sequence_length,
            sequences_per_batch=self.sequences_per_batch,
        )


def write_token_files(docs: DataFrame, folder: str, layout: TokenFormat) -> DataFrame:
    """Tokenize texts, append ``end_id`` to each, pack them into new files in corpus order, and return the index.

    Documents can be any length and may span sequences. Each range partition of ids produces one file. A null or empty
    text yields only ``end_id``. Duplicate rows are preserved, and null document ids sort last. Other columns are
    ignored regardless of name, and empty input produces an empty index. Raises ``FileExistsError`` if the folder
    already has an index.
    """
    spark = docs.sparkSession
    output_folder = SharedFolder(spark, folder)
    if output_folder.has_file("index"):
        raise FileExistsError(f"{folder} already holds token files")
    definition = Path(layout.tokenizer_file).read_text("utf-8")
    if layout.by_word and not Encoder(definition).works_by_word():
        raise ValueError(f"{layout.tokenizer_file} cannot encode word by word")
    worker_state = spark.sparkContext.broadcast({"definition": definition})
    write_partition = partial(
        _write_file,
        uri=output_folder.create(),
        layout=layout,
        worker_state=worker_state,
    )
    sorted_docs = (
        with_surrogate_key(docs)
        .select("key", "doc_id", "text")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    files = materialize(
        sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), "token-files"
    ).rows

    totals = with_running(
        files,
        [],
        ["part"],
        tokens=running_sum("n_tokens"),
        sequences=running_sum("n_sequences"),
    )
    totals.select(
        "file",
        (col("tokens") - col("n_tokens")).alias("first_token"),
        "n_tokens",
        (col("sequences") - col("n_sequences")).alias("first_sequence"),
        "n_sequences",
    ).write.parquet(f"{folder}/index")
    return read_token_index(spark, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file, first_token, n_tokens, first_sequence, n_sequences)`` per file. Token counts exclude padding."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, ids)``: each document's global token offset and its ids as little-endian uint32."""
    index = read_token_index(spark, folder)
    partitioned_index = index.repartition(get_shuffle_partitions(index), "file")
    read_partition = partial(_read_files, uri=SharedFolder(spark, folder).create())
    return partitioned_index.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


class TokenFile:
    """Random access to the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch_index = self._reader.num_record_batches - 1
        self._length = last_batch_index * self._per_batch + len(
            self._reader.get_batch(last_batch_index)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, sequence_index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask at a zero-based sequence index within this file."""
        batch_index, row_index = divmod(
            range(self._length)[sequence_index], self._per_batch
        )
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class TokenSequences:
    """Random access to all sequences in a folder, indexed consecutively across files. Does not require Spark.

    Only the index is held in memory, so instances can be passed to data loader workers. Files are opened lazily.
    """

    def __init__(self, uri: str):
        fs, root = FileSystem.from_uri(uri)
        index = pq.read_table(f"{root}/index", filesystem=fs).sort_by("first_sequence")
        self._uris = [f"{uri.rstrip('/')}/{name}" for name in index["file"].to_pylist()]
        self._bounds = offsets(index["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, sequence_index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask at a zero-based sequence index across all files."""
        global_index = range(len(self))[sequence_index]
        file_index = np.searchsorted(self._bounds, global_index, "right") - 1
        return _open_token_file(self._uris[file_index])[
            global_index - self._bounds[file_index]
        ]


@lru_cache(_MAX_OPEN_FILES)
def _open_token_file(uri: str) -> TokenFile:
    """Open and cache a token file. File names are never reused, so cached readers cannot go stale."""
    return TokenFile(uri)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    layout: TokenFormat,
    worker_state: Broadcast,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
    state = worker_state.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["definition"])
    sequence_batches = _pack_sequences(batches, state["encoder"], layout)
    first_batch = next(sequence_batches, None)
    if first_batch is None:
        return

    partition_id = TaskContext.get().partitionId()
    n_tokens = 0
    n_sequences = 0
    name = f"part-{partition_id:06d}-{uuid4().hex}.arrow"
    fs, root = FileSystem.from_uri(uri)
    schema = first_batch.schema.with_metadata(
        {"sequences_per_batch": str(layout.sequences_per_batch)}
    )
    with fs.open_output_stream(f"{root}/{name}") as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
    yield pa.record_batch(
        {
            "part": [partition_id],
            "file": [name],
            "n_tokens": [n_tokens],
            "n_sequences": [n_sequences],
        }
    )


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack them into batches of sequences. Only the last batch may be partial."""
    batch_tokens = layout.sequence_length * layout.sequences_per_batch
    id_type = (
        np.uint16
        if max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id) < 1 << 16
        else np.uint32
    )
    ids = np.empty(0, id_type)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
        encoded = (
            encoder.by_word(batch["text"])
            if layout.by_word
            else encoder.whole(batch["text"])
        )
        counts = encoded.value_lengths().to_numpy()
        ids_with_eos = np.insert(
            encoded.flatten().to_numpy().astype(id_type),
            offsets(counts)[1:],
            layout.end_id,
        )
        starts = np.concatenate([starts, len(ids) + offsets(counts + 1)[:-1]])
        ids = np.concatenate([ids, ids_with_eos])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(starts, batch_tokens)
            yield _build_sequence_batch(
                ids[:batch_tokens], starts[:n_docs], doc_ids[:n_docs], layout
            )
            ids = ids[batch_tokens:]
            starts = starts[n_docs:] - batch_tokens
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, starts, doc_ids, layout)


def _build_sequence_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, layout: TokenFormat
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding, constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    doc_offsets = pa.StructArray.from_arrays(
        [doc_ids, (starts % length).astype(np.int32)], ["doc_id", "offset"]
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "documents": list_column(
                doc_offsets,
                np.bincount(starts // length, minlength=len(padded) // length),
            ),
        }
    )


def _read_files(index: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in index):
        # Track the token ids not yet emitted, their global offset, and the documents that start within them.
        ids = np.empty(0, "<u4")
        base_offset = entry["first_token"]
        starts = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        for batch in TokenFile(f"{uri.rstrip('/')}/{entry['file']}").batches():
            doc_offsets = batch["documents"].flatten()
            length = batch["input_ids"].type.list_size
            row_indices = batch["documents"].value_parent_indices().to_numpy()
            starts_in_batch = (
                row_indices * length + doc_offsets.field("offset").to_numpy()
            )
            starts = np.concatenate([starts, len(ids) + starts_in_batch])
            doc_ids = pa.concat_arrays([doc_ids, doc_offsets.field("doc_id")])
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()])
            yield _build_document_batch(doc_ids[:-1], starts, ids, base_offset)
            ids = ids[starts[-1] :]
            base_offset = base_offset + starts[-1]
            starts = starts[:1]
            doc_ids = doc_ids[-1:]
        yield _build_document_batch(
            doc_ids, np.append(starts, len(ids)), ids, base_offset
        )


def _build_document_batch(
    doc_ids: pa.Array, bounds: np.ndarray, ids: np.ndarray, base_offset: int
) -> pa.RecordBatch:
    token_bytes = binary_column(ids[: bounds[-1]].view(np.uint8), 4 * np.diff(bounds))
    return pa.record_batch(
        {"doc_id": doc_ids, "start": base_offset + bounds[:-1], "ids": token_bytes}
    )
