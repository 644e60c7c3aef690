"""Equal-length training sequences in memory-mappable Arrow files.

``write_sequences`` turns documents into one long run of token ids in
ascending doc_id order, cuts it into sequences of equal length and writes them
as Arrow IPC files. Every record batch holds fixed-size lists, uncompressed:
``ids``, in 16 bits where the vocabulary allows, and ``mask``, a bit for each id
that is 0 on padding. A reader maps a file and takes any sequence as a view,
without copying or decoding. Next to each file of
sequences lies a small index of its documents, because ids alone cannot tell
where a document ends.

Only a shard's last sequence is padded. A null or empty text has just the end
id; repeated doc_ids are written as separate documents; columns besides doc_id
and text are ignored; no documents give no shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tokens import default_tokenizer, encoder, read_table
from encore.session import scratch_dir

#: Sequences in one record batch: 256 of 2,048 ids take about 1 MB.
BATCH_SEQUENCES = 256

MANIFEST = "shard int, path string, index_path string, n_documents long, n_tokens long"


class SequenceWriter:
    """Writes ids to one file as equal-length sequences, holding one batch in memory."""

    def __init__(self, sink, length: int, id_type: np.dtype):
        self.length, self.used = length, 0
        self.ids = np.zeros(BATCH_SEQUENCES * length, id_type)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                                 ("mask", pa.list_(pa.uint8(), length // 8))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        while len(ids):
            part = ids[:len(self.ids) - self.used]
            self.ids[self.used:self.used + len(part)] = part
            self.used += len(part)
            ids = ids[len(part):]
            if self.used == len(self.ids):
                self._flush()

    def _flush(self) -> None:
        n = -(-self.used // self.length) * self.length
        self.ids[self.used:n] = 0
        mask = np.packbits(np.arange(n) < self.used)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), size)
                 for x, size in ((self.ids[:n], self.length), (mask, self.length // 8))]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.used = 0

    def close(self) -> None:
        if self.used:
            self._flush()
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file; a local file is mapped, not read."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size

    def column(self, batch: int, name: str) -> np.ndarray:
        """A batch's values as a view with a row for each sequence."""
        lists = self.file.get_batch(batch).column(name)
        return lists.flatten().to_numpy(zero_copy_only=True).reshape(-1, lists.type.list_size)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence and its mask, eight places to a byte (``np.unpackbits`` spreads it)."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        return self.column(batch, "ids")[row], self.column(batch, "mask")[row]

    def run(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from start to stop of the file's whole run, as one view for each batch."""
        size = BATCH_SEQUENCES * self.length
        for batch in range(start // size, -(-stop // size)):
            yield self.column(batch, "ids").reshape(-1)[max(0, start - batch * size):stop - batch * size]


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                    length: int = 2048) -> DataFrame:
    """Write ``docs`` (doc_id, text) below ``folder``; return the manifest, one row for each shard.

    Documents are range-partitioned and sorted by doc_id, so shard numbers
    follow doc_id and each task encodes and writes its shard in one pass.
    ``length`` has to be a multiple of 8. A
    repeated task writes files under new names, and the manifest names only
    the files of tasks that Spark committed.
    """
    folder = folder.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_file)
        encode, end = words.encode, np.array([end_id], "<u4").tobytes()
        id_type = np.dtype(np.min_scalar_type(max(end_id, words.tokenizer.get_vocab_size() - 1, 256)))
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer, starts, doc_ids, total = None, [0], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if writer is None:
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    sink = store.open_output_stream(name)
                    writer = SequenceWriter(sink, length, id_type)
                ids = np.frombuffer(encode(text) + end, "<u4")
                writer.append(ids)
                total += len(ids)
                doc_ids.append(None if doc_id is None else int(doc_id))
                starts.append(total)
        if writer is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts[:-1], pa.int64()),
                          "stop": pa.array(starts[1:], pa.int64())})
        with store.open_output_stream(f"{name}.index") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        yield pd.DataFrame({"shard": [shard], "path": [path], "index_path": [f"{path}.index"],
                            "n_documents": [len(doc_ids)], "n_tokens": [total]})

    # doc_id passes as text, since pandas would turn whole numbers beside a null into floats.
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("doc_id", F.col("doc_id").cast("string")))
    ordered.mapInPandas(write, MANIFEST).write.mode("overwrite").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Each document's place and checksum, read back from the files of ``manifest``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                file = SequenceFile(shard.path)
                store, name = fs.FileSystem.from_uri(shard.index_path)
                with store.open_input_file(name) as source:
                    index = pa.ipc.open_file(source).read_all().to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
                sums = []
                for start, stop in zip(index["start"], index["stop"]):
                    crc = 0
                    for ids in file.run(start, stop):
                        crc = zlib.crc32(ids.astype("<u4"), crc)
                    sums.append(crc)
                yield pd.DataFrame({"doc_id": index["doc_id"], "start": index["start"] + shard.first,
                                    "n_tokens": index["stop"] - index["start"], "ids_crc32": sums})

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    placed = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a set number is not coalesced
    return (placed.repartition(tasks, "shard")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as training sequences; return where each lies, read back from the files."""
    docs = read_table(spark, source_dir, "documents")
    return read_documents(write_sequences(docs, scratch_dir(spark, "sequences"), default_tokenizer()))
