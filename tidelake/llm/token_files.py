"""Token ids as flat binary files that a training job can memory-map.

A folder written here holds, per part, ``<part>.ids`` (unsigned little-endian ids, one document after
another, each closed by an end id; of 16 bits if the vocabulary fits, else of 32) and ``<part>.idx`` (64-bit little-endian starts of the
documents in the part, one more than documents, followed by the document ids). Parts follow each other
in ascending document order; the sum of the parts before gives a part's base in the whole corpus.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrow_text import buffer_of, slices
from tidelake.llm.grouped import spread
from tidelake.llm.tables import stored
from tidelake.session import new_work_dir

END_ID = 0
#: Distinct words remembered per worker, and how long they may be; the frequent ones come early.
REMEMBERED, LONGEST_REMEMBERED = 700_000, 40
#: Bytes of text encoded at once: the more, the fewer words are looked up again.
ENCODED_BYTES = 8_000_000


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in the ranges."""
    return np.logical_or.reduce([(np.arange(256) >= a) & (np.arange(256) <= b) for a, b in ranges])


_BLANK = _bytes_in((9, 13), (32, 32))
_LETTER = _bytes_in((48, 57), (65, 90), (97, 122))
_MARK = _bytes_in((33, 126)) & ~_LETTER
#: First bytes of two-byte characters that are Latin or Cyrillic letters, but for the signs of multiplication and division.
_LETTER_LEAD = _bytes_in((0xC3, 0xC9), (0xD0, 0xD1))
#: First bytes of the characters that are, or may be, white space beyond ASCII.
_BLANK_LEAD = _bytes_in((0xC2, 0xC2), (0xE1, 0xE3))


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text begin a unit: a word with the white space before it, or the marks after a word.

    The tokenizer's pattern always ends a match there, whatever follows, so that each unit can be encoded alone.
    Where it is not certain from the bytes at hand, as after rare kinds of white space, there is no start.
    """
    before, second, third = (np.concatenate([np.zeros(k, np.uint8), data[: max(0, len(data) - k)]])[: len(data)] for k in (1, 2, 3))
    high = before >= 0x80
    # A byte from 0xC0 on is the first of its character, which tells how long the character before is.
    double = high & (second >= 0xC0)
    letter = _LETTER[before] | (double & _LETTER_LEAD[second] & ~((second == 0xC3) & ((before == 0x97) | (before == 0xB7))))
    solid = _LETTER[before] | _MARK[before] | (high & ~np.where(double, _BLANK_LEAD[second], _BLANK_LEAD[third]))
    return (_BLANK[data] & solid) | (_MARK[data] & letter)


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, asking it only once for each word it still remembers."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = "<u2" if max(self.tokenizer.get_vocab().values(), default=0) < 2**16 else "<u4"
        self.known: dict[str, bytes] = {}

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All units of the texts, and the index of each text's first (one more entry than texts)."""
        data, offsets = buffer_of(texts)
        begins = unit_starts(data)
        for special in self.special:
            # A special token may hold marks and white space, so texts with one are encoded whole.
            for k in np.flatnonzero(pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)):
                begins[offsets[k] : offsets[k + 1]] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        return pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, of the encoder's ``kind``, and where each text starts (one more entry than texts)."""
        units, firsts = self._units(texts)
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [u for u in distinct if u not in self.known]
        self.known.update(zip(new, self._ask(new), strict=True))
        encoded = [self.known[u] for u in distinct]
        full = len(self.known) > REMEMBERED
        for unit in new:
            if full or len(unit) > LONGEST_REMEMBERED:
                del self.known[unit]
        ids = np.frombuffer(b"".join(encoded), self.kind)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        which = coded.indices.to_numpy()
        places = spread((np.cumsum(counts) - counts)[which], counts[which])[1]
        return ids[places], np.append(0, np.cumsum(counts[which]))[firsts]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, kept for its next tasks."""
    return WordEncoder(tokenizer_file)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode all documents and write them as parts in ascending document order.

    Returns the parts in use: ``part, file, documents, ids, width, base``, where ``width`` is the bytes of an id. ``folder`` must be shared by all
    executors; without one, a new folder under the checkpoint folder is used. A task that runs twice
    writes two files, and only the one of the attempt that counted is listed. Null or empty text gives a
    document of the end id alone. An empty table gives no parts.
    """
    folder = new_work_dir(docs.sparkSession, "token-files", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, name = None, f"part-{part:06d}-{uuid.uuid4().hex}"
        starts, ids, total = [0], [], 0
        for batch in batches:
            if batch.num_rows and store is None:
                encoder = word_encoder(tokenizer_file)
                files, path = _opened(folder)
                files.create_dir(path, recursive=True)
                store = files.open_output_stream(f"{path}/{name}.ids")
            ids += batch.column(0).to_pylist()
            for texts in slices(batch, "text", ENCODED_BYTES):
                encoded, bounds = encoder.encode(texts.column("text"))
                store.write(np.insert(encoded, bounds[1:], END_ID).tobytes())
                # Each document before adds its end id.
                starts += (total + bounds[1:] + np.arange(1, len(bounds))).tolist()
                total = starts[-1]
        if store is None:
            return
        store.close()
        with files.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(np.array(starts + ids, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "documents": [len(ids)], "ids": [total], "width": pa.array([np.dtype(encoder.kind).itemsize], pa.int32())})

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = stored(
        ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, "part int, file string, documents long, ids long, width int"),
        "token-parts",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "documents", "ids", "width", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))


def mapped(uri: str, kind: str) -> np.ndarray:
    """The integers of a file: memory-mapped where it is local, else read."""
    files, path = _opened(uri)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with files.open_input_file(path) as stream:
        return np.frombuffer(stream.read(), kind)


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts all ids of the documents before it; ``n_tokens`` includes the end id; the checksum
    covers the document's ids as 32-bit integers, whatever their width in the file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, index = mapped(row["file"] + ".ids", f"<u{row['width']}"), mapped(row["file"] + ".idx", "<i8")
                n = row["documents"]
                starts = np.asarray(index[: n + 1])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                columns = [np.asarray(index[n + 1 :]), starts[:-1] + row["base"], np.diff(starts), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # With a number given, adaptive execution doesn't merge the few rows into one task.
    spread = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
