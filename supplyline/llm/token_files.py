"""Token ids of a corpus as Arrow files of equal-length sequences, and reading them back."""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from supplyline.llm.common import stored

#: Encoded words that a Python worker remembers.
REMEMBERED = 800_000
#: Bytes of text that are encoded at a time, or more where a single text is longer.
SLICE = 8 << 20
#: Pieces that are encoded as one text.
TOGETHER = 256
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Pieces of text in these characters are cut into words here, as the library's splitter is slower.
COMMON = re.compile(r"[ \n!-~À-ÖØ-öø-ɏ]*")
#: The rule by which byte-level tokenizers cut a text, for the letters and digits in ``COMMON``.
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ɏ0-9]+|\s+(?!\S)|\s+")


def _byte_letters() -> str:
    """The letter by which byte-level vocabularies write each byte."""
    same, others = set(ByteLevel.alphabet()), iter(range(256, 512))
    return "".join(chr(b) if chr(b) in same else chr(next(others)) for b in range(256))


class ByteLevelEncoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.coded = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.opens = np.zeros(size, bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return self.ids(text).tobytes()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, in the machine format of ``dtype``; a null text has none.

        Between words a space always opens a new token, so each piece behind a space is encoded
        on its own. A text with a space next to other white space, or with a special token in
        it, is encoded as a whole.
        """
        plain = texts = pc.fill_null(texts, "")
        for mark in self.special:
            plain = pc.if_else(pc.match_substring(plain, mark), "", plain)
        pieces = pc.split_pattern(plain, " ")
        coded = pieces.values.dictionary_encode()
        ids = pa.array(self.pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(coded.indices)
        starts = pieces.offsets.to_numpy()
        places, data = np.frombuffer(ids.buffers()[1], np.int32), memoryview(ids.buffers()[2])
        loose = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])
        alone = np.diff(loose[starts]) == 0
        out = []
        for text, ok, rest, end, first in zip(texts, alone, places[starts[:-1] + 1], places[starts[1:]], pieces.values.take(pa.array(starts[:-1])).to_pylist()):
            out.append((self.words(first) if COMMON.fullmatch(first) else self.whole(first)) + data[rest:end] if ok else self.whole(text.as_py()))
        return out

    def pieces(self, pieces: list[str]) -> list[bytes | None]:
        """The ids of each piece with a space before it; None for those that can't stand alone."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        spaced = [" " + p for p in pieces]
        out = list(map(self.known.get, spaced))
        rare = []
        for i in [i for i, ids in enumerate(out) if ids is None]:
            piece = pieces[i]
            if piece.isascii() and piece.isalpha():
                out[i] = self.word(spaced[i])
            elif not piece or piece != piece.strip():
                continue
            elif COMMON.fullmatch(piece):
                out[i] = self.words(spaced[i])
            else:
                rare.append(i)
        for k in range(0, len(rare), TOGETHER):
            part = rare[k : k + TOGETHER]
            ids = self.ids("".join([spaced[i] for i in part]))
            ends = [*(np.flatnonzero(self.opens[ids]) * self.dtype.itemsize).tolist(), ids.nbytes]
            data = ids.tobytes()
            for i, start, end in zip(part, ends, ends[1:]):
                out[i] = self.known[spaced[i]] = data[start:end]
        return out

    def words(self, text: str) -> bytes:
        """The ids of a text in common characters, word by word."""
        known = self.known
        return b"".join([known[w] if w in known else self.word(w) for w in WORDS.findall(text)])

    def word(self, word: str) -> bytes:
        tokens = self.model.tokenize(charmap_decode(word.encode(), "strict", self.letters)[0])
        ids = self.known[word] = b"".join([self.coded[t.id] for t in tokens])
        return ids


@lru_cache(maxsize=2)
def encoder(spec: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(spec)


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class _SequenceFile:
    """Packs tokens into rows of ``length`` and writes them in batches of ``rows``.

    The file gets its name only once it is complete, so a task that is lost or runs twice
    never leaves half a file behind under that name.
    """

    def __init__(self, folder: str, name: str, dtype: np.dtype, length: int, rows: int):
        self.fs, path = filesystem(folder)
        self.fs.create_dir(path)
        self.final, self.dtype, self.length, self.rows = f"{path}/{name}", dtype, length, rows
        self.draft = f"{self.final}.{TaskContext.get().taskAttemptId()}.draft"
        self.out = self.fs.open_output_stream(self.draft)
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.writer = pa.ipc.new_file(self.out, pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))]))
        self.waiting = bytearray()

    def add(self, tokens: bytes) -> None:
        self.waiting += tokens
        full = self.rows * self.length * self.dtype.itemsize
        while len(self.waiting) >= full:
            self._write(np.frombuffer(bytes(self.waiting[:full]), self.dtype))
            del self.waiting[:full]

    def _write(self, tokens: np.ndarray) -> None:
        padded = np.zeros(-(-len(tokens) // self.length) * self.length, self.dtype)
        padded[: len(tokens)] = tokens
        mask = pa.array(np.arange(len(padded)) < len(tokens))
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(padded), mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.writer_schema(columns)))

    @staticmethod
    def writer_schema(columns: list[pa.Array]) -> pa.Schema:
        return pa.schema([("ids", columns[0].type), ("mask", columns[1].type)])

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(bytes(self.waiting), self.dtype))
        self.writer.close()
        self.out.close()
        self.fs.move(self.draft, self.final)


class TokenFile:
    """Random access to one file: sequences by number, or any run of tokens."""

    def __init__(self, path: str):
        system, path = filesystem(path)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.rows = self.reader.get_batch(0).num_rows

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and mask (true for real tokens) of sequence ``i``; the ids aren't copied."""
        batch = self.reader.get_batch(i // self.rows)
        ids, mask = (batch[name][i % self.rows].values for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """The ``n`` tokens from position ``start``, across sequences and batches."""
        size, parts = self.rows * self.length, []
        while n > 0:
            i, at = divmod(start, size)
            part = self.reader.get_batch(i)["ids"].flatten().to_numpy()[at : at + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, length: int = 2048, rows: int = 256) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty. ``tokenizer_file`` is a
    byte-level file of the tokenizers library, read here and sent to the executors. Each
    document ends with ``end_id``. Each task writes one Arrow file in ``folder``, a folder
    that all executors share: a column ``ids`` and a column ``mask``, both lists of fixed size
    ``length``, in record batches of ``rows``. Documents follow each other without gaps, and
    only the last sequence of a file is padded (mask false).

    Returns the index of the files, stored in the shared folder: ``doc_id``, ``file``,
    ``position`` (of the document in the file), ``start`` (tokens of all documents before it)
    and ``n_tokens``. Rows that share an id stay next to each other; those without one come
    first. An empty table writes no file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, position = TaskContext.get().partitionId(), None, 0
        name = f"tokens-{shard:06d}.arrow"
        for batch in batches:
            tool = encoder(spec.value)
            end = np.array([end_id], tool.dtype).tobytes()
            out = out or _SequenceFile(folder, name, tool.dtype, length, rows)
            counts = []
            read = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            starts = np.unique(read // SLICE, return_index=True)[1].tolist()
            for i, j in zip(starts, [*starts[1:], batch.num_rows]):
                for tokens in tool.encode(batch["text"].slice(i, j - i)):
                    out.add(tokens + end)
                    counts.append(len(tokens) // tool.dtype.itemsize + 1)
            places = position + np.cumsum([0, *counts])
            position = int(places[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([shard] * len(counts), pa.int32()), pa.array([f"{folder}/{name}"] * len(counts)), pa.array(places[:-1], pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "shard", "file", "position", "n_tokens"],
            )
        if out:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = ordered.schema["doc_id"].dataType.simpleString()
    index = stored(ordered.mapInArrow(run, f"doc_id {kind}, shard int, file string, position long, n_tokens long"), "token-index")
    # one row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return index.join(sizes, "shard").select("doc_id", "file", "position", (F.col("first") + F.col("position")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the documents of an index back from their files.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers, with the end id).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=4)(TokenFile)
        for batch in batches:
            places = zip(*(batch[name].to_pylist() for name in ("file", "position", "n_tokens")))
            ids = [opened(file).tokens(position, n).astype("<u4").tobytes() for file, position, n in places]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
