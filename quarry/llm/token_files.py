"""Token files: documents as one long array of token ids, with compressed document boundaries.

A corpus is a folder of shards in ascending doc_id order. Shard X has two files:

* ``X.ids``: the ids of all its documents, one after another, as little-endian unsigned integers of 2 bytes
  (4 if the vocabulary has more than 65,536 entries). It can be mapped into memory as it is.
* ``X.index``: a JSON line (``id_bytes``, ``tokens``, ``unnamed``: documents without a doc_id, which come
  last, and the lengths of the two parts that follow), then two Elias-Fano sequences: where each document
  ends, and its doc_id.

The manifest, a DataFrame with one row for each finished shard, says which files count. A task that is run
again writes files of another name, so an interrupted attempt leaves nothing that is read.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import elias_fano
from quarry.llm.storage import Scratch
from quarry.llm.wordhash import slices
from quarry.sources.tables import read_table

END_ID = 2
_KNOWN_CHUNKS = 300_000
_READ_IDS = 1 << 20
_SLICE_BYTES = 1 << 20

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# What the vocabulary's tokenizer parts a text into: words, contractions, single digits and runs of other signs.
_PIECES = re.compile(rf"[{_LETTERS}]+|'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[0-9]|[^\t-\r {_LETTERS}0-9]+")
# Characters whose kind, case or composition only the tokenizer knows, and the start of its special tokens.
_HARD = re.compile(rf"[^\x00-\x7f{_LETTERS}]|<\|")


def byte_alphabet() -> dict[int, str]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Numbers(dict):
    """Numbers chunks in the order in which they are first asked for."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def _lowered(text: str) -> str:
    """The text in lower case where that is the same in any order of steps, so that fewer different chunks are left."""
    if "<|" in text:
        return text
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
    return text.lower()


class ChunkEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer, whose work on each space-separated chunk is remembered.

    Such a tokenizer drops white space, parts the rest into pieces and merges the bytes of each piece alone. So a
    text's ids are those of its chunks in turn, and a chunk's those of its pieces, which are remembered too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 65_536 else 4
        self._bytes = byte_alphabet()
        self._numbers, self._pieces = _Numbers(), {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _forget(self, keep: int) -> None:
        """Keep what was learned first: frequent chunks turn up early, the rest is mostly a tail of rare ones."""
        self._numbers = _Numbers(itertools.islice(self._numbers.items(), keep))
        self._pieces = dict(itertools.islice(self._pieces.items(), keep))
        self._ends = self._ends[:keep + 1].copy()
        self._ids = self._ids[:self._ends[-1]].copy()

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        plain = piece.lower()
        if not (plain.isascii() and plain.isalnum()):
            plain = plain.encode().decode("latin-1").translate(self._bytes)
        self._pieces[piece] = ids = tuple([t.id for t in self.tokenizer.model.tokenize(plain)])
        return ids

    def _encode_chunk(self, chunk: str) -> Sequence[int]:
        if (not chunk.isascii() or "<|" in chunk) and _HARD.search(chunk):
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        pieces, known = _PIECES.findall(chunk), self._pieces
        if len(pieces) == 1:
            return known.get(pieces[0]) or self._encode_piece(pieces[0])
        return [i for p in pieces for i in known.get(p) or self._encode_piece(p)]

    def _learn(self, chunks: list[str]) -> None:
        ids = [self._encode_chunk(c) for c in chunks]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), dtype=np.uint32, count=int(lengths.sum()))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if len(self._numbers) > _KNOWN_CHUNKS:
            self._forget(_KNOWN_CHUNKS // 2)
        seen = len(self._numbers)
        chunks, sizes = [], np.empty(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = _lowered(text).replace("\n", " ").split(" ")
            sizes[i] = len(own)
            chunks += own
        numbers = np.fromiter(map(self._numbers.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        if len(self._numbers) > seen:
            self._learn(list(itertools.islice(reversed(self._numbers), len(self._numbers) - seen))[::-1])
        starts, lengths = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(upto)


@functools.cache
def encoder(path: str) -> ChunkEncoder:
    """One encoder for each vocabulary and process."""
    return ChunkEncoder(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, such as file:/a or hdfs://host/a."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` and write it below ``folder`` in ascending ``doc_id`` order; returns the manifest.

    The manifest has a row per shard: shard (their order), name, n_docs and n_tokens. ``end_id`` closes
    every document. A null text counts as empty, documents without a doc_id come last, documents with equal
    ids stand next to each other, and an empty table gives no shards. Other columns don't matter.

    Memory is bound by a few megabytes of text, or by one longer text, and 16 bytes for each document of a shard.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_last(), F.length("text")).sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.length("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, path) = encoder(tokenizer), filesystem(folder)
        shard, lengths, names = TaskContext.get().partitionId(), [], []
        name, out = f"{shard:06d}-{uuid.uuid4().hex[:12]}", None
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}.ids")
                ids, sizes = encode.encode(part.column("text").to_pylist())
                closed = np.insert(ids, np.cumsum(sizes), end_id)
                out.write(closed.astype(f"<u{encode.id_bytes}").tobytes())
                lengths.append(sizes + 1)
                names.append(part.column("doc_id"))
        if out is None:
            return
        out.close()
        ends, ids = np.cumsum(np.concatenate(lengths)), pa.chunked_array(names)
        parts = [elias_fano.encode(ends), elias_fano.encode(ids.drop_null().to_numpy())]
        head = {"id_bytes": encode.id_bytes, "tokens": int(ends[-1]), "unnamed": ids.null_count, "parts": [len(p) for p in parts]}
        with store.open_output_stream(f"{path}/{name}.index") as index:
            index.write(json.dumps(head).encode() + b"\n" + b"".join(parts))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name], "n_docs": [len(ends)], "n_tokens": [int(ends[-1])]})

    return ordered.mapInArrow(write, "shard long, name string, n_docs long, n_tokens long")


class Shard:
    """One shard of a folder, for reading single documents or all of them."""

    def __init__(self, folder: str, name: str):
        store, path = filesystem(folder)
        with store.open_input_stream(f"{path}/{name}.index") as index:
            head, _, parts = index.read().partition(b"\n")
        self.head = json.loads(head)
        first = self.head["parts"][0]
        self.ends, self.names = elias_fano.Sequence(parts[:first]), elias_fano.Sequence(parts[first:])
        self._ids = store.open_input_file(f"{path}/{name}.ids")

    def ids(self, begin: int, end: int) -> np.ndarray:
        width = self.head["id_bytes"]
        return np.frombuffer(self._ids.read_at((end - begin) * width, begin * width), dtype=f"<u{width}")

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document, found by select."""
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def documents(self) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
        """Blocks of doc_ids, the documents' bounds (one more than documents) and the ids between them."""
        at, begin = 0, 0
        while at < len(self.ends):
            ends = self.ends.range(at, min(at + 4096, len(self.ends)))
            ends = ends[:max(1, int(np.searchsorted(ends, begin + _READ_IDS)))]
            named = self.names.range(at, max(at, min(at + len(ends), len(self.names)))).tolist()
            yield named + [None] * (len(ends) - len(named)), np.concatenate([[begin], ends]), self.ids(begin, int(ends[-1]))
            at, begin = at + len(ends), int(ends[-1])


def read_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids as 4-byte integers."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for names, bounds, ids in Shard(folder, row["name"]).documents():
                    wide, at = ids.astype("<u4"), bounds - bounds[0]
                    checks = [zlib.crc32(wide[at[i]:at[i + 1]]) for i in range(len(names))]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names, pa.int64()), pa.array(bounds[:-1] + row["base"]), pa.array(np.diff(bounds)), pa.array(checks, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(F.col("shard")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files below the shared folder and return a digest of each document read back."""
    scratch = Scratch(docs.sparkSession, "token-files")
    folder = scratch.path("corpus")
    return read_digests(scratch.keep(write_token_files(docs, folder, tokenizer)), folder)


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files, and where each one lies in them."""
    return encode_corpus(read_table(spark, tables_dir, "documents"), word_tokenizer())
