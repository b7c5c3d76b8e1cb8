"""Alignment of two tokenizers' vocabularies through the texts that both encode.

Where tokens of both tokenizers end at the same byte, the text is cut; the tokens between two cuts form a group,
and each token of the one is linked with each token of the other in its group. How many documents link a pair
of ids is counted with an inverted index: each pair has, for every block of documents, a compressed bitmap of the
documents that link it, and bit planes of how often each does. The bitmaps' population counts give a pair's number
of documents, the planes add its number of links, and the same postings return every pair's score to the documents.

Some places always end a token of both tokenizers: before a space or a newline that follows another character, and
between a word and its punctuation. So a text is cut there first, and each chunk is aligned once and remembered.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.token_files import byte_alphabet
from quarry.llm.wordhash import slices
from quarry.sources.tables import read_table

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OTHER_SPACE = _SPACE.replace(r"\t-\r ", r"\t\x0b-\r")
# A chunk ends where a character that isn't white space is followed by a space or a newline, or with the text.
_CHUNK = f"[{_SPACE}]*[^{_SPACE}]+(?:[{_OTHER_SPACE}][{_SPACE}]*[^{_SPACE}]+)*(?:[{_OTHER_SPACE}][{_SPACE}]*\\Z)?|[{_SPACE}]+\\Z"
# So does a word of these letters before punctuation that no piece joins to a letter.
_LETTERS, _PUNCTUATION = "A-Za-zÀ-ÖØ-öø-ÿ", ".,!?;:)"
# How a byte-level BPE parts a text before it merges bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_FIRST = " x"
_KNOWN_CHUNKS = 400_000
_SLICE_BYTES = 1 << 19
# A block of the index ends when it has so many links of a document with a pair, or so many documents.
_BLOCK_LINKS, BLOCK_DOCS = 1_500_000, 1 << 15
_PLACES = np.int64(1 << 16)


class Aligner:
    """Chunks of text aligned between a byte-level BPE (``first``) and a sentencepiece model (``second``)."""

    def __init__(self, first: str, second: str):
        import sentencepiece
        import tiktoken

        with open(first, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {t["content"] for t in tokenizer["added_tokens"]}
        vocabulary = {token: i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
        alphabet = {letter: byte for byte, letter in byte_alphabet().items()}
        size = max(vocabulary.values()) + 1
        self._a_bytes = [b""] * size
        for token, i in vocabulary.items():
            self._a_bytes[i] = bytes(map(alphabet.__getitem__, token))
        # ids are in the order of the merges, so they are the ranks that tiktoken, the fastest of the BPE libraries, merges by
        self._a = tiktoken.Encoding("first", pat_str=_PARTS, mergeable_ranks={t: i for i, t in enumerate(self._a_bytes) if t}, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=second)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else b"" if self._b.is_control(i) or self._b.is_unknown(i)
                         else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = np.array(list(map(len, self._a_bytes))), np.array(list(map(len, self._b_bytes)))
        joined = {y for p in pieces for x, y in zip(p, p[1:]) if x.isalpha()}
        after = re.escape("".join(c for c in _PUNCTUATION if c not in joined))
        self._chunks = re.compile(f"[ \\n][{_LETTERS}]+(?=[ \\n{after}]|\\Z)|{_CHUNK}")
        # What a group's text holds for each id: inside the group, then at the end of its side.
        self._written = [f"{i}{end}" for end in ",|" for i in range(size)] + [f"{i}{end}" for end in ",;" for i in range(len(pieces))]
        self._b_written = 2 * size
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._groups: list[str] = []
        self._counts = np.zeros((0, 5), dtype=np.int64)  # tokens of each side, groups, links, whether both sides give the text back
        self._ends = np.zeros(1, dtype=np.int64)
        self._pairs = np.zeros(0, dtype=np.int64)  # first id * 2**20 + second id
        self._times = np.zeros(0, dtype=np.int64)

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of both sides for a text that starts like a chunk, and whether they give it back."""
        text = _FIRST + text
        sides = [self._a.encode_ordinary(text), self._b.encode(text[1:])]
        plain = text.encode()
        right = all(b"".join(map(table.__getitem__, ids)) == plain for ids, table in zip(sides, (self._a_bytes, self._b_bytes)))
        a, b = (np.array(ids, dtype=np.int64) for ids in sides)
        if not right:
            return a[:0], b[:0], False
        return a[np.cumsum(self._a_sizes[a]) > len(_FIRST)], b[np.cumsum(self._b_sizes[b]) > len(_FIRST)], True

    def _learn(self, chunks: list[str]) -> None:
        """Align new chunks, in one text where both tokenizers give it back, else each one apart."""
        a, b, right = self._encode("".join(chunks))
        if right or len(chunks) == 1:
            return self._add(chunks, a, b, right)
        if len(chunks) > 8:
            middle = len(chunks) // 2
            self._learn(chunks[:middle])
            return self._learn(chunks[middle:])
        for chunk in chunks:
            self._add([chunk], *self._encode(chunk))

    def _add(self, chunks: list[str], a: np.ndarray, b: np.ndarray, right: bool) -> None:
        n = len(chunks)
        if not right:
            self._groups += [""] * n
            self._counts = np.concatenate([self._counts, np.zeros((n, 5), dtype=np.int64)])
            self._ends = np.concatenate([self._ends, np.full(n, self._ends[-1])])
            return
        ends = np.cumsum([len(c.encode()) for c in chunks])
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_count, b_count = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        a_before, b_before = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
        chunk = np.searchsorted(ends, cuts)  # of each group

        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = a + (len(self._a_bytes) * np.isin(a_ends, cuts, assume_unique=True))
        order[np.arange(len(b)) + (a_before + a_count)[b_group]] = self._b_written + b + (len(self._b_bytes) * np.isin(b_ends, cuts, assume_unique=True))
        words = list(map(self._written.__getitem__, order.tolist()))
        upto = np.cumsum(np.bincount(chunk, weights=a_count + b_count, minlength=n).astype(np.int64)).tolist()
        self._groups += ["".join(words[x:y]) for x, y in zip([0, *upto], upto)]

        owner, pairs, times = self._links(a, b, a_group, b_group, a_count, b_count, a_before, b_before, chunk)
        sums = [np.bincount(chunk, weights=x, minlength=n) for x in (a_count, b_count, np.ones(len(cuts)), a_count * b_count)]
        counts = np.stack([*sums, np.ones(n)], axis=1).astype(np.int64)
        self._counts = np.concatenate([self._counts, counts])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.bincount(owner, minlength=n))])
        self._pairs, self._times = np.concatenate([self._pairs, pairs]), np.concatenate([self._times, times])

    @staticmethod
    def _links(a, b, a_group, b_group, a_count, b_count, a_before, b_before, chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of every chunk, how often each is linked, and the chunk, in order of chunks.

        An id that a group repeats is paired once, so that long runs of one character stay short.
        """
        sides = []
        for ids, group in ((a, a_group), (b, b_group)):
            keys, times = np.unique(group << 20 | ids, return_counts=True)
            sides.append((keys >> 20, keys & (1 << 20) - 1, times))
        (left, a_ids, a_times), (right, b_ids, b_times) = sides
        partners = np.bincount(right, minlength=len(a_count))
        first = np.cumsum(partners) - partners
        repeat = partners[left]
        i = np.repeat(np.arange(len(left)), repeat)
        j = np.arange(len(i)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first[left][i]
        return _summed(chunk[left][i], a_ids[i] << 20 | b_ids[j], a_times[i] * b_times[j])

    def _learn_new(self, chunks: Iterable[str]) -> None:
        """Align and number chunks, put in such an order that each one ends the tokens of the one before it."""
        words, others = [], []
        for c in chunks:
            (words if c[0] in " \n" and not c[-1].isspace() else others).append(c)
        start = len(self._groups)
        for at in range(0, len(words), 4096):
            self._learn(words[at:at + 4096])
        for c in others:
            self._learn([c])
        self._numbers.update(zip(words + others, itertools.count(start)))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text, then all its linked pairs: text, pair and number of links."""
        if len(self._numbers) > _KNOWN_CHUNKS:
            self._forget()
        split = [self._chunks.findall(" " + t) if t else [] for t in texts]
        self._learn_new(dict.fromkeys(c for own in split for c in own if c not in self._numbers))
        sizes = np.array(list(map(len, split)), dtype=np.int64)
        chunks = np.fromiter(map(self._numbers.__getitem__, itertools.chain.from_iterable(split)), dtype=np.int64, count=int(sizes.sum()))
        total = np.concatenate([np.zeros((1, 5), dtype=np.int64), np.cumsum(self._counts[chunks], axis=0)])
        upto = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(total[upto], axis=0)
        right = (counts[:, 4] == sizes) & (sizes > 0)
        counts[~right] = 0
        numbers, groups = chunks.tolist(), self._groups
        written = ["".join([groups[k] for k in numbers[x:y]])[:-1] if ok else "" for x, y, ok in zip(upto[:-1], upto[1:], right)]
        owner, own, times = _summed(np.repeat(np.arange(len(texts)), sizes), chunks, np.ones(len(chunks), dtype=np.int64))
        owner, own, times = owner[right[owner]], own[right[owner]], times[right[owner]]
        many = self._ends[own + 1] - self._ends[own]
        at = np.arange(int(many.sum())) + np.repeat(self._ends[own] - np.cumsum(many) + many, many)
        return counts[:, :4], written, *_summed(np.repeat(owner, many), self._pairs[at], self._times[at] * np.repeat(times, many))


def _summed(owner: np.ndarray, key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct (owner, key) in order, with the sum of its ``times``; keys are below 2**36."""
    both = owner << 36 | key
    order = np.argsort(both)
    both = both[order]
    firsts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else both
    return both[firsts] >> 36, both[firsts] & (1 << 36) - 1, np.add.reduceat(times[order], firsts) if len(both) else times


@functools.cache
def aligner(first: str, second: str) -> Aligner:
    """One aligner for each pair of vocabularies and process."""
    return Aligner(first, second)


def pack_bitmaps(owner: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """One compressed bitmap for each distinct ``owner``: its value, how many bits are set, and the bytes.

    Both inputs are sorted by owner, then place, without repeats; places are below 2**16. A bitmap is the list of
    its places in 16 bits each, or the plain bits up to its last place if that is shorter.
    """
    firsts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(firsts, len(owner)))
    last = places[firsts + counts - 1] if len(firsts) else places
    plain = (last >> 4) + 1
    dense = plain < counts
    sizes = np.where(dense, plain, counts)
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype="<u2")
    row = np.repeat(np.arange(len(firsts)), counts)
    start, thick = (ends - sizes)[row], dense[row]
    at = start + np.where(thick, places >> 4, np.arange(len(places)) - firsts[row])
    out[at[~thick]] = places[~thick]
    np.bitwise_or.at(out, at[thick], (1 << (places[thick] & 15)).astype("<u2"))
    offsets = np.concatenate([[0], ends * 2]).astype(np.int32)
    return owner[firsts], counts, pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def unpack_bitmaps(counts: np.ndarray, bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the place of every set bit of ``pack_bitmaps``."""
    offsets = np.frombuffer(bitmaps.buffers()[1], dtype=np.int32)[bitmaps.offset:bitmaps.offset + len(bitmaps) + 1]
    words = np.frombuffer(bitmaps.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]].view("<u2") if len(bitmaps) else np.zeros(0, dtype="<u2")
    sizes = np.diff(offsets) // 2
    row = np.repeat(np.arange(len(bitmaps)), sizes)
    thick = (sizes < counts)[row]
    slot = (np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[thick]
    bits = np.flatnonzero(np.unpackbits(words[thick].view(np.uint8), bitorder="little"))
    return np.concatenate([row[~thick], row[thick][bits >> 4]]), np.concatenate([words[~thick].astype(np.int64), slot[bits >> 4] * 16 + (bits & 15)])


_INDEX = "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair long, plane int, n int, docs binary"
_FIELDS = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                     ("groups_sha256", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n", pa.int32()), ("docs", pa.binary())])


def _rows(**columns: object) -> pa.RecordBatch:
    """A batch of the index with these columns, and nulls in all others."""
    n = len(columns["block"])
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if isinstance(columns.get(f.name), pa.Array) else pa.array(columns[f.name], f.type)
                                       if f.name in columns else pa.nulls(n, f.type) for f in _FIELDS], schema=_FIELDS)


def _postings(block: int, owner: np.ndarray, pair: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bitmaps of a block: plane 0 has the documents that link a pair, plane k bit k - 1 of each one's further links."""
    order = np.argsort(pair << 16 | owner)
    owner, pair, more = owner[order], pair[order], times[order] - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        chosen = (more >> (plane - 1) & 1) == 1 if plane else slice(None)
        names, counts, bitmaps = pack_bitmaps(pair[chosen], owner[chosen])
        for at in range(0, len(names), 50_000):
            part = slice(at, at + 50_000)
            n = len(names[part])
            yield _rows(block=np.full(n, block), pair=names[part], plane=np.full(n, plane), n=counts[part], docs=bitmaps[part])


def build_index(docs: DataFrame, first: str, second: str, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Rows of two kinds: every document with its counts and the digest of its groups, and the bitmaps of every pair.

    Documents and bitmaps meet in ``block`` and ``place``. The rows must be written before use, since a task that
    is run again may deal documents to other blocks.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, block, docs_in, links = aligner(first, second), TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for large in slices(batch, "text", _SLICE_BYTES):
                for at in range(0, len(large), block_docs):
                    part = large.slice(at, block_docs)
                    if docs_in and docs_in + len(part) > block_docs or sum(len(x[0]) for x in links) > _BLOCK_LINKS:
                        yield from _postings(block, *map(np.concatenate, zip(*links)))
                        block, docs_in, links = block + 1, 0, []
                    counts, written, owner, pair, times = align.align(part.column("text").to_pylist())
                    digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                    yield _rows(block=np.full(len(part), block), place=np.arange(docs_in, docs_in + len(part)), doc_id=part.column("doc_id"),
                                n_a=counts[:, 0], n_b=counts[:, 1], n_groups=counts[:, 2], n_links=counts[:, 3], groups_sha256=digests)
                    links.append((owner + docs_in, pair, times))
                    docs_in += len(part)
        if links:
            yield from _postings(block, *map(np.concatenate, zip(*links)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """Per linked pair of ids (a_id, b_id): documents that link it, links in all, and whether no other pair of a_id is in more documents."""
    weight = F.col("n") * F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counted = index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("documents"), F.sum(weight).alias("links"))
    counted = counted.select("pair", F.shiftright("pair", 20).cast("int").alias("a_id"), F.col("pair").bitwiseAND((1 << 20) - 1).cast("int").alias("b_id"), "documents", "links")
    most = counted.groupBy("a_id").agg(F.max("documents").alias("most"))  # one row per id of a vocabulary
    return counted.join(F.broadcast(most), "a_id").select("pair", "a_id", "b_id", "documents", "links", (F.col("documents") == F.col("most")).alias("best"))


def return_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per block and place of the index: the sum of ``documents`` over all links, and how many links are the best of their first id."""
    postings = index.where("pair is not null").select("block", "pair", "plane", "n", "docs").join(pairs.select("pair", "documents", "best"), "pair")
    scored = postings.select("block", "plane", "n", "docs", "documents", "best").repartition("block")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            block, plane, n, documents, best = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "plane", "n", "documents", "best"))
            row, place = unpack_bitmaps(n, batch.column("docs"))
            blocks, number = np.unique(block, return_inverse=True)
            keys, slot = np.unique(number[row] * _PLACES + place, return_inverse=True)
            links = (1 << np.maximum(plane - 1, 0))[row]
            count_sum, n_best = np.zeros((2, len(keys)), dtype=np.int64)
            np.add.at(count_sum, slot, links * documents[row])
            np.add.at(n_best, slot, links * best[row])
            yield pa.RecordBatch.from_pydict({"block": blocks[keys // _PLACES], "place": (keys % _PLACES).astype(np.int32), "n_best": n_best, "count_sum": count_sum})

    parts = scored.mapInArrow(add, "block long, place int, n_best long, count_sum long")
    return parts.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokens(docs: DataFrame, first: str, second: str, block_docs: int = BLOCK_DOCS) -> tuple[DataFrame, DataFrame]:
    """Alignment of every document, and the table of linked pairs (``pair_counts``).

    Per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is in the most
    documents of all pairs of its first id), count_sum (over all links, the documents of its pair) and groups_sha256
    (the groups as ``a1,a2|b1;a3|b2``). The first tokenizer reads the text behind a space, which the second one adds.

    A null or empty text, and one that either tokenizer can't give back byte for byte, has no tokens: its numbers are 0
    and its digest is empty. Repeated rows count as documents of their own, a null doc_id stays null, other
    columns don't matter, and an empty table gives empty results.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    index = scratch.keep(build_index(docs, first, second, block_docs))
    pairs = scratch.keep(pair_counts(index))
    documents = index.where("place is not null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    scored = documents.join(return_scores(index, pairs), ["block", "place"], "left")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                         F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"), pairs.drop("pair")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents between the byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")[0]
