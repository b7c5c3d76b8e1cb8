"""Spelling variants: words of a vocabulary that differ by one letter, each with the common form it probably stands for.

Near words are found by composing finite-state machines: an acceptor of the vocabulary, a transducer that inserts,
deletes or replaces one character, and the acceptor again. A path through all three reads one word and writes another.
The acceptor is minimal, so what follows an edit is compared once for all words that end alike.

The machine is split by the state in which its work begins. Two near words agree before or after the middle of the
longer one, so that each part of the machine only holds words with one half in common, and the edit lies in the other
half. A part with too many words, or with long halves, is split again at the middle of what is left.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch
from quarry.llm.wordhash import slices
from quarry.sources.tables import read_table

LEAST_LENGTH, LEAST_COUNT = 6, 5
# How many times as common as a word its form must be.
FORM_RATIO = 5
# One in so many word occurrences loses a letter, chosen by a hash, which gives every corpus known variants.
DROP_EVERY = 199
# A part of the machine with more words, or more letters where the edit can be, is split again.
PART_WORDS, PART_LETTERS = 20_000, 32
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_SLICE_BYTES = 1 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in all texts (runs of Latin letters, A-Z in lower case).

    An occurrence whose hash with the doc_id (nothing for null) is a multiple of DROP_EVERY loses one letter. Rows
    count each for itself, repeated ones too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                total: Counter[str] = Counter()
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    if not text:
                        continue
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    own = Counter(_RUN.findall(text.encode().lower().decode()))  # lower() of bytes only changes A-Z
                    for word in [w for w in own if not zlib.crc32(w.encode(), start) % DROP_EVERY]:
                        at = zlib.crc32(word.encode(), start) % len(word)
                        total[word[:at] + word[at + 1:]] += own.pop(word)
                    total.update(own)
                words = [w for w in total if len(w) >= LEAST_LENGTH]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([total[w] for w in words], pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal deterministic acceptor of sorted, distinct strings. A state is a number, 0 is the start."""

    def __init__(self, strings: Iterable[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [False]
        self._known: dict[tuple, int] = {}
        path, last = [0], ""
        for string in strings:
            shared = next((i for i, (x, y) in enumerate(zip(last, string)) if x != y), min(len(last), len(string)))
            self._merge(path, last, shared)
            for letter in string[shared:]:
                self.arcs.append({})
                self.final.append(False)
                self.arcs[path[-1]][letter] = len(self.arcs) - 1
                path.append(len(self.arcs) - 1)
            self.final[path[-1]] = True
            last = string
        self._merge(path, last, 0)
        self._endings: dict[tuple[int, int], list[str]] = {}

    def _merge(self, path: list[int], last: str, keep: int) -> None:
        """Replace the states below ``keep`` letters of the last string by equal ones that are known."""
        while len(path) > keep + 1:
            state = path.pop()
            known = self._known.setdefault((self.final[state], *self.arcs[state].items()), state)
            self.arcs[path[-1]][last[len(path) - 1]] = known

    def common(self, one: int, two: int) -> list[str]:
        """All strings that lead from both states to an end."""
        key = (one, two) if one <= two else (two, one)
        known = self._endings.get(key)
        if known is None:
            ways, others = self.arcs[one], self.arcs[two]
            known = [""] if self.final[one] and self.final[two] else []
            known += [letter + rest for letter in ways.keys() & others.keys() for rest in self.common(ways[letter], others[letter])]
            self._endings[key] = known
        return known

    def one_edit_pairs(self, after: str) -> Iterator[tuple[str, str]]:
        """Pairs of accepted strings, each pair once, of which the second comes from the first by replacing or inserting a character.

        A character that is inserted next to equal ones stands behind them, where ``after`` follows every string.
        """
        follows = after[:1]
        stack = [(0, "")]
        while stack:
            state, read = stack.pop()
            ways = sorted(self.arcs[state].items())
            for (x, left), (y, right) in itertools.combinations(ways, 2):
                for rest in self.common(left, right):
                    yield read + x + rest, read + y + rest
            for letter, to in ways:
                for rest in self.common(state, to):
                    if (rest[:1] or follows) != letter:
                        yield read + rest, read + letter + rest
                stack.append((to, read + letter))


def _split(words: DataFrame) -> DataFrame:
    """Deal rows (left, gap, right, longer) to parts: the half of the gap without the edit joins ``left`` or ``right``.

    ``longer`` is the length of the longer word of a pair, which tells where the middle is.
    """
    size = F.col("longer") - F.length("left") - F.length("right")  # of the longer word's gap
    first = F.floor(size / 2).cast("int")
    rest = F.length("gap") - size + first  # letters of this word's gap before what both have after the middle
    cut = lambda at: (F.substring("gap", F.lit(1), at), F.substring("gap", at + 1, F.length("gap")))
    (before, gap), (other_gap, after) = cut(first), cut(rest)
    late = F.struct(F.concat("left", before).alias("left"), gap.alias("gap"), "right")
    early = F.struct("left", other_gap.alias("gap"), F.concat(after, "right").alias("right"))
    return words.select("longer", F.explode(F.array(late, early)).alias("p")).select("longer", "p.*")


def near_pairs(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs (a, b) of distinct strings in ``word`` that differ by one inserted, deleted or replaced code point, both ways round."""
    scratch = Scratch(words.sparkSession, "near-words")
    key = ["longer", "left", "right"]
    gap = F.col("longer") - F.length("left") - F.length("right")
    waiting = _split(words.select(F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"),
                                  F.lit("").alias("left"), F.col("word").alias("gap"), F.lit("").alias("right")))
    ready = []
    while True:
        waiting = scratch.keep(waiting)
        # the words of a part with a gap of one character are no more than there are characters
        large = scratch.keep(waiting.groupBy(*key).count().where(gap > 1).where((F.col("count") > part_words) | (F.col("count") > 1) & (gap > PART_LETTERS)).select(*key))
        if large.isEmpty():
            break
        ready.append(waiting.join(large, key, "left_anti").select(*key, "gap"))
        waiting = _split(waiting.join(large, key, "left_semi"))
    dealt = reduce(DataFrame.unionByName, ready, waiting.select(*key, "gap")).repartition(*key).sortWithinPartitions(*key, "gap")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*key, "gap"))))
        found: list[tuple[str, str]] = []
        for (longer, left, right), part in itertools.groupby(rows, key=lambda row: row[:3]):
            gaps = [row[3] for row in part]
            if len(gaps) < 2:
                continue
            size = longer - len(left) - len(right)
            for a, b in Acceptor(gaps).one_edit_pairs(right):
                if len(b) == size:  # two of the shorter words are a pair of the part where they are the longer ones
                    found.append((left + a + right, left + b + right))
                if len(found) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in zip(*found)], names=["a", "b"])
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in zip(*found)], names=["a", "b"])

    pairs = dealt.mapInArrow(compose, "a string, b string")
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """word and root: the last word reached from each row (word, form) by following forms. Each step doubles the distance."""
    current = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = current.join(current.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next is not null").isEmpty():
            return current
        current = scratch.keep(further.select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Per row of ``words`` (word, n; distinct words): form, root, n, n_near and form_n.

    n_near counts the words one edit away. The most frequent of them (of equal ones the first in code-point order) is
    the word's form if it is at least FORM_RATIO times as frequent; else form and form_n are null. The root is found by
    following forms to the last, and is the word itself if it has none. An empty table gives an empty result.
    """
    scratch = Scratch(words.sparkSession, "variants")
    words = scratch.keep(words.select("word", "n"))
    near = near_pairs(words, part_words).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word"))).alias("best"))
    counted = words.join(best, "word", "left").withColumn("form_n", -F.col("best.n"))
    common = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = scratch.keep(counted.select("word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                         F.when(common, F.col("form_n")).alias("form_n")))
    return (formed.join(_roots(formed.where("form is not null"), scratch), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among all words of at least LEAST_LENGTH letters that occur LEAST_COUNT times in the documents."""
    words = count_words(read_table(spark, tables_dir, "documents")).where(F.col("n") >= LEAST_COUNT)
    return group_variants(words)
