"""Repeated passages, benchmark leaks, source mix and token files against plain Python."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import elias_fano, token_files
from quarry.llm.decontamination import find_leaks
from quarry.llm.mixing import mix_sources
from quarry.llm.repeated_passages import remove_repeats
from quarry.llm.storage import Scratch
from quarry.llm.token_files import ChunkEncoder, Shard, read_digests, word_tokenizer, write_token_files
from tests.llm import corpus


def test_repeats_match_brute_force(spark):
    data = corpus.rows(4)
    split = [(d, (t or "").encode().split()) for d, t, *_ in data]
    starts: dict = {}
    for d, words in split:
        for i in range(len(words) - 49 if d is not None else 0):
            key = tuple(words[i:i + 50])
            starts[key] = min(starts.get(key, d), d)
    want = []
    for d, words in split:
        gone = {j for i in range(len(words) - 49 if d is not None else 0) if starts[tuple(words[i:i + 50])] < d for j in range(i, i + 50)}
        want.append((d is None, d or 0, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    got = remove_repeats(corpus.frame(spark, data).withColumn("row", F.lit(1))).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)
    assert sum(w[3] for w in want) > 500
    assert remove_repeats(corpus.frame(spark, [])).collect() == []


def test_leaks_match_brute_force(spark):
    data = corpus.rows(6)
    texts = [t.split() for _, t, *_ in data if t and len(t.split()) > 40]
    items = [(i, " ".join(w[5:5 + 8 + 3 * i])) for i, w in enumerate(texts[:12])] + [(90, None), (91, "too short"), (None, data[0][1]), (92, "never seen in any document at all")]

    def shingles(text):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    tests = [(i, shingles(t)) for i, t in items if i is not None]
    want = {(d, i) for d, t, *_ in data if d is not None for i, s in tests if s and len(s & shingles(t)) >= 0.8 * len(s) - 1e-9}
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(corpus.frame(spark, data).withColumn("shingle", F.lit(1)), frame).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 12
    assert find_leaks(corpus.frame(spark, []), frame).collect() == [] == find_leaks(corpus.frame(spark, data), frame.limit(0)).collect()


def test_mix_follows_weights_and_shares_shortages(spark):
    """Sibling c has too little even for four epochs: a and b, not the other domain, take over its share."""
    rows = [(i, dom, src, 10) for i, (dom, src) in enumerate([("x", "a")] * 300 + [("x", "b")] * 300 + [("x", "c")] * 5 + [("y", None)] * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, dom string, src string, tokens long")
    levels = {"dom": F.col("dom"), "src": F.col("src")}
    got = mix_sources(docs, levels, F.col("tokens"), {"dom": {"x": 0.6, "y": 0.4}, "src": {"a": 1.0, "b": 1.0, "c": 2.0, "": 1.0}}, budget=8000.0)
    assert got.columns == [*docs.columns, "mix_epoch"]
    held = {(r.dom, r.src): r.n for r in got.groupBy("dom", "src").agg(F.sum("tokens").alias("n")).collect()}
    assert held[("x", "c")] == 200 and held[("y", None)] == 3200
    assert held[("x", "a")] == held[("x", "b")] == 2300
    picked = [(r.doc_id, r.mix_epoch) for r in got.collect()]
    again = mix_sources(docs.repartition(5), levels, F.col("tokens"), {"dom": {"x": 0.6, "y": 0.4}, "src": {"a": 1.0, "b": 1.0, "c": 2.0, "": 1.0}}, budget=8000.0)
    assert len(picked) == len(set(picked)) and sorted(picked) == sorted((r.doc_id, r.mix_epoch) for r in again.collect())
    assert mix_sources(docs.limit(0), levels, F.col("tokens"), {}).collect() == []


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(1000)), [3, 900, 10**12, 10**12], np.cumsum(np.random.default_rng(2).integers(0, 9000, 3000)).tolist()])
def test_elias_fano_round_trip(values):
    coded = elias_fano.encode(np.array(values, dtype=np.int64))
    read = elias_fano.Sequence(coded)
    assert read.range(0, len(values)).tolist() == values and len(read) == len(values)
    assert all(read.select(i) == values[i] for i in range(0, len(values), 37))
    if len(values) == 3000:
        assert len(coded) < 3000 * 2.2


def test_token_files_round_trip(spark):
    data = corpus.rows(8) + [(500, "It's <|endoftext|> Ä don't é!? ÉTÉ_x ΑΣ. 12'34 a'S", "en", "a", 1)]
    scratch = Scratch(spark, "test-tokens")
    folder = scratch.path("corpus")
    manifest = scratch.keep(write_token_files(corpus.frame(spark, data), folder, word_tokenizer()))
    plain = ChunkEncoder(word_tokenizer()).tokenizer
    want = [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, *_ in data]
    got = sorted(read_digests(manifest, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in want if d is not None)) + [None]
    assert sorted((r.n_tokens, r.ids_crc32) for r in got) == sorted((len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for _, i in want)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    first = manifest.orderBy("shard").first()
    assert Shard(folder, first["name"]).document(0).tolist() == next(i for d, i in want if d == 0)
    assert os.path.basename(word_tokenizer()).endswith(".json")
    assert read_digests(scratch.keep(write_token_files(corpus.frame(spark, []), folder, word_tokenizer())), folder).collect() == []


def test_encoder_that_forgets_rare_chunks_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(token_files, "_KNOWN_CHUNKS", 40)
    encoder = ChunkEncoder(word_tokenizer())
    for block in range(12):
        texts = [f"The same words, Again. word{block}x{i} Größe{'ab' * i}, {chr(97 + block) * (i + 1)}!" for i in range(8)]
        ids, lengths = encoder.encode(texts)
        assert ids.tolist() == [i for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False) for i in e.ids]
        assert lengths.sum() == len(ids) and len(encoder._numbers) <= 40 + 8 * 6


def test_remembered_chunks_agree_with_the_tokenizer_for_all_scripts():
    r = random.Random(3)
    parts = ["a", "B", "é", "É", "İ", "ΟΔΟΣ", "ß", "ǅ", "é", "́", "中", "🙂", "’s", "'s", "'LL", "'", " ", " ", "\n", "\t", "\x85", "\xa0", "\x1c", "　",
             "1", "23", "²", "½", "!", ".,", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "\x00", "×", "ª", "\xad", "К"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(5000)]
    texts += ["".join(chr(r.choice([r.randint(0, 0x24F), r.randint(0, 0xD7FF), r.randint(32, 127)])) for _ in range(r.randint(1, 9))) for _ in range(3000)]
    encoder = ChunkEncoder(word_tokenizer())
    for text in ["TÜRKÇESİ, BİLGİ.", *texts]:
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
