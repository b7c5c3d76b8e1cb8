"""Secrets, personal data, language, quality and neighbours. All credentials and identifiers are made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from quarry.llm import language_id
from quarry.llm.language_id import fit_trigrams, identify_languages, known_languages
from quarry.llm.neighbours import nearest
from quarry.llm.personal_data import discovered, find_personal_data, identifiers, luhn, mentions
from quarry.llm.quality import score_quality, train_scorer
from quarry.llm.secret_scan import CharacterNetwork, candidates, find_secrets, labelled_examples, secrets, train_network
from quarry.llm.spans import Cover
from quarry.llm.storage import Scratch
from tests.llm import corpus

PIECES = ["token", "=", ":", " ", "a1", "@", "b.c", "_", "+", "1", "2.3", "44.", "5.6.7.8", "-", "(", "0123456789", "secret",
          "AKIA", "F00D" * 5, "deadbeef", "é", '"', "\n", "x@y.z", "ſecret", "TOKEN"]


def test_secret_forms_match_plain_patterns():
    names = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choice(PIECES) for _ in range(r.randint(1, 18)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(secrets(text)) == sorted(want), text


def test_identifier_forms_match_plain_patterns():
    r = random.Random(2)
    for _ in range(5000):
        text = "".join(r.choice(PIECES) for _ in range(r.randint(1, 18)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        digits = [(m, re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        want += [("card", *m.span()) for m, d in digits if 14 <= len(d) <= 19 and luhn(d)]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert sorted(identifiers(text)) == sorted(want), text
    assert luhn("4539578763621486") and not luhn("4539578763621487")


def test_context_finds_identifiers_of_other_forms(spark):
    """Strings behind words that mostly precede known identifiers are found; those behind other words aren't."""
    data = [(i, f"please call +1 555 010 {1000 + i} now", None, None, None) for i in range(12)]
    data += [(50, "please call 555-010-77 now", None, None, None), (51, "again 555-010-77, order 12345678 and 99", None, None, None), (52, None, None, None, None)]
    got = {r.doc_id: r for r in find_personal_data(corpus.frame(spark, data)).collect()}
    assert len(got) == 15 and got[3].n_phone == 1 and got[3].spans == "phone:12:27"
    assert got[50].spans == "found:12:22" and got[51].spans == "found:6:16" and got[52].spans == ""


def test_findings_in_very_long_texts():
    """Made-up findings by the hundred thousand in one text, and strings of any length, are all compared or offered."""
    text = f"token = {'aB3' * 8} x9{'1234567890123456'} a@b.cc Zq7Zq7Zq7Zq7 " * 50_000
    known = secrets(text)
    assert len(known) == 100_000 and sum(1 for _ in candidates(text, known)) == 50_000
    assert sum(1 for _ in mentions(text, identifiers(text))) == 100_000
    assert [(a, b) for _, a, b, _ in mentions("id " + "7" * 150, [])] == [(3, 67), (67, 131), (131, 153)]
    spans = [("a", 5, 9), ("b", 0, 20), ("a", 30, 31)]
    for a in range(35):
        for b in range(a + 1, 36):
            assert Cover(spans).overlaps(a, b) == any(s < b and a < e for _, s, e in spans)


def test_context_finds_identifiers_in_groups(spark):
    """Made-up numbers written in groups are found whole behind words that precede known identifiers."""
    data = [(i, f"please call +1 555 010 {1000 + i} now", None, None, None) for i in range(40)]
    numbers = ["020 7946 0958", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "12345678 90"]
    data += [(50 + i, f"please call {n}, or come at 12:30", None, None, None) for i, n in enumerate(numbers)] + [(60, "order 020 7946 0959 came", None, None, None)]
    got = {r.doc_id: r.spans for r in find_personal_data(corpus.frame(spark, data)).collect()}
    assert [got[50 + i] for i in range(4)] == [f"found:12:{12 + len(n)}" for n in numbers] and got[60] == ""
    text = "1234 " * 100_000
    assert sum(b - a + 1 for _, a, b, _ in mentions(text, [])) == len(text)


def test_long_chains_of_patterns_are_followed(spark):
    """Each level's five made-up words are reached only through those of the level before."""
    pairs = [("call", f"seed{i}", "phone", False) for i in range(25)] + [("call", f"w0-{i}", None, False) for i in range(5)]
    for k in range(1, 6):
        for j in range(5):
            pairs += [(f"p{k}-{j}", w, None, False) for w in (*(f"w{k - 1}-{i}" for i in range(5)), f"w{k}-{j}")]
    found = discovered(spark.createDataFrame(pairs, "before string, word string, kind string, inner boolean"), Scratch(spark, "chains"))
    assert sorted(r.word for r in found.collect()) == [f"w{k}-{j}" for k in range(6) for j in range(5)]


def test_network_finds_secrets_without_a_name(spark):
    r = random.Random(3)

    def key() -> str:
        return "".join(r.choice("ABCDEFGHJKabcdefghjk0123456789") for _ in range(32))

    data = [(i, f'{corpus.prose(r, 5)} token = "{key()}" visit page{i}.of.example.com today', None, None, None) for i in range(400)]
    docs = corpus.frame(spark, data)
    network = train_network(docs)
    probe = corpus.frame(spark, [(1, f"here: {key()} it is", None, None, None), (2, "see page7.of.example.com today", None, None, None), (3, None, None, None, None),
                                 *[(i, f"see //hooks.example.com/services/T00000000/B00000000/{key()} it is", None, None, None) for i in range(10, 50)],
                                 (5, "see page7.of.example.com/page8.of.example.com/page9.of.example.com/page6.of.example.com today", None, None, None)])
    got = {x.doc_id: x.spans for x in find_secrets(probe, network).collect()}
    late = [got.pop(i) for i in range(10, 50)]  # keys at the end of long addresses
    assert got == {1: "model:6:38", 2: "", 3: "", 5: ""}
    assert late.count("model:4:85") >= 30
    assert find_secrets(docs.limit(0), None).collect() == [] and train_network(docs.limit(0)) is None


def test_threshold_keeps_the_recall():
    """Also where secrets are so few among similar strings that most of them get low probabilities."""
    r = np.random.default_rng(7)
    logits, labels = np.concatenate([r.normal(-0.5, 1, 4000), r.normal(0.5, 1, 50)]), np.repeat([0, 1], [4000, 50])
    network = CharacterNetwork.fresh()
    network.calibrate(logits, labels, 0.95, (4000, 50))
    found = network.scores(logits) >= network.threshold
    assert found[labels == 1].mean() >= 0.95 and abs(network.precision - labels[found].mean()) < 1e-9


def test_rare_secrets_are_all_learned_from(spark):
    """Made-up keys in one document of 500 still train the network, as all documents are searched for them."""
    r = random.Random(5)
    text = F.concat(F.lit("see page"), F.col("id").cast("string"), F.lit(".of.example.com today"))
    key = F.concat(F.lit(" token = "), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 15), F.lit("XYZ"))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 500 == r.randrange(500), F.concat(text, key)).otherwise(text).alias("text"))
    views, begins, labels, totals = labelled_examples(docs, 1000)
    assert np.bincount(labels).tolist() == [1000, 60] and len(views) == len(begins) == 1060 and totals == (30_000, 60)
    assert train_network(docs) is not None


def test_language_by_text_and_by_host(spark):
    """Texts decide where they can; a text of one word follows its host; texts without letters are unknown."""
    r = random.Random(4)
    words = {"aa": ["bado", "kilu", "mora", "tesa"], "bb": ["schwitz", "kruxt", "pfanz", "drumpf"]}
    data = [(i, " ".join(r.choice(words[lang]) for _ in range(r.randint(20, 60))), lang, f"host-{lang}", 0) for i in range(200) for lang in ("aa" if i % 2 else "bb",)]
    odd = [(900, "12 34 %%", "aa", "host-aa", 0), (901, None, "aa", None, 0), (902, "щука и кошка на окне " * 9, None, "host-aa", 0), (903, "oxo", None, "host-bb", 0)]
    docs = corpus.frame(spark, data + odd)
    model = fit_trigrams(docs, ["aa", "bb"])
    got = {x.doc_id: x for x in identify_languages(docs.withColumn("fit", F.lit(1)), ["doc_id"], model, ["aa", "bb"], {"host": F.col("source")}).collect()}
    assert all(got[d].language == lang for d, _, lang, *_ in data)
    assert [got[i].language for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].language == "bb"
    assert identify_languages(docs.limit(0), ["doc_id"], model, ["aa", "bb"], {}).collect() == []


def test_long_texts_are_scored_in_blocks():
    r = np.random.default_rng(0)
    model, codes = r.random((500, 700)).astype(np.float32), r.integers(0, 500, 9000)
    at = np.array([0, 0, 3, 3, 8000, 8001, 9000, 9000])
    plain = np.array([model[codes[a:b]].sum(axis=0, dtype=np.float64) for a, b in zip(at, at[1:])])
    assert np.allclose(language_id._sums(model, codes, at), plain)
    assert not language_id._sums(model, codes[:0], np.zeros(3, dtype=int)).any()


def test_rare_languages_are_known_and_kept(spark):
    """A made-up language with 8 of 12,000 texts is learned; one with a single text isn't, but its text is kept."""
    r = random.Random(8)
    rare = [(i, " ".join(r.choice(["schwitz", "kruxt", "pfanz", "drumpf"]) for _ in range(40)), "bb", "b", 0) for i in range(8)]
    other = [(20, "щука и кошка на окне " * 9, "cc", "c", 0), (21, "щука и кошка на окне " * 9, None, "c", 0), (22, "12 34", "cc", "c", 0)]
    common = spark.range(100, 12_100).select(F.col("id").alias("doc_id"), F.lit("bado kilu mora tesa " * 5).alias("text"), F.lit("aa").alias("lang"),
                                             F.lit("a").alias("source"), F.lit(0).cast("long").alias("n_chars"))
    docs = corpus.frame(spark, rare + other).unionByName(common)
    languages = known_languages(docs)
    assert languages == ["aa", "bb"]
    found = identify_languages(docs, ["doc_id"], fit_trigrams(docs, languages), languages, {"host": F.col("source")})
    assert {x.language for x in found.where("doc_id < 8").collect()} == {"bb"}
    kept = keep_known_languages(spark, docs, "")
    assert kept.count() == 12_009 and sorted(x.doc_id for x in kept.where("doc_id < 100").collect()) == [*range(8), 20]


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, train_scorer(docs, labels)).join(labels.select("doc_id", "quality"), "doc_id").where("held_out").toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95
    odd = score_quality(corpus.frame(spark, [(1, None, None, None, None), (None, "", None, None, None)]), None).collect()
    assert [x.score for x in odd] == [0.5, 0.5]


def test_neighbours_against_brute_force(spark):
    r = np.random.default_rng(6)
    centres = r.normal(size=(20, 24))
    vectors = [(i, (centres[i % 20] + 0.3 * r.normal(size=24)).tolist()) for i in range(3000)]
    vectors += [(i, vectors[40][1]) for i in range(4000, 4100)]  # one vector many times
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [1.0, None] * 12), (None, vectors[0][1]), (5400, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest(frame, F.col("vec_id") % 100 == 0).toPandas()
    ids, points = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    found = 0
    queries = ids[ids % 100 == 0]
    for q in queries:
        gaps = np.sqrt(((points - points[ids == q][0]) ** 2).sum(axis=1))
        best = np.lexsort((ids, gaps))
        best = best[ids[best] != q][:10]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, [gaps[ids == v][0] for v in own.vec_id], atol=1e-12)
        found += len(set(own.vec_id) & set(ids[best]))
    assert len(got) == 10 * len(queries) and found >= 0.95 * 10 * len(queries)
    assert got[got.query_id == 4000].vec_id.tolist()[:3] == [40, 4001, 4002]
    repeated = [(1, [1.0, 2.0])] * 12 + [(i, [1.0, 2.0]) for i in (2, 3, 4)]
    got = nearest(spark.createDataFrame(repeated, frame.schema), F.col("vec_id") == 1)
    assert [r.vec_id for r in got.orderBy("rank").collect()] == [2, 3, 4]
    assert nearest(frame.limit(0), F.lit(True)).collect() == []
