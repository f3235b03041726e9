"""Operators on document texts against plain Python versions. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakerefine.llm import decontaminate, jobs, mixing, quality, repeats, simhash, tokens

DOCS = "doc_id long, text string, source string, fp string, n int"  # the last two clash with inner names


def low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Alpha", "beta", "été", "ÉTÉ", "x1", "of", "the", "and", "\\", "."]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 12, 40, 90, 400, 6000)]
    texts = base + base[2:5] + [base[4] + " of", base[4].upper(), "", None, " \n\t", "one", "a\x00b c\u00a0d"]
    made = [(i * 3, t, ["web", "news", None][i % 3], "?", i) for i, t in enumerate(texts)]
    return made + [made[3], (None, base[3], "web", None, None), (9, "another text under a used id", "web", "", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows):
    got = simhash.simhash_groups(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"]) for r in got) == sorted(
        (str(r[0]), f"{simhash_by_hand(r[1]):016x}") for r in rows)
    group = {}
    for r in got:
        group.setdefault(r["fingerprint"], set()).add(r["component_id"])
    assert all(len(g) == 1 for g in group.values())


@pytest.mark.parametrize("long_list", [64, 1])
def test_links_within_two_bits_only(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(1)
    values = {0, 3, 7, (1 << 64) - 1}
    for _ in range(12):
        v = rng.getrandbits(64)
        values |= {v} | {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 2, 3, 4)}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    from lakerefine.operators.linking import connected_labels
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    got = {r["node"]: r["label"] for r in connected_labels(
        prints.withColumnRenamed("fp", "node"), simhash.link_fingerprints(prints)).collect()}
    want = {v: v for v in values}
    for _ in values:
        for a in values:
            want[a] = min(want[b] for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert got == want


def test_near_copies_leave_one_row(docs):
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    groups = simhash.simhash_groups(docs)
    # Id 9 stands for two different texts, so it names two groups.
    assert kept.count() == groups.select("component_id").distinct().count() + 1


@pytest.mark.parametrize("most, section", [(200_000, 1000), (20, 7)])
def test_passages_match_a_word_by_word_search(spark, docs, rows, monkeypatch, most, section):
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", most)
    monkeypatch.setattr(decontaminate, "_SECTION", section)
    bench = [(1, " ".join(low(rows[4][1]).split()[20:60]), "?"), (2, "One", "?"), (2, rows[1][1], "?"), (3, None, "?"),
             (None, "été x1", "?"), (5, "not there at all", "?")]
    found = decontaminate.find_passages(docs, spark.createDataFrame(bench, "item_id long, text string, doc_id string"))
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text, _ in bench:
        words = cut.findall(low(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update(set() if item is None else {str(item)})
    want = []
    for doc_id, text, *_ in rows:
        words, hit, items = cut.findall(low(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(words[i:i + size])]
        want.append((str(doc_id), len(words), len(hit), tuple(sorted(items))))
    assert found.columns == [*docs.columns, "found"]
    assert sorted((str(r["doc_id"]), r["found"]["n_words"], r["found"]["n_hit"], tuple(r["found"]["items"]))
                  for r in found.collect()) == sorted(want)
    assert decontaminate.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).where(
        "found.n_hit > 0").count() == 0


def test_small_benchmarks_make_small_plans(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame([(7, "two three")], "item_id long, text string"))
    assert [(r.found.n_hit, r.found["items"]) for r in found.orderBy("doc_id").collect()] == [(2, ["7"]), (0, [])]
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_passages_in_greek_capitals(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒ")], "doc_id long, text string")
    found = decontaminate.find_passages(docs, spark.createDataFrame([(1, "ΟΔΟΣ")], "item_id long, text string"))
    assert found.first()["found"]["n_hit"] == 1


def test_mix_meets_targets_and_repeats(docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).cache()
    mixed = mixing.mix_sources(sized, "size").collect()
    assert len(mixed) == docs.count()
    taken, total = {}, sum(r["size"] for r in mixed)
    for r in mixed:
        taken.setdefault(r["source"], [0, r["target"], r["source_size"]])[0] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(t == int(target) and target <= 2 * size for t, target, size in taken.values())
    assert abs(sum(target for _, target, _ in taken.values()) - 1.5 * total) < 1e-6
    again = mixing.mix_sources(sized.repartition(7), "size").collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_mixed_documents_are_whole(docs, rows):
    whole = mixing.mixed_documents(docs)
    assert whole.columns == docs.columns
    got, given = Counter(map(tuple, whole.collect())), Counter(rows)
    assert set(got) <= set(given) and all(n <= 2 * given[row] for row, n in got.items())
    size = {row: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in given}
    for r in mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text"))), "size").select(
            "source", "target").distinct().collect():
        of_source = [row for row in given if row[2] == r["source"]]
        taken = sum(size[row] * got[row] for row in of_source)
        assert abs(taken - r["target"]) <= max(size[row] * given[row] for row in of_source) / 2 + 1


def test_weights_go_by_source_name(spark):
    """Six equal sources: weights 3, 1, 2 in turn, null last; none above twice its size."""
    sources = ["a", "B", "\u00e9", "b", None, "c"]
    docs = spark.createDataFrame([(i, sources[i % 6], 10, 0.0, 1, "") for i in range(600)],
                                 "doc_id long, source string, size long, target double, key int, source_size string")
    got = {r["source"]: r["target"] for r in mixing.mix_sources(docs, "size").select("source", "target").distinct()
           .collect()}
    weights = {"B": 3, "a": 1, "b": 2, "c": 3, "\u00e9": 1, None: 2}
    # 9000 to share; both sources of weight 3 are capped at 2000, the rest gets 5000 by weight 1, 2, 1, 2
    assert got == {s: pytest.approx(2000 if w == 3 else 5000 * w / 6) for s, w in weights.items()}
    mixed = mixing.mix_sources(docs, "size").groupBy("source").agg(F.sum("taken").alias("n"))
    assert {r["source"]: r["n"] for r in mixed.collect()} == {s: int(t) for s, t in got.items()}


def test_texts_encode_as_the_tokenizer_does():
    from tokenizers import Tokenizer
    # Made-up texts: marks inside texts, letters that become marks, punctuation in and after words.
    texts = ["x <|endoftext|> y<|endoftext|>.", "it's. 'S' don't!! a\u2026. \u0130. 12.5, --", "", " \t a b.", None,
             "e\u0301. \u226e. \u0958. ok' 's'. <|endoftext|", "a\r\n\x85.x !?", "plain words, plain. words"]
    with open(jobs.default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json)
    whole = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<i4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole
    assert [encoder.encode([t])[0] for t in reversed(texts)] == whole[::-1]


def test_token_files_round_trip(spark, docs, rows, workdir):
    from tokenizers import Tokenizer
    tokens.write_tokens(docs, workdir + "/ids", jobs.default_tokenizer())
    got = tokens.read_tokens(spark, workdir + "/ids")
    sums = {r["start"]: r["ids_crc32"] for r in tokens.with_checksums(got).collect()}
    got = sorted(got.collect(), key=lambda r: r["start"])
    tokenizer, place = Tokenizer.from_file(jobs.default_tokenizer()), 0
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    for r in got:
        assert r["start"] == place and r["ids"] in texts[r["doc_id"]] and r["n_tokens"] == len(r["ids"])
        assert sums[place] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        place += r["n_tokens"]


def test_quality_is_learned_and_odd_labels_are_harmless(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["some", "plain", "words", "here."], k=30)) for _ in range(60)]
    junk = [" | ".join(rng.choices(["AAA!!", "###", "$$"], k=30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + junk)) + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    model = quality.fit_on_labels(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] < 60) for r in scored if r["doc_id"] is not None)
    assert all(0 <= r["s"] <= 1 for r in scored)
    assert quality.fit_on_labels(docs, labels.limit(0)).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def kept_by_hand(rows):
    seen, kept = set(), []
    for doc_id, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            gone |= set(range(i, i + 100)) if data[i:i + 100] in seen else set()
            seen.add(data[i:i + 100])
        kept.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone)))
    return kept


@pytest.mark.parametrize("crowd", [10_000, 1])
def test_only_first_passages_stay(spark, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    unique = [r for r in {r[0]: r for r in rows if r[0] is not None}.values()]
    unique += [(1000 + i, f"{i} lead {rows[3][1][i:]} tail {i}", "web", "", 0) for i in range(6)]
    line = " This line is common to many texts that share nothing else. "  # too short to repeat on its own
    unique += [(2000 + i, f"{i * i:060d}{line}{i % 9:060d}", "web", "", 0) for i in range(60)]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(unique, DOCS)).collect()}
    for doc_id, kept in kept_by_hand(sorted(unique, key=lambda r: r[0])):
        assert got[doc_id]["kept"] == kept
    assert all(got[r[0]]["n_bytes"] == len((r[1] or "").encode()) for r in unique)


def test_equal_rows_leave_one_text(spark, docs, rows):
    got = repeats.remove_repeats(docs).collect()
    want = kept_by_hand(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0,
                                                    hashlib.sha256((r[1] or "").encode()).hexdigest())))
    assert sorted((str(r["doc_id"]), r["kept"]) for r in got) == sorted((str(i), kept) for i, kept in want)
    text = rows[3][1]
    twice = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string"))
    assert sorted(bytes(r["kept"]) for r in twice.collect()) == [b"", text.encode()]


def test_repeats_far_into_a_long_text(spark):
    passage = " ".join(f"word{i * i}" for i in range(60))
    lead = " ".join(map(str, range(1_000_000, 3_200_000)))  # over 16 MiB without a repeat
    got = repeats.remove_repeats(spark.createDataFrame([(1, passage), (2, f"{lead}|{passage}|")], "doc_id long, text string"))
    assert {r["doc_id"]: bytes(r["kept"]) for r in got.collect()} == {1: passage.encode(), 2: f"{lead}||".encode()}


def test_maximal_repeats_are_complete():
    for seed in range(60):
        rng = random.Random(seed)
        pieces = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 25))) for _ in range(rng.randint(1, 8))]
        found = repeats.maximal_repeats(pieces, np.arange(len(pieces)), 3)
        places = {}
        for i, p in enumerate(pieces):
            for a in range(len(p)):
                for b in range(a + 3, len(p) + 1):
                    places.setdefault(p[a:b], set()).add((i, a))
        want = {w: at for w, at in places.items() if len(at) > 1
                and len({pieces[i][a - 1] if a else (i, a) for i, a in at}) > 1
                and len({pieces[i][a + len(w)] if a + len(w) < len(pieces[i]) else (i, a) for i, a in at}) > 1}
        assert want == {
            pieces[found.piece[a]][found.offset[a]:found.offset[a] + n]:
            {(int(found.piece[k]), int(found.offset[k])) for k in range(a, b)} for a, b, n in found.ranges}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert simhash.simhash_groups(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
