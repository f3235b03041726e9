"""Periodic runs against a search of every period at every place. All texts are made up for the tests."""

import hashlib
import random
import re


from lakerefine.llm import jobs, periodic


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_texts():
    rng = random.Random(3)
    texts = ["", " \n ", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b c " * 3 + "a b", None,
             "x " + "a a a a a a b " * 30, "é è " * 9, ("a b " * 8 + "c ") * 5]
    for size in (2, 3, 30, 5000):
        for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 100, 130):
            unit = [str(rng.randrange(size)) for _ in range(period)]
            body = (unit * 9)[:int(period * rng.choice([3.9, 4, 4.5, 8.2]))]
            around = [str(rng.randrange(size)) for _ in range(40)]
            texts.append(" ".join(around[:rng.randrange(40)] + body + around[rng.randrange(40):]))
    # a long period whose unit itself holds long stretches of a short one
    unit = ["a"] * 40 + ["b"] + ["c", "d"] * 30 + ["e"]
    return texts + [" ".join(unit * 5), " ".join(rng.choices("ab", k=3000))]


def test_runs_match_a_full_search():
    texts = repeating_texts()
    found = list(periodic.runs_and_rest([(t or "").encode() for t in texts]))
    for text, (runs, rest) in zip(texts, found):
        words = (text or "").encode().split()
        assert runs == runs_by_hand(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert rest == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_are_searched_alike_in_any_company(monkeypatch):
    texts = [(t or "").encode() for t in repeating_texts()]
    together = list(periodic.runs_and_rest(texts))
    monkeypatch.setattr(periodic, "_BYTES_AT_ONCE", 1)
    assert list(periodic.runs_and_rest(texts)) == together


def test_marks_are_the_same_in_equal_passages():
    """The property the search rests on: whether a position is marked depends only on the words near it."""
    import numpy as np
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 50, 400)
    words = np.concatenate([passage, rng.integers(0, 50, 77), passage]).astype(np.uint64)
    hashes = words * np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2, 4):
        hashes = periodic._mixed(hashes, np.roll(hashes, -step))
    marks = periodic._synchronised(hashes, 8, np.zeros(len(words), bool))
    first, again = marks[marks < 384], marks[(marks >= 477) & (marks < 861)] - 477
    assert len(first) and first.tolist() == again.tolist()


def test_documents(spark):
    texts = repeating_texts()
    rows = [(i, t, "web", "clash") for i, t in enumerate(texts)] + [(1, texts[5], None, None), (None, texts[8], "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, periodic string")
    marked = periodic.mark_runs(docs)
    assert marked.columns == docs.columns and marked.count() == len(rows)
    got = {(r["doc_id"], r["n_runs"]): r for r in jobs.run_digests(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words)
        r = got[doc_id, len(runs)]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"]) == best
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert r["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert jobs.run_digests(docs.limit(0)).count() == 0
