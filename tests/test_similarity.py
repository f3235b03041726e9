"""Error templates and similar customers against comparing everything. All messages and customers are made up."""

import datetime as dt
import random
from lakerefine.operators.templates import error_templates

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = "pipeline_name string, ts timestamp, run_id string, activity_run_id string, status string, error string"


def templates_by_hand(messages, least=10):
    now = {m: tuple("*" if any(c.isdigit() for c in w) else w for w in m.split()) for m in messages if m.split()}
    while True:
        sequences, starred = set(now.values()), {}
        for s in sequences:
            for i, word in enumerate(s):
                if len(s) > 1 and "Error" not in word:
                    starred.setdefault((i, s[:i] + s[i + 1:]), set()).add(s)
        places = {}
        for (i, _), variants in starred.items():
            if len(variants) >= least:
                for s in variants:
                    places.setdefault(s, set()).add(i)
        if not places:
            return {m: " ".join(s) for m, s in now.items()}
        now = {m: tuple("*" if i in places.get(s, ()) else w for i, w in enumerate(s)) for m, s in now.items()}


def test_messages_return_to_their_templates(spark):
    rng = random.Random(2)
    names = [f"{a}{b}" for a in "abcd" for b in "xyz"]
    messages = ["", " ", "lonely", "file 17 missing", "file  18\tmissing", "*  missing"]
    for _ in range(2000):
        messages.append(rng.choice([
            f"table {rng.choice(names)} is locked by {rng.choice(names)}", f"{rng.choice(names)}Error: no such column",
            f"copy {rng.choice(names[:9])} failed", f"step {rng.randrange(50)} of {rng.choice(names)} stopped"]))
    rows = [(rng.choice("pq"), NOW + dt.timedelta(minutes=i), str(i), None, "Failed", '{"message": "%s"}' % m.replace("\t", "\\t"))
            for i, m in enumerate(messages)]
    log = spark.createDataFrame(rows, LOG).repartition(7)
    got = {r["template"]: r for r in error_templates(log.where("pipeline_name = 'p'"), log.where("pipeline_name = 'q'")).collect()}
    expected = templates_by_hand(messages)
    assert set(got) == set(expected.values()) and {"table * is locked by *", "copy ax failed", "file * missing"} <= set(got)
    for template, r in got.items():
        mine = [i for i, m in enumerate(messages) if expected.get(m) == template]
        assert (r["failure_count"], r["message_count"], r["pipeline_count"]) == (
            len(mine), len({messages[i] for i in mine}), len({rows[i][0] for i in mine}))
    assert error_templates(log.limit(0), log.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def typo(rng, text):
    at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
    return text[:at] + ("" if kind == 0 else rng.choice("AÉ𝕏 1")) + text[at + (kind != 1):]


def made_contacts():
    rng = random.Random(7)
    base = [("ANN LEE", "12 OAK ST"), ("ANN LEE", "13 OAK ST"), ("BO", "X"), ("JÖRG 𝕏", "5 ELM RD APT 7"), ("ANNA LEE", "12 OAK ST")]
    made = set(base)
    for _ in range(300):
        name, address = rng.choice(base)
        for _ in range(rng.randrange(4)):
            name, address = (typo(rng, name), address) if rng.random() < 0.5 else (name, typo(rng, address))
        if len(name) > 1 and address:
            made.add((name, address))
    return sorted(made)


def similar_by_hand(contacts):
    digits = ["".join(c for c in address if c.isdigit()) for _, address in contacts]
    return {(a, b) for i, a in enumerate(contacts) for j, b in enumerate(contacts)
            if i < j and digits[i] == digits[j] and edits(a[0], b[0]) + edits(a[1], b[1]) <= 2}
