"""Corpus operators on small made-up rows, against brute force, with null, empty, long and repeated rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from candlewright.llm import decontaminate, mixing, near_duplicates, personal_data, repeated_passages, secrets

DOCS = "doc_id long, text string, source string, n_chars long, Band string, row long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "ab"[i % 2], len(t or ""), "x", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(30, 200)) for _ in range(25)]
    copies = [base[0], base[0].upper(), base[1], *(" ".join(w if rng.random() > 0.02 else "new" for w in base[2].split()) for _ in range(15))]
    passage = prose(rng, 60)
    shared = [f"{prose(rng, 20)}. {passage}, {prose(rng, 30)}" for _ in range(4)]
    return base + copies + shared + [None, "", " . ", "one two", "One, two!", prose(rng, 6000), "É" * 3, "same " * 300]


def classes(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_classes_equal_brute_force(spark, texts):
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(t)) else Counter() for t in texts]
    alike = lambda a, b: (a & b).total() >= 0.8 * (a | b).total() > 0
    want = classes(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if alike(bags[i], bags[j])])
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(want))
    again = near_duplicates.drop_near_duplicates(docs.unionByName(docs.where("doc_id in (0, 20)")))
    assert again.columns == docs.columns
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(set(want))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_edited_copies_meet_through_their_original(spark):
    """Made-up texts: 1,000 copies at about 0.85 to one original and 0.73 to one another; and a pair among pages of one template."""
    rng = random.Random(8)
    original = prose(rng, 300).split()
    copies = []
    for i in range(1000):
        copy = list(original)
        for at in range(5 + i % 20, 300, 60):
            copy[at] = f"edit{i}x{at}"
        copies.append(" ".join(copy))
    template = prose(rng, 240)
    pages = [f"{template} {prose(rng, 50)}" for _ in range(300)]
    twin = pages[150].rsplit(" ", 12)[0] + " " + prose(rng, 12)
    texts = copies[:500] + [" ".join(original)] + copies[500:] + pages + [twin]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert {found[i] for i in range(1001)} == {0}
    assert {i: c for i, c in found.items() if i > 1000 and c != i} == {1301: 1151}


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    keys = np.arange(1, 41, dtype=np.uint64)
    a, b = np.full(40, 1.5), np.r_[np.full(20, 1.5), np.full(20, 0.5)]
    drawn = near_duplicates.dart_signatures(np.r_[keys, keys], np.r_[a, b], np.repeat([0, 1], 40), 2, 4096)
    assert abs((drawn[0] == drawn[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


@pytest.mark.parametrize("index_bytes", [1 << 20, 0])
def test_benchmark_hits_equal_brute_force(spark, texts, index_bytes):
    items = [(1, texts[3]), (2, " ".join(texts[4].split()[5:17])), (3, "one two"), (3, "one two"), (4, None), (None, " ".join(texts[5].split()[:10])), (5, "")]
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    want = []
    for i, text in enumerate(texts):
        w, hit, met = words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    met |= {str(n) for n in names if n is not None}
        want.append((i, len(w), len(hit), sorted(met)))
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_text(docs, benchmark, index_bytes).collect()
    assert sorted((r["doc_id"], r["n_words"], sum(h["end"] - h["start"] for h in r["hits"]), r["items"]) for r in got) == want
    clean = decontaminate.drop_contaminated(docs, benchmark, index_bytes)
    assert sorted(r["doc_id"] for r in clean.collect()) == [i for i, _, hit, _ in want if not hit]
    assert decontaminate.find_benchmark_text(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def repeated_words(texts):
    """Every word (text, position) in fifty words that another text holds as well."""
    seen = {}
    for i, text in enumerate(texts):
        w = words(text)
        for at in range(len(w) - 49):
            seen.setdefault(tuple(w[at : at + 50]), []).append((i, at))
    return {(i, p) for places in seen.values() if len({i for i, _ in places}) > 1 for i, at in places for p in range(at, at + 50)}


def test_repeated_passages_equal_brute_force(spark, texts):
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], p) for r in found for p in range(r["start"], r["end"])} == repeated_words(texts)
    assert Counter(r["passage_id"] for r in found if r["kept"]) == Counter({r["passage_id"] for r in found})
    assert all(len({r["doc_id"] for r in found if r["passage_id"] == p}) > 1 for p in {r["passage_id"] for r in found})


def test_passages_name_all_their_occurrences_and_keep_one(spark):
    rng = random.Random(4)
    one, two = prose(rng, 60), prose(rng, 70)
    own = lambda i, n: " ".join(f"own{i}" for _ in range(n))
    texts = [f"{own(i, 9)} {one} {own(i, 9)}" for i in range(40)] + [f"{two} {own(i, i - 37)} {one}" for i in (40, 42)]
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    rows = sorted((r["passage_id"], r["doc_id"], r["start"], r["end"], r["kept"]) for r in found)
    assert rows == [("0:9", i, 9, 69, i == 0) for i in range(40)] + [("0:9", 40, 73, 133, False), ("0:9", 41, 75, 135, False)] + [
        ("40:0", 40, 0, 70, True), ("40:0", 41, 0, 70, False)
    ]


def test_passages_leave_no_table_behind_but_the_one_they_are_read_from(spark):
    folder, line = Path(spark.conf.get("spark.checkpoint.dir")), prose(random.Random(5), 60)
    before = set(folder.glob("*/_SUCCESS"))
    found = repeated_passages.repeated_passages(documents(spark, [line, f"x {line}"]))
    assert [p.parent.name.split("-")[0] for p in set(folder.glob("*/_SUCCESS")) - before] == ["windows"]
    assert found.count() == 2


def test_passages_of_two_documents_around_a_common_line(spark):
    # Thirty documents hold a whole line; two hold half of it, after words that only these two share.
    rng, texts = random.Random(8), []
    for _ in range(8):
        line, lead = prose(rng, 60), prose(rng, 35)
        half = " ".join(line.split()[:25])
        texts += [f"{prose(rng, 45)} {line} {prose(rng, 5)}" for _ in range(30)]
        texts += [f"{prose(rng, 9)} {lead} {half} {first} {prose(rng, 40)}" for first in ("a", "zz")]
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], p) for r in found for p in range(r["start"], r["end"])} == repeated_words(texts)


def test_personal_data_patterns_keep_every_match(spark):
    # Addresses and numbers are made up for the test.
    texts = ["é write to a.b@c-d.example.com_x@y.z or +1 (555) 010-9999.", "4111 1111 1111 1111 and 4111-1111-1111-1112, 10.0.0.256 1.2.3.4.5.6.7.8",
             None, "", "1" * 20 + " +1 2", "7 " * 2000, "no data"]
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(d))) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        want = [(k, m.start(), m.end()) for k, (p, good) in plain.items() for m in re.finditer(p, text) if good(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] != "context"] == want
    assert len(found) == len(texts) and sum(len(r["spans"]) for r in found) >= 6


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    # Made up: "contact" introduces addresses, and now and then an account name of another form.
    seeds = [f"please contact user{i}@mail.example.com today" for i in range(40)]
    edges = [("contact |x", f"u{i}", True) for i in range(40)] + [("contact |x", "ab-1234", False)] + [("page |9", f"{i}", False) for i in range(40)]
    frame = spark.createDataFrame(edges, "pattern string, thing string, seed boolean")
    assert [r[0] for r in personal_data.credible_patterns(frame).collect()] == ["contact |x"]
    assert personal_data.find_personal_data(documents(spark, seeds)).count() == 40


def test_secrets_are_found_and_blotted_out(spark):
    # Keys are random text made up for the test.
    rng = random.Random(1)
    secret = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f'{prose(rng, 30)} token = "{secret(40)}" {prose(rng, 30)}' for _ in range(60)] + [None, "", prose(rng, 300), "AKIA" + "Z9" * 8, "PassWord: short"]
    docs = documents(spark, texts)
    found = {r["doc_id"]: {s["kind"] for s in r["spans"]} for r in secrets.find_secrets(docs).collect()}
    assert all({"assign", "hex"} <= found[i] for i in range(60)) and found[63] >= {"access"}
    assert not found[60] and not found[61] and not found[64]
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(docs).collect()}
    assert len(clean) == len(texts) and clean[60]["text"] is None
    assert all("[secret]" in clean[i]["text"] and not re.search("[0-9a-f]{16}", clean[i]["text"]) for i in range(60))
    assert clean[3]["n_chars"] == len(clean[3]["text"])


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)] + [(9999, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    size = Counter()
    for i, text, source in rows:
        size[source] += len((text or "").split())
    weights = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    full, total = set(), 1.5 * sum(size.values())
    while True:
        level = (total - sum(2 * size[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 2 * size[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for i, _, source in rows:
        taken[source] += got[i]["size"] * got[i]["copies"]
        assert got[i]["target"] == pytest.approx(2 * size[source] if source in full else level * weights[source])
    assert all(abs(taken[s] - got[next(i for i, _, x in rows if x == s)]["target"]) <= 30 for s in size)
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in got.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0




def test_long_documents_have_better_odds_in_the_mix(spark):
    rows = [(i, "w " * (100 if i % 2 else 20), "only", 0, "x", 1) for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    extra = lambda odd: sum(r["copies"] - 1 for r in got if r["doc_id"] % 2 == odd) / 1500
    assert {r["copies"] for r in got} == {1, 2}  # half of all words are taken a second time
    assert extra(1) > extra(0) + 0.2
    assert abs(sum(r["size"] * r["copies"] for r in got) - got[0]["target"]) <= 50
