"""The text operators on small rows made up here, odd ones included, against plain Python versions."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import pytest

from tillroll.llm import decontamination, fingerprints, main_text, mixing, near_duplicates, queries, repeats, resampling, secret_scan, toxicity
from tillroll.llm.components import connected_components

RNG = random.Random(5)
WORDS = ["alder", "birch", "cedar", "daisy", "elm", "fern", "gorse", "hazel", "iris", "juniper", "kelp", "lime", "moss"]
SCHEMA = "doc_id long, text string, source string, N_WORDS int, Secrets string, slot int, Score string"


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) + RNG.choice(WORDS) + RNG.choice(["", "", ".", ","]) for _ in range(n))


BASE = prose(200)
TEXTS = [
    BASE,
    BASE,
    BASE.replace("alder", "ALDER"),
    " ".join(BASE.split()[:190]),
    None,
    "",
    "  \n ",
    "three short words",
    "Three short  words",
    prose(20_000),
    prose(60) + " " + " ".join(BASE.split()[20:50]),
    *(prose(80) for _ in range(6)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", 1, "x", 2, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(docs):
    sets = [shingle_set(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = near_duplicates.group_near_copies(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {(r[0], r[1], r[2], r[3]) for r in rows} == {(i, len(sets[i]), g, g == i) for i, g in enumerate(group)}


def plain_components(sets: list[set]) -> list[int]:
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            if group[a] != group[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


@pytest.mark.parametrize("block_sets", [512, 40])
def test_large_group_around_the_threshold(spark, monkeypatch, block_sets):
    # Copies of one text with so many edits that most are linked to some of the others only.
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    rng = random.Random(11)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(150)]
    texts = []
    for _ in range(300):
        words = list(base)
        for _ in range(rng.randrange(2, 9)):
            words[rng.randrange(150)] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words[: rng.choice([150, 150, 120])]))
    found = near_duplicates.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    expected = plain_components([shingle_set(t) for t in texts])
    assert 10 < len(set(expected)) < 290
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(expected))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("block_words", [250_000, 20])
def test_passages_equal_plain_search(spark, docs, block_words):
    items = [("a", " ".join(BASE.split()[25:45])), ("b", "Three, short"), ("c", None), ("d", "..."), (None, prose(15)), ("e", "elm")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_passages(docs, benchmark, block_words=block_words)
    rows = found.select("doc_id", "n_words", decontamination.hit_words(found["hits"]), "hits").collect()
    assert len(rows) == len(TEXTS) + 1
    for doc_id, n_words, n_hit, hits in rows:
        words = decontamination.words((TEXTS[doc_id] or "").encode())
        places, names = set(), set()
        for name, text in items:
            item = decontamination.words((text or "").encode())
            size = min(13, len(item))
            for window in [item[i : i + size] for i in range(len(item) - size + 1)] if size else []:
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == window:
                        places |= set(range(i, i + size))
                        names.add(name or "")
        assert (n_words, n_hit, {h.item_id for h in hits}) == (len(words), len(places), names)


def test_secrets_places_and_owners(spark):
    # Credentials made up for this test.
    shared, own = "Zx81kQp04LmNb7TyUw22aa", "Qw9Er8Ty7Ui6Op5As4Df3G"
    texts = [
        f"é😀 api_key: 'abcdef12' and AKIA{'A1' * 8} {shared}",
        f"PASSWORD=tok:secret=abc {shared} {own}",
        f"deadbeef{'0' * 20} token = \"{'ab' * 20}\"",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, f"o{i}", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, Secrets string")
    found = secret_scan.find_secrets(docs)
    rows = {r.doc_id: r for r in found.withColumn("masked", secret_scan.redact(found["text"], found["secrets"])).collect()}
    for i, text in enumerate(texts):
        for s in rows[i].secrets:
            assert s.kind != "opaque" or text[s.start : s.end] == own
    assert [s.kind for s in rows[0].secrets] == ["assign", "access"]
    assert "opaque" in [s.kind for s in rows[1].secrets]
    assert [s.kind for s in rows[2].secrets] == ["hex", "assign", "hex"]
    assert rows[0].masked == f"é😀 [SECRET]' and [SECRET] {shared}"
    assert rows[3].secrets == [] and rows[3].masked is None


def test_copied_leaks_stay_live_and_paths_stay_text(spark):
    # Credentials made up for this test.
    leaked, example, uuid = "Zx81kQp04LmNb7TyUw22aa", "Qw9Er8Ty7Ui6Op5As4Df3G", "3f2504e0-4f89-41d3-9a0c-0305e82c3301"
    path, base64 = "com/news/2023/05/river-flood-report", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzEXAMPLEKEY"
    leak = f"{prose(60)} {leaked} {prose(60)}"
    texts = [leak, leak.replace(" ", "\n"), f"{leak} copied", f"{prose(30)} {example}", f"{example} {prose(30)}", f"{path} {uuid} {base64}"]
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: [(r.text[s.start : s.end], s.owners, s.live) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    assert found[0] == found[1] == found[2] == [(leaked, 1, True)]
    assert found[3] == found[4] == []
    assert [value for value, _, _ in found[5]] == [uuid, base64]


def test_fingerprints_recover_the_difference(spark):
    lines = [prose(15) for _ in range(300)]
    pairs = [("\n".join(lines[:n]), "\n".join(lines[m:k])) for n, m, k in [(3, 0, 3), (40, 5, 40), (100, 90, 300), (1, 1, 2)]]
    frame = spark.createDataFrame([*pairs, (None, ""), ("", lines[0])], "a string, b string")
    a, b = (fingerprints.paragraph_digests(frame[c]) for c in "ab")
    digests = frame.select(a.alias("a"), b.alias("b"))
    sketches = digests.select("a", "b", fingerprints.sketch(digests["a"]).alias("x"), fingerprints.sketch(digests["b"]).alias("y"))
    args = [sketches[c] for c in "abxy"]
    for r in sketches.select("a", "b", fingerprints.recover_difference(*args).alias("d"), fingerprints.likeness(*args).alias("l")).collect():
        first, second = set(r.a), set(r.b)
        assert {(d.n, d.digest) for d in r.d} == {(1, x) for x in first - second} | {(-1, x) for x in second - first}
        assert r.l == pytest.approx(len(first & second) / len(first | second) if first | second else 1.0)


def test_unbroken_texts_keep_most_digests_when_edited(spark):
    rows = []
    for seed in range(60):
        rng = random.Random(seed)
        unbroken = " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(400))
        signs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(4000))
        rows += [(t, "new start " + t[: len(t) * 3 // 4], 0.5) for t in (unbroken, signs)] + [(unbroken, signs, 0.0)]
    rows.append(("word " * 4000, "word " * 3000, 0.3))
    frame = spark.createDataFrame(rows, "a string, b string, least double")
    found = frame.select(*(fingerprints.paragraph_digests(frame[c]).alias(c) for c in "ab"), "least").collect()
    for r in found:
        alike = len(set(r.a) & set(r.b)) / len(set(r.a) | set(r.b))
        assert alike > r.least or r.least == alike == 0


def test_digests_are_carried_to_the_document_before(spark):
    texts = {1: "one line\nand two", 5: "three lines\nand four\nand five", 9: None}
    found = {r.doc_id: r for r in fingerprints.with_followers(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: len(r.digests) for i, r in found.items()} == {1: 2, 5: 3, 9: 0}
    assert all(found[i].next_digests == found[j].digests for i, j in [(1, 5), (5, 9), (9, 1)])


def test_edited_text_and_next_document(spark, tmp_path):
    rng = random.Random(9)
    texts = [None, "", "é😀x", *(" ".join(rng.choices(WORDS, k=rng.randrange(200))) for _ in range(40))]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = sorted(zip(ids, texts, strict=True))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for (i, text), (j, following) in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, following = text or "", following or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and (found[i].near_next == 1 or found[i].fingerprint != found[j].fingerprint)


def test_schedule_stays_within_one_block():
    parts = mixing.whole_parts({"a": 0.61, "b": 0.3, "c": 0.08, "d": 0.01}, 1000)
    placed = dict.fromkeys(parts, 0)
    for source, _, slot in mixing.one_period(parts):
        placed[source] += 1
        assert all(abs(placed[s] - (slot + 1) * n / 1000) < 1 for s, n in parts.items())
    assert placed == parts


def test_given_shares_are_met_and_the_rest_divided():
    lengths = {"a": 100, "b": 100, "c": 400}
    assert mixing.target_shares(lengths, {"a": 0.9, "gone": 0.5}, 0.5) == pytest.approx({"a": 0.9, "b": 0.1 / 3, "c": 0.2 / 3})
    assert mixing.target_shares(lengths, {}, 1) == pytest.approx({"a": 1 / 6, "b": 1 / 6, "c": 4 / 6})


def test_a_given_share_holds_from_the_start(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "x" * 100) for i in range(3000)], "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs, weights={"a": 0.9}, block_chars=100)
    first = mixed.orderBy("slot", "place").limit(500).collect()
    assert abs(sum(r.source == "a" for r in first) - 450) <= 5


def test_every_document_is_mixed_once(docs):
    rows = mixing.mix_sources(docs, block_chars=500, part_chars=3000, period=50).select("doc_id", "slot").collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), len(TEXTS) - 1])
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_repeats_keep_the_first(spark):
    passage = "One line of more than eight words stands here. Short. Another sentence follows it with quite a few words."
    rows = [(2, f"{prose(9)}. x {passage}"), (1, passage), (3, f"{passage}\n{passage}"), (None, passage), (4, None), (5, "")]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r.repeats} == {2, 3, None}
    assert found[3].repeats[0].start == 0 and found[3].repeats[0].first_doc_id == 1
    assert found[3].n_words == 2 * found[None].n_words


def test_every_document_is_returned_without_its_repeats(spark):
    passage = "One line of more than eight words stands here."
    rows = [(1, passage), (2, f"é😀 before it. {passage} After it."), (2, f"{passage} Another version."), (3, None), (4, ""), (5, "Unlike the others.")]
    docs = spark.createDataFrame([*rows, (None, passage), (None, f"No id. {passage}")], "doc_id long, text string")
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == [
        (0, ""), (0, "No id. "), (1, passage), (2, " Another version."), (2, "é😀 before it.  After it."), (3, ""), (4, ""), (5, "Unlike the others."),
    ]
    assert [r.text for r in found if r.doc_id == 3] == [None]


def test_short_lines_repeat_before_different_text(spark):
    footer = "Released under the same licence"
    rows = [(i, f"{prose(12)}\n{footer}\n{prose(12)}") for i in range(3)] + [(3, footer), (4, f"{prose(9)}. {footer}, they said.")]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [footer in found[i].text for i in range(5)] == [True, False, False, False, True]
    assert [found[i].n_words for i in range(5)] == [0, 5, 5, 5, 0]


def test_resampling_prefers_the_target(spark):
    rows = [(i, prose(50) if i % 2 else " ".join(RNG.choices("xqj zzk vvw".split(), k=50))) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 80")).collect()
    chosen = [r.doc_id for r in found if r.selected]
    assert len(chosen) == 101
    assert sum(i % 2 for i in chosen) >= 95


def test_toxicity_on_texts_left_out(spark):
    def text(toxic: bool) -> str:
        return prose(60) + (" grumbold " + prose(5) + " snarkle" if toxic else "")  # invented insults

    labelled = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit([t.encode() for t, _ in labelled], [y for _, y in labelled])
    rows = [(i, text(i < 20), "x") for i in range(60)] + [(60, None, "x"), (61, "", "x")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, Score string"), model).collect()}
    assert min(scores[i] for i in range(20)) >= 0.7 > max(scores[i] for i in range(20, 62))
    assert toxicity.fit([b"fine"], [0]).score(b"anything") == 0


def test_rare_insults_and_sequences_of_ordinary_words_count():
    ordinary = [prose(60).encode() for _ in range(1200)]
    toxic = [f"{prose(30)} alderbirch elmfern gorsekelp {prose(30)}".encode() for _ in range(300)]
    rare = [(prose(60) + " snarkle" * (i < 5)).encode() for i in range(300)]  # an invented insult
    assert b" snarkle " in toxicity.fit_windows(rare, ordinary).toxic
    model = toxicity.fit(toxic[50:] + ordinary[50:], [1] * 250 + [0] * 1150)
    assert min(map(model.score, toxic[:50])) >= 0.7
    assert sum(model.score(t) >= 0.7 for t in ordinary[:50]) <= 2


def test_chances_follow_the_class_sizes_and_not_the_sample():
    distances, labels = [5] * 200 + [9] * 100, [0] * 100 + [1] * 100 + [1] * 100
    chances = toxicity.calibrate(distances, labels, classes={0: 9000, 1: 1000})
    assert chances[5] == pytest.approx(500 / 9500, abs=0.01)
    assert toxicity.calibrate(distances, labels)[5] == pytest.approx(0.5, abs=0.01)


def test_main_text_of_an_unseen_layout(spark):
    page = (
        "<html><title>T</title><nav><a href=/>Home</a></nav><article><h1>Fish &amp; chips</h1><p>They  were\n<b>very</b> good."
        "<script>var a = '<p>no</p>';</script><p>We ate them all.</article><div class=comments><p>I disagree with that.</p></div><footer>Us</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<!-- open")]
    found = dict(main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), keep=["page_id"]).collect())
    assert found[1] == "Fish & chips\nThey were very good.\nWe ate them all."
    assert found[2] == found[3] == found[5] == ""


def test_scripts_end_at_their_end_tag_only():
    page = "<p>One</p><script>for(i=0;i<n;i++)s+=i</script><p>Two</p><STYLE>a<b{}<!-- </STYLE ><p>Three</p><script>if(a<b)"
    assert [b.text for b in main_text.blocks(page)] == ["One", "Two", "Three"]


def test_stray_quotes_and_unclosed_tags_lose_no_text():
    page = "<p title=Bob's>First part.</p><p>It's the second.</p><p class=\"x\"\">Third part.</p><p a='>'>Fourth.</p><p"
    assert [b.text for b in main_text.blocks(page)] == ["First part.", "It's the second.", "Third part.", "Fourth."]
    start = time.process_time()
    for broken in ("<div>x", "<h2>x<p>y", "<p", "<p a=\"", "</p><h2>x", "<!-- x", "<p title='"):
        main_text.blocks(broken * 30_000)
    assert time.process_time() - start < 10


def test_texts_that_are_not_utf8(spark):
    docs = spark.sql("select id as doc_id, cast(concat(unhex('FF'), cast(repeat('<p>Some words stand here.', 5) as binary)) as string) as text from range(3)")
    assert main_text.extract_main_text(docs, "text", keep=["doc_id"]).count() == 3
    assert sorted(r.n_words > 0 for r in repeats.remove_repeats(docs).collect()) == [False, True, True]
