"""Each stage of the corpus pipeline on small rows made up here, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tillroll.llm import languages

RNG = random.Random(21)
SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "si", "ta", "vo"]
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score int, slot string, id string"


def prose(n: int) -> str:
    return " ".join("".join(RNG.choices(SYLLABLES, k=3)) for _ in range(n))


PASSAGE, COPIED = prose(30), prose(120)
# An invented insult and an invented credential.
INSULT, SECRET = "snarklegrum", "password = Zx81kQp04Lm"
TEXTS = {
    0: COPIED,
    1: COPIED + " and",
    2: f"{prose(20)} {PASSAGE} {prose(20)}",
    3: f"{prose(50)} {SECRET} {prose(20)}",
    4: f"{prose(40)} {INSULT} {prose(10)} {INSULT}",
    5: None,
    6: "",
    7: prose(20_000),
    8: "Grüße 😀 aus dem Süden",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    labelled = [(100 + i, f"{prose(60)} {INSULT if i % 3 == 0 else ''} {prose(5)}", int(i % 3 == 0)) for i in range(240)]
    texts = [*TEXTS.items(), *((i, t) for i, t, _ in labelled)]
    rows = [(i, t, "en", None if i == 8 else f"s{i % 3}", len(t or ""), 1, "x", "y") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, _, y in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.mark.parametrize(("stage", "dropped"), [("toxicity", {4}), ("near_duplicates", {1}), ("decontamination", {2}), ("secrets", set())])
def test_filters_drop_only_what_they_are_for(spark, docs, tables, stage, dropped):
    given = docs if stage == "toxicity" else docs.where("doc_id < 100")
    kept = STAGES[stage](spark, given, tables)
    assert kept.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in kept.where("doc_id < 100").collect()}
    assert set(TEXTS) - set(rows) == dropped
    for i, r in rows.items():
        changed = stage == "secrets" and i == 3
        assert (r.text != TEXTS[i]) == changed and (r.Score, r.slot, r.id) == (1, "x", "y")
        assert not changed or ("Zx81kQp04Lm" not in r.text and r.n_chars == len(r.text))


@pytest.mark.parametrize("stage", list(STAGES))
def test_stages_take_repeated_rows_and_no_rows(spark, docs, tables, stage):
    few = docs.where("doc_id in (5, 6, 8)")
    source = docs.where("doc_id >= 100").union(few).union(few) if stage == "toxicity" else few.union(few)
    assert STAGES[stage](spark, source, tables).where("doc_id < 100").count() == 6
    assert STAGES[stage](spark, docs.limit(0), tables).count() == 0


def test_the_whole_pipeline_places_what_is_left(spark, tables):
    found = corpus_pipeline.run(spark, tables).where("doc_id < 100").collect()
    assert {r.doc_id for r in found} == {0, 3, 5, 6, 7, 8}
    assert all(r.slot is not None and r.place is not None for r in found)


def test_languages_of_texts_left_out(spark):
    def text(language: str) -> str:
        return " ".join("".join(RNG.choices(language, k=RNG.randint(3, 7))) for _ in range(30))

    alphabets = {"en": "abcdefg", "de": "abcdxyz", "ru": "мнопрст", "uk": "мнопуфх"}
    rows = [(i, text(alphabets[name]), name, 0.5) for i in range(400) for name in [list(alphabets)[i % 4]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double")
    model = languages.fit(frame.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None, 1.0), (901, "", "en", 1.0), (902, "12 !?", "en", 1.0)], frame.schema)
    found = {r.doc_id: r for r in languages.identify_languages(frame.where("doc_id >= 300").union(odd), model).collect()}
    assert sum(found[i].lang_pred == found[i].lang for i in range(300, 400)) >= 98
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert languages.identify_languages(frame.limit(0), model).count() == 0
