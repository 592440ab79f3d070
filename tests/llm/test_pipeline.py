"""Each stage of the corpus pipeline, and all of them together, on documents made up for the test."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(31)
    item, passage = (" ".join(sentence(rng) for _ in range(5)) for _ in range(2))
    texts = [" ".join(sentence(rng) for _ in range(8)) for _ in range(30)]
    texts += [texts[0], texts[1] + " More.", "12 34 !", None, "", f"{passage}\n{texts[2][:200]}x", f"{texts[3][:200]}y\n{passage}", item]
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language": {32, 33, 34}, "near duplicates": {30, 31}, "repeated passages": {30}, "benchmark": {37}}
    for name, stage in P.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        kept = {r.doc_id: r for r in left.collect()}
        missing = set(range(38)) - kept.keys()
        # Documents without words have nothing that the later stages judge.
        assert missing - {33, 34} == gone[name] - {33, 34}, name
        if name == "repeated passages":
            assert kept[35].text == docs.where("doc_id = 35").first().text and len(kept[36].text) < 220 and kept[36].n_chars == len(kept[36].text)
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in P.STAGES)


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = P.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(37)) - {30, 31, 32, 33, 34}
    assert all(len(r.ids) == 4 * r.length for r in packed)
