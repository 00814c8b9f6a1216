"""The corpus pipeline on a few documents made up for the test, credentials
included."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    words = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("st", "rn", "ll", "ck", "ve", "d")]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(15))

    item = " ".join(f"question{i}" for i in range(12))
    good = [prose() for _ in range(40)]
    junk = ["$$ 00 ## " * rng.randint(30, 60) for _ in range(40)]
    texts = {i: t for i, t in enumerate([*good, *junk])}
    texts |= {100: good[0], 101: f"{good[1]}\n{prose()}\n{item}", 102: f"{prose()}\npassword = hunter2hunter2\n{prose()}"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "mine") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long, secrets string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(40), 101, 102}
    assert all(kept[i].text == good[i] and len(kept[i].ids) == kept[i].n_tokens > 0 for i in range(40))
    assert "question" not in kept[101].text and kept[101].text.startswith(good[1])
    assert "hunter2" not in kept[102].text and "[secret]" in kept[102].text
    assert {r.secrets for r in kept.values()} == {"mine"}
