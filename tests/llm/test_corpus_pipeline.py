"""All stages of the corpus pipeline over small tables made for the tests."""

import random

import corpus_pipeline
from fleet_spark.operators.ranking import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string, row string, size long, place long"
WORDS = {"en": "the and of with from this that river stone".split(), "de": "der und von mit aus diese jene fluss stein".split()}


def written(spark, root, documents, benchmark=((1, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14"),)):
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def row(key, text, lang="en", source="web"):
    return key, text, lang, source, None if text is None else len(text), "x", "y", 7, 8


def sentence(rng, lang, n=60):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(50)) for _ in range(n))


def test_stages_keep_what_they_should(spark, workdir):
    rng = random.Random(2)
    rows = [row(i + 1, sentence(rng, lang), lang, rng.choice(["web", "book", None])) for i, lang in enumerate(["en", "de"] * 40)]
    copies = [row(100, rows[0][1]), row(101, rows[0][1] + " end"), rows[3], rows[3]]
    leaked = row(110, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 and more")
    odd = [row(120, None), row(121, ""), row(122, "12 34"), row(None, sentence(rng, "en"), None), row(124, sentence(rng, "de", 20_000), "de", None)]
    data_dir = written(spark, f"{workdir}/corpus", [*rows, *copies, leaked, *odd])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, after = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        after.append(docs.collect())
    named, single, clean, mixed, placed = after
    assert all(r[0].__fields__ == columns for r in (named, single, clean, mixed))
    assert sorted(r.doc_id or 0 for r in named) == sorted([*range(1, 81), 100, 101, 4, 4, 110, 0, 124])
    assert {r.lang for r in named} == {"en", "de"} and {r.language for r in named} == {"x"}
    assert sorted(r.doc_id or 0 for r in single) == sorted([*range(1, 81), 110, 0, 124])
    assert sorted(r.doc_id or 0 for r in clean) == sorted([*range(1, 81), 0, 124])
    assert {r.text for r in mixed} <= {r.text for r in clean} and len(placed) == len(mixed)


def test_stages_take_an_empty_table(spark, workdir):
    data_dir = written(spark, f"{workdir}/empty", [], [])
    assert corpus_pipeline.run(spark, data_dir).count() == 0
