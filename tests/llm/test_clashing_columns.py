"""Tables that already have columns named like those the operators add or use inside."""

import pytest

import corpus_pipeline
from cohortlake.llm import language_id, license_scan, packing, pseudonyms, token_counts
from cohortlake.llm import decontamination, exact_dedup, ngram_join

NAMES = ["lang_pred", "Score", "lang_score", "n_tokens", "replaced", "Items", "licenses", "digest",
         "row_key", "row_file", "row_place", "row_id", "group", "rep", "piece", "length", "_row",
         "_text", "key_0", "_metadata", "with space"]


@pytest.fixture()
def crowded(spark, workdir):
    """Documents, all made up for the test, written and read back with many more columns."""
    rows = [(1, "the cat and the dog", "en"), (2, "the cat  and the dog", "en"), (3, None, None),
            (4, "der Hund und die Katze", "de"), (4, "der Hund und die Katze", "de"), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name in NAMES:
        docs = docs.withColumn(name, docs["doc_id"].cast("string"))
    path = f"{workdir}/documents.parquet"
    docs.write.parquet(path)
    return spark.read.parquet(path)


def test_added_columns_replace_those_of_the_same_name(crowded):
    model = language_id.fit_language_model(crowded)
    for made, added in (
            (language_id.identify_language(crowded, model), ["lang_pred", "score"]),
            (token_counts.count_tokens(crowded, {"\u2581the": -1.0}), ["n_tokens"]),
            (pseudonyms.pseudonymize(crowded, b"k" * 32), ["replaced"]),
            (license_scan.scan_licenses(crowded), ["licenses", "license_sentences"]),
            (decontamination.find_items(crowded, crowded.selectExpr(
                "doc_id AS item_id", "text AS question", "lang AS answer")), ["items"])):
        assert sorted(map(str.lower, made.columns)) == sorted(
            {*map(str.lower, crowded.columns), *added})
        assert made.count() == 6 and len(made.select(*added).collect()) == 6


def test_filters_keep_the_columns(spark, crowded):
    benchmark = spark.createDataFrame([(1, "der Hund und die Katze")], "item_id long, text string")
    for kept, ids in (
            (language_id.keep_identified(crowded), [1, 2, 4, 4]),
            (exact_dedup.drop_exact_copies(crowded), [2, 3, 4]),
            (ngram_join.drop_near_copies(crowded.filter("doc_id > 1")), [2, 3, 4, 5]),
            (decontamination.drop_contaminated(crowded, benchmark), [1, 2, 3, 5])):
        assert kept.columns == crowded.columns
        assert sorted(r.doc_id for r in kept.collect()) == ids
    assert packing.pack_documents(crowded).count() == 6


def test_pipeline_on_a_crowded_table(spark, crowded, workdir):
    spark.createDataFrame([(1, "der Hund und die Katze")], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    assert [r.doc_id for r in corpus_pipeline.run(spark, workdir).collect()] == [2]
