import pytest

import corpus_pipeline
from rowtide.llm.token_shards import read_token_shards
from rowtide.workspace import materialize
from tests.llm.support import SYLLABLES, TextGenerator, collect_by_id, make_corpus

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_expected_documents(spark, tmp_path):
    generators = {lang: TextGenerator(lang) for lang in SYLLABLES}
    clean_rows = [
        (n, generators[lang].text(8), lang, "aab"[n % 3])
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    item = generators["north"].line(25)
    bad_row_by_stage = {
        "language_id": (200, "### 0000 ###", "north", "a"),
        "near_dedup": (201, clean_rows[0][1].upper().replace(" ", "  "), "north", "a"),
        "decontamination": (202, f"{generators['south'].text()} {item}", "south", "b"),
    }
    spark.createDataFrame([(0, item)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = make_corpus(spark, [*clean_rows, *bad_row_by_stage.values()])
    *filter_stages, (_, write_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, docs, str(tmp_path)))
        dropped = set(docs.collect()) - set(filtered.collect())
        assert filtered.dtypes == docs.dtypes
        assert (
            dropped == {bad_row_by_stage[name]}
            if name in bad_row_by_stage
            else 25 < len(dropped) < 70
        )
        docs = filtered
    assert (
        collect_by_id(write_stage(spark, docs, str(tmp_path)), "start").keys()
        == collect_by_id(docs, "text").keys()
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tmp_path, table):
    request.getfixturevalue(table).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(None, None)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    manifest = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/shards")
    assert manifest.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert manifest.count() == read_token_shards(spark, f"{tmp_path}/shards").count()
    assert manifest.isEmpty() == (table == "no_docs")
