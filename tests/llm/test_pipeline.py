from __future__ import annotations

from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, prose
from wattledger.llm.corpus import checkpoint_table


def write_tables(spark, data_dir, rows, languages):
    lang_map = create_map(
        *(lit(part) for entry in languages.items() for part in entry)
    ).cast("map<long, string>")
    docs = documents(spark, rows).withColumn("lang", lang_map[col("doc_id")])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in languages] + [(None, 1), (9004, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    languages = {doc_id: "en" if doc_id < 20 else "de" for doc_id in range(60)}
    rows = [
        (doc_id, prose(doc_id, 100, "abcde" if lang == "en" else "vwxyz"))
        for doc_id, lang in languages.items()
    ]
    rows += [
        (100, rows[0][1].replace(" ", "## ")),
        (101, rows[1][1]),
        (102, f"{rows[2][1]} abc"),
        *make_edge_case_rows(100),
    ]
    docs = write_tables(spark, tmp_path, rows, languages)

    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint_table(stage(spark, docs, str(tmp_path)))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped[name], docs = {
            row.doc_id for row in docs.exceptAll(filtered_df).collect()
        }, filtered_df
    assert dropped["quality_rules"] == {100, 9001, 9002, 9003, 9004, 9007}
    assert (dropped["exact_dedup"], dropped["near_dedup"]) == ({101, 9009}, {102})
    downsampled_langs = [
        languages[doc_id] for doc_id in dropped["mixing"] if doc_id in languages
    ]
    assert downsampled_langs.count("de") > 25 and downsampled_langs.count("en") < 5

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in docs.collect()}
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


def test_long_document_is_not_dropped_or_truncated(spark, tmp_path):
    write_tables(spark, tmp_path, make_edge_case_rows(), {})
    chunks = [
        chunk
        for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
        if chunk.doc_id == 9006
    ]
    assert sum(chunk.length for chunk in chunks) == chunks[0].doc_tokens > 60_000


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
