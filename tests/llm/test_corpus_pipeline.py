from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    generate_words,
)


def write_inputs(spark, folder, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_documents_df(
        spark, [(0, generate_text("question", 30))], "item_id"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 12)
    rows = [
        (doc_id, f"{generate_text(doc_id, 200)}\n{footer}", "en")
        for doc_id in range(40)
    ]
    rows += [
        (50, "!! ".join(generate_words("junk", 200)).upper(), "en"),
        (51, " ".join(apply_random_edits(generate_words(3, 200), 0, 1)), "en"),
    ]
    rows += [
        (52, f"{generate_text(52, 200)} {generate_text('question', 30)}", "en"),
        *make_edge_case_rows(),
    ]
    docs = write_inputs(spark, tmp_path, rows)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        {row.doc_id for row in df.filter("doc_id BETWEEN 0 AND 99").collect()}
        for df in stage_dfs
    ]
    assert [sorted(ids ^ set(range(40))) for ids in ids_by_stage] == [
        [51, 52],
        [51, 52],
        [52],
        [],
        [],
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert [row.doc_id for row in stage_dfs[3].collect() if footer in row.text] == [39]
    assert packed_df.filter("doc_id = 9007 AND start = 0").count() <= 1


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
