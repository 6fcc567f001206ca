"""Test the pipeline stages in order on the sample corpus plus synthetic test documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from rosterflow.llm.tables import TABLE_SCHEMAS, read_table
from rosterflow.scratch import materialize
from tests.llm.support import replace_random_words

CLEAN, COPY, NEAR_COPY, QUOTING, LEAKING, JUNK = range(10**6, 10**6 + 6)


def test_each_stage_filters_expected_content_and_preserves_clean_documents(
    spark, sample_dir
):
    sample = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    high_quality_rows = (
        sample.join(labels.where("quality = 1"), "doc_id")
        .where("n_chars > 2000")
        .orderBy("doc_id")
        .take(3)
    )
    clean_text, second_text, third_text = (
        " ".join(reversed(row.text.split(" "))) for row in high_quality_rows
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    synthetic_rows = [
        (CLEAN, clean_text),
        (CLEAN, clean_text),
        (COPY, clean_text),
        (NEAR_COPY, replace_random_words(clean_text, 0, 2)),
        (QUOTING, f"{second_text} {' '.join(clean_text.split()[20:71])}"),
        (LEAKING, f"{third_text} {benchmark_text}"),
        (JUNK, "$$$ ".join(second_text.split())),
        (None, None),
    ]
    synthetic_df = spark.createDataFrame(
        [(*row, None, None, None) for row in synthetic_rows], TABLE_SCHEMAS["documents"]
    )
    docs = sample.union(synthetic_df).withColumns(
        dict.fromkeys(["score", "kept", "row", "n_words", "n_hit"], F.lit(7))
    )
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.columns == columns
        stage_outputs.append(sorted(docs.where(F.col("doc_id") >= CLEAN).collect()))

    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        [CLEAN, CLEAN, COPY, NEAR_COPY, QUOTING, LEAKING],
        [CLEAN, QUOTING, LEAKING],
        [CLEAN, QUOTING, LEAKING],
        [CLEAN, QUOTING],
    ]
    assert stage_outputs[-1] == [
        (CLEAN, clean_text, None, None, None, *[7] * 5),
        (QUOTING, f"{second_text} ", None, None, len(second_text) + 1, *[7] * 5),
    ]
    mix = corpus_pipeline.mix_to_weights(spark, docs, sample_dir)
    total_words = docs.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    sampled_words, max_epoch = mix.agg(F.sum("size"), F.max("epoch")).first()
    assert abs(sampled_words / total_words - 1.5) < 0.03 and max_epoch == 2


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "epoch"]
        and mix.isEmpty()
    )
