from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    create_text_df,
    split_words,
)


def test_pipeline_applies_every_stage(spark, tmp_path, library_bpe):
    rng = random.Random(19)
    clean_texts = [generate_text(rng, 2000 if n < 10 else 80) for n in range(240)]
    # "vexor" is a made-up insult for the test.
    toxic_texts = [
        f"{generate_text(rng, 40)} vexor {generate_text(rng, 40)}" for _ in range(60)
    ]
    duplicates = [text.replace(" ", "", 30) for text in clean_texts[10:20]]
    near_duplicates = [text.title() for text in clean_texts[20:30]] + [
        f"{t} ka" for t in clean_texts[:10]
    ]
    corpus = clean_texts + toxic_texts + duplicates + near_duplicates
    rows = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in enumerate(corpus)]
    labels = [
        (n, 1, int(n >= len(clean_texts)))
        for n in range(0, len(clean_texts + toxic_texts), 2)
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(
        row.token_ids == library_bpe.encode_ordinary(corpus[row.doc_id])
        for row in actual
    )
    copy_counts = Counter(row.doc_id for row in actual)
    assert max(copy_counts) < len(clean_texts)
    # By descending weight, the sources are capped at MAX_COPIES, partly upsampled and downsampled.
    copy_counts_by_source = [
        {copy_counts[n] for n in range(offset, len(clean_texts), 3)}
        for offset in range(3)
    ]
    assert copy_counts_by_source == [{2}, {1, 2}, {0, 1}]
    n_sampled_words = sum(
        len(split_words(corpus[n])) * count for n, count in copy_counts.items()
    )
    assert (
        abs(n_sampled_words - 1.5 * len(split_words(" ".join(clean_texts)))) <= 2 * 2000
    )


def test_toxicity_filter_classifies_unseen_documents(spark, tmp_path):
    rng = random.Random(20)
    # "vexor" is a made-up insult for the test.
    training_rows = [
        (n, generate_text(rng, 40) + " vexor" * (n % 2)) for n in range(200)
    ]
    create_text_df(spark, training_rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    unseen_df = create_text_df(
        spark,
        [(1000, generate_text(rng, 40)), (1001, f"vexor {generate_text(rng, 40)}")],
    )
    filtered_df = corpus_pipeline.remove_toxic(spark, unseen_df, str(tmp_path))
    assert [row.doc_id for row in filtered_df.collect()] == [1000]
