"""End-to-end pipeline tests on synthetic documents, with cases targeting each stage."""

from collections import Counter

import corpus_pipeline
from foldwise.runtime import create_small_dataframe
from tests.llm.support import documents, generate_prose, words


def write_inputs(spark, folder, doc_rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents(spark, doc_rows),
        "labels": create_small_dataframe(
            spark, label_rows, "doc_id BIGINT, quality INT"
        ),
        "benchmark": create_small_dataframe(
            spark, benchmark_rows, "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, output):
    high_quality = [(n, generate_prose(n, 200)) for n in range(60)] + [
        (None, generate_prose(60, 200)),
        (63, None),
        (64, ""),
    ]
    low_quality = [(n, " | ".join(words(n, 150))) for n in range(100, 125)]
    item_text = generate_prose(999, 30)
    injected = [
        (200, high_quality[0][1]),
        high_quality[2],
        (201, high_quality[1][1] + " End."),
    ]
    injected.append((202, f"{generate_prose(70, 90)} {item_text}"))
    long_text = generate_prose(71, 150_000)
    injected += [(210, long_text), (211, long_text), (212, f"{long_text} End.")]
    injected += [
        (213, f"{generate_prose(72, 150_000)} {item_text}"),
        (125, " | ".join(words(73, 150_000))),
    ]
    labels = [(n, 1) for n, _ in high_quality] + [(n, 0) for n, _ in low_quality]
    input_dir = write_inputs(
        spark, tmp_path, high_quality + low_quality + injected, labels, [(1, item_text)]
    )
    result = corpus_pipeline.run(spark, input_dir, output).collect()

    remaining_ids = [n for n, _ in high_quality + low_quality + injected]
    dropped_ids_by_stage = [
        range(100, 126),
        [0, 2, 63, 210],
        [201, 212],
        [202, 213],
        [],
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{output}/{stage_name}")
        assert Counter(row.doc_id for row in stage_df.collect()) == Counter(
            remaining_ids
        ), stage_name
        assert not dropped_ids or stage_df.dtypes == documents(spark, []).dtypes
    assert all(row.round_trip for row in result)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).collect()
        == []
    )
