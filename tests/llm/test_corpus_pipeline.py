"""Tests that the pipeline removes only the bad data injected into a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import counted, random_text
from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or 0, "extra")
        for doc_id, text in rows
    ]
    frame(spark, doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_writes_expected_output(spark, tokenizer, tmp_path):
    passage = f"<{random_text(900, 90)}>"
    clean = [
        *((n, random_text(n, 80)) for n in range(120)),
        (None, random_text(901, 80)),
        (500, None),
    ]
    clean += [(501, random_text(902, 20_000))]
    # A made-up word serves as the toxic term.
    toxic = [(200 + n, f"{random_text(200 + n, 60)} grubworm") for n in range(40)]
    duplicates = [
        clean[0],
        (300, clean[1][1]),
        (502, f"{clean[-1][1]} more"),
        (503, ""),
    ]
    overlapping = [(400, f"first{passage}one"), (401, f"second{passage}two")]
    # Both passages are well under 400 bytes, but only the first exceeds 50 words.
    over_limit, at_limit = (
        " ".join(map(str, range(n, n + size))) for n, size in ((100, 51), (200, 50))
    )
    overlapping += [
        (n, f"{random_text(n, 40)} {over_limit} end{n}") for n in (402, 403)
    ]
    clean[:0] = [(n, f"{random_text(n, 40)} {at_limit} end{n}") for n in (404, 405)]
    labels = [(n, 0) for n in range(100)] + [(200 + n, 1) for n in range(30)]
    data_dir = write_tables(
        spark, tmp_path, clean + toxic + duplicates + overlapping, labels
    )

    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    final_rows = [*clean, (400, "firstone"), (401, "secondtwo")]
    final_rows += [(n, f"{random_text(n, 40)}  end{n}") for n in (402, 403)]
    expected_by_stage = [
        clean + duplicates + overlapping,
        clean + overlapping,
        final_rows,
    ]
    for (stage_name, _), expected_rows in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_by_stage
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{stage_name}")
        assert (
            stage_df.schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        assert counted(stage_df, "doc_id", "text") == Counter(expected_rows)
        assert stage_df.where("n_chars != length(text)").isEmpty()
    assert Counter(
        (row.doc_id, row.doc_tokens) for row in pieces if not row.start
    ) == Counter(
        (doc_id, len(tokenizer.encode(text or "")) + 1) for doc_id, text in final_rows
    )


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
