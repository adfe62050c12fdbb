"""Tests for pipeline stages and jobs on small, edge-case and empty inputs. All texts are synthetic."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import make_df, collect_rows
from tillwatch.llm import jobs

ITEM = prose("item", 40)
STORY = prose("story", 900)
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    jobs.line_frequency,
    jobs.simhash_groups,
    jobs.benchmark_leaks,
    jobs.trigram_scores,
    jobs.main_texts,
    jobs.packed_pieces,
    jobs.licence_scan,
    jobs.personal_data,
    jobs.toxicity_scores,
]


def write_corpus(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in TABLES.items():
        df = with_conflicting_columns(
            make_df(spark, schema, *tables.get(name, [])), "kept", "redacted"
        )
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_schema(spark, tmp_path, monkeypatch):
    texts = {i: f"Subscribe to our letter\n{prose(i)}" for i in range(5)}
    texts |= {5: "too short", 6: "spam " * 99, 7: None, 9: STORY.upper(), 8: STORY}
    texts |= {
        10: f"{prose(10)} {ITEM}",
        11: f"{prose(11)} ann@example.org",
        None: prose(12, 20_000),
    }
    rows = [
        (doc_id, text, None, "a", 0) for doc_id, text in [*texts.items(), (8, STORY)]
    ]
    data_dir = write_corpus(
        spark, tmp_path / "in", documents=rows, benchmark=[(1, ITEM), (2, None)]
    )
    monkeypatch.setattr(
        "tillwatch.llm.tables.scratch_folder",
        lambda *_: f"{tmp_path}/shared/{uuid.uuid4().hex}",
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    assert not list((tmp_path / "shared").iterdir())

    always_kept_ids = [0, 1, 2, 3, 4, 11, None]
    expected_ids_by_stage = [
        [*always_kept_ids, 8, 8, 9, 10],
        [*always_kept_ids, 8, 10],
        [*always_kept_ids, 8],
        [*always_kept_ids, 8],
    ]
    for (name, _), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == jobs.read_table(spark, data_dir, "documents").dtypes
        assert sorted(str(row[0]) for row in collect_rows(stage_df)) == sorted(
            map(str, expected_ids)
        )
    rows_by_id = {row[0]: row for row in collect_rows(stage_df)}
    assert (rows_by_id[0][1], rows_by_id[11][1], rows_by_id[8][1]) == (
        prose(0),
        f"{prose(11)} <EMAIL>",
        STORY,
    )
    assert all(
        row[4] == len(row[1]) and set(row[5:]) == {"extra"}
        for row in rows_by_id.values()
    )
    assert {row[0] for row in collect_rows(packed_df)} == set(rows_by_id)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    decontaminated_df = make_df(
        spark, TABLES["documents"], (7, "write to ann@example.org", None, "a", 0)
    )
    decontaminated_df.write.parquet(f"{interrupted_dir}/decontamination")
    # Simulate partial output from an interrupted write.
    (interrupted_dir / "pii").mkdir()
    (interrupted_dir / "pii" / "part-0.parquet").write_text("PAR1")
    paths_before = sorted(interrupted_dir.rglob("*"))

    corpus_pipeline.main(
        [
            "--input",
            f"{tmp_path}/unread",
            "--output",
            str(resumed_dir),
            "--resume-from",
            str(interrupted_dir),
        ]
    )
    assert sorted(path.name for path in resumed_dir.iterdir()) == ["packing", "pii"]
    assert collect_rows(spark.read.parquet(f"{resumed_dir}/pii")) == [
        (7, "write to <EMAIL>", None, "a", 16)
    ]
    assert [
        row.doc_id for row in spark.read.parquet(f"{resumed_dir}/packing").collect()
    ] == [7]
    assert sorted(interrupted_dir.rglob("*")) == paths_before


@pytest.mark.parametrize("n_rows", [0, 14], ids=["empty", "odd"])
def test_jobs_and_stages_handle_nulls_duplicates_and_empty_input(
    spark, tmp_path, n_rows
):
    rows = [
        (None if i % 2 else i, text)
        for i, text in enumerate(EDGE_CASE_TEXTS[: n_rows // 2])
    ] * 2
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, None, None, None) for row in rows],
        benchmark=rows[:3],
        labels=[(doc_id, None, i % 2 or None) for i, (doc_id, _) in enumerate(rows)],
        pages=[(doc_id, None, text) for doc_id, text in rows],
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]

    def count_output_rows(step) -> int:
        session = spark.newSession()
        input_dfs = (
            [jobs.read_table(session, data_dir, "documents")] if step in stages else []
        )
        return len(step(session, *input_dfs, data_dir).collect())

    with ThreadPoolExecutor(5) as pool:
        counts = list(pool.map(count_output_rows, JOBS + stages))
    # There are five distinct IDs and five distinct fingerprints, and every text fails the minimum length check.
    assert counts == ([*[14] * 6, 5, 14, 14, 0, 5, 14, 14, 14] if n_rows else [0] * 14)
