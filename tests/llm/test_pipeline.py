from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import to_multiset, generate_text
from tests.support import write_table
from wattshape.sources.tables import load_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row string"
PASSAGE = generate_text(50, 15)
FOOTER = "\n".join(generate_text(seed, 8) for seed in (51, 52, 53))


def write_corpus(data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "web", len(text or ""), "extra", "extra")
        for doc_id, text in texts
    ]
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_table(data_dir / "labels.parquet", "doc_id bigint, quality int", labels)
    write_table(
        data_dir / "benchmark.parquet", "item_id bigint, text string", [(1, PASSAGE)]
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, out):
    clean = [(i, generate_text(i, 200)) for i in range(15)] + [
        (None, generate_text(15, 200))
    ]
    # Synthetic low-quality documents: prose with symbols appended to the words.
    low_quality = [
        (i, generate_text(i, 200).replace(" ", "### ")) for i in range(20, 35)
    ]
    injected = [
        (40, f"{generate_text(40, 50)}\n{FOOTER}"),
        (41, f"{generate_text(41, 50)}\n{FOOTER}"),
        (42, FOOTER),
        (43, generate_text(1, 199)),
        (44, f"{generate_text(44, 50)} {PASSAGE}"),
    ]
    labels = [(i, 1) for i in range(12)] + [(i, 0) for i in range(20, 32)]
    data_dir = write_corpus(
        tmp_path,
        [*clean, clean[0], *low_quality, *injected, (45, None), (46, "")],
        labels,
    )
    tokens = corpus_pipeline.run_pipeline(spark, data_dir, out)

    row_without_footer = (41, generate_text(41, 50))
    expected = {
        "quality": [*clean, clean[0], *injected],
        "line_dedup": [
            *clean,
            clean[0],
            injected[0],
            row_without_footer,
            *injected[3:],
        ],
        "near_dedup": [*clean, injected[0], row_without_footer, injected[4]],
        "decontamination": [*clean, injected[0], row_without_footer],
    }
    for name, rows in expected.items():
        stage_output = load_table(spark, out, name)
        assert stage_output.dtypes == load_table(spark, data_dir, "documents").dtypes
        assert to_multiset(stage_output, "*") == to_multiset(
            (*row, None, "web", len(row[1]), "extra", "extra") for row in rows
        )
    assert to_multiset(tokens, "doc_id", "round_trip") == to_multiset(
        (doc_id, True) for doc_id, _ in expected["decontamination"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], [])).collect()
        == []
    )
