"""End-to-end tests for the five-stage corpus pipeline. The texts and password are synthetic."""

from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from rosterlake.llm.queries import packing_layout, read_table
from rosterlake.sources.scratch import materialize
from tests.builders import count_values
from tests.llm.texts import DOCUMENT_SCHEMA, prose, write_rows

SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("n_chars", pa.int64()), ("fingerprint", pa.string())]
)
CLEAN_DOCS = [(doc_id, prose(doc_id)) for doc_id in range(100, 130)]
DIRTY_DOCS = [
    (1, None),
    (2, "BUY!! NOW!! " * 40),
    (3, prose(1)),
    (4, prose(1)),
    (4, prose(1)),
    (5, prose(2, 5000)),
    (6, prose(2, 5000) + "One more line."),
    (7, prose(3) + "password=abc12345 and so on."),
    (None, prose(4)),
]


def write_corpus(data_dir, rows) -> str:
    return write_rows(
        data_dir, "documents", SCHEMA, [(*row, None, "given") for row in rows]
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, DIRTY_DOCS + CLEAN_DOCS)
    docs_df = source_df = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = count_values(docs_df, "doc_id")
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        dropped_ids.append(input_counts - count_values(docs_df, "doc_id"))
    assert dropped_ids == [{1: 1, 2: 1}, {3: 1, 4: 1}, {6: 1}, {}]

    redacted_row = docs_df.filter("doc_id = 7").first()
    assert redacted_row.text.endswith("password=[REDACTED] and so on.")
    assert redacted_row.n_chars == len(redacted_row.text) and set(
        count_values(docs_df, "fingerprint")
    ) == {"given"}
    layout_df = corpus_pipeline.best_fit_packing(spark, docs_df, data_dir)
    assert count_values(
        corpus_pipeline.run(spark, data_dir, keep_in=data_dir)
    ) == count_values(layout_df)
    with_ids_df = packing_layout(
        spark.read.parquet(f"{data_dir}/secret_scan"), with_ids=True
    )
    assert count_values(
        with_ids_df.filter("crc32(token_ids) = ids_crc32").drop("token_ids")
    ) == count_values(layout_df)


def test_failed_run_resumes_and_writes_training_sequences(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter("raise_error('made-up outage') IS NULL")

    corpus_dir = write_corpus(tmp_path, DIRTY_DOCS + CLEAN_DOCS)
    output_dir = str(tmp_path / "results")
    first, second, *remaining = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, (second[0], failing_stage), *remaining]
    )
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.main([corpus_dir, output_dir])
    with pytest.raises(FileExistsError, match=first[0]):
        corpus_pipeline.main([corpus_dir, output_dir])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first[0], failing_stage), second, *remaining]
    )
    corpus_pipeline.main([corpus_dir, output_dir, "--resume"])
    assert (
        "documents: 39 rows\nquality_classifier: 37 rows\n" in capsys.readouterr().out
    )
    sequences_df = spark.read.parquet(f"{output_dir}/sequences").select(
        "sequence_id", "token_ids"
    )
    ids_by_sequence = dict(sequences_df.collect())
    layout_df = spark.read.parquet(f"{output_dir}/best_fit_packing")
    pieces = layout_df.collect()
    assert len({piece.doc_id for piece in pieces}) == 34
    assert sum(map(len, ids_by_sequence.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        piece_bytes = ids_by_sequence[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert crc32(piece_bytes) == piece.ids_crc32


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
