import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from placelink.llm.decontamination import find_contamination
from placelink.llm.piece_model import PieceModel
from placelink.llm.quality import evaluate_quality
from placelink.llm.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def paragraphs(spark, sample_dir, sample_docs):
    """Return long English paragraphs that pass the quality filter and overlap neither each other nor the benchmark."""
    lines = sample_docs.filter("lang = 'en'").select(
        "doc_id", "lang", F.explode(F.split("text", "\n")).alias("text")
    )
    high_quality = (
        evaluate_quality(lines)
        .filter("kept AND n_words > 120")
        .select("doc_id", "text")
    )
    clean = find_contamination(
        high_quality, read_table(spark, sample_dir, "benchmark")
    ).filter("NOT contaminated")
    selected, seen_ngrams = [], set()
    for text in sorted(row.text for row in clean.collect()):
        ngrams = set(zip(*(text.split()[start:] for start in range(5))))
        if not ngrams & seen_ngrams:
            selected.append(text)
            seen_ngrams |= ngrams
    return selected


def run_pipeline(spark, table, data_dir, docs, benchmark_items):
    table(SCHEMAS["documents"], docs).write.parquet(f"{data_dir}/documents.parquet")
    table(SCHEMAS["benchmark"], benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_preserves_clean_documents(
    spark, table, tmp_path, paragraphs, monkeypatch
):
    clean, long_text, contaminated, null_id_text = (
        dict(enumerate(paragraphs[:40])),
        " ".join(paragraphs[40:80]),
        *paragraphs[80:82],
    )
    # Inject one type of synthetic defect for each stage.
    dirty_docs = [
        *[(50, clean[0].upper().replace(" ", "!! ")), (51, None), (52, "")],
        *[(n, f"{clean[n]}\nPage {n} of our site") for n in range(6)],
        *[(60, long_text), (60, long_text), (61, long_text), (62, f"{long_text} end")],
        (70, contaminated),
    ]
    texts = [*dirty_docs, *list(clean.items())[6:]]
    docs = [(n, text, "en", "web", len(text or "")) for n, text in texts] + [
        (None, null_id_text, None, None, None)
    ]

    schemas = []

    def spy_on(stage):
        return lambda spark, docs, folder: schemas.append(docs.dtypes) or stage(
            spark, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = run_pipeline(
        spark, table, tmp_path, docs, [(1, " ".join(contaminated.split()[20:40]))]
    ).collect()

    decode = SentencePieceProcessor(model_proto=PieceModel.load().proto).decode
    expected = clean | {60: long_text, None: null_id_text}
    assert (
        len(result) == len(expected)
        and {row.doc_id: decode(row.token_ids) for row in result} == expected
    )
    assert all(
        row.round_trip and row.n_chars in (None, len(expected[row.doc_id]))
        for row in result
    )
    assert schemas == [table(SCHEMAS["documents"], []).dtypes] * 5


def test_empty_input_returns_no_rows_and_retains_only_final_checkpoint(
    spark, table, tmp_path, scratch_labels
):
    assert run_pipeline(spark, table, tmp_path, [], []).count() == 0
    assert scratch_labels() == ["sentencepiece_encoding"]
