from collections import Counter

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpora import create_corpus, mutate_text, edge_case_rows, generate_text
from tilth.llm.queries import load_tokenizer

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The low-quality uppercase texts and the password are synthetic test data.
    texts = [
        (
            generate_text(n, 150).upper().replace(" ", "!! ")
            if n % 2
            else generate_text(n, 150)
        )
        for n in range(80)
    ]
    rows = [(n, text, "ab"[n % 4 // 2]) for n, text in enumerate(texts)]
    rows += [
        (100, mutate_text(generate_text(0, 150), 0, 1), "a"),
        (101, f"{generate_text(101, 150)} password=hunter22", "a"),
        *edge_case_rows(),
    ]
    create_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(70)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = create_corpus(spark, rows)
    stage_outputs = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )
    assert [n for n in range(102) if filtered[n]] == [*range(0, 80, 2), 100, 101]
    assert filtered - deduplicated == {100: 1, 904: 2} and redacted == deduplicated
    assert [row.text[-10:] for row in stage_outputs[2] if row.doc_id == 101] == [
        "[REDACTED]"
    ]
    assert mixed.keys() <= redacted.keys() and mixed[0] == 2 and encoded == mixed
    decoded = load_tokenizer(spark).decode(docs).collect()
    assert Counter(row.decoded for row in decoded) == Counter(
        row.text for row in stage_outputs[3]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
