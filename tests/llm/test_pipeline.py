import pyarrow.parquet as pq

import corpus_pipeline
from rxledger.llm.frames import local_table
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_words,
    generate_words,
)


def run(spark, folder, texts: dict, marks: list[tuple]) -> dict[str, list[dict]]:
    """Run the corpus pipeline and return the output rows keyed by stage name."""
    rows = [(n, t, None, n and f"s{n % 2}", len(t or "")) for n, t in texts.items()]
    docs_df = create_documents_df(
        spark, rows + rows[:1], "lang string, source string, n_chars long"
    )
    docs_df = corpora.with_conflicting_columns(
        docs_df, "removed_words", "score", "size"
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels_df = local_table(spark, marks, "doc_id long, toxic int")
    labels_df.write.parquet(str(folder / "labels.parquet"))
    corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_tables = {
        name: pq.read_table(folder / "out" / name) for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        table.column_names == docs_df.columns
        for table in list(stage_tables.values())[:-1]
    )
    return {name: table.to_pylist() for name, table in stage_tables.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {n: " ".join(generate_words(n, 120)) for n in range(1, 60)}
    clean |= {
        None: "no id",
        60: " ".join(generate_words(60, 30_000)),
        **dict(enumerate(EDGE_CASE_TEXTS, 70)),
    }
    # The insults are synthetic test data.
    toxic = {
        n: " ".join([*generate_words(n, 50), "stupid idiot"]) for n in range(100, 112)
    }
    duplicates = {
        200: clean[1],
        201: " ".join(mutate_words(generate_words(2, 120), 0, 1)),
    }
    overlapping = {
        300: " ".join(generate_words(300, 100) + generate_words(3, 120)[10:70])
    }
    label_rows = [(n, 0) for n in range(1, 40)] + [(n, 1) for n in range(100, 108)]
    outputs = run(spark, tmp_path, clean | toxic | duplicates | overlapping, label_rows)

    def get_texts(stage: str) -> dict:
        return {row["doc_id"]: row["text"] for row in outputs[stage]}

    assert get_texts("toxicity") == clean | duplicates | overlapping
    assert get_texts("ngram_jaccard_join") == clean | overlapping
    assert get_texts("substring_dedup") == clean | {
        300: " ".join(generate_words(300, 100))
    }
    assert all(
        row["n_chars"] == len(row["text"] or "") for row in outputs["substring_dedup"]
    )
    assert get_texts("source_mixing").items() <= get_texts("substring_dedup").items()
    assert len(outputs["source_mixing"]) > len(get_texts("source_mixing"))
    assert {row["removed_words"] for row in outputs["source_mixing"]} == {"mine"}
    corpora.assert_conflicting_columns_preserved(outputs["source_mixing"])
    assert len(outputs["bpe_encoding"]) == len(outputs["source_mixing"])
    assert all(
        len(row["packed_ids"]) == 4 * row["n_tokens"] for row in outputs["bpe_encoding"]
    )


def test_empty_corpus_produces_empty_output_at_every_stage(spark, tmp_path):
    assert not any(run(spark, tmp_path, {}, []).values())
