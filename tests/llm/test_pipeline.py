import random

import corpus_pipeline
from statmill.llm.queries import read_table
from tests.llm.corpus import create_df, random_text, random_words

VOCABULARY = random_words(400, "vocabulary")


def test_each_stage_removes_only_targeted_content(spark, tmp_path, monkeypatch):
    def generate_clean_text(seed: int) -> str:
        return " ".join(random.Random(seed).choices(VOCABULARY, k=120))

    # The toxic text, footer and benchmark question are synthetic.
    footer = random_text(60, "footer")
    question = random_text(15, "question")
    texts = {n: generate_clean_text(n) for n in range(200)} | {200: None, 201: ""}
    texts |= {
        n: f"{generate_clean_text(n)} you idiot, you moron" for n in range(300, 330)
    }
    texts |= {n: f"{generate_clean_text(n)}\n{footer}" for n in range(400, 406)}
    texts |= {
        500: texts[0],
        501: f"{texts[1]} and more",
        600: f"{generate_clean_text(600)} {question}",
    }
    tables = {
        "documents": (
            "doc_id bigint, text string, n_chars bigint",
            [(n, t, len(t or "")) for n, t in texts.items()],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(n, int(300 <= n < 330)) for n in texts if n % 2],
        ),
        "benchmark": ("item_id bigint, text string", [(1, question)]),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    packed = corpus_pipeline.run(spark, str(tmp_path))

    removals_by_stage = [range(300, 330), [], [500, 501], [600]]
    edits_by_stage = [{}, {n: generate_clean_text(n) for n in range(400, 405)}, {}, {}]
    for output, removed_ids, edited_texts in zip(
        stage_outputs, removals_by_stage, edits_by_stage
    ):
        texts = {
            n: text for n, text in texts.items() if n not in removed_ids
        } | edited_texts
        assert output.dtypes == read_table(spark, str(tmp_path), "documents").dtypes
        assert sorted(map(tuple, output.collect())) == [
            (n, t, len(t or "")) for n, t in texts.items()
        ]
    assert sorted(row.doc_id for row in packed.collect()) == list(texts)
