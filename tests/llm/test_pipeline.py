"""End-to-end tests that each pipeline stage removes exactly the rows it targets."""

from collections import Counter

import corpus_pipeline
from dewline.llm.corpus import SCHEMAS, Corpus
from dewline.llm.sharding import read_shards
from dewline.session import materialize
from tests.compare import values
from tests.llm.samples import (
    write_corpus,
    insulting,
    prose,
    add_conflicting_columns,
    words,
)


def document(doc_id, text, language="en"):
    return doc_id, text, language, f"source{(doc_id or 0) % 3}", len(text)


def test_each_stage_outputs_expected_rows(spark, tmp_path):
    languages = ["en"] * 90 + ["de"] * 15 + ["fr"] * 15
    clean = [document(i, prose(i, 120, lang), lang) for i, lang in enumerate(languages)]
    toxic = [document(200 + i, insulting(i)) for i in range(30)]
    duplicates = [
        document(300, clean[0][1]),
        document(301, clean[1][1] + " extra"),
        clean[2],
    ]
    benchmark_item = " ".join(words("item", 30))
    contaminated = [
        document(400, f"{prose(400)} {benchmark_item[20:-20]} {prose(401)}")
    ]
    edge_cases = [
        (500, None, None, None, None),
        document(501, ""),
        document(None, prose(502, 3000)),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean + toxic + duplicates + contaminated + edge_cases,
        labels=[(row[0], 1, int(row in toxic)) for row in clean[10:] + toxic[10:]],
        benchmark=[(1, benchmark_item)],
    )

    docs_df = input_df = add_conflicting_columns(
        Corpus(spark, corpus_dir).table("documents")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs[name] = Counter(values(docs_df, *input_df.columns[:5]))

    assert stage_outputs["toxicity"] == Counter(
        clean + duplicates + contaminated + edge_cases
    )
    assert stage_outputs["near_duplicates"] == Counter(
        clean + contaminated + edge_cases
    )
    assert stage_outputs["decontamination"] == Counter(clean + edge_cases)
    token_counts = Counter()
    for _, text, language, _, _ in stage_outputs["mixing"].elements():
        token_counts[language] += len((text or "").split())
    assert 0.45 < token_counts["en"] / token_counts.total() < 0.65
    assert (
        stage_outputs["mixing"][edge_cases[0]]
        == stage_outputs["mixing"][edge_cases[1]]
        == 1
    )
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert values(docs_df.select("shard").distinct()) == [
        (shard,) for shard in range(8)
    ]


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path / "corpus"), str(tmp_path / "shards")])
    output_df = read_shards(spark, str(tmp_path / "shards"))
    assert output_df.isEmpty()
    assert output_df.columns[:5] == [
        column.split()[0] for column in SCHEMAS["documents"].split(",")
    ]
