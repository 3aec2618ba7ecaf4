import os

import pytest

import corpus_pipeline
from spark_pnl.llm import exact_dedup, jobs, language_id, near_dedup, packing, source_mix, token_counts, token_files, toxicity
from spark_pnl.llm import url_rules, vector_dedup
from spark_pnl.session import new_run_dir, staged


def test_stages_keep_columns_and_shrink(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf01), f"test-{name}")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 500
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert pieces.where("start = 0").count() == sizes[4]


def empty(spark, schema):
    return spark.createDataFrame([], schema)


@pytest.mark.parametrize("name", ["language", "files", "counts", "toxicity", "packing", "vectors", "rules", "exact", "near", "mix"])
def test_empty_tables_give_empty_results(spark, name):
    docs = empty(spark, "doc_id long, text string, lang string, source string, score double, kept int")
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    if name == "files":
        folder = new_run_dir(spark, "no-tokens")
        token_files.write_token_files(docs, folder, tokenizer)
        found = token_files.read_token_files(spark, folder)
    elif name == "rules":
        found = url_rules.judge_urls(
            empty(spark, "page_id long, url string"), empty(spark, "host string, path string, verdict string")
        )
    else:
        found = {
            "language": lambda: language_id.identify_languages(docs, language_id.language_profiles(docs)),
            "counts": lambda: token_counts.count_tokens(docs, tokenizer),
            "toxicity": lambda: toxicity.score_toxicity(
                docs, toxicity.train_toxicity(docs, empty(spark, "doc_id long, toxic int"))
            ),
            "packing": lambda: packing.pack_documents(docs, tokenizer),
            "vectors": lambda: vector_dedup.near_duplicate_vectors(
                empty(spark, "vec_id long, embedding array<float>, label int")
            ),
            "exact": lambda: exact_dedup.exact_duplicates(docs),
            "near": lambda: near_dedup.near_duplicates(docs),
            "mix": lambda: source_mix.mix_sources(docs),
        }[name]()
    assert found.count() == 0
