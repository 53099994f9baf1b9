"""The corpus pipeline on planted cases. All documents and benchmark items here are made up."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import assert_true, col, length, lit

import corpus_pipeline
from orderwake.sources.store import Store
from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_duplicate_and_null_ids,
)

QUESTION = generate_text(100, 20)
BOILERPLATE = generate_text(101, 51)
TEXTS = {
    **{f"clean {seed}": generate_text(seed, 150) for seed in range(20)},
    "shouting": generate_text(20, 150).upper(),
    "exact copy": generate_text(0, 150),
    "near copy": replace_random_words(generate_text(1, 150), 0, 1),
    "with boilerplate": f"{generate_text(21, 100)}\n{BOILERPLATE}",
    "only boilerplate": BOILERPLATE,
    "leak": f"{generate_text(22, 100)} {QUESTION}",
    **{f"odd {at}": text for at, text in enumerate(EDGE_CASE_TEXTS)},
}
NAMES = list(TEXTS)
EDGE_CASE_NAMES = {name for name in NAMES if name.startswith("odd")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(spark, TEXTS.values()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_only_the_clean_documents_are_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(NAMES[row.doc_id] for row in packed) == sorted(
        [*NAMES[:20], "with boilerplate"]
    )


def test_a_failed_run_goes_on_after_its_last_finished_stage(
    spark, folder, store, monkeypatch
):
    started = []

    def first_five(spark, docs, sf_dir):
        started.append("first_five")
        return docs.filter("doc_id < 5")

    def even_ids(spark, docs, sf_dir):
        started.append("even_ids")
        fails = lit(started.count("even_ids") == 1) & (col("doc_id") == 4)
        return docs.filter(assert_true(~fails, "made-up failure").isNull()).filter(
            "doc_id % 2 = 0"
        )

    stages = [(stage.__name__, stage) for stage in (first_five, even_ids)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def resumed(data_dir: str) -> list[int]:
        rows = corpus_pipeline.run_with_checkpoints(
            spark, data_dir, Store(spark, store.root)
        )
        return sorted(row.doc_id for row in rows.collect())

    with pytest.raises(Exception, match="made-up failure"):
        resumed(folder)
    assert resumed(folder) == resumed(f"{folder}/") == [0, 2, 4]
    assert started == ["first_five", "even_ids", "even_ids"]
    assert Store(spark, store.root).notes == {
        "source": folder,
        "first_five": 5,
        "even_ids": 3,
    }
    with pytest.raises(ValueError, match="holds the stages of"):
        resumed(f"{folder}/other")


def run_stages_independently(spark, docs, folder: str) -> dict[str, list]:
    def rows(stage) -> list:
        result = stage(spark, docs, folder)
        assert stage is corpus_pipeline.packing or result.dtypes == docs.dtypes
        return result.collect()

    names, stages = zip(*corpus_pipeline.STAGES)
    with ThreadPoolExecutor() as pool:
        return dict(zip(names, pool.map(rows, stages)))


def test_each_stage_alone_makes_just_its_own_decisions_on_odd_rows(spark, folder):
    docs = with_duplicate_and_null_ids(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    docs = with_conflicting_columns(
        docs, "kept", "kept_text", "contaminated", "n_removed"
    )
    results = run_stages_independently(spark, docs, folder)
    assert len(results.pop("packing")) == len(TEXTS)

    dropped, changed = {}, {}
    for stage, rows in results.items():
        assert_columns_preserved(rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        texts = {NAMES[row.number]: row.text for row in rows}
        dropped[stage] = TEXTS.keys() - texts.keys()
        changed |= {
            (stage, name): text for name, text in texts.items() if text != TEXTS[name]
        }

    assert (
        changed.pop(("suffix_array_dedup", "with boilerplate"))
        == f"{generate_text(21, 100)}\n"
    )
    assert changed.keys() == {
        ("suffix_array_dedup", name) for name in ("clean 1", "near copy")
    }
    # "clean 0" has a null id here, so it is its copy that stays.
    assert dropped == {
        "quality_rules": {"shouting", *EDGE_CASE_NAMES},
        "near_dedup": {"clean 0", "near copy"},
        "suffix_array_dedup": {"clean 0", "exact copy", "only boilerplate"},
        "decontamination": {"leak"},
    }


def test_each_stage_takes_an_empty_table(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    assert not any(run_stages_independently(spark, nothing, folder).values())
