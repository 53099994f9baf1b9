"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Every stage also
handles those inputs when run standalone, as well as nulls in other columns, extra columns with
arbitrary names, and an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from orderwake.llm.decontamination import drop_contaminated
from orderwake.llm.near_duplicates import drop_near_duplicates
from orderwake.llm.packing import assemble_sequences, pack
from orderwake.llm.prefix_doubling import remove_repeated_bytes
from orderwake.llm.quality_rules import drop_low_quality
from orderwake.llm.queries import SEQUENCE_LENGTH, read_table, training_pieces
from orderwake.llm.workspace import Workspace
from orderwake.session import build_session
from orderwake.sources.store import Store, Table

# Low enough to catch any passage of more than 50 words averaging three letters each.
MIN_REPEAT_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or atypical for their language."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars`, and drop documents left blank as a result."""
    # Null out the text in the row struct to avoid shuffling it twice.
    row = struct("*").withField("text", lit(None).cast("string")).alias("row")
    deduplicated = remove_repeated_bytes(docs.select("text", row), MIN_REPEAT_BYTES)

    original, edited = (
        col("row").withField("text", col(c)) for c in ("text", "kept_text")
    )
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        edited = edited.withField("n_chars", n_chars)
    is_unchanged = col("n_removed") == 0
    return (
        deduplicated.filter(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(when(is_unchanged, original).otherwise(edited).alias("row"))
        .select("row.*")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk's `ids` a position in a training sequence."""
    packed = pack(training_pieces(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared workspace."""
    df = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus_pipeline") as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            result = workspace.store(
                stage(spark, df, sf_dir), keep=stage_number == len(STAGES)
            )
            if stage_number > 1:
                workspace.release(df)
            df = result
    return df


def run_with_checkpoints(spark: SparkSession, sf_dir: str, store: Store) -> DataFrame:
    """Like `run`, but checkpoint each stage's result to `store` as a table named after the stage.

    Each table is committed atomically, with its row count in `store.notes` under the same name.
    A rerun resumes after the last completed stage, so a failed application loses at most one
    stage. A store is tied to one data directory, whose tables must not change between runs.
    """
    source_dir = sf_dir.rstrip("/")
    if store.notes.get("source", source_dir) != source_dir:
        raise ValueError(f"{store.root} holds the stages of {store.notes['source']}")
    df = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        table = Table(name)
        if not store.has(table):
            with store.transaction() as transaction:
                written = transaction.replace(table, stage(spark, df, source_dir))
                transaction.notes.update({"source": source_dir, name: written.count()})
        df = store.read(table)
    return df


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--store", required=True, help="folder for the stages; reuse it to resume"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args()

    spark = build_session()
    store = Store(spark, args.store)
    assemble_sequences(run_with_checkpoints(spark, args.data, store)).write.parquet(
        args.output
    )
    for name, _ in STAGES:
        print(f"{name}: {store.notes[name]} rows")


if __name__ == "__main__":
    main()
