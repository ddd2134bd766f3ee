"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names. The first stage drops null and empty texts, the second drops
duplicate rows, and all stages accept empty input. See the operator docstrings for other edge cases.

Run it with ``spark-submit corpus_pipeline.py --data FOLDER --state FOLDER``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm.corpus import read_corpus_table
from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.language import filter_by_language
from rosterflow.llm.queries import (
    NUM_SHARDS,
    fit_corpus_language_model,
    build_corpus_mix,
    read_documents,
)
from rosterflow.llm.sharding import ShardTree, assign_shards
from rosterflow.llm.simhash import drop_near_duplicates
from rosterflow.session import session_builder
from rosterflow.storage.files import SharedFolder
from rosterflow.storage.state import JobState


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by a model trained on the ``lang`` column.

    Null texts, texts without letters and ties between languages are dropped. With no labels, the result is empty.
    """
    return filter_by_language(docs, fit_corpus_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 3), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which passages from the benchmark table account for at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting one row each time a document is sampled."""
    return build_corpus_mix(docs).rows


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a region, rack, shard and slot. Copies of a document get distinct slots in the same shard."""
    return assign_shards(docs, ShardTree(NUM_SHARDS))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet, committed and read back.

    Outputs are stored in ``state_dir``, which defaults to a new path under the checkpoint directory. Pass the state of
    an interrupted run to resume after its last completed stage. State from a different ``sf_dir`` raises ValueError.
    """
    state = JobState(spark, state_dir)
    source = SharedFolder(spark, sf_dir).absolute_path()
    if state.values.get("source", source) != source:
        raise ValueError(
            f"{state.folder} holds a run on {state.values['source']}, not on {source}"
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not state.has(name):
            commit = state.begin()
            commit.replace(name, stage(spark, docs, sf_dir))
            commit.finish(source=source)
        docs = state.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = ArgumentParser(description="From raw documents to a sharded training mix.")
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--state",
        required=True,
        help="folder for every stage's result; give it again to resume",
    )
    options = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    run(spark, options.data, options.state)
    state = JobState(spark, options.state)
    for name, _ in STAGES:
        print(f"{name:28}{state.rough_size(name):>16,} rows")


if __name__ == "__main__":
    main()
