"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.llm.exact_dedup import drop_duplicates
from rosterlake.llm.packing import assemble_sequences
from rosterlake.llm.quality import drop_low_quality
from rosterlake.llm.queries import packing_layout, read_table
from rosterlake.llm.secret_scan import redact_secrets
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.session import build_session
from rosterlake.sources import files, scratch


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on ``docs``, plus null or blank texts."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    return drop_duplicates(docs, keep="largest")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, length_column="n_chars")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text becomes a single-token chunk."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows.

    Each stage's output is checkpointed under the stage name, so losing an executor recomputes at
    most part of one stage. Checkpoints go to ``keep_in`` or, by default, to a shared scratch
    directory that lasts until the application ends. An existing checkpoint is reused if ``resume``
    is set, and raises ``FileExistsError`` otherwise.
    """
    folder = keep_in or scratch.create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _load_or_compute_stage(
            spark, folder, name, partial(stage, spark, docs, sf_dir), resume
        )
    return docs


def write_sequences(
    spark: SparkSession, sf_dir: str, folder: str, resume: bool = False
) -> dict[str, int]:
    """Write each stage's output and the training ``sequences`` of token ids to ``folder``.

    Returns the row counts of the input and of each output.
    """
    run(spark, sf_dir, folder, resume)
    results = {"documents": read_table(spark, sf_dir, "documents")}
    results |= {
        name: spark.read.parquet(files.join(folder, name)) for name, _ in STAGES
    }

    def build_sequences() -> DataFrame:
        return assemble_sequences(packing_layout(results["secret_scan"], with_ids=True))

    results["sequences"] = _load_or_compute_stage(
        spark, folder, "sequences", build_sequences, resume
    )
    return {name: df.count() for name, df in results.items()}


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into training sequences, and print what each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "results", help="the folder for each stage's table and the sequences"
    )
    parser.add_argument(
        "--resume", action="store_true", help="carry on after a stopped run"
    )
    parser.add_argument(
        "--master", help="by default, the choice is left to spark-submit"
    )
    options = parser.parse_args(arguments)
    spark = build_session(options.master)
    counts = write_sequences(spark, options.corpus, options.results, options.resume)
    for name, count in counts.items():
        print(f"{name}: {count} rows")


def _load_or_compute_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    compute: Callable[[], DataFrame],
    resume: bool,
) -> DataFrame:
    """Read a stage's checkpoint, computing and writing it first if it is missing.

    Output goes to a temporary path and is renamed on success, so a partial write is never reused.
    """
    path = files.join(folder, name)
    if not files.exists(spark, path):
        temp_path = files.join(folder, f"unfinished-{name}-{uuid.uuid4().hex}")
        compute().write.parquet(temp_path)
        files.move(spark, temp_path, path)
    elif not resume:
        raise FileExistsError(f"{path} holds the result of an earlier run")
    return spark.read.parquet(path)


if __name__ == "__main__":
    main()
