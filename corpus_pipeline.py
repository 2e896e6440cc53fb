"""From raw documents to training batches: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the
full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.

    python corpus_pipeline.py --input /data/corpus --output /data/training
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from shelftally.llm.decontamination import drop_contaminated
from shelftally.llm.near_duplicates import drop_near_duplicates
from shelftally.llm.packing import pack_documents
from shelftally.llm.quality import keep_good_documents
from shelftally.llm.queries import COUNTING_TOKENIZER
from shelftally.llm.secret_scan import redact_secrets
from shelftally.llm.tokenizer import TokenizerFile
from shelftally.session import build_session, create_scratch_folder, scratch_scope
from shelftally.sources.files import Folder
from shelftally.sources.inputs import read_input
from shelftally.sources.tables import Table

_INPUT_MARKER_FILE = "_input.txt"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that of the least id, of each class of near duplicates and repeated rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Rows with null text are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` accordingly. Keeps all rows."""
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    redacted = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches, one row per sequence. Empty text yields an empty sequence."""
    return pack_documents(docs, TokenizerFile.read(COUNTING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir`` using a scratch folder and return the packed batches."""
    *_, batches = build(spark, sf_dir, create_scratch_folder(spark)).values()
    return batches.read()


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, Table]:
    """Run all stages on the documents in ``sf_dir`` and return the output tables by stage name.

    Each result is written as Parquet under ``output_dir`` and read back by the next stage. Token
    positions in ``packing`` refer to the text in ``secret_scans``. An interrupted run resumes at
    the first incomplete stage. Input changes are not detected: drop a stage's table to rerun it
    and all downstream stages. Raises ``ValueError`` if ``output_dir`` was built from a different
    data folder.
    """
    output = Folder(spark, output_dir)
    _validate_or_record_input(output, Folder(spark, sf_dir).path)
    tables = {name: Table(spark, f"{output.path}/{name}") for name, _ in STAGES}
    for upstream, downstream in pairwise(tables.values()):
        if downstream.exists() and not upstream.exists():
            downstream.drop()

    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not tables[name].exists():
            with scratch_scope():
                tables[name].replace(stage(spark, docs, sf_dir))
        docs = tables[name].read()
    return tables


def _validate_or_record_input(output: Folder, source: str) -> None:
    if not output.has(_INPUT_MARKER_FILE):
        output.write_text(_INPUT_MARKER_FILE, source)
    elif (recorded_source := output.read_text(_INPUT_MARKER_FILE)) != source:
        raise ValueError(
            f"{output.path} was built from {recorded_source}. Choose a new output folder."
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output location."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args(argv)
    for name, table in build(build_session(), args.input, args.output).items():
        print(name, table.read().count(), table.location(), sep="\t")


if __name__ == "__main__":
    main()
