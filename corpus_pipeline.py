"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from searoom.llm.decontamination import drop_contaminated
from searoom.llm.language_id import fit_language_model, filter_by_language_score
from searoom.llm.line_dedup import drop_duplicate_lines
from searoom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from searoom.llm.queries import PACKING_VOCABULARY
from searoom.llm.simhash import drop_near_duplicates
from searoom.llm.tokenizing import get_vocabulary_path
from searoom.session import build_session
from searoom.sources.scratch import materialize_steps
from searoom.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the input labels and drop documents that match no language.

    Documents with null text or no letters are dropped. A null label alone does not drop a row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that become blank, and update ``n_chars``."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 2,048-token sequence."""
    chunks_df = tokenize_and_split(docs, get_vocabulary_path(PACKING_VOCABULARY))
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared directory and deleted once the next stage's
    output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(args.local), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
