"""Build training sequences from raw documents: filter toxic text, deduplicate, mix sources and pack tokens."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import DOCUMENT_COLUMNS, read_documents
from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.mixing import SourceMixer, cyclic_weights
from reelrank.llm.packing import SequencePacker
from reelrank.llm.queries import SOURCE_WEIGHTS, read_training_labels, with_checksums
from reelrank.llm.tokenizing import read_tokenizer
from reelrank.llm.toxicity import drop_toxic
from reelrank.session import build_session
from reelrank.sources.scratch import ScratchSpace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold, learned from the labels in ``sf_dir``.

    Each row is scored on its full text, even if it has null fields. Duplicate rows are kept or dropped together, and a
    score equal to the threshold is dropped. Extra columns are ignored, and empty input produces empty output.
    """
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), read_training_labels(spark, sf_dir, "toxic")
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    Null, empty and whitespace-only texts are duplicates of each other, as are identical rows. Long texts are compared
    in full, chunk by chunk. Extra columns are ignored, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) from each cluster of near-duplicates.

    Documents are linked by an 80% overlap of five-word shingles. Texts with no words match nothing and are kept.
    Identical rows are reduced to one. Long texts use all their shingles. Extra columns are ignored, and empty input
    produces empty output.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, with source weights cycling through 5, 2, 1.

    Each row appears zero to three times. The null source is assigned its weight last, null texts have no words, and
    long texts are never split. Duplicate rows are sampled as needed to reach the target. Extra columns are ignored,
    and empty input produces empty output.
    """
    return SourceMixer(cyclic_weights(SOURCE_WEIGHTS)).mix(
        docs.select(*DOCUMENT_COLUMNS)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the token ids as segments of 1,024-token sequences.

    A null text becomes a single separator token. Long texts span multiple sequences, and rows that share an id are
    ordered by hash. Extra columns are ignored, and empty input produces empty output.
    """
    return with_checksums(SequencePacker().pack(docs, read_tokenizer()))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet for the next to read."""
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        docs = read_documents(spark, sf_dir)
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
