"""Pipeline that turns raw documents into packed training sequences using `tillworks.llm`.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last returns documents with the same columns as its input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tillworks.llm import settings
from tillworks.llm.boilerplate import remove_boilerplate
from tillworks.llm.mixing import resample_documents
from tillworks.llm.packing import assemble_sequences
from tillworks.llm.quality import evaluate_quality
from tillworks.llm.queries import build_packed_chunks, read_table
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.session import build_session
from tillworks.sources.frames import materialize_with_cleanup


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the rest in a struct so outputs cannot overwrite them."""
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "source", passthrough.alias("row"))


def _unpack_cleaned_documents(cleaned_df: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in cleaned_df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("clean_text").cast("bigint"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source template lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _unpack_cleaned_documents(
        evaluate_quality(_pack_passthrough_columns(docs)).filter("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping the first occurrence of each.

    This retains one copy of a syndicated article. Null and emptied documents are kept.
    """
    return _unpack_cleaned_documents(
        remove_boilerplate(_pack_passthrough_columns(docs), keep_first=True)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each document zero, one or two times.

    Upsampled copies keep their `doc_id`. Texts with no words are dropped.
    """
    return resample_documents(docs, settings.MIX_PLAN)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and empty texts, and return the packed chunks."""
    return build_packed_chunks(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous:
            previous.free()
        docs, previous = materialized.rows, materialized
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the training sequences of a corpus, padded with the end-of-document id."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    chunks = run(spark, args.corpus)
    sequences = assemble_sequences(
        chunks, settings.END_OF_DOCUMENT_ID, settings.SEQUENCE_TOKENS
    )
    sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
