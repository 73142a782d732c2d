"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All but the last return the ``documents`` columns
and drop any others. Every stage accepts empty input.

Run as a resumable job with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barmill.llm import language, packing, quality, queries, repeats, simhash
from barmill.session import get_session
from barmill.storage import Folder, Location, Scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The filter uses only the text, so duplicate rows and rows with nulls in other columns are kept.
    """
    docs = docs.select(*COLUMNS)
    return language.filter_by_language(
        docs, language.fit_languages(docs.filter(~queries.is_held_out()))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or a rule calibrated on ``labels``.

    Null and empty texts fail the base rules. Rows without a language use the thresholds for rare
    languages. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(docs, quality.calibrate_thresholds(docs, labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, and drop exact duplicates.

    Texts that are null or have no words form one cluster. Null IDs sort last.
    """
    docs = docs.select(*COLUMNS)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, drop documents this leaves empty, and recompute ``n_chars``.

    A passage must meet either the byte or the word length threshold. Rows without such a passage
    are kept, even if they contain nulls. Passages in duplicate rows count as duplicated.
    """
    docs = docs.select(*COLUMNS)
    deduped_df = repeats.strip_repeated_text(
        docs, queries.REPEAT_BYTES, words=queries.PASSAGE_WORDS
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences with the same source mixture, returning one row per segment.

    Each segment includes its ``packed_ids``. Null text is treated as empty, a null source as rare.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read back."""
    docs = queries.read_corpus_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark).save(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, sf_dir: str, output: Location) -> dict[str, str]:
    """Write each stage's result and the padded ``sequences`` under ``output``; return their URIs.

    Each stage writes a new directory, then a ``<stage>.done`` marker that points to it. A rerun
    resumes at the first stage without a marker, so an interruption loses at most one stage. Nothing
    is overwritten or deleted. Raises ``ValueError`` if ``output`` was started from different input.
    """

    def assemble(spark: SparkSession, segments_df: DataFrame, sf_dir: str) -> DataFrame:
        return packing.assemble_sequences(segments_df, queries.SEQUENCE_LENGTH)

    output = Folder.at(spark, output)
    source = Folder.at(spark, sf_dir).uri
    if not output.has_file("source"):
        output.write_new("source", source.encode())
    if (recorded_source := output.read("source").decode()) != source:
        raise ValueError(f"{output} holds a corpus made from {recorded_source}")

    df = queries.read_corpus_table(spark, sf_dir)
    stage_uris = {}
    for name, stage in [*STAGES, ("sequences", assemble)]:
        if not output.has_file(f"{name}.done"):
            target = output.new_subfolder(f"{name}-")
            stage(spark, df, sf_dir).write.parquet(target.uri, compression="zstd")
            output.write_new(f"{name}.done", target.name.encode())
        stage_uris[name] = (output / output.read(f"{name}.done").decode()).uri
        df = spark.read.parquet(stage_uris[name])
    return stage_uris


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    for name, uri in build(spark, args.data_dir, args.output).items():
        print(f"{name}: {spark.read.parquet(uri).count()} rows in {uri}")


if __name__ == "__main__":
    main()
