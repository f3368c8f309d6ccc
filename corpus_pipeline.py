"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last preserve the input schema, including extra columns with arbitrary names. Long texts
are never truncated, and an empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

from __future__ import annotations

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martspark.llm import mixing
from martspark.llm.decontamination import drop_contaminated
from martspark.llm.language import filter_by_language
from martspark.llm.queries import train_language_model, read_table, token_round_trip
from martspark.llm.simhash import drop_near_duplicates
from martspark.runtime import build_session, new_scratch_path
from martspark.sources.folders import Folder

log = logging.getLogger("martspark.corpus_pipeline")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    Null and empty texts are dropped. A null ``lang`` only excludes a row from model training. Null
    and duplicate IDs pass through.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Null and empty texts form a single cluster. For duplicate IDs, the row whose text sorts last is
    kept. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept. Rows with null or duplicate IDs are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    A null source is treated as its own source, and sources with no text are dropped. Rows with
    duplicate or null IDs share a random draw only if their texts are also equal.
    """
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mixing.mix(nested_df, mixing.compute_source_rates(docs)).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token IDs of each document copy in shuffle order, then read them back.

    Stored tables are unordered, so copy numbers are recomputed to restore the order. Null and empty
    texts produce only the EOS token, and rows with null or duplicate IDs are written as usual.
    Files are written to the new directory ``path``, or by default to the shared scratch directory.
    """
    copy_window = Window.partitionBy(F.xxhash64("text"), "doc_id").orderBy("doc_id")
    copies_df = docs.select(
        "doc_id", "text", (F.row_number().over(copy_window) - 1).alias("copy")
    )
    return token_round_trip(copies_df, mixing.shuffle_key(), path)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing to ``output`` or a scratch directory.

    Each stage writes ``<stage>/documents.parquet``, and token files go to ``token_output/tokens``.
    A stage's directory is renamed into place only on success, so rerunning with the same ``output``
    resumes an interrupted run and skips completed stages. Raises ``ValueError`` if that run was
    started from a different input directory.
    """
    docs = read_table(spark, sf_dir)
    output_dir = Folder(spark, output or new_scratch_path(spark))
    _register_input_source(output_dir, Folder(spark, sf_dir).uri)
    for name, stage in STAGES:
        if not output_dir.exists(name):
            attempt_dir = f"_attempts/{uuid.uuid4().hex}"
            kwargs = (
                {"path": f"{output_dir.path}/{attempt_dir}/tokens"}
                if stage is encode
                else {}
            )
            result_df = stage(spark, docs, sf_dir, **kwargs)
            result_df.write.parquet(
                f"{output_dir.path}/{attempt_dir}/documents.parquet"
            )
            output_dir.move(attempt_dir, name)
            log.info("finished %s/%s", output_dir.path, name)
        docs = read_table(spark, f"{output_dir.path}/{name}")
    return docs


def _register_input_source(output: Folder, source: str) -> None:
    if not output.exists("_input"):
        output.write_bytes("_input", source.encode())
    if (registered_source := output.read_text("_input")) != source:
        raise ValueError(f"{output.path} holds a run over {registered_source}")


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run to go on with"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        print(name, read_table(spark, f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
