"""From raw documents to a training mix: filter, deduplicate, decontaminate, and mix to target weights.

Each stage takes the session, the previous stage's output, and the archive directory, which also contains `labels`
and `benchmark`. All stages except the last preserve the input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from isotherm.llm.decontamination import flag_contamination
from isotherm.llm.mixing import mix_sources
from isotherm.llm.near_dedup import drop_near_duplicates
from isotherm.llm.queries import read_corpus_table, read_documents, rotating_weights
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.llm.toxicity import fit_toxicity, score_toxicity
from isotherm.runtime.session import start_session
from isotherm.runtime.workspace import new_output_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MAX_TOXICITY = 0.5


def _pack_row(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a `row` struct so that an operator's output columns cannot overwrite them.

    The struct's text field is an empty placeholder, to avoid shuffling the text twice.
    """
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row(packed_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Restore the columns packed by `_pack_row`, taking the text from `text_col`."""
    return packed_df.select(
        col("row").withField("text", col(text_col)).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least `MAX_TOXICITY`. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    is_toxic = (col("score") >= MAX_TOXICITY) & (col("n_matched_clauses") > 0)
    return _unpack_row(score_toxicity(_pack_row(docs), model).filter(~is_toxic))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping one row with the lowest id per group.

    Texts with no words are always kept.
    """
    return _unpack_row(drop_near_duplicates(_pack_row(docs)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and update `n_chars`.

    Documents that lose all their words are dropped. Those with no such passage, including null and empty ones, are
    unchanged.
    """
    deduped_df = remove_repeated_passages(_pack_row(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(
            col("n_removed") > 0,
            length("kept_text").cast(docs.schema["n_chars"].dataType),
        )
        deduped_df = deduped_df.withColumn(
            "row",
            col("row").withField("n_chars", n_chars.otherwise(col("row.n_chars"))),
        )
    return _unpack_row(deduped_df, "kept_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _pack_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_row(flagged_df.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per selected document excerpt, with its shard and recomputed `n_chars`.

    Null texts and texts with no words produce no rows. Excerpt position columns overwrite same-named input columns.
    """
    excerpts = mix_sources(docs, rotating_weights).excerpts
    if "n_chars" in docs.columns:
        excerpts = excerpts.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return excerpts


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the archive's documents and return the training mix.

    Each stage writes Parquet to `output_dir/<stage name>`, which must not already exist, and the next stage reads
    from there. `output_dir` defaults to a new directory in the shared workspace.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "archive", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder that gets one subfolder per stage")
    arguments = parser.parse_args()
    run(start_session("corpus"), arguments.archive, arguments.output)
