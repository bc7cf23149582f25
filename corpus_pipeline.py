"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve their input columns, regardless of name. Every stage drops rows with a null
`doc_id`, deduplicates by `doc_id` (keeping the maximum text), and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from studyloom.llm import queries
from studyloom.llm.decontamination import drop_contaminated
from studyloom.llm.documents import keyed, exclude_by_id
from studyloom.llm.language_id import fit_languages, identify_languages
from studyloom.llm.packing import pack_best_fit
from studyloom.llm.secret_scan import redact_secrets
from studyloom.llm.simhash import drop_near_duplicates
from studyloom.runtime.lineage import Scratch, pin_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, empty, contain no letters, or match no language in `lang`.

    Rows with a null `lang` are excluded from training but still classified. Identical texts get
    the same result. A very long text needs about 50x its size in task memory. See the module
    docstring for how null ids, duplicate ids and extra columns are handled.
    """
    with keyed(docs) as docs:
        return exclude_by_id(
            docs, identify_languages(docs, fit_languages(docs)).where("rejected")
        )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Texts with no words, including null and empty ones, form a single cluster. A very long text is
    fingerprinted without chunking and needs tens of times its size in memory. See the module
    docstring for how null ids, duplicate ids and extra columns are handled.
    """
    with keyed(docs) as docs:
        return drop_near_duplicates(
            docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
        )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table; an empty table drops none.

    Null and empty texts are kept, and identical texts get the same result. A very long text is
    scanned without chunking and needs about 80x its size in memory. See the module docstring for
    how null ids, duplicate ids and extra columns are handled.
    """
    with keyed(docs) as docs:
        return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars` to match, keeping every document.

    Null and empty texts are unchanged, and overlapping matches are merged into one mask. A very
    long text is scanned without chunking and needs a few times its size in memory. See the module
    docstring for how null ids, duplicate ids and extra columns are handled.
    """
    with keyed(docs) as docs:
        return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and packed position, dropping other input columns.

    A null or empty text encodes to just the end token. A very long text is tokenized in full and
    then chunked. Chunks of equal length are packed in id order. See the module docstring for how
    null and duplicate ids are handled.
    """
    packed = pack_best_fit(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Once an output is written, the previous output and the stage's intermediate tables are deleted,
    so a completed run leaves no unmasked copy of the corpus. Duplicate ids are checked only once,
    at the start.
    """
    with keyed(queries.read_table(spark, sf_dir, "documents")) as docs, Scratch(
        spark
    ) as scratch:
        for _, stage in STAGES:
            docs = pin_as_table(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
    return docs
