"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studyloom.llm.queries import END_ID, vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row start end score spans kept node label count size piece length ids offset sequence_id "
    "fingerprint component_id salt key_hash kind hex cell masked host path rule position segment "
    "cost audit anchor partition pages pairs groups"
).split()

# Null text, empty text, a duplicate row, one ID with two different texts, and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, "said twice"),
    (903, "said twice"),
    (904, "an earlier draft"),
    (904, "the final text"),
    (None, "belongs to nobody"),
]
EDGE_CASE_TEXTS = {901: "", 902: "", 903: "said twice", 904: "the final text"}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None], odd: bool = False
) -> DataFrame:
    """Create a `doc_id`, `text` DataFrame. If `odd`, add `EDGE_CASE_ROWS` and conflicting columns."""
    docs_df = table(
        spark, [*texts.items(), *EDGE_CASE_ROWS * odd], "doc_id long, text string"
    )
    return with_conflicting_columns(docs_df) if odd else docs_df


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow so that repeated reads are cheap."""
    return spark.createDataFrame(
        spark.createDataFrame(list(rows), schema).toArrow(), schema
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka to mi ren sol du ve lan or ish"
) -> str:
    """Generate `n_words` random words, each made of one to four of the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def connected_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path()))


def plain_ids(text: str) -> bytes:
    """Tokenize the full text directly with the library and return its IDs plus `END_ID` as bytes."""
    token_ids = _tokenizer().encode(text, add_special_tokens=False).ids
    return np.array([*token_ids, END_ID], "<u4").tobytes()
