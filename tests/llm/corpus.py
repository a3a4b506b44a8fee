"""Small test corpora. All text, including the toxic examples, is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.llm.common.tasks import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["sk", "fj", "ør", "en", "vik", "rud", "hå", "st"],
    "south": ["la", "mi", "ño", "ra", "ci", "ue", "do", "ta"],
    "east": ["жи", "ко", "ва", "ну", "ст", "ой", "ле", "да"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two Words",
    "1234 !!! 56",
    "ÉCOLE école no  break 　 x\x1c y\x00z \u0085 end",
    "it's  they'll 'd, a.b ...\n\n\n  x <|endoftext|> y\n <|endoftext|>\n",
    "漢字かな 😀😀 a×b ÷ é",
    "x" * 5000,
    "the same three words " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score node bucket tile ids length start offset size slot lane row it rank task".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "south") -> str:
    syllables = SYLLABLES[lang]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    columns = list(zip(*rows)) or [[]] * len(schema.split(", "))
    return create_local_dataframe(spark, map(list, columns), schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark, [(n, text, None, None) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering regular text, edge-case text, a duplicate, a null id and extreme ids."""
    rng = random.Random(7)
    texts = [
        generate_text(rng, rng.randint(1, 400)) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    rows = [
        (3 * n - 20, text, None, [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        (None, "no id here at all", None, "a"),
        (2**63 - 1, "last", "south", ""),
    ]
    rng.shuffle(rows)
    return rows


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def embeddings(spark: SparkSession, vectors: Iterable[tuple]) -> DataFrame:
    rows = [(i, v.tolist() if isinstance(v, np.ndarray) else v) for i, v in vectors]
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node in an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
