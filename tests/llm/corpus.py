"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "nu", "ro", "sa", "ke"),
    "bb": ("schü", "berg", "ung", "eit", "pfä", "zen", "lich", "ver"),
    "cc": ("да", "ро", "ски", "мир", "по", "ну", "жи", "ет"),
}

# Column names chosen to collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "verdict",
    "identity",
    "origin",
    "draw",
    "size",
    "masked",
    "block",
    "key",
    "odd.name",
)
CONFLICTING_COLUMNS += ("col17", "back`tick", "filler")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "7",
    "?!",
    "x",
    "same words again",
    "same words again",
    "🙂 東京 é\x00\r\n",
    "a" * 5_000,
)

# Text fragments that get special handling from normalisers and tokenizers.
EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
        "▁",
        "\u200b",
    ),
    *(
        "İ",
        "Σ",
        "ß",
        "é",
        "à",
        "\u0301",
        "\u0323",
        "ᄀ",
        "ᅡ",
        "東",
        "🙂",
        "the",
        " the",
        " qzxv",
        "A",
        "7",
    ),
    *(
        ".",
        ",",
        "'",
        "'s",
        "!",
        "=",
        "\u0338",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\x00",
    ),
)


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 12))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def make_document_table(texts: Sequence[str | None], **columns: Iterable) -> pa.Table:
    """Build a ``documents`` table that also includes ``CONFLICTING_COLUMNS``. ``columns`` overrides the defaults."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    data = (
        defaults | dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(texts)) | columns
    )
    types = dict.fromkeys(data, "string") | {"doc_id": "int64", "n_chars": "int64"}
    return pa.table(
        {name: pa.array(list(column), types[name]) for name, column in data.items()}
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns)).coalesce(3)


def make_examples_df(
    spark: SparkSession, rows: Sequence[tuple[str | None, int | None]]
) -> DataFrame:
    texts = pa.array([text for text, _ in rows], "string")
    labels = pa.array([label for _, label in rows], "int32")
    return spark.createDataFrame(pa.table({"text": texts, "label": labels})).coalesce(3)


def values(docs: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
