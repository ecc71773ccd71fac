"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()


def prose(seed, n_words):
    """Generate random words that are unlikely to repeat, arranged as one sentence per line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)]
    return "".join(
        word + (".\n" if index % 20 == 19 else " ") for index, word in enumerate(words)
    ).strip()


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\x1cwords  joined \x00 ",
    "ÉCOLE İstanbul ΣΟΦΟΣ straße é \u0301x",
    "日本語の文章。 emoji 👩‍👩‍👧 𝔘𝔫𝔦 <|endoftext|> it's",
    "same line\nsame line\n\n \nsame line\r\n",
    "a" * 3_000,
    "ab " * 1_000,
]


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from texts, numbered from 0, or from ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(_table(rows, "doc_id")).repartition(partitions)


def write_corpus(folder, texts, items=()):
    """Write ``documents`` and ``benchmark`` tables with sequential IDs, and return the folder's path."""
    pq.write_table(
        _table(list(enumerate(texts)), "doc_id"), folder / "documents.parquet"
    )
    pq.write_table(
        _table(list(enumerate(items)), "item_id"), folder / "benchmark.parquet"
    )
    return str(folder)


def load_sample_texts(sample_root, table="documents"):
    return pq.read_table(sample_root / "sf0.001" / f"{table}.parquet")[
        "text"
    ].to_pylist()


def _table(rows, id_column):
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
