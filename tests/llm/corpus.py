"""A small edge-case corpus. All text, including insults and credentials, is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Added to every table to test for name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "id key score count size shard slot words n_words fingerprint group kept held_out secrets "
    "payload address window width contaminated piece_ids ids part document predicted"
).split()

SYLLABLES = {
    "north": "ka ri mo tu ves lin dor".split(),
    "south": "zé ba qui ñu og pha xi".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    word_syllables = [
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    ]
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


QUESTION = generate_text(900, 30)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \n\t ",
    "12 345 ###",
    "One",
    "A b  C\r\n\nA b  C\r\n \n \na b c a b c",
    "日本語のテキスト 😀 ÉCOLE école\x00<|endoftext|> <s>",
    "x" * 3_000,
    generate_text(1, 60_000),
    f"😀 TOKEN = '{'0a1b' * 8}' password=token:abcdefgh AKIA{'Q7' * 8} ſecret=abcdefgh",
    f"{generate_text(2, 40)} {QUESTION.upper()}, {generate_text(3, 40)}",
    f"{generate_text(4, 2_000)} {QUESTION}",
    " ".join(QUESTION.split()[:12]),
    "Is it TWO words? two-words, lone!",
    *[generate_text(5, 300)] * 3,
    generate_text(5, 300) + " more",
]
DOCUMENTS = [
    *[
        (index - 3, text, None, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        (
            doc_id,
            generate_text(doc_id, 60 + doc_id, lang),
            lang,
            f"source {doc_id % 2}",
            0,
        )
        for doc_id in range(100, 160)
        for lang in [list(SYLLABLES)[doc_id % 3 == 0]]
    ],
    *[(200, generate_text(6, 80), "north", None, 0)] * 2,
    (200, generate_text(7, 80), "north", None, 0),
    (None, generate_text(8, 80), "north", "source 0", 0),
    (None, QUESTION, None, None, None),
]
ROWS = {
    "documents": DOCUMENTS,
    "labels": [
        (100, 1),
        (100, 0),
        (101, 0),
        (102, None),
        (None, 1),
        (-3, 0),
        (-1, 1),
        (999, 1),
    ],
    "benchmark": [
        *[(10, QUESTION)] * 2,
        (9, QUESTION[:120]),
        (3, "two words"),
        (4, "Lone"),
        (None, "a b c"),
        (5, None),
        (6, "?!"),
    ],
    "pages": [
        (1, "http://example.com/a", "<p>same</p>"),
        (7, "http://example.com/é b\r\nWARC-Type: forged", "<p>same</p>"),
        *[(3, None, "<p>same</p>")] * 2,
        (None, "http://example.com/b", "<p>same</p>"),
        (4, "http://example.com/c", None),
        (5, "http://example.com/d", ""),
        (6, "http://example.com/e", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00\r\n\r\n"),
        (8, "http://example.com/f", "long " * 200_000),
    ],
}


def write_corpus(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all corpus tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
