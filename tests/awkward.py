"""Small test tables sampled from edge cases: nulls, ties, duplicates and invalid vectors.

All data, including the corrupted files and lines, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from passagework.functions.prompts import REFUSAL
from passagework.sources.datasets import TABLE_SCHEMAS

# Daylight saving time starts in New York on this night.
START_TIME = datetime(2025, 3, 9, 1)

SOURCES = [
    "a.txt",
    "a.txt",
    "a.txt",
    "A.txt",
    "b c/%20+[1].txt",
    "é\\x.txt",
    "￮",
    "😀",
    "",
]
VOCABULARY = "rate Rate bank, loan risk. debt yield bond".split()
VOCABULARY += "10-year 71-rpA q-o-q x² ٧١-beF 2024 😀".split()
SPACES = [" "] * 12 + ["  ", "\n", "\xa0", "\x1f", "\u2028", " \t "]
QUESTIONS = [None, "", " ", "bank loan", "Bank\xa0 LOAN"]
QUESTIONS += ["risk. %s {x}", "ÉTÉ yield", "bond debt rate"]
ANSWERS = [
    None,
    "",
    REFUSAL,
    REFUSAL,
    f"Sorry. {REFUSAL} Source 1",
    REFUSAL.lower(),
    "Source 1 (chunk 2) and SOURCE  02, chunk 2",
    "resource 1, Sources 2, ésource 3, source\n1, ſource 1, chunk ٣",
    "chunk 0chunk 1 source 0 chunk 1234567890123456789 chunk 123456789012345678",
]


class _EdgeCaseGenerator(random.Random):
    def __init__(self):
        super().__init__(7)
        self.texts = [self.text(n) for n in (19, 20, 39, 40, 50, 51, 60, 100, 100)]
        self.texts += [
            "",
            " \n",
            "12 " * 45,
            "a-b " * 45,
            "word " * 45,
            self.texts[-1] + " more",
        ]
        self.sound = [[self.randint(-3, 3) / 8 for _ in range(768)] for _ in range(12)]
        self.sound += [
            [2 * value for value in self.sound[0]],
            [self.gauss() for _ in range(768)],
        ]
        corrupted = [
            [value, *self.sound[0][1:]]
            for value in (None, math.nan, math.inf, -math.inf)
        ]
        self.broken = [None, [], [0.0] * 768, [1.0] * 384, *corrupted]

    def text(self, words: int) -> str:
        return "".join(
            self.choice(VOCABULARY) + self.choice(SPACES) for _ in range(words)
        )

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def vector(self):
        return self.choice(self.broken if self.random() < 0.3 else self.sound)

    def time(self) -> datetime:
        day_offset = self.choice([0] * 8 + [1, 7, 9])
        return START_TIME + timedelta(days=day_offset, minutes=5 * self.randrange(30))

    def index(self) -> int:
        return self.choice([-1, 0, 1, 2, 2, 5, 6, 70_000, 70_002, 2**40])

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 4)

    def store_row(self) -> list:
        key = [self.choice(SOURCES), self.index()]
        return [f"id_{key[1]}", *key, self.choice(self.texts), self.vector()]

    def hits(self, store_rows: list):
        def make_hit(rank: int) -> dict:
            _, source, index, text, _ = self.choice(store_rows)
            score = self.choice(
                [0.03125, -0.00001, 0.5, math.nan, math.inf, self.random()]
            )
            fields = {
                "rank": rank,
                "source": source,
                "chunk_index": index,
                "score": score,
            }
            fields["chunk"] = text[:200]
            return {name: self.maybe(value) for name, value in fields.items()}

        return self.maybe(
            [self.maybe(make_hit(rank)) for rank in range(self.randrange(5))]
        )

    def lines(self, records: list[dict]) -> list:
        lines = ["", "  ", "null", "42", "{}", "[]", "worker restarted"]
        for record in records:
            field = self.choice(list(record))
            value = self.choice([None, "7", 7, 1.0, [], True])
            payload = self.choice([record, record, {**record, field: value}])
            line = json.dumps(payload, ensure_ascii=self.random() < 0.5)
            corrupted = [line[:-9], line + line, f" {line}\r", f"[{line}]"]
            lines.append(self.choice([line] * 9 + corrupted))
        numbered_lines = enumerate(self.with_copies(lines))
        return [(f"logs/{n % 3}.jsonl", n + 1, line) for n, line in numbered_lines]


def write_edge_case_tables(folder: Path) -> str:
    gen = _EdgeCaseGenerator()
    store_rows = gen.with_copies([gen.store_row() for _ in range(60)])
    chunks = [
        (gen.choice(SOURCES), gen.maybe(3), gen.index(), 100)
        + (gen.maybe(gen.choice(gen.texts)),)
        for _ in range(90)
    ]
    texts = [
        None,
        "",
        "\x1c",
        "71-rpA",
        "1212-abc-def",
        *map(gen.text, (50, 110, 170, 260, 480)),
    ]
    contents = [
        b"",
        b"\f",
        b"\xff",
        b"\xef\xbb\xbfa\f\fb",
        *(text.encode() for text in texts[2:]),
    ]
    paths = [f"raw/{n % 3} x=1/{n}%20+[é].txt" for n in range(len(contents))] + [
        "u.TXT",
        "v.pdf",
    ]
    log_records = [
        {
            "timestamp": gen.choice(
                [gen.time().isoformat()] * 6 + ["2025-02-30T00:00:00", "2025"]
            ),
            "question": gen.choice(QUESTIONS),
            gen.choice(["retrieved_chunks", "retrived_chunks"]): gen.hits(store_rows),
            "answer": gen.choice(ANSWERS),
        }
        for _ in range(50)
    ]
    chunk_records = [
        dict(
            zip(["source", "pages_count", "chunk_index", length_field, "chunk"], chunk)
        )
        for chunk, length_field in zip(
            chunks, ["chunk_length", "chunk_lenght"] * len(chunks)
        )
    ]
    event_types = ["finalize", "finalize", "delete", "Delete", "metadata_update"]
    tables = {
        "raw_files": [
            (p, gen.time(), len(c), c) for p, c in zip(paths, contents + contents[-2:])
        ],
        "file_notifications": gen.with_copies(
            [
                (n, gen.choice(paths + SOURCES + ["raw"]), gen.choice(event_types))
                + (gen.time(), gen.time())
                for n in range(90)
            ]
        ),
        "extracted_docs": gen.with_copies(
            [(gen.choice(SOURCES), text, gen.maybe(2)) for text in texts]
        ),
        "chunk_lines": gen.lines(chunk_records),
        "chunks": gen.with_copies(chunks),
        "vector_store": store_rows,
        "store_inserts": gen.with_copies(
            [
                (
                    n,
                    START_TIME + timedelta(hours=gen.randrange(3)),
                    *map(gen.maybe, gen.store_row()),
                )
                for n in range(40)
            ]
        ),
        "questions": [(n, gen.choice(QUESTIONS), gen.vector()) for n in range(16)],
        "question_feed": gen.with_copies(
            [
                (n, gen.time(), gen.choice(QUESTIONS))
                + (gen.maybe(gen.choice(SOURCES)), gen.vector())
                for n in range(24)
            ]
        ),
        "relevance_labels": [
            (gen.randrange(18), gen.choice([*SOURCES, "nowhere"]), gen.randrange(3))
            for _ in range(90)
        ],
        "query_log": [
            (
                n,
                gen.time(),
                gen.time(),
                gen.maybe(gen.randrange(26)),
                gen.choice(QUESTIONS),
            )
            + (gen.hits(store_rows), gen.choice(ANSWERS))
            for n in range(160)
        ],
        "query_log_lines": gen.lines(log_records),
        "documents": list(enumerate(texts * 2)),
        "benchmark": list(enumerate(QUESTIONS)),
    }
    return write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each table to a Parquet file in ``folder`` and return the folder's path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
