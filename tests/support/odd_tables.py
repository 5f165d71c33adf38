"""Small, skewed tables with nulls, duplicates, ties and edge cases. One ID and one text cover a third of the rows.

All data is synthetic, and much of it is intentionally malformed.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from ledgerspark.schemas import CSV_FIELDS, VECTOR_SIZE
from tests.support.rows import (
    HEADER,
    SHOPS,
    decision,
    after_noon,
    score,
    make_staged_row,
    make_stored_row,
)

EDGE_CASE_IDS = ["", " ", "t1", "T1 ", "é", "😀"]
EDGE_CASE_LABELS = ["", "food", "FUEL ", "Petrol", "Shared", "ｚ", "😀"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "A",
    "AB",
    "ABC",
    "123",
    "12 34",
    "😀😀😀😀",
    'SAY "HI", BYE',
    "A\\B",
    "C++ (1.5%)",
    "LONG " * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "31-02-2025",
    "29-02-2024",
    "00-01-2025",
    "01-01-0000",
    "01-01-0001",
    "10-10-1582",
]
EDGE_CASE_DATES += [
    "31-12-9999",
    "1-3-2025",
    "2025-03-01",
    "01-03-2025 ",
    "01-03-2025\n",
    "٠١-٠٣-٢٠٢٥",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-0",
    ".75",
    "12.",
    "+1E3",
    " 5e-2 ",
    "0.0000000005",
    "1e29",
    "1e-400",
    "1e400",
]
EDGE_CASE_AMOUNTS += [
    "NaN",
    "Infinity",
    "1,5",
    "(2)",
    "12.5D",
    "3-",
    "--3",
    ".",
    "\t4",
    "١٢",
]
EDGE_CASE_CONFIDENCES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    -0.0,
    0.0,
    0.07,
    0.29,
    0.5,
    0.57,
    0.7,
    1.0,
    1.5,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * VECTOR_SIZE,
    [0.5] * 3,
    [0.5] * (VECTOR_SIZE + 1),
    *(
        [invalid] + [0.5] * (VECTOR_SIZE - 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ),
]
DAYS = [
    date(1970, 1, 1),
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 2, 7),
    date(2025, 4, 1),
    date(2099, 12, 31),
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    datetime(2025, 1, 31, 23, 59, 59, 999_999, timezone.utc),
    datetime(2025, 2, 1, tzinfo=timezone.utc),
    datetime(2025, 4, 15, tzinfo=timezone.utc),
]
TAXONOMIES = [
    json.dumps({"Food": [], "Petrol": ["pump"], "Gone": ["x"]}),
    '["Food"]',
    '{"Food": [1]}',
    '{"Food": [], "Caf\\u00e9": [], "Food": ["deli"], "Café": [], "Food": ["deli", "a\\/b"]}',
    '{"Food": [null]}',
    "{}",
    '{"Food": []} {}',
    json.dumps({"Food": ["grocer"], "Fuel": ["pump"]}),
    json.dumps(
        {
            "Food": ["grocer", " green grocer ", "Shared", "", "grocer"],
            "Fuel": ["Petrol", "pump", "shared", "food"],
            "Travel/Rail": ["railway", "C++ (", "😀😀"],
            "Unused": [],
        }
    ),
    '{"Food": ["cut off',
]


def generate_edge_case_tables(seed=0):
    generator = _RandomRowGenerator(seed)
    return {
        "raw_transactions": generator.with_repeats(
            generator.staged_row(n) for n in range(900)
        ),
        "transaction_analytics": generator.with_repeats(
            generator.stored_row() for _ in range(1_300)
        ),
        "landing_files": generator.files(),
        "temp_embeddings": generator.with_repeats(
            generator.offered_vector() for _ in range(200)
        ),
        "class_scores": generator.with_repeats(
            generator.score_row() for _ in range(900)
        ),
        "label_feedback": generator.with_repeats(
            generator.decision_row(n) for n in range(500)
        ),
        "taxonomy_versions": [
            {
                "version_id": 2 * n,
                "published_at": after_noon(days=-n),
                "json_text": text,
            }
            for n, text in enumerate(TAXONOMIES)
        ],
        "stage_log": generator.with_repeats(generator.stage_tries()),
        "embedding_calls": generator.with_repeats(generator.calls()),
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default, alternatives, replace_prob=0.15):
        return self.choice(alternatives) if self.random() < replace_prob else default

    def with_repeats(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def id(self, among=900):
        return self.mostly(
            self.mostly(f"T{self.randrange(among)}", EDGE_CASE_IDS, 0.03),
            ["HOT"],
            1 / 3,
        )

    def shop(self):
        """Return a random (category, description) pair, with occasional typos in the description."""
        category = self.choice(list(SHOPS))
        name, pos = SHOPS[category], self.randrange(12)
        name = self.mostly(
            name,
            [name[:pos] + typo + name[pos + 1 :] for typo in ("", "X", "😀", "XY")],
            0.3,
        )
        return self.mostly(
            (category, f"{name}  {self.randrange(30)}"),
            [("Food", SHOPS["Food"])],
            1 / 3,
        )

    def label(self, category):
        return self.mostly(
            self.mostly(category, EDGE_CASE_LABELS + list(SHOPS), 0.03), [None], 0.3
        )

    def vector(self, category):
        category_index = list(SHOPS).index(category)
        noise_rng = random.Random(self.randrange(40))
        return [
            (noise_rng.randint(-2, 2) + 2 * (dim % 3 == category_index)) / 64
            for dim in range(VECTOR_SIZE)
        ]

    def staged_row(self, line_no):
        category, text = self.shop()
        load_id = self.mostly(self.randrange(40), [7], 1 / 3)
        error_rate = 0.25 if load_id % 2 else 0.0
        return make_staged_row(
            self.mostly(self.id(among=2_000), [None], error_rate / 4),
            load_id,
            line_no,
            posting_date=self.mostly(
                self.choice(["31-01-2025", "22-02-2025", "23-02-2025"]),
                EDGE_CASE_DATES,
                error_rate,
            ),
            txn_description=self.mostly(
                text.lower(),
                [*EDGE_CASE_TEXTS, f"\t{text}\u3000", "\u200bstraße\u00a0", " \n"],
            ),
            amount_ccy=self.mostly(
                f"{self.randint(-9, 9) / 2}", EDGE_CASE_AMOUNTS, error_rate
            ),
            currency_code=self.mostly("EUR", [None, "", " ", "eur ", "USD"]),
            category_label=self.label(category),
            loaded_at=after_noon(hours=12 * (load_id % 3)),
        )

    def stored_row(self):
        category, text = self.shop()
        return make_stored_row(
            self.id(),
            posting_date=self.choice(DAYS),
            normalized_desc=self.mostly(text, EDGE_CASE_TEXTS, 0.08),
            transaction_amount=self.mostly(
                Decimal(self.randrange(10)) / 2, [Decimal("1234567890123.000000001")]
            ),
            predicted_category=self.mostly(
                self.label(category), [None, "", "Gone", "Fuel"], 0.3
            ),
            confidence_score=self.mostly(
                self.randrange(101) / 100, EDGE_CASE_CONFIDENCES, 0.5
            ),
            user_feedback_cat=self.label(category),
            ingestion_timestamp=self.choice(TIMESTAMPS),
            text_embedding=self.mostly(
                self.mostly(self.vector(category), EDGE_CASE_VECTORS, 0.08), [None]
            ),
        )

    def offered_vector(self):
        return {
            "transaction_id": self.id(among=1_200),
            "text_embedding": self.mostly([1.0] * 9, EDGE_CASE_VECTORS, 0.7),
        }

    def score_row(self):
        entries = [
            {
                "label": self.mostly(label, [None, *EDGE_CASE_LABELS, *SHOPS]),
                "prob": self.mostly(self.randrange(11) / 10, EDGE_CASE_CONFIDENCES),
            }
            for label in self.sample(list(SHOPS), 3)
        ]
        row = score(
            self.id(among=300),
            self.choice([-1, 1, 2, 5]),
            after_noon(days=10 * self.randrange(8)),
        )
        return row | {"probs": self.mostly(entries, [None, [], [None], entries[:1]])}

    def decision_row(self, index):
        given_at = after_noon(
            days=10 * self.randrange(12), microseconds=self.choice([-1, 0, 0, 1])
        )
        transaction_id = self.mostly(self.id(among=300), [None, "unknown"], 0.05)
        category = self.label(self.choice(list(SHOPS)))
        return decision(
            index - 5,
            transaction_id,
            category,
            given_at,
            after_noon(days=self.randrange(200)),
        )

    def files(self):
        def build_csv(header, line_terminator):
            buffer = io.StringIO()
            rows = (
                [row[name] for name in CSV_FIELDS.names]
                for row in map(self.staged_row, range(40))
            )
            csv.writer(buffer, lineterminator=line_terminator).writerows(
                row for row in rows if "\\n" not in repr(row)
            )
            return header + line_terminator + buffer.getvalue()

        headers = [
            HEADER,
            "\ufeff" + HEADER.upper(),
            ",".join(reversed(CSV_FIELDS.names)),
            "",
            'not,"a header',
        ]
        texts = [build_csv(header, self.choice(["\n", "\r\n"])) for header in headers]
        bad_lines = [
            "a,b",
            "a,b,c,d,e,f,g",
            'a,b,"c,d,e,f',
            'a,b,c"c,d,e,f',
            'a,b,"c"c,d,e,f',
            'a,b,"c\nc",d,e,f',
            " ",
        ]
        texts += [f"{HEADER}\nT1,,,1,,\n{line}\n" for line in bad_lines]
        texts += [
            "",
            "\n",
            HEADER,
            f'{HEADER}\r\n\r\n,,,,,\n\n"",""," x ","""",\\,"a\rb"',
            texts[0],
            texts[0],
            "",
        ]
        return [
            {
                "file_id": n - 2,
                "file_name": "bank.csv",
                "arrived_at": after_noon(days=-(n % 3)),
                "csv_text": text,
            }
            for n, text in enumerate(texts)
        ]

    def stage_tries(self):
        for run_id in range(30):
            for stage_no in range(12):
                for try_no in range(1, self.mostly(2, [1, 3, 3, 4], 0.2)):
                    yield {
                        "run_id": run_id,
                        "stage_no": stage_no,
                        "stage_name": f"stage {stage_no}",
                        "try_no": try_no,
                        "outcome": self.mostly(
                            "success", ["failed", "failed", "running", "Success"]
                        ),
                        "started_at": after_noon(),
                        "ended_at": self.mostly(
                            after_noon(milliseconds=250 * self.randrange(-1, 9)), [None]
                        ),
                        "error_text": self.choice(
                            [None, "", " Timeout", "timeout ", "Disk full"]
                        ),
                    }

    def calls(self):
        errors = [
            "HTTP 429",
            "RESOURCE_EXHAUSTED",
            "Quota exceeded!",
            "quota exceeded",
            "",
            None,
            None,
        ]
        for batch_no in range(60):
            for call_no in sorted(self.sample(range(1, 11), self.randint(1, 9))):
                yield {
                    "run_id": batch_no % 2,
                    "try_no": 1,
                    "batch_no": batch_no // 2,
                    "call_no": call_no,
                    "called_at": after_noon(
                        seconds=14 * call_no, microseconds=self.randrange(2)
                    ),
                    "texts_sent": 15,
                    "vectors_returned": self.choice([15, 15, 14, None]),
                    "error_text": self.choice(errors),
                }
