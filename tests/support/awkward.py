"""Generate small synthetic raw tables with a high rate of normally rare data quality issues.

Values are sampled from short lists, so ties and duplicates are frequent. Each key column is
skewed, with one hot key in about a third of the rows. The malformed strings are intentional.
"""

import math
import random
from datetime import date, timedelta

INVALID_TIMESTAMPS = (
    None,
    "",
    "--",
    "0000-00-00 00:00:00",
    "2017-03-01",
    "03/01/2017",
    "2017-02-30 10:00:00",
    "2017-03-01 24:00:00",
    "2017-03-01T10:00:00",
    "2017-03-01 10:00:00.0",
    " 2017-03-01 10:00:00",
    "2017-03-01 10:00:00\n",
)
BOUNDARY_TIMESTAMPS = (
    "2013-12-31 23:59:59",
    "2017-06-30 23:59:59",
    "2017-07-01 00:00:00",
    "2018-01-01 00:00:00",
    "2018-01-02 00:00:00",
    "2018-01-02 23:59:59",
    "2018-01-03 00:00:00",
)
EDGE_CASE_AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -20.0,
    -0.004,
    0.0,
    1.005,
    2.675,
    1e11,
)
EDGE_CASE_IDS = (None, None, 0, -7, -(2**62), 2**62)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "N/A",
    "NULL",
    "n/a",
    " N/A",
    'two\nlines, "quoted"',
    "é𝄞",
    "\uff5e",
)

STATUSES = ("ACTIVE", " active ", "Active", "PENDING", "EXPIRED", "lapsed", "CANCELLED")
NAMES = (
    "ada quill",
    "ADA QUIL",
    " Ida Quill ",
    "Adam Quilt",
    "bo",
    "b",
    "zoë o'day",
    "Зоя  Ли",
)
EXTRACT_DATES = tuple(
    date.fromisoformat(extract_date)
    for extract_date in (
        *["2016-12-31"] * 4,
        *("2017-03-31", "2017-06-30", "2017-07-01", "2017-09-30", "2017-10-01"),
        *(
            "2017-12-20",
            "2017-12-23",
            "2017-12-29",
            "2017-12-30",
            "2017-12-31",
            "2018-01-01",
        ),
    )
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each entity. The output is deterministic for a given seed."""
    generator = _RandomRowGenerator(seed)
    return {
        "policies": generator.rows(600, generator.policy),
        "customers": generator.rows(200, generator.customer),
        "coverages": [generator.coverage(coverage_id) for coverage_id in range(1, 8)],
        "schedules": generator.rows(400, generator.schedule),
        "payments": generator.rows(500, generator.payment),
        "endorsements": generator.rows(300, generator.endorsement),
    }


class _RandomRowGenerator(random.Random):
    def rows(self, count, make_row):
        rows = [
            {
                **make_row(),
                "update_timestamp": self.time(),
                "extract_date": self.choice(EXTRACT_DATES),
            }
            for _ in range(count)
        ]
        redelivered = [
            {**row, "extract_date": EXTRACT_DATES[-1]}
            for row in self.sample(rows, count // 20)
        ]
        return rows + redelivered + self.sample(rows, count // 20)

    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def key(self, max_id):
        return self.mostly(
            1 if self.random() < 0.38 else self.randint(2, max_id), EDGE_CASE_IDS
        )

    def time(self, start_date=date(2016, 7, 1), span_days=540):
        timestamp = (
            f"{start_date + timedelta(days=self.randrange(0, span_days, 30))} 08:00:00"
        )
        return self.mostly(
            self.mostly(timestamp, BOUNDARY_TIMESTAMPS), INVALID_TIMESTAMPS
        )

    def amount(self):
        return self.mostly(
            self.choice((10.0, 25.5, 50.0, 100.0, 33.3333)), EDGE_CASE_AMOUNTS
        )

    def text(self, *choices):
        return self.mostly(self.choice(choices), EDGE_CASE_TEXTS)

    def policy(self):
        return {
            "policy_id": self.key(120),
            "customer_id": self.key(70),
            "coverage_id": self.key(8),
            "policy_status": self.mostly(self.choice(STATUSES), (None, "", "ACTIVE\t")),
            "coverage_details": self.text("level", "rising"),
            "effective_date": self.time(),
            "end_date": self.mostly(
                self.time(date(2017, 4, 26)), ["9999-12-31 00:00:00"]
            ),
            "premium_amount": self.amount(),
        }

    def customer(self):
        return {
            "customer_id": self.key(66),
            "full_name": self.text(*NAMES),
            "gender": self.text("M", "F", "Male", "Female", "m", "MALE"),
            "email": self.text(
                f" Box{self.randrange(40)}@Example.com", "none", "a@@b", "@a"
            ),
            "street_address": self.text("1 Mill Lane"),
            "city": self.text("Eastfield"),
            "state_province": self.text("North", "South"),
            "postal_code": self.text("00000", "00000", "41200"),
            "country": self.text("Arland"),
            "date_of_birth": self.mostly(
                self.choice((date(1900, 1, 1), date(1988, 1, 2), date(1988, 1, 3))),
                (None, date(2080, 2, 29)),
            ),
        }

    def coverage(self, coverage_id):
        return {
            "coverage_id": coverage_id,
            "coverage_name": self.choice(("Basic", *EDGE_CASE_TEXTS)),
            "product_line": ("term life", " TERM LIFE", "Accident", " ", None)[
                coverage_id % 5
            ],
            "term_months": self.choice((None, 12)),
            "sum_assured": self.amount(),
        }

    def schedule(self):
        return {
            "schedule_id": self.key(200),
            "policy_id": self.key(60),
            "installment_no": self.choice((None, 1, 2)),
            "due_date": self.time(span_days=660),
            "amount_due": self.amount(),
        }

    def payment(self):
        return {
            "payment_id": self.key(400),
            "policy_id": self.key(60),
            "schedule_id": self.key(120),
            "paid_at": self.time(),
            "amount": self.amount(),
            "payment_method": self.text("CARD", " card", "CASH"),
            "payment_status": self.text(
                "SETTLED", "SETTLED", "settled ", "FAILED", "REVERSED"
            ),
        }

    def endorsement(self):
        return {
            "endorsement_id": self.key(300),
            "policy_id": self.key(130),
            "endorsement_type": self.text("RENEWAL", "renewal ", "RIDER_ADDED"),
            "effective_date": self.time(),
            "premium_change": self.amount(),
            "prior_policy_id": self.key(130),
            "notes": self.text("by letter"),
        }
