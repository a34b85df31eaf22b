"""A small synthetic dataset with a high proportion of edge cases.

Timestamps fall on 12-hour intervals, so ties and events exactly on a cycle boundary are common. The data is skewed:
one account has a third of the lessons, another has a third of the payments, and one lesson is heavily duplicated.
"""

import random
from datetime import date, datetime, timedelta
from itertools import count

from unspent.sources.schemas import COLUMNS, ACCEPTED_VALUES, RAW_TABLES

BULK_BOOKER = 1
FREQUENT_PAYER = 2
FICKLE_STUDENT = 3
N_STUDENTS = 40
UNKNOWN_STUDENTS = (2**40, -7)

_EDGE_CASE_STRINGS = (
    None,
    "",
    "paid",
    " ES",
    'say "hi", twice',
    "español",
    "español",
    "\U0001f4da",
    "Ｊ",
    "x" * 5000,
)
_FIRST_PAYMENT_DATES = (
    "2023-11-10",
    "2023-12-20",
    "2025-03-10",
    "2025-08-01",
    "2025-11-02",
    "2026-02-20",
    "2026-03-19",
)
_END = datetime(2026, 4, 21)

# Deliberately corrupted lines that could appear in a lessons export.
_MALFORMED_LINES = (
    "",
    "lesson_id,student_id,booking_ts,hours_booked",
    "1;2;2025-06-01 10:00:00;1",
    '1,2,"2025-06-01 10:00:00,1',
    "1,2,2025-06-01 10:00:00,1,",
    "2.6E+10,2,2025-06-01 10:00:00,1",
    "1,2,2026-02-30 10:00:00,1",
    '1,2,2025-06-01 10:00:00,"1,5"',
    ",4,2025-06-01 10:00:00,1.005",
    "1001,4,2025-09-01 10:00:00.5,7",
)


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = count(1000)

    def sometimes(
        self, default: object, edge_cases: tuple, probability: float = 0.08
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def later(self, start: datetime, max_days: int) -> datetime:
        ts = start + timedelta(hours=12 * self.random.randint(0, 2 * max_days))
        return self.sometimes(
            ts, (ts + timedelta(milliseconds=1), ts - timedelta(milliseconds=1))
        )

    def student(self, student_id: int) -> tuple:
        join_ts = self.sometimes(self.later(datetime(2023, 10, 1), 950), (None,))
        attributes = (
            self.sometimes(self.random.choice(accepted[:4]), _EDGE_CASE_STRINGS, 0.15)
            for accepted in ACCEPTED_VALUES.values()
        )
        return student_id, join_ts, *attributes

    def payment(self, student_id: int | None, payment_ts: datetime | None) -> tuple:
        hours = self.sometimes(self.random.choice((4, 8, 12)), (None, 0, -4, 300))
        price = self.sometimes(self.random.choice((10, 22.5, 13.3333)), (None, 0, -15))
        return next(self.ids), student_id, payment_ts, hours, price

    def lesson(self, student_id: int | None, booking_ts: datetime) -> tuple:
        hours = self.sometimes(
            self.random.choice((0.5, 1, 1.5, 2)), (None, 0, -1, -3, 0.33, 70), 0.1
        )
        return (
            next(self.ids),
            self.sometimes(student_id, (None,), 0.02),
            self.sometimes(booking_ts, (None,), 0.02),
            hours,
        )

    def history(
        self, student_id: int, first_payment_ts: datetime, n_payments: int
    ) -> list[tuple]:
        payments, payment_ts = [], first_payment_ts
        while len(payments) < n_payments and payment_ts < _END:
            payments.append(self.payment(student_id, payment_ts))
            payment_ts += timedelta(
                self.sometimes(28, (0, 3, 10.5, 20, 27.5, 28.5, 75), 0.35)
            )
        return payments

    def updates(
        self, rows: list[tuple], row_factory, n_updates: int, deletes: bool
    ) -> list[tuple]:
        target_ids = [row[0] for row in self.random.sample(rows, n_updates // 3)] + [
            next(self.ids) for _ in range(4)
        ]
        updates = []
        for update_id in self.random.sample(range(10_000), n_updates):
            row = (self.random.choice(target_ids), *row_factory()[1:])
            if deletes:
                row = (
                    (True, row[0], *[None] * (len(row) - 1))
                    if self.random.random() < 0.3
                    else (False, *row)
                )
            updates.append(
                (update_id, datetime(2025, self.random.randint(7, 12), 1), *row)
            )
        return updates

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))


def _to_csv_line(row: tuple) -> str:
    fields = ("" if value is None else str(value) for value in row)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
        for field in fields
    )


def _make_export_lines(tables: dict[str, list[tuple]]) -> list[tuple]:
    files = {
        f"{name}/0.csv": [",".join(COLUMNS[name]), *map(_to_csv_line, tables[name])]
        for name in RAW_TABLES
    }
    files |= {
        name: ["header", *_MALFORMED_LINES]
        for name in ("raw_lessons/1.csv", "raw_payments/1.csv", "notes/0.csv")
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    gen = _DataGenerator(seed)
    choice = gen.random.choice
    students = [gen.student(student_id) for student_id in range(1, N_STUDENTS + 1)]

    payments = gen.history(BULK_BOOKER, datetime(2025, 3, 10, 12), 20)
    payments += gen.history(FREQUENT_PAYER, datetime(2025, 3, 10), 20)
    payments += gen.history(FICKLE_STUDENT, datetime(2025, 6, 1), 20)
    for student_id in (*range(FICKLE_STUDENT + 1, N_STUDENTS - 2), *UNKNOWN_STUDENTS):
        first_payment_ts = gen.later(
            datetime.fromisoformat(choice(_FIRST_PAYMENT_DATES)), 1
        )
        payments += gen.history(student_id, first_payment_ts, gen.random.randint(1, 12))
    lessons = [
        gen.lesson(student_id, gen.later(payment_ts - timedelta(1), 30))
        for _, student_id, payment_ts, *_ in payments
        for _ in range(gen.random.randint(0, 9))
    ]
    lessons += [
        gen.lesson(BULK_BOOKER, gen.later(datetime(2025, 3, 1), 415))
        for _ in range(300)
    ]
    for _, _, payment_ts, *_ in payments[1:8]:
        lessons += [gen.lesson(BULK_BOOKER, payment_ts) for _ in range(30)]
    payments += [
        gen.payment(FREQUENT_PAYER, gen.later(datetime(2025, 9, 1), 20))
        for _ in range(100)
    ]
    payments += [
        gen.payment(FREQUENT_PAYER, gen.later(datetime(2026, 3, 15), 10))
        for _ in range(30)
    ]
    payments += [
        gen.payment(None, choice((None, datetime(2025, 6, 1), gen.later(_END, 9))))
        for _ in range(40)
    ]
    payments += [
        gen.payment(9, None),
        gen.payment(10, datetime(1970, 1, 1)),
        gen.payment(11, _END),
    ]
    lessons += [gen.lesson(10, datetime(1970, 1, 1)), *[lessons[5]] * 80]

    def pick_student_id() -> int | None:
        return gen.sometimes(gen.random.randint(1, 12), (None, *UNKNOWN_STUDENTS))

    def make_random_payment() -> tuple:
        return gen.payment(pick_student_id(), gen.later(datetime(2025, 3, 10), 400))

    def make_random_lesson() -> tuple:
        return gen.lesson(pick_student_id(), gen.later(datetime(2025, 3, 10), 400))

    student_updates = gen.updates(students, lambda: gen.student(0), 24, deletes=False)
    student_updates.append(
        (10_000, datetime(2025, 5, 1), *gen.student(UNKNOWN_STUDENTS[0]))
    )
    student_versions = [gen.student(FICKLE_STUDENT) for _ in range(3)]
    student_updates += [
        (10_001 + n, datetime(2025, 6, 1) + timedelta(4 * n), *choice(student_versions))
        for n in range(60)
    ]
    tables = {
        "raw_students": students,
        "raw_payments": gen.delivered(payments),
        "raw_lessons": gen.delivered(lessons),
        "student_updates": gen.delivered(student_updates),
        "payment_updates": gen.delivered(
            gen.updates(payments, make_random_payment, 45, deletes=True)
        ),
        "lesson_updates": gen.delivered(
            gen.updates(lessons, make_random_lesson, 90, deletes=True)
        ),
    }
    views = [
        (1, date(2026, 4, 1), date(2026, 3, 16), [], [], [], []),
        (2, date(2025, 10, 17), date(2025, 9, 7), None, None, None, None),
        (
            3,
            date(2025, 12, 1),
            date(2025, 7, 28),
            ["ES", "ES", "US", None],
            [],
            [],
            [4.0, 8.0, 8.004],
        ),
        (
            4,
            date(2026, 4, 1),
            date(2026, 3, 16),
            [],
            ["relocator", "exam_prepper"],
            ["Paid", "CRM", ""],
            [],
        ),
        (5, date(2026, 4, 1), date(2026, 3, 16), [None], [], [], []),
        (6, None, None, [], [], [], []),
    ]
    return {
        **tables,
        "export_lines": _make_export_lines(tables),
        "dashboard_views": views,
    }
