"""A small hand-made warehouse input covering the awkward cases of the fact grain.

All rows are invented for the tests: instalments, an early payment, a
withdrawal and re-enrolment sharing one payment, a refund, unpaid
enrolments, a payment with no enrolment, and a tie across the top-5 cut.
"""

from __future__ import annotations

import datetime as dt
import os

ARRIVED = dt.datetime(2024, 11, 1, 9, 0, 0)

STUDENTS = [
    (1, "Ada", "Okoro", "2001-04-09", "F", "Kenya"),
    (2, "Bo", "Lind", None, None, "Sweden"),
    (3, "Cy", "Mehta", "1999-12-31", "X", "India"),
    (4, "Di", "Park", "2000-02-29", "F", "Peru"),
]

COURSES = [
    (10, "ALG1", "Algebra", "Science", 5, "Intro"),
    (20, "BIO1", "Biology", "Science", 5, "Intro"),
    (30, "CHE1", "Chemistry", "Science", 10, "Advanced"),
    (40, "DRA1", "Drawing", "Arts", 5, "Intro"),
    (50, "ECO1", "Economics", None, None, None),
    (60, "FRE1", "French", "Arts", 5, "Intro"),
    (70, "GEO1", "Geology", "Science", 5, "Intro"),
]

ENROLMENTS = [
    (1, 1, 10, "2023-12-30", "2023S2", "ACTIVE"),
    (2, 2, 10, "2024-02-29", "2024S1", "ACTIVE"),
    (3, 2, 20, "2024-02-29", "2024S1", "WITHDRAWN"),
    (4, 2, 20, "2024-07-15", "2024S2", "ACTIVE"),
    (5, 3, 30, "2024-03-01", "2024S1", "ACTIVE"),
    (6, 3, 40, "2024-03-01", "2024S1", "ACTIVE"),
    (7, 1, 50, "2024-03-01", "2024S1", "ACTIVE"),
    (8, 1, 60, "2024-03-04", "2024S1", "ACTIVE"),
]

PAYMENTS = [
    (1, 1, 10, "2023-12-30", "100.10", "CASH"),
    (2, 1, 10, "2024-01-15", "200.20", "CASH"),
    (3, 2, 10, "2024-02-28", "50.00", "CASH"),
    (4, 2, 20, "2024-08-01", "400.00", None),
    (5, 3, 30, "2024-03-02", "500.00", "WIRE"),
    (6, 3, 30, "2024-03-20", "-100.00", "WIRE"),
    (7, 3, 40, "2024-03-05", "300.30", "WIRE"),
    (8, 4, 70, "2024-10-01", "999.99", "CASH"),
]

SCHEMAS = {
    "students": "student_id bigint, first_name string, last_name string, date_of_birth string, gender string, "
                "country string",
    "courses": "course_id bigint, course_code string, course_name string, department string, credit_points int, "
               "level string",
    "enrolments": "enrolment_id bigint, student_id bigint, course_id bigint, enrolment_date string, "
                  "semester string, status string, ingested_at timestamp",
    "payments": "payment_id bigint, student_id bigint, course_id bigint, payment_date string, amount string, "
                "payment_method string, ingested_at timestamp",
}


def tables(**changes) -> dict[str, list[tuple]]:
    t = {"students": list(STUDENTS), "courses": list(COURSES),
         "enrolments": [r + (ARRIVED,) for r in ENROLMENTS], "payments": [r + (ARRIVED,) for r in PAYMENTS]}
    t.update(changes)
    return t


def write(spark, folder: str, data: dict[str, list[tuple]] | None = None) -> str:
    data = data or tables()
    for name, rows in data.items():
        schema = SCHEMAS.get(name, SCHEMAS["students"])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
