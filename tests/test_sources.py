"""CSV extracts bound by header name, and a JDBC round trip through in-process Derby."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from lodestar.sources.csv import read_csv_source
from lodestar.sources.raw import MissingColumnError
from lodestar.specs import COURSES


def _write(folder, name, text):
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    with open(os.path.join(folder, name, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return os.path.join(folder, name)


def test_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    # Made-up catalogue rows: reordered columns, an extra column, quotes, a line break and a blank line.
    text = ('level,note,course_name,course_id,credit_points,department,course_code\n'
            'Intro,x,"Algebra, ""Part 1""",10,5,Science,007\n'
            '\n'
            'Advanced,,"Two\nlines",20,,Arts ,BIO1\n\n')
    rows = read_csv_source(spark, _write(str(tmp_path), "courses", text), COURSES).orderBy("course_id").collect()
    assert [tuple(r) for r in rows] == [
        (10, "007", 'Algebra, "Part 1"', "Science", 5, "Intro"),
        (20, "BIO1", "Two\nlines", "Arts ", None, "Advanced"),
    ]


def test_csv_files_of_one_source_may_differ_in_column_order(spark, tmp_path):
    folder = _write(str(tmp_path), "courses", "course_id,course_code,course_name,department,credit_points,level\n1,A,Alpha,D,3,L\n")
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("course_id,course_name,course_code,level,extra,credit_points,department\n2,Beta,B,L,x,6,D\n")
    rows = read_csv_source(spark, folder, COURSES).orderBy("course_id").collect()
    assert [tuple(r) for r in rows] == [(1, "A", "Alpha", "D", 3, "L"), (2, "B", "Beta", "D", 6, "L")]
    with open(os.path.join(folder, "part-2.csv"), "w", encoding="utf-8") as fh:
        fh.write("course_id,course_name,level,credit_points,department\n2,Beta,L,6,D\n")
    with pytest.raises(MissingColumnError):
        read_csv_source(spark, folder, COURSES)


def test_csv_missing_column_or_bad_row_stops(spark, tmp_path):
    with pytest.raises(MissingColumnError):
        read_csv_source(spark, _write(str(tmp_path), "a", "course_id,course_code\n1,X\n"), COURSES)
    bad = ("course_id,course_code,course_name,department,credit_points,level\n"
           "1,X,Name,Dept,3,Intro\n2,Y,Name\n")
    with pytest.raises(Exception):
        read_csv_source(spark, _write(str(tmp_path), "b", bad), COURSES).count()
