"""Name search against plain substring search, and the holiday calendar."""

import datetime as dt
import re

from larder.operators import directory as d

# Made-up staff for the tests; ids are (employee, person).
STAFF = [(1, 10, "Aroha Smith"), (2, 10, None), (3, 10, "A. SMITH-Jones"), (4, 11, "  ben smithers"), (5, 12, "Zoë O'Neil"),
         (6, None, "Smith without person"), (7, 13, None), (8, 14, "50% off_er"), (9, 15, "back\\slash"), (10, 16, "Al"), (11, 17, "")]
SEARCHES = ["smith", "SMITH ", "th-j", "a%smith", "sm_th", "ë o", "zoë", "al", "", "%", "\\s", "o'neil", "50%", "nobody", "mit%ers", "   "]


def employees(spark):
    rows = [(e, p, name, e % 2 == 0, False, 50) for e, p, name in STAFF]
    return spark.createDataFrame(rows, d.STAFF_DIRECTORY_COLUMNS)


def plain_search(text):
    """Employees of every person with a name that matches, character by character."""
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in text)
    people = {p for _, p, name in STAFF if p and name is not None and re.search(pattern, name, re.I | re.S)}
    return sorted(e for e, p, _ in STAFF if p in people)


def test_search_with_and_without_index(spark, tmp_path):
    staff = employees(spark)
    index = d.name_index(staff, f"{tmp_path}/names")
    for text in SEARCHES:
        assert sorted(r.employee_id for r in d.staff_directory(staff, text).collect()) == plain_search(text), text
        assert sorted(r.employee_id for r in d.staff_directory(staff, text, index).collect()) == plain_search(text), text
    assert sorted(r.employee_id for r in d.staff_directory(staff).collect()) == [e for e, p, _ in STAFF if p]
    assert d.search_grams("Smi%th _abcd") == ["abc", "bcd", "smi", "th "]


def test_movable_weekend_holidays_gain_a_monday_once(spark, tmp_path):
    calendar = spark.createDataFrame([
        (1, "Waitangi Day", dt.date(2027, 2, 6), "NZ", True, None),
        (2, "Anzac Day", dt.date(2026, 4, 25), "NZ", True, 0),
        (3, "Labour Day", dt.date(2026, 10, 26), "NZ", True, None),
        (4, "Fixed Sunday", dt.date(2026, 4, 26), "NZ", False, None),
        (5, "Movable Sunday", dt.date(2026, 4, 26), "NZ", True, None),
        (6, "Boxing Day", dt.date(2026, 12, 26), "NZ", True, None),
        (7, "Boxing Day", dt.date(2026, 12, 28), "NZ", False, 6),
        (8, "Gone", dt.date(2026, 12, 28), "NZ", False, 99),
    ], d.MONDAYISE_HOLIDAYS_COLUMNS.removesuffix(", is_new boolean"))
    out = d.mondayise_holidays(calendar, f"{tmp_path}/1")
    new = sorted(tuple(r)[:-1] for r in out.filter("is_new").collect())
    assert new == [(100, "Waitangi Day", dt.date(2027, 2, 8), "NZ", False, 1), (101, "Anzac Day", dt.date(2026, 4, 27), "NZ", False, 2),
                   (102, "Movable Sunday", dt.date(2026, 4, 27), "NZ", False, 5)]
    assert out.filter("not is_new").drop("is_new").exceptAll(calendar).isEmpty() and out.count() == 11
    again = d.mondayise_holidays(out.drop("is_new"), f"{tmp_path}/2")
    assert again.filter("is_new").isEmpty() and again.count() == 11
