"""The district report reproduces the published 2016-2017 report for three districts.

Each district is loaded as one school at the fact level with the published
counts and totals; the report must give the published shares, in order.
"""

from decimal import Decimal

from rollbook.plans.headcount import district_report_frame
from rollbook.plans.star import Star

# Published report values: (role, type, demographic) -> (count, percent) for the
# Auburn, Kent and Renton districts, then the student and teacher totals.
PUBLISHED = [
    ("Student", "Gender", "Female", (7931, "0.49"), (13396, "0.48"), (7691, "0.49")),
    ("Student", "Gender", "Male", (8203, "0.51"), (14445, "0.52"), (8113, "0.51")),
    ("Student", "Hispanic", "Hispanic", (4601, "0.29"), (6247, "0.22"), (3684, "0.23")),
    ("Student", "Race", "American Indian or Alaska Native", (211, "0.01"), (111, "0.00"),
     (89, "0.01")),
    ("Student", "Race", "Asian", (1366, "0.08"), (5170, "0.19"), (3970, "0.25")),
    ("Student", "Race", "Black or African American", (1168, "0.07"), (3253, "0.12"),
     (2433, "0.15")),
    ("Student", "Race", "Native Hawaiian or Other Pacific Islander", (575, "0.04"),
     (741, "0.03"), (143, "0.01")),
    ("Student", "Race", "Two or more races", (1564, "0.10"), (2654, "0.10"), (1278, "0.08")),
    ("Student", "Race", "White", (6649, "0.41"), (9665, "0.35"), (4207, "0.27")),
    ("Teacher", "Gender", "Female", (705, "0.73"), (1215, "0.75"), (704, "0.75")),
    ("Teacher", "Gender", "Male", (259, "0.27"), (398, "0.25"), (231, "0.25")),
    ("Teacher", "Hispanic", "Hispanic", (29, "0.03"), (58, "0.04"), (33, "0.04")),
    ("Teacher", "Race", "American Indian or Alaska Native", (16, "0.02"), (27, "0.02"),
     (27, "0.03")),
    ("Teacher", "Race", "Asian", (27, "0.03"), (118, "0.07"), (86, "0.09")),
    ("Teacher", "Race", "Black or African American", (29, "0.03"), (68, "0.04"), (51, "0.05")),
    ("Teacher", "Race", "Native Hawaiian or Other Pacific Islander", (8, "0.01"), (19, "0.01"),
     (2, "0.00")),
    ("Teacher", "Race", "White", (891, "0.92"), (1451, "0.90"), (815, "0.87")),
]
DISTRICTS = ["Auburn School District", "Kent School District", "Renton School District"]
STUDENT_TOTALS = [16134, 27841, 15804]
TEACHER_TOTALS = [964, 1613, 935]

CATEGORY_IDS = {"White": 1, "Black or African American": 2,
                "American Indian or Alaska Native": 3, "Asian": 4,
                "Native Hawaiian or Other Pacific Islander": 5, "Two or more races": 6,
                "Hispanic": 7, "Male": 8, "Female": 9}
CATEGORY_TYPES = {"Hispanic": "Hispanic", "Male": "Gender", "Female": "Gender"}


def test_reproduces_published_district_report(spark):
    years = spark.createDataFrame([(2016, "2016-2017", "2016-17", 2016, 2017)],
                                  "id long, name string, abbreviated string, year_start int, "
                                  "year_end int")
    schools = spark.createDataFrame([(i + 1, f"School {i}", 9000 + i, d)
                                     for i, d in enumerate(DISTRICTS)],
                                    "id long, name string, school_code long, district string")
    roles = spark.createDataFrame([(1, "Student"), (2, "Teacher")], "id long, name string")
    categories = spark.createDataFrame(
        [(i, n, CATEGORY_TYPES.get(n, "Race"), "") for n, i in CATEGORY_IDS.items()],
        "id long, name string, type string, letter_code string")
    facts = []
    for role, _, name, *per_district in PUBLISHED:
        for school, (count, _) in enumerate(per_district, start=1):
            facts.append((2016, school, 1 if role == "Student" else 2, CATEGORY_IDS[name], count))
    fact = spark.createDataFrame(facts, "school_year_id long, school_id long, role_type_id long, "
                                        "demographic_id long, count long")
    totals = spark.createDataFrame(
        [(2016, i + 1, TEACHER_TOTALS[i], STUDENT_TOTALS[i]) for i in range(3)],
        "school_year_id long, school_id long, total_teachers long, total_students long")
    star = Star(years, schools, roles, categories, fact, totals)

    got = [tuple(r) for r in district_report_frame(star, "2016-2017",
                                                   [d.upper() for d in DISTRICTS]).collect()]
    expected = []
    for d, district in enumerate(DISTRICTS):
        for role, typ, name, *per_district in PUBLISHED:
            count, percent = per_district[d]
            total = TEACHER_TOTALS[d] if role == "Teacher" else STUDENT_TOTALS[d]
            expected.append(("2016-2017", district, role, typ, name, count, Decimal(percent),
                             total))
    assert len(got) == 51
    assert got == expected
