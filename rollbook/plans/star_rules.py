"""What the tables of the star declare about their columns."""

from dataclasses import replace

from rollbook.operators.constraints import Constraints
from rollbook.sources.schemas import NAME_WIDTH

STAR_CONSTRAINTS = {
    "school_year_dim": Constraints(
        types={"id": "bigint", "name": "string", "abbreviated": "string", "year_start": "int", "year_end": "int"},
        not_null=("id", "name", "abbreviated", "year_start", "year_end"),
        max_length={"name": NAME_WIDTH, "abbreviated": NAME_WIDTH}, unique=("id",)),
    "school_dim": Constraints(
        types={"id": "bigint", "name": "string", "school_code": "bigint", "district": "string"},
        not_null=("id", "name", "district"),
        max_length={"name": NAME_WIDTH, "district": NAME_WIDTH}, unique=("id",)),
    "role_type_dim": Constraints(
        types={"id": "bigint", "name": "string"},
        not_null=("id",), max_length={"name": NAME_WIDTH}, unique=("id",)),
    "demographic_dim": Constraints(
        types={"id": "bigint", "name": "string", "type": "string", "letter_code": "string"},
        not_null=("id",), max_length={"name": NAME_WIDTH, "type": NAME_WIDTH, "letter_code": 1}, unique=("id",)),
    "demographic_fact": Constraints(
        types={"school_year_id": "bigint", "school_id": "bigint", "role_type_id": "bigint",
               "demographic_id": "bigint", "count": "bigint"},
        not_null=("school_year_id", "school_id", "role_type_id", "demographic_id", "count"),
        references={"school_year_id": "school_year_dim", "school_id": "school_dim",
                    "role_type_id": "role_type_dim", "demographic_id": "demographic_dim"}),
    "school_totals_fact": Constraints(
        types={"school_year_id": "bigint", "school_id": "bigint", "total_teachers": "bigint",
               "total_students": "bigint"},
        unique=("school_year_id", "school_id")),
}

# A build that is to be published must also have no totals of unknown years or schools.
BUILD_CONSTRAINTS = STAR_CONSTRAINTS | {
    "school_totals_fact": replace(STAR_CONSTRAINTS["school_totals_fact"], references={
        "school_year_id": "school_year_dim", "school_id": "school_dim"}),
}
