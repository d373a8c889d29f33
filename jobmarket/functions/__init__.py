"""Column expressions used by the jobs; all run inside the JVM, none is a Python UDF."""

from jobmarket.functions.codes import (
    contract_code,
    department_from_label,
    department_from_postcode,
    is_work_study,
    sector_label,
    territory_type,
)
from jobmarket.functions.dates import iso_datetime_text, parse_timestamp, posting_date
from jobmarket.functions.json import employer_name, raw_payload
from jobmarket.functions.text import clean_text, internal_reference, min_salary, strip_space

__all__ = [
    "clean_text",
    "contract_code",
    "department_from_label",
    "department_from_postcode",
    "employer_name",
    "internal_reference",
    "is_work_study",
    "iso_datetime_text",
    "min_salary",
    "parse_timestamp",
    "posting_date",
    "raw_payload",
    "sector_label",
    "strip_space",
    "territory_type",
]
