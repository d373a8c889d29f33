"""Readers of department, sector, contract and territory codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmarket.functions.text import strip_space

# Lower-case contract labels and the short contract codes they map to.
CONTRACT_CODES = {
    "cdi": "CDI",
    "cdd": "CDD",
    "alternance": "ALT",
    "apprentissage": "ALT",
    "stage": "STG",
    "interim": "MIS",
    "intérim": "MIS",
    "freelance": "LIB",
}

# Lower-case contract labels that denote a work-study contract.
WORK_STUDY_LABELS = ("alternance", "apprentissage")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def department_from_label(label: Column | str) -> Column:
    """Stripped text before the first ' - ' of an API place label; NULL without one."""
    text = _col(label)
    return F.when(
        text.contains(" - "), strip_space(F.substring_index(text, " - ", 1))
    )


def department_from_postcode(label: Column | str) -> Column:
    """Department from a bracketed postcode: '(69003)' gives '69', '(974)' gives '974'."""
    text = _col(label)
    long_code = F.nullif(F.regexp_extract(text, r"\(([0-9]{5,6})\)", 1), F.lit(""))
    short_code = F.nullif(F.regexp_extract(text, r"\(([0-9]{2,3})\)", 1), F.lit(""))
    long_dept = long_code.substr(F.lit(1), F.length(long_code) - 3)
    return F.coalesce(long_dept, short_code)


def sector_label(label: Column | str, code: Column | str, naf: Column | str) -> Column:
    """Sector label if non-empty, else sector code if non-empty, else the NAF code as is."""
    return F.coalesce(
        F.nullif(_col(label), F.lit("")), F.nullif(_col(code), F.lit("")), _col(naf)
    )


def contract_code(label: Column | str, codes: dict[str, str] | None = None) -> Column:
    """Short contract code by exact lookup of the lower-cased label."""
    table = codes or CONTRACT_CODES
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.try_element_at(mapping, F.lower(_col(label)))


def is_work_study(label: Column | str) -> Column:
    """True when the lower-cased label is a work-study label; never NULL."""
    return F.coalesce(F.lower(_col(label)).isin(*WORK_STUDY_LABELS), F.lit(False))


def territory_type(dept: Column | str, explicit: str | None = None) -> Column:
    """'DEP' for exactly two ASCII digits, else 'REG', unless a type is given."""
    if explicit is not None:
        return F.lit(explicit)
    text = _col(dept)
    return F.when(text.rlike(r"^[0-9]{2}\z"), F.lit("DEP")).otherwise(F.lit("REG"))
