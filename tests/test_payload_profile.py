"""The profile of offer fields, on offers made up for the tests and against a walk in plain Python."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from jobmarket import jobs
from jobmarket.operators.offers import OFFER_FIELDS, payload_profile
from jobmarket.schemas import OFFER_RESPONSES, ddl

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def walk(value: dict, above: tuple = ()) -> set[tuple[str, str]]:
    found = set()
    for key, inner in value.items():
        found.add((".".join((*above, key)), TYPES[type(inner)]))
        if isinstance(inner, dict):
            found |= walk(inner, (*above, key))
    return found


def test_fields_with_types_and_deliveries(spark):
    first = '{"id":"1","n":1,"n":null,"a":{"b":{"c":{}},"l":[{"x":1}]},"a.b":{"c":true}}'
    second = '{"id":2.50,"n":1e3,"":{"":false},"entreprise":{"nom":"OBJECT<"}}'
    rows = [
        (1, "25", 0, 200, f'{{"resultats":[{first},7,null,{{}}]}}', datetime(2026, 8, 1)),
        (3, "99", 0, 200, f'{{"resultats":[{second},{first}]}}', datetime(2026, 8, 3)),
    ]
    got = {tuple(r) for r in payload_profile(spark.createDataFrame(rows, ddl(OFFER_RESPONSES))).collect()}
    assert got == {
        ("id", "string", 2, 1, 3, True), ("id", "number", 1, 3, 3, True),
        ("n", "null", 2, 1, 3, False), ("n", "number", 1, 3, 3, False),
        ("a", "object", 2, 1, 3, False), ("a.l", "array", 2, 1, 3, False),
        # The key "a.b" and the key "b" inside "a" read the same and count once an offer.
        ("a.b", "object", 2, 1, 3, False), ("a.b.c", "object", 2, 1, 3, False), ("a.b.c", "boolean", 2, 1, 3, False),
        ("", "object", 1, 3, 3, False), (".", "boolean", 1, 3, 3, False),
        ("entreprise", "object", 1, 3, 3, True), ("entreprise.nom", "string", 1, 3, 3, True),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_equals_a_walk_over_all_offers(spark, folder, request):
    root = request.getfixturevalue(folder)
    batches = defaultdict(list)
    for row in jobs.flatten_offer_responses(spark, root).collect():
        offer = json.loads(row.offer)
        if isinstance(offer, dict):
            for field in walk(offer):
                batches[field].append(row.batch_id)
    known = {f.key for f in OFFER_FIELDS}
    expected = {(*f, len(b), min(b), max(b), f[0].split(".")[0] in known) for f, b in batches.items()}
    assert len(expected) > len(known)
    assert {tuple(r) for r in jobs.payload_profile(spark, root).collect()} == expected
