"""Each report and job matches its reference SQL on the sf0.01 sample tables."""

from __future__ import annotations

import pytest

from coinstack.plans import reports
from coinstack.plans.sqlref import reference_sql

from conftest import duck_tables, spark_rows

SQL = reference_sql()


def test_exploded_elements_parse_back_to_the_reference_values(spark, sf001):
    import json

    from coinstack.plans.sqlref import fragment

    df = reports.payload_elements_report(spark, sf001)
    expected = duck_tables(sf001).execute(fragment("_explode_payload_values")).fetchall()

    def canon(rows):
        return sorted((r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True)) for r in rows)

    assert canon(spark_rows(df)) == canon(expected)
