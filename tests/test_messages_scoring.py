"""Message decoding, cleaning, quarantine and serving-model scoring."""

import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from carelane.schema import CLEANED_COLUMNS, ENCOUNTER_FIELDS
from carelane.plans import messages as pm

INT_RANGE = {"encounter_id": 2 ** 63, "patient_nbr": 2 ** 63}


def python_decode(value: bytes):
    """Reference decoding written directly from the message rules (Python's json accepts NaN)."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, dtype in ENCOUNTER_FIELDS:
        v = obj.get(name)
        if dtype.typeName() in ("integer", "long"):
            bound = INT_RANGE.get(name, 2 ** 31)
            out[name] = v if isinstance(v, int) and not isinstance(v, bool) and -bound <= v < bound else None
        else:
            if isinstance(v, float) and math.isnan(v):
                out[name] = None
            elif isinstance(v, str):
                out[name] = v
            else:
                out[name] = "<other>" if v is not None else None
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r.message_id: r.asDict() for r in pm.decode_messages(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT message_id, value FROM '{folder}/encounter_messages.parquet'").fetchall()
    assert len(got) == len(rows)
    for mid, value in rows:
        want = python_decode(bytes(value))
        have = got[mid]
        if want is None:
            assert all(have[n] is None for n, _ in ENCOUNTER_FIELDS), mid
            continue
        for n, _ in ENCOUNTER_FIELDS:
            if want[n] == "<other>":
                assert have[n] is not None
            else:
                assert have[n] == want[n], (mid, n, have[n], want[n])


def test_clean_encounters_rules(spark, sf_small):
    cleaned = pm.clean_encounters(spark, sf_small)
    assert cleaned.columns == CLEANED_COLUMNS
    decoded = pm.decode_messages(spark, sf_small)
    kept = decoded.filter(F.col("discharge_disposition_id").isNotNull()
                          & ~F.col("discharge_disposition_id").isin(11, 13, 14, 19, 20, 21)).count()
    assert cleaned.count() == kept
    assert cleaned.filter(F.col("race").isNull() | (F.col("race") == "?") | F.col("time_in_hospital").isNull()).count() == 0
    quarantined = pm.quarantine_bad_messages(spark, sf_small).count()
    excluded = decoded.filter(F.col("discharge_disposition_id").isin(11, 13, 14, 19, 20, 21)).count()
    assert kept + quarantined + excluded == decoded.count()


def test_duplicate_messages_brute_force(spark, sf_small):
    got = sorted(tuple(r) for r in pm.duplicate_messages(spark, sf_small).collect())
    con = duckdb.connect()
    rows = con.execute(f"SELECT message_id, value FROM '{sf_small}/encounter_messages.parquet'").fetchall()
    groups = {}
    for mid, value in rows:
        if python_decode(bytes(value)) is not None:
            groups.setdefault(bytes(value), []).append(mid)
    want = sorted((min(v), max(v), len(v)) for v in groups.values() if len(v) > 1)
    assert got == want
