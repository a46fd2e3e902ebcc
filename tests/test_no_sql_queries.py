"""Queries without a SQL statement, checked against direct computations."""

from collections import Counter

from carelake import jobs
from carelake.operators import ingest
from carelake.plans import quality
from tests.conftest import feed


def _variants_by_python(texts):
    rows = Counter(texts)
    forms = {}
    for t in rows:
        forms.setdefault(t.strip().lower(), set()).add(t)
    return {(t, norm, rows[t]) for norm, ts in forms.items() if len(ts) >= 2 for t in ts}


def test_text_variants_match_python_normalisation(spark, sf001):
    d = jobs.diagnoses(spark, sf001)
    texts = [r.diagnosis for r in d.select("diagnosis").collect()]
    got = {tuple(r) for r in quality.diagnosis_text_variants(d).collect()}
    assert got == _variants_by_python(texts)


def test_text_variants_on_hand_made_texts(spark):
    # Made-up diagnosis texts with case, space, tab and non-ASCII variants.
    texts = ["flu", "Flu", " flu ", "flu\t", "ÉTÉ", "été", "cold", "cold", "Cold "]
    lines = [f"1,1,2024-01-01,{t},0" for t in texts]
    d = ingest.load_diagnoses(feed(spark, lines))
    got = {tuple(r) for r in quality.diagnosis_text_variants(d).collect()}
    assert got == _variants_by_python(texts)
