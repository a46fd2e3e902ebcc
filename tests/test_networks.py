"""Connected components against a plain union-find on the same edges."""

import random

import pytest

from carelake import jobs
from tests.conftest import feed


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups


def _expected(edges, min_size=1):
    groups = _union_find_components([(("p", a), ("o", b)) for a, b in edges])
    out = {}
    for members in groups.values():
        patients = [m[1] for m in members if m[0] == "p"]
        if len(patients) >= min_size:
            for p in patients:
                out[p] = (min(patients), len(patients))
    return out


@pytest.mark.parametrize("job,cols,none_id", [
    (jobs.patient_doctor_components, ("patientId", "doctorId"), None),
    (jobs.shared_prescription_groups, ("patientId", "prescriptionId"), 0),
])
def test_components_match_union_find_on_feed(spark, sf001, job, cols, none_id):
    d = jobs.diagnoses(spark, sf001)
    if none_id is not None:
        d = d.where(f"prescriptionId != {none_id}")
    edges = [(r[0], r[1]) for r in d.select(*cols).distinct().collect()]
    want = _expected(edges, min_size=1 if none_id is None else 2)
    got = {r[0]: (r[1], r[2]) for r in job(spark, sf001).collect()}
    assert got == want


def _brute_pagerank(edges, d=0.85, rounds=500):
    import numpy as np

    doctors = sorted({v for _, v in edges})
    pos = {v: i for i, v in enumerate(doctors)}
    patients = {}
    for p, v in set(edges):
        patients.setdefault(p, set()).add(v)
    n = len(doctors)
    w = np.zeros((n, n))
    for vs in patients.values():
        for a in vs:
            for b in vs:
                if a != b:
                    w[pos[a], pos[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (share @ w + dangling / n)
    return {v: (r[pos[v]], int((w[pos[v]] > 0).sum())) for v in doctors}


def test_doctor_rank_matches_dense_power_iteration_on_feed(spark, sf001):
    d = jobs.diagnoses(spark, sf001)
    edges = [(r.patientId, r.doctorId) for r in d.select("patientId", "doctorId").distinct().collect()]
    want = _brute_pagerank(edges)
    got = {r.doctorId: (r.rank, r.neighbours) for r in jobs.doctor_network_rank(spark, sf001).collect()}
    assert set(got) == set(want)
    for v, (r, k) in want.items():
        assert got[v][1] == k
        assert abs(got[v][0] - r) <= 1e-5 * r
