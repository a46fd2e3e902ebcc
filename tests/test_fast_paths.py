"""The whole-line fast paths never change a line's verdict (property test)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.operators import ingest
from tests.conftest import feed

# Short made-up lines over an alphabet rich in separators, signs and digits,
# including a carriage return and a non-ASCII digit.
ALPHABET = "0123456789+-,a \r١"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=80)
SHAPED = st.lists(
    st.builds(
        lambda parts: ",".join(parts),
        st.lists(st.sampled_from(
            ["1", "+2", "-3", "007", "2147483647", "2147483648", "2024-01-05", "2024-1-5",
             "+2024-+1-+5", "2024--5", "2024-01", "2024-01-05-x", "", " 4", "flu", "1\r"]
        ), min_size=1, max_size=7),
    ),
    min_size=1, max_size=80,
)

PAIRS = [
    (ingest.diagnosis_fault_reason, ingest.diagnosis_field_checks),
    (ingest.prescription_fault_reason, ingest.prescription_field_checks),
]


def _check(spark, texts):
    df = feed(spark, texts)
    for fast, slow in PAIRS:
        rows = df.select(fast().alias("a"), slow().alias("b")).collect()
        assert [r.a for r in rows] == [r.b for r in rows]
    kept = ingest.kept_patient_lines(df)
    rows = kept.select(ingest.patient_fault_reason().alias("a"),
                       ingest.patient_field_checks().alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_fast_paths_agree_on_random_text(spark, texts):
    _check(spark, texts)


@settings(max_examples=15, deadline=None)
@given(SHAPED)
def test_fast_paths_agree_on_line_shaped_text(spark, texts):
    _check(spark, texts)
