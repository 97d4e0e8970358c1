import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stallbook.functions.arithmetic import safe_divide
from stallbook.functions.frames import create_literal_df

PLACES = range(4)


@st.composite
def near_halves(draw):
    """Generate a (numerator, denominator) pair whose quotient is at or near a rounding boundary."""
    scale = draw(st.integers(1, 10**20)) * draw(st.sampled_from((1, -1)))
    half_steps = 2 * draw(st.integers(-(10**6), 10**6)) + 1
    denominator = 2 * 10 ** draw(st.sampled_from(PLACES)) * scale
    return half_steps * scale + draw(st.integers(-1, 1)), denominator


def round_half_away_from_zero(numerator, denominator, places):
    if not denominator:
        return None
    scaled = Fraction(numerator, denominator) * 10**places
    magnitude = math.floor(abs(scaled) + Fraction(1, 2))
    return float(Decimal(magnitude if scaled > 0 else -magnitude).scaleb(-places))


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(near_halves(), min_size=20, max_size=60))
@example([(285, 1000), (-1, 10**9), (1, 0), (0, 7)])
def test_safe_divide_rounds_exact_quotient(spark, pairs):
    df = create_literal_df(spark, pairs, "n decimal(38,0), d decimal(38,0)")
    rounded_df = df.select(
        *(safe_divide(col("n"), col("d"), places) for places in PLACES)
    )
    expected = [
        tuple(round_half_away_from_zero(*pair, places) for places in PLACES)
        for pair in pairs
    ]
    assert repr([tuple(row) for row in rounded_df.collect()]) == repr(expected)
