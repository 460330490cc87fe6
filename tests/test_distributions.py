"""Student t and F tails against their closed forms for small degrees of freedom."""

import math

import pytest

from tabulo.operators import distributions as dist


@pytest.mark.parametrize("t", [-30.0, -2.5, -0.3, 0.0, 0.7, 1.96, 4.0, 50.0])
def test_t_cdf_closed_forms(t):
    # One degree of freedom is the Cauchy law; two have an algebraic CDF.
    assert dist.t_cdf(t, 1) == pytest.approx(0.5 + math.atan(t) / math.pi, abs=1e-12)
    assert dist.t_cdf(t, 2) == pytest.approx(0.5 + t / (2 * math.sqrt(2 + t * t)), abs=1e-12)


@pytest.mark.parametrize("p", [0.001, 0.025, 0.3, 0.5, 0.9, 0.975, 0.9995])
def test_t_quantile_inverts_closed_forms(p):
    assert dist.t_quantile(p, 1) == pytest.approx(math.tan(math.pi * (p - 0.5)), rel=1e-9, abs=1e-12)
    assert dist.t_quantile(p, 2) == pytest.approx((2 * p - 1) * math.sqrt(2 / (4 * p * (1 - p))), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("df", [3, 7, 25, 400, 100_000])
def test_t_quantile_round_trip_and_normal_limit(df):
    for p in (0.025, 0.6, 0.975):
        assert dist.t_cdf(dist.t_quantile(p, df), df) == pytest.approx(p, abs=1e-10)
    if df == 100_000:
        assert dist.t_quantile(0.975, df) == pytest.approx(1.959963984540054, rel=1e-4)


@pytest.mark.parametrize("d2", [1, 4, 30, 500])
@pytest.mark.parametrize("f", [0.05, 1.0, 3.7, 40.0])
def test_f_upper_tail_closed_forms(f, d2):
    # F(1, d2) is the square of t(d2); F(2, d2) has tail (1 + 2f/d2)^(-d2/2).
    assert dist.f_upper_p(f, 1, d2) == pytest.approx(dist.t_two_sided_p(math.sqrt(f), d2), rel=1e-9, abs=1e-14)
    assert dist.f_upper_p(f, 2, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), rel=1e-8, abs=1e-14)
