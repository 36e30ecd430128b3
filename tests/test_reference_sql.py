"""Every job that has a reference statement equals it on the small and the odd tables."""

import pytest

import compare
from balancete.plans import jobs
from balancete.plans.reference_sql import available, reference_sql

NAMES = available()


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return compare.duck(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, duck_small, name):
    a = compare.spark_rows(getattr(jobs, name)(spark, sf_small))
    b = compare.duck_rows(duck_small, reference_sql(name))
    assert compare.same_multiset(a, b), compare.diff(a, b)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, duck_odd, name):
    a = compare.spark_rows(getattr(jobs, name)(spark, odd_dir))
    b = compare.duck_rows(duck_odd, reference_sql(name))
    assert compare.same_multiset(a, b), compare.diff(a, b)
