"""Every job with reference SQL returns exactly the reference's rows (as a multiset)."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.jobs import job, names_with_reference, reference

# join_on_city returns every same-city pair; it is compared at the smallest scale only.
LARGE_OUTPUT = {"join_on_city"}


@pytest.mark.parametrize("name", names_with_reference())
def test_matches_reference_small(spark, name):
    tables = data_dir("sf0.001")
    assert_same_rows(job(name)(spark, tables), reference(name), tables)


@pytest.mark.parametrize("name", [n for n in names_with_reference() if n not in LARGE_OUTPUT])
def test_matches_reference_on_odd_rows(spark, name):
    tables = data_dir("odd")
    assert_same_rows(job(name)(spark, tables), reference(name), tables)
