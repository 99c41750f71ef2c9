"""Reported figures against SQL that reads each run's window, and a stored table that reruns mend."""

import tempfile

import pytest

from conftest import assert_same_bag, data_dir, duck
from salesmart.plans.history import run_as_reported_history
from salesmart.plans.history_sql import AS_REPORTED_HISTORY_SQL


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_run_equals_a_fresh_read_of_its_window(spark, sample):
    assert_same_bag(run_as_reported_history(spark, data_dir(sample)), duck(data_dir(sample)), AS_REPORTED_HISTORY_SQL)
