import pytest

from tenurelens.plans import pay
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rating_pay_correlation_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(pay.rating_pay_correlation_job(spark, tables_dir), tables_dir, pay.RATING_PAY_CORRELATION_SQL)
