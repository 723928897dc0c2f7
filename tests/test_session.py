from contextlib import ExitStack

import pytest

from swellhouse.session import switched_on
from tests.settings import configured

SETTING = "spark.sql.cbo.enabled"


def test_setting_stays_enabled_until_last_overlapping_context_exits(spark):
    with configured(
        spark, {SETTING: "false"}
    ), ExitStack() as first, ExitStack() as second:
        first.enter_context(switched_on(spark, SETTING))
        second.enter_context(switched_on(spark, SETTING))
        first.close()
        assert spark.conf.get(SETTING) == "true"
        second.close()
        assert spark.conf.get(SETTING) == "false"


def test_setting_is_restored_to_unset_after_exception(spark):
    with pytest.raises(ZeroDivisionError), switched_on(spark, SETTING):
        raise ZeroDivisionError
    assert spark.conf.get(SETTING, None) is None
