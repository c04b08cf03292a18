import re

import pytest

from ratemill.scratch import Scratch
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def built_in_only(monkeypatch):
    """Fail the test if a materialised step uses a Python UDF or cross join. Call it on the final result too."""
    original_keep = Scratch.keep

    def check_plan(df):
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    monkeypatch.setattr(
        Scratch, "keep", lambda scratch, df: original_keep(scratch, check_plan(df))
    )
    return check_plan
