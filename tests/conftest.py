import os

import pytest

from sluiceway.operators.slices import MIN_HEAVY_ROWS_SETTING
from sluiceway.session import session_settings
from sluiceway.sources.folders import Folder
from tests.support import made_up
from tests.support.session import local_session
from tests.support.streams import Inbox


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data directory of synthetic tables with edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def inbox(folder, tmp_path):
    return Inbox(folder / "inbox", tmp_path / "inbox")


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that keys with a few dozen rows are split."""
    with session_settings(spark, {MIN_HEAVY_ROWS_SETTING: "1"}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_layout(request):
    """Run a test both with and without skewed-key splitting."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
