import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import INPUTS, get_data_folder, create_local_session, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def location(tmp_path):
    """Return an output path that contains a space, to catch path-escaping bugs."""
    return str(tmp_path / "published here")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for source in INPUTS:
        write_parquet(folder / f"{source.name}.parquet", [], source.schema)
    return str(folder)


@pytest.fixture(params=["ordinary", "awkward"])
def any_folder(request, awkward_folder):
    return get_data_folder("sf0.01") if request.param == "ordinary" else awkward_folder
