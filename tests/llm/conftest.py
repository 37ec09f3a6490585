import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root, request) -> str:
    return str(data_root / request.config.getoption("--sample"))


@pytest.fixture
def no_broadcast(no_broadcast, monkeypatch):
    """Also disable the operators' own size-based broadcasts."""
    monkeypatch.setattr("codeledger.llm.steps.MAX_BROADCAST_BYTES", -1)
