import pytest

from farelane.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from farelane.llm.subwords import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)
