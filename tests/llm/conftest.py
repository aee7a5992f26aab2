import pytest
from tokenizers import Tokenizer

from tests.llm.samples import read_tokenizer_json


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json())
