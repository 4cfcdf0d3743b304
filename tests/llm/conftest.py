import pytest

from tillwatch.llm.bpe import BytePairCodec
from tillwatch.llm.jobs import TOKENIZER
from tillwatch.llm.pieces import tokenizer_path


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec(tokenizer_path(TOKENIZER))
