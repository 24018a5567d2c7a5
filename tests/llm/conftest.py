import pytest

from channelmart.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes a full text to token ids by calling the tokenizer directly."""
    tokenizer = vocabulary.tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
