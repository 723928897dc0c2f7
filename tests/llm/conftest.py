import pytest

from swellhouse.llm.vocabulary import PIECE_MODEL, Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
