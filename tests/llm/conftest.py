"""Fixtures for the tokenizer and for regular, edge-case and empty corpora."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from faunaflow.llm.tokenizing import Vocabulary
from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a text's token ids from one direct tokenizer call."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpora(datasets, tmp_path_factory) -> dict[str, str]:
    return {
        "medium": datasets["medium"],
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd_corpus"), make_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus"), {}),
    }


@pytest.fixture(params=["medium", "odd", "empty"])
def corpus(request, corpora) -> str:
    return corpora[request.param]
