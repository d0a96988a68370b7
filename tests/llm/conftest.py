import pytest
import tiktoken

from balcao.llm.vocabulary import SPLIT_PATTERN, load_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture(scope="session")
def library(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
