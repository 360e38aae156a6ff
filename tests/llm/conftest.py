import pytest
import tiktoken
from hypothesis import HealthCheck, settings

from millrace.llm import recipe
from millrace.llm.datasets import tokenizer_file
from millrace.llm.vocabulary import SPLIT_PATTERN, read_pieces

# Property-based tests share the machine with a Spark session, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def pieces() -> list[bytes]:
    return read_pieces(tokenizer_file(recipe.RANKS_FILE))


@pytest.fixture(scope="session")
def library_bpe(pieces) -> tiktoken.Encoding:
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
