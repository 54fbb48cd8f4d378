import os

import pytest
from tokenizers import Tokenizer

from modelwarden.llm.tokenizing import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer
