"""Small synthetic corpora and reference implementations of several operators."""

import functools
import os
import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.helpers import get_data_dir

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def read_generated_rows(name: str, dataset: str = "sf0.01") -> list[dict]:
    """Read a generated table as a list of row dicts."""
    return pq.read_table(
        os.path.join(get_data_dir(dataset), f"{name}.parquet")
    ).to_pylist()


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append ``end_id``."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids + [end_id]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by merging node sets along each edge."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
