"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "123 ... 456",
    "Ünïcode\xa0ÄÖ İß 日本語 😀 é   \x85 \x1c\x00 end  ",
    "it's THEY'LL 'sound'\r\n\r\n  twice\ntwice\ntwice\n \n \n#1 <b>&</b>",
]
# The edge-case texts, followed by null ids, duplicate ids and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id here"),
    (None, None),
    (50, "one"),
    (50, "two"),
    (50, "two"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ta ri mo su ne ka lo vi"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def find_connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
