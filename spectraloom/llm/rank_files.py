"""Load byte-level BPE vocabularies from rank files, which list each base64-encoded token with its rank."""

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import count, pairwise

from pyspark.sql import SparkSession

from spectraloom.sources import files

# The vocabulary is embedded in the query plan as a literal, where each token is also represented by one code point.
MAX_TOKENS = 2**20


def _final_merge_parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply BPE merges to the token's bytes until at most two parts remain or no merge applies."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, MAX_TOKENS) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == MAX_TOKENS:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. Lower-ranked merges are applied first.

    ``special`` maps special tokens, such as fill-in-the-middle sentinels, to ids. Merges never produce these tokens.
    """

    ranks: Mapping[bytes, int]
    special: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if "" in self.special:
            raise ValueError("a special token may not be empty")
        token_ids = {*self.ranks.values(), *self.special.values()}
        if (
            len(token_ids) < len(self.ranks) + len(self.special)
            or min(token_ids) < 0
            or max(token_ids) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )

    def with_special(self, *tokens: str) -> "Vocabulary":
        """Return a copy with the given special tokens, assigning new ones the ids after the current maximum."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.special
        ]
        return Vocabulary(
            self.ranks,
            {**self.special, **dict(zip(new_tokens, count(len(self.pieces))))},
        )

    @cached_property
    def pieces(self) -> Sequence[bytes | None]:
        """Token bytes indexed by id, with None for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        by_rank |= {
            rank: special_token.encode() for special_token, rank in self.special.items()
        }
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]

    @cached_property
    def merges(self) -> Mapping[bytes, Sequence[bytes]]:
        """The merge pair for each token. Tokens that no merge produces are omitted.

        The pair is unique because a token's bytes merge the same way in context as they do in isolation.
        BPE training ranks every token after its parts, so one pass over the merges in rank order encodes any word.
        """
        merges = {
            token: parts
            for token in self.ranks
            if len(parts := _final_merge_parts(token, self.ranks)) == 2
        }
        for token, parts in merges.items():
            if any(
                len(part) > 1 and self.ranks[part] > self.ranks[token] for part in parts
            ):
                raise ValueError(
                    f"{token!r} ranks before one of its parts, which BPE training never gives"
                )
        return merges


@lru_cache(maxsize=2)
def _parse_rank_file(content: bytes) -> Vocabulary:
    entries = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def read_rank_file(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file from any file system that Spark supports."""
    return _parse_rank_file(files.read_bytes(spark, path))
